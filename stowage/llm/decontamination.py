"""Documents that hold benchmark items, also with other numbers, names or units.

Words are turned into templates: numbers, names (capitalised words inside a sentence)
and units become typed placeholders. Windows of template words are hash-joined between
documents and benchmark items. Where windows match, the words behind the placeholders
are compared: along one copy of an item, each name or unit has to be replaced by the
same word everywhere, or the windows that hold it are only a likeness of form. Numbers
may be equal by chance, so equal ones may become different. Windows that repeat the
item's own words always count, and a long run of them is a match however small a part
of the item it is. Items of a few words are looked for word by word, as whole lines or
sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.words import Kept, kept_in_worker
from stowage.session import read_table

WINDOW = 8
LEAST_WORDS = 5
VERBATIM_WORDS = 13
FILTER_BITS = 22
WORDS_KEPT = 800_000
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml l s min h hr hrs k kb mb gb tb w kw v a hz khz mhz ghz "
    "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "gram grams kilogram kilograms pound pounds ounce ounces ton tons liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros degree degrees percent".split()
)
NUMBER_WORDS = frozenset(
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)
NUMERAL = re.compile(r"[-+$€£]?\d[\d.,:/]*(st|nd|rd|th|%)?")
EDGES = re.compile(r"^[^\w$€£+-]+|[^\w%]+$")
NUMBER, NAME, UNIT = (np.uint64(n) for n in (1, 2, 3))


def _template_word(word: str) -> int:
    """The word's hash or placeholder, then two bits: it ends a sentence, and it is capitalised. 0 if only marks."""
    core = word.rstrip(".,")
    plain = core.isalpha()
    if not plain:
        core = EDGES.sub("", word)
    lower = core.lower()
    if not core:
        return 0
    if lower in NUMBER_WORDS or not plain and NUMERAL.fullmatch(core):
        kind = int(NUMBER)
    elif lower in UNITS:
        kind = int(UNIT)
    else:
        kind = (xxhash.xxh64_intdigest(lower.encode("utf-8", "surrogatepass")) >> 2) | 4
    ends = (word if plain else word.rstrip("\"')]»”’"))[-1] in ".!?:"
    return kind << 2 | ends << 1 | core[:1].isupper()


class Templates:
    """Texts as template words and their windows."""

    def __init__(self):
        self.template_word = Kept(_template_word, WORDS_KEPT)

    def of(self, text: str) -> tuple[list[str], np.ndarray]:
        """The words that are not only marks, and their hashes or placeholders."""
        words = text.split()
        coded = np.fromiter(map(self.template_word.__getitem__, words), np.uint64, len(words))
        if not coded.all():
            words = [w for w, c in zip(words, coded.tolist()) if c]
            coded = coded[coded > 0]
        kind, starts = coded >> np.uint64(2), np.ones(len(coded), bool)
        starts[1:] = coded[:-1] & np.uint64(2) > 0
        named = (coded & np.uint64(1) > 0) & ~starts & (kind > UNIT)
        return words, np.where(named, NAME, kind)

    def with_ends(self, text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Words and hashes as from ``of``, names kept, and whether a line or sentence ends before each word and the end.

        Marks that stand alone, such as dashes and table borders, part sentences too.
        """
        lines = [line.split() for line in text.splitlines()]
        words = [word for line in lines for word in line]
        coded = np.fromiter(map(self.template_word.__getitem__, words), np.uint64, len(words))
        ends = np.zeros(len(words) + 1, int)
        ends[np.cumsum([0, *map(len, lines)])] = 1
        ends[1:] |= (coded & np.uint64(2) > 0) | (coded == 0)
        used = np.flatnonzero(coded)
        apart = np.ones(len(used) + 1, bool)
        apart[1:-1] = np.diff(np.cumsum(ends)[used]) > 0
        return [words[i] for i in used.tolist()], coded[used] >> np.uint64(2), apart

    @staticmethod
    def windows(template: np.ndarray, width: int) -> np.ndarray:
        """A hash of each ``width`` template words in a row, from the hashes of two shorter windows each."""
        if len(template) < width:
            return np.empty(0, np.uint64)
        hashes, covered = template, 1
        while covered < width:
            step = min(covered, width - covered)
            hashes = (hashes[:-step] * np.uint64(0xC2B2AE3D27D4EB4F) ^ hashes[step:]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
            covered += step
        return hashes


def _window_rows(id_name: str, widths: list[int] | None, known: np.ndarray | None):
    """A function for mapInArrow from (id, text) to windows with the words behind their placeholders.

    ``widths`` are the window widths; without them each text has one, ``WINDOW`` or
    its own length if that is less. Only windows whose place in the bitmap ``known``
    is set are returned, if there is one.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = kept_in_worker(Templates)
        for batch in batches:
            ids, hashes, positions, counts, sizes, numbers, names = [], [], [], [], [], [], []
            for number, text in zip(batch.column(id_name).to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                all_words, all_templates = templates.of(text)
                few = ()
                for width in widths or [min(WINDOW, len(all_words))]:
                    words, template = all_words, all_templates
                    if width < LEAST_WORDS:
                        words, template, apart = few = few or templates.with_ends(text)
                    window = templates.windows(template, width) if width else np.empty(0, np.uint64)
                    found = np.arange(len(window))
                    if width < LEAST_WORDS:
                        found = found[apart[: len(window)] & apart[width:][: len(window)]]
                    if known is not None:
                        found = found[known[window[found] >> np.uint64(64 - FILTER_BITS)]]
                    for at in found.tolist():
                        behind = (np.flatnonzero(template[at : at + width] <= UNIT) + at).tolist()
                        slots = [(template[i] == NUMBER, EDGES.sub("", words[i]).lower()) for i in behind]
                        numbers.append([word for is_number, word in slots if is_number])
                        names.append([word for is_number, word in slots if not is_number])
                    ids += [number] * len(found)
                    hashes.append(window[found].view(np.int64))
                    positions.append(found)
                    counts += [len(window)] * len(found)
                    sizes += [width] * len(found)
            flat = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (hashes, positions)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *map(pa.array, flat), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64()),
                 *(pa.array(slots, pa.list_(pa.string())) for slots in (numbers, names))],
                names=[id_name, "hash", "position", "windows", "width", "numbers", "names"],
            )

    return rows, f"{id_name} long, hash long, position long, windows long, width long, numbers array<string>, names array<string>"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """(doc_id, item_id, covered) for documents that hold enough of an item.

    That is at least ``coverage`` of its template windows, or ``VERBATIM_WORDS`` of its
    words in a row, unchanged. covered is the share of the windows in both cases.
    A window counts if it repeats the item's own words, or if each of its names and
    units is replaced by one word along the whole copy of the item. Items with fewer
    than five words are too short to tell from other text by a part or by their form:
    they match where all their words stand as a line or sentence of their own, in
    either case of letters. Texts without words, null texts and rows without an id
    match nothing. Repeated rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna()
    item_windows = items.mapInArrow(*_window_rows("item_id", None, None)).dropDuplicates(["item_id", "hash", "position"])
    item_windows = item_windows.checkpoint()
    places = item_windows.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("place"), "width").distinct().toArrow()
    known = np.zeros(2**FILTER_BITS, bool)  # as large for any benchmark; false hits end at the join
    known[places.column("place").to_numpy()] = True
    widths = sorted(places.column("width").unique().to_pylist()) or [WINDOW]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()
    doc_windows = texts.mapInArrow(*_window_rows("doc_id", widths, known)).select(
        "doc_id", "hash", F.col("position").alias("at"), F.col("numbers").alias("doc_numbers"), F.col("names").alias("doc_names")
    )
    verbatim = (F.col("numbers") == F.col("doc_numbers")) & (F.col("names") == F.col("doc_names"))

    def alike(names):
        return (F.col("width") >= LEAST_WORDS) & ~F.arrays_overlap(names, "inconsistent")

    more = VERBATIM_WORDS - WINDOW  # windows after the first in a run of so many words
    copies = (
        doc_windows.join(item_windows, "hash").groupBy("doc_id", "item_id", (F.col("at") - F.col("position")).alias("shift"))
        .agg(F.collect_set(F.struct("position", verbatim.alias("verbatim"), "names")).alias("found"), F.first("windows").alias("windows"),
             F.first("width").alias("width"),
             F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("names", "doc_names")))).alias("replaced"))
        .withColumn("replaced", F.sort_array("replaced.names"))  # a name is in it once for each word that replaces it
        .withColumn("inconsistent", F.filter("replaced", lambda name, i: name == F.get("replaced", i + 1)))
        .withColumn("found", F.filter("found", lambda w: w["verbatim"] | alike(w["names"])))
        .withColumn("verbatim", F.array_sort(F.array_distinct(F.filter("found", lambda w: w["verbatim"])["position"])))
        .withColumn("runs", F.transform("verbatim", lambda at, i: F.get("verbatim", i + more) == at + more))
    )
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("found.position")))) / F.first("windows")
    return (
        copies.groupBy("doc_id", "item_id")
        .agg(covered.alias("covered"), F.max(F.coalesce(F.array_contains("runs", True), F.lit(False))).alias("quoted"))
        .where((F.col("covered") >= coverage) | F.col("quoted")).drop("quoted")
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, item_ids (benchmark items it holds), covered and kept.

    Documents that hold no item (see ``benchmark_matches``) are kept; for them
    item_ids is empty and covered, the largest share of an item's windows, is 0. Rows
    that share a doc_id are judged together. Other columns are ignored.
    """
    found = benchmark_matches(docs, benchmark, coverage).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("covered").alias("covered")
    )
    return docs.select(F.col("doc_id").cast("long")).join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("covered", F.lit(0.0)).alias("covered"), F.col("item_ids").isNull().alias("kept"),
    )


def decontaminated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all documents hold items of the benchmark table."""
    return decontaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
