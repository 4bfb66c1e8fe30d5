"""How the words of each source differ from those of its language and of the language's other sources.

Each partition folds whole documents into stripes: for every term, the number of
documents that hold it and its uses in each source. Stripes are passed on when many are
held, merged by term, and kept for terms in enough documents. Divergences are summed
straight from the merged stripes; no pair of documents or table of all terms by all
sources is made.

All arithmetic is on integers. The share of a term among the ``n`` uses of all ``v`` kept
terms is ``1 + floor(10^9 * (uses + 1) / (n + v))``, and a share ``p`` diverges from ``q``
by ``floor((p - q)^2 / q)``.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.groups import saved
from stowage.session import read_table

USES_HELD = 300_000  # (term, source) pairs in the stripes of one task
CELLS = 2_000_000  # of the tables of terms by sources that are worked on at once
GROUP = ["lang", "source"]
# ASCII letters in lower case and all bytes of other characters stay, everything else parts terms.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, in lower case, and characters beyond ASCII, unchanged."""
    return text.encode("utf-8", "surrogatepass").translate(LETTERS).split()


def _stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes: dict[str, dict[bytes, list]] = defaultdict(dict)  # lang -> term -> [documents, {source: uses}]
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in (*GROUP, "text"))):
            terms, source = stripes[lang.as_py()], source.as_py()
            for term, uses in Counter(terms_of(text.as_py())).items():
                stripe = terms.get(term)
                if stripe is None:
                    terms[term] = [1, {source: uses}]
                    held += 1
                else:
                    stripe[0] += 1
                    held += source not in stripe[1]
                    stripe[1][source] = stripe[1].get(source, 0) + uses
            if held >= USES_HELD:
                yield from _passed_on(stripes)
                stripes.clear()
                held = 0
    yield from _passed_on(stripes)


def _passed_on(stripes: dict[str, dict[bytes, list]]) -> Iterator[pa.RecordBatch]:
    for lang, terms in stripes.items():
        documents, uses = zip(*terms.values()) if terms else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(terms), pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
             pa.array(documents, pa.int64()), pa.array([list(u) for u in uses], pa.list_(pa.string())),
             pa.array([list(u.values()) for u in uses], pa.list_(pa.int64()))],
            names=["lang", "term", "documents", "sources", "uses"],
        )


def term_stripes(docs: DataFrame, least_documents: int = 3) -> DataFrame:
    """(lang, term, documents, sources, uses) of the terms in at least ``least_documents`` documents of their language."""
    parts = docs.mapInArrow(_stripes, "lang string, term string, documents long, sources array<string>, uses array<long>")
    first = F.when(F.col("at") == 0, F.col("documents"))  # a stripe counts its documents once
    return (
        parts.repartition("lang", "term")
        .select("lang", "term", "documents", F.posexplode(F.arrays_zip("sources", "uses")).alias("at", "of"))
        .groupBy("lang", "term", "of.sources").agg(F.sum(first).alias("documents"), F.sum("of.uses").alias("uses"))
        .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("sources", "uses")).alias("of"))
        .where(F.col("documents") >= least_documents)
        .select("lang", "term", "documents", "of.sources", "of.uses")
    )


def share(uses: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * uses / total), three digits at a time so that no product leaves 64 bits."""
    whole, rest = np.divmod(uses, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Diverging:
    """Divergences of one language's sources, from the stripes seen so far."""

    def __init__(self, sources: list[str], uses: list[int], terms: int, best: int):
        self.sources, self.best = pa.array(sources, pa.string()), best
        self.totals = np.array(uses, np.int64) + terms
        self.total = int(sum(uses)) + terms
        self.pairs = np.zeros((len(sources), len(sources)), np.int64)
        self.telling: list[list[tuple[int, str]]] = [[] for _ in sources]

    def add(self, stripes: pa.Table | pa.RecordBatch) -> None:
        rows = max(1, CELLS // len(self.sources))
        for start in range(0, stripes.num_rows, rows):
            part = stripes.slice(start, rows)
            uses = np.zeros((part.num_rows, len(self.sources)), np.int64)
            place = pc.index_in(pc.list_flatten(part.column("sources")), self.sources)
            uses[pc.list_parent_indices(part.column("sources")), place] = pc.list_flatten(part.column("uses"))
            shares = share(uses + 1, self.totals)
            for other in range(len(self.sources)):
                self.pairs[:, other] += divergence(shares, shares[:, other : other + 1]).sum(axis=0)
            usual = share(uses.sum(axis=1) + 1, self.total)
            for source, found in enumerate(self.telling):
                more = np.flatnonzero((uses[:, source] > 0) & (shares[:, source] > usual))
                value = divergence(shares[more, source], usual[more])
                if len(value) > self.best:
                    top = value >= np.partition(value, -self.best)[-self.best]
                    more, value = more[top], value[top]
                terms = part.column("term").take(pa.array(more)).to_pylist()
                found[:] = heapq.nsmallest(self.best, [*found, *zip((-value).tolist(), terms)])

    def rows(self, lang: str) -> Iterator[tuple[str, str, str, str, int]]:
        names = self.sources.to_pylist()
        for source, pairs, telling in zip(names, self.pairs.tolist(), self.telling):
            yield from ((lang, source, "pair", other, value) for other, value in zip(names, pairs) if other != source)
            yield from ((lang, source, "term", term, -value) for value, term in telling)


def source_divergence(docs: DataFrame, least_documents: int = 3, best: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of each language differs.

    With part ``pair``, item is each other source of the language and value the divergence
    from it, summed over all kept terms. With part ``term``, items are the ``best`` terms
    that the source uses more than its language does. Ranks go from the largest value
    down, equal values by the item's bytes.

    ``docs`` has lang, source and text; nulls count as empty text, repeated rows as
    further documents, and other columns are ignored. A source without any term is
    compared like the others. Where no term is kept, all pairs have value 0.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    stripes = saved(term_stripes(docs, least_documents), "term-stripes")
    groups = saved(docs.select(*GROUP).distinct(), "sources")
    used = stripes.select("lang", F.explode(F.arrays_zip("sources", "uses")).alias("of"))
    used = used.groupBy("lang", F.col("of.sources").alias("source")).agg(F.sum("of.uses").alias("uses"))
    # The sources with their totals: the result has a row for each two of them.
    totals = groups.join(used, GROUP, "left").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("uses", F.lit(0))))))
    terms = dict(stripes.groupBy("lang").count().collect())
    known = {lang: (*map(list, zip(*sources)), terms.get(lang, 0), best) for lang, sources in totals.collect()}
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def diverge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, Diverging] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                if lang not in languages:
                    languages[lang] = Diverging(*shared.value[lang])
                languages[lang].add(batch.filter(pc.equal(batch.column("lang"), lang)))
        for lang, found in languages.items():
            rows = list(found.rows(lang))
            if rows:
                kinds = [pa.string()] * 4 + [pa.int64()]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names=[*GROUP, "part", "item", "value"])

    parts = stripes.mapInArrow(diverge, "lang string, source string, part string, item string, value long")
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item")
    unchanged = others.select(*GROUP, F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    values = parts.union(unchanged).groupBy(*GROUP, "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= best))


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ."""
    return source_divergence(read_table(spark, data_dir, "documents"))
