"""Credentials in texts, told from widely copied examples by how many owners hold them.

Patterns find assignments of secrets, access keys and long hexadecimal numbers. Beside
these, any long run of letters and digits is a candidate. Its hash is counted over the
whole corpus: a value that only one owner's repositories hold looks live, while one that
several owners hold is an example that people copy. All of it runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.groups import saved
from stowage.session import read_table

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LEAST = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEXADECIMAL = "(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "live"]
BLOCK = 500


def _sums(widths: Column, start: Column) -> Column:
    """``start``, then the sum with each of the ``widths`` added."""
    return F.aggregate(widths, F.array(start), lambda sums, width: F.array_append(sums, F.element_at(sums, -1) + width))


def with_spans(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``rows`` (text, …) with a column of (start, end, value) structs for each pattern's matches, by code points.

    A match starts after all text and matches before it. Adding a sum to an array copies
    the array, so the widths of many matches are summed in blocks. Each step is a
    projection of its own, so that nothing is worked out again for every element.
    """
    none = F.lit(0).cast("long")

    def step(rows: DataFrame, suffix: str, make) -> DataFrame:
        return rows.withColumns({kind + suffix: make(kind) for kind in patterns})

    def widths(kind: str) -> Column:
        gaps = F.slice(F.split("text", patterns[kind], -1), 1, F.size(kind))
        return F.when(F.size(kind) > 0, F.zip_with(gaps, kind, lambda gap, match: F.struct(
            F.length(gap).cast("long").alias("gap"), F.length(match).cast("long").alias("match"), match.alias("value")
        )))

    def blocks(kind: str) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(kind) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.transform(F.slice(kind, i * BLOCK + 1, BLOCK), lambda w: w["gap"] + w["match"]))

    def before(kind: str) -> Column:
        inside = F.zip_with(kind + "_blocks", kind + "_starts", lambda block, start: F.when(
            block.isNotNull(), F.slice(_sums(block, start), 1, F.size(block))
        ))
        return F.flatten(F.filter(inside, lambda sums: sums.isNotNull()))

    def spans(kind: str) -> Column:
        found = F.zip_with(kind, kind + "_before", lambda w, start: F.struct(
            (start + w["gap"]).alias("start"), (start + w["gap"] + w["match"]).alias("end"), w["value"].alias("value")
        ))
        return F.coalesce(found, F.array().cast("array<struct<start: bigint, end: bigint, value: string>>"))

    rows = step(rows, "", lambda kind: F.regexp_extract_all("text", F.lit(patterns[kind]), F.lit(0)))
    rows = step(step(rows, "", widths), "_blocks", blocks)
    totals = lambda kind: F.transform(kind + "_blocks", lambda block: F.aggregate(block, none, lambda a, b: a + b))
    rows = step(rows, "_starts", lambda kind: _sums(totals(kind), none))
    return step(step(rows, "_before", before), "", spans)


def scanned(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, owner, repository) with text_hash, ``base`` spans and ``candidates``, without the text."""
    docs = with_spans(docs, {"assign": ASSIGNED, "access": ACCESS_KEY, "hex": HEXADECIMAL, "live": CANDIDATE})
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= ASSIGNED_LEAST)
    base = F.concat(*(
        F.transform(found, lambda s: F.struct(s["start"], F.lit(number).alias("kind"), s["end"]))
        for number, found in enumerate([long_enough, F.col("access"), F.col("hex")])
    ))
    mixed = F.filter("live", lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    candidates = F.transform(mixed, lambda s: F.struct(s["start"], s["end"], F.unhex(F.sha2(s["value"], 256)).alias("hash")))
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "owner", "repository",
        F.array_sort(base).alias("base"), candidates.alias("candidates"),
    )


def written(found: Column) -> Column:
    """Sorted (start, kind, end) spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secrets(docs: DataFrame, owner: Column, repository: Column, example_owners: int = 2) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the credentials in its whole text.

    Columns: doc_id; n_assign, n_access and n_hex, the matches of the three patterns;
    base_sha256, a digest of these spans; spans, all spans as kind:start:end, with those of
    kind ``live`` for candidates that fewer than ``example_owners`` owners hold; n_live;
    n_examples, the candidates that more owners hold; and repositories, the largest number
    that hold one of the document's live values (0 without any).

    A null text counts as empty. Rows with a null owner or repository count as one owner or
    repository of their own. Repeated rows get equal results. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), owner.alias("owner"), repository.alias("repository"))
    rows = saved(scanned(rows), "scanned-texts")
    row = ["doc_id", "text_hash"]
    found = rows.select(*row, "owner", "repository", F.inline("candidates"))
    holders = found.select("hash", F.struct("owner").alias("owner"), F.struct("repository")).distinct()
    holders = holders.groupBy("hash").agg(F.count_distinct("owner").alias("owners"), F.count(F.lit(1)).alias("repositories"))
    live = F.col("owners") < example_owners
    told = found.join(holders, "hash").groupBy(*row).agg(
        F.collect_set(F.when(live, F.struct("start", F.lit(KINDS.index("live")).alias("kind"), "end"))).alias("live"),
        F.count_distinct(F.when(~live, F.col("start"))).alias("n_examples"),
        F.max(F.when(live, F.col("repositories"))).alias("repositories"),
    )
    told = told.select(F.struct("*").alias("told"))
    same = rows["doc_id"].eqNullSafe(F.col("told.doc_id")) & (rows["text_hash"] == F.col("told.text_hash"))
    every = F.array_sort(F.when(F.col("told").isNull(), F.col("base")).otherwise(F.concat("base", "told.live")))
    return rows.join(told, same, "left").select(
        "doc_id",
        *(F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}") for i in range(3)),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(every).alias("spans"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in {
            "n_live": F.when(F.col("told").isNotNull(), F.size("told.live")), "n_examples": F.col("told.n_examples"),
            "repositories": F.col("told.repositories")}.items()),
    )


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents; sources are taken as owners, and their languages as repositories."""
    return secrets(read_table(spark, data_dir, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))
