"""Wide-column cells kept as a long table: one row per (row key, family, qualifier, ts).

A cell store is a folder of Parquet files partitioned by family, plus the
list of declared families in ``_families`` (Spark skips folders starting with
an underscore when it reads the cells). Writes append; the current value of a
cell is the one with the greatest timestamp, so a scan is one aggregation. Of
writes with the same timestamp the one with the greater sequence number is
later. Old versions stay until they are folded away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.operators.folders import replace_folder

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
CELL_SCHEMA = "row_key string, qualifier string, ts bigint, seq bigint, value string, family string"


def create_store(spark: SparkSession, path: str, families: list[str]) -> None:
    """Declare a cell store and its column families."""
    spark.createDataFrame([(f,) for f in families], "family string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/_families")


def declared_families(spark: SparkSession, path: str) -> list[str]:
    return [r["family"] for r in spark.read.parquet(f"{path}/_families").collect()]


def fields_to_cells(
    df: DataFrame,
    row_key: Column,
    mapping: list[tuple[str, str, str]],
    ts: int | Column,
) -> DataFrame:
    """Unpivot fields into cells: ``mapping`` lists (column, family, qualifier).

    A NULL field makes no cell; values are the fields' text unchanged.
    """
    entries = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(c).cast("string").alias("value"))
            for c, fam, qual in mapping
        ]
    )
    ts_col = ts if isinstance(ts, Column) else F.lit(ts).cast("bigint")
    exploded = df.select(row_key.cast("string").alias("row_key"), ts_col.alias("ts"), F.inline(entries))
    return exploded.where(F.col("value").isNotNull()).select(*CELL_COLUMNS)


def put_cells(spark: SparkSession, path: str, cells: DataFrame) -> None:
    """Append cells to the store, laid out by family.

    A column ``seq`` tells which of two writes with the same timestamp is later; cells
    without it come before those that have it, and are ordered by value.
    Families are checked against the declared list first: a cell of an
    undeclared family fails the job inside the write, and the file commit
    protocol leaves nothing of a failed job behind.
    """
    families = declared_families(spark, path)
    checked = cells.select(
        "row_key",
        "qualifier",
        "ts",
        (F.col("seq") if "seq" in cells.columns else F.lit(None)).cast("bigint").alias("seq"),
        "value",
        F.when(F.col("family").isin(*families), F.col("family"))
        .otherwise(F.raise_error(F.concat(F.lit("undeclared column family: "), F.coalesce("family", F.lit("NULL")))))
        .alias("family"),
    )
    checked.write.mode("append").partitionBy("family").parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all cells, with their ``seq``."""
    return spark.read.schema(CELL_SCHEMA).parquet(path).select("row_key", "family", "qualifier", "ts", "seq", "value")


def fold_cells(spark: SparkSession, path: str) -> None:
    """Keep only the current version of each cell, which leaves all scans as they were.

    The store stays readable with all versions until the folded one is complete.
    """
    families = spark.read.parquet(f"{path}/_families")
    cells = _latest(read_cells(spark, path), "seq")

    def write(folder: str) -> None:
        cells.hint("rebalance", "family").write.mode("overwrite").partitionBy("family").parquet(folder)
        families.write.mode("overwrite").parquet(f"{folder}/_families")

    replace_folder(spark, path, write)


def current_cells(cells: DataFrame) -> DataFrame:
    """The latest write of every (row key, family, qualifier).

    Writes with the same timestamp are ordered by ``seq``, if there is such a
    column, and then by value (a NULL value first), so the result does not
    depend on the order rows were read. Qualifiers compare exactly, so
    'Lname' and 'lname' are different cells.
    """
    return _latest(cells, *(["seq"] if "seq" in cells.columns else [])).select(*CELL_COLUMNS)


def _latest(cells: DataFrame, *tie_break: str) -> DataFrame:
    latest = F.max(F.struct("ts", *tie_break, "value")).alias("latest")
    return cells.groupBy("row_key", "family", "qualifier").agg(latest).select("row_key", "family", "qualifier", "latest.*")


def scan_cells(cells: DataFrame) -> DataFrame:
    """Current cells ordered by row key, family and qualifier as bytes."""
    return current_cells(cells).orderBy("row_key", "family", "qualifier").select(*CELL_COLUMNS)


def cells_to_table(cells: DataFrame, mapping: list[tuple[str, str | None, str | None]]) -> DataFrame:
    """One row per row key through a column mapping, in one aggregation.

    ``mapping`` lists (output column, family, qualifier); a family of None
    marks the row-key column. Only cells of the mapped families are read; a
    row key with any such cell gives a row, and a missing cell is NULL. Each
    column takes the value at the greatest timestamp among its own cells
    (ties ordered by value, as in :func:`current_cells`).
    """
    families = sorted({fam for _, fam, _ in mapping if fam is not None})
    scoped = cells.where(F.col("family").isin(*families))
    aggs = []
    key_name = "row_key"
    for name, fam, qual in mapping:
        if fam is None:
            key_name = name
            continue
        hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
        aggs.append(F.max(F.when(hit, F.struct("ts", "value")))["value"].alias(name))
    out = scoped.groupBy("row_key").agg(*aggs)
    return out.withColumnRenamed("row_key", key_name).select(key_name, *[n for n, f, _ in mapping if f is not None])


def parse_mapping(spec: str, columns: list[str]) -> list[tuple[str, str | None, str | None]]:
    """``':key, family:qualifier, …'`` paired positionally with output column names."""
    entries = [e.strip() for e in spec.split(",")]
    if len(entries) != len(columns):
        raise ValueError("the mapping and the column list differ in length")
    out: list[tuple[str, str | None, str | None]] = []
    for entry, name in zip(entries, columns):
        if entry == ":key":
            out.append((name, None, None))
        else:
            fam, qual = entry.split(":", 1)
            out.append((name, fam, qual))
    return out


def cells_history(cells: DataFrame, mapping: list[tuple[str, str | None, str | None]]) -> DataFrame:
    """Every state a row key had through a column mapping (see :func:`cells_to_table`), with its period.

    A period starts at ``valid_from``, the timestamp of a mapped cell, and ends at
    ``valid_to``, the next one, or is open (NULL). Each column holds the cell's latest
    value by then; a NULL that was written counts as a value.
    """
    key_name = next(name for name, family, _ in mapping if family is None)
    columns = {name: (F.col("family") == fam) & (F.col("qualifier") == qual) for name, fam, qual in mapping if fam is not None}
    mapped = F.lit(False)
    for hit in columns.values():
        mapped = mapped | hit
    written = cells.where(mapped).groupBy("row_key", "ts").agg(
        *[F.max(F.when(hit, F.struct("value"))).alias(name) for name, hit in columns.items()]
    )
    in_order = Window.partitionBy("row_key").orderBy("ts")
    return written.select(
        F.col("row_key").alias(key_name), F.col("ts").alias("valid_from"), F.lead("ts").over(in_order).alias("valid_to"),
        *[F.last(name, ignorenulls=True).over(in_order)["value"].alias(name) for name in columns],
    )
