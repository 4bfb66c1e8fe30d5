"""Comparing the tables of two databases by content."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def row_hash(columns: list[str]) -> Column:
    """A hash of a whole row that tells NULL from every value, and one column's NULL from another's."""
    return F.xxhash64(*(c for name in columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())))


def checksum(table: DataFrame) -> tuple:
    """The number of rows and two sums over their hashes; equal for equal rows in any order."""
    row = row_hash(table.columns)
    return tuple(table.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(row))).first())


def compare_tables(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row with source_rows, copy_rows, missing_rows and extra_rows.

    Each source row is paired with one equal copy row as far as there are any. Missing rows
    are the source rows left over, extra rows the copy rows left over. NULL equals only
    NULL. Tables with equal checksums are not compared row by row.
    """
    counts = ["source_rows", "copy_rows", "missing_rows", "extra_rows"]
    if [t for _, t in source.dtypes] != [t for _, t in copy.dtypes]:
        raise ValueError("the tables have different column types")
    found, theirs = checksum(source), checksum(copy)
    if found == theirs:
        return source.sparkSession.createDataFrame([(found[0], found[0], 0, 0)], ", ".join(f"{c} long" for c in counts))
    rows = source.select(F.struct("*").alias("row"), F.lit(1).alias("side")).union(copy.select(F.struct("*"), F.lit(-1)))
    left_over = rows.groupBy("row").agg(F.sum("side").alias("rows"))
    return left_over.select(
        F.lit(found[0]).cast("long").alias("source_rows"), F.lit(theirs[0]).cast("long").alias("copy_rows"),
        F.greatest("rows", F.lit(0)).alias("missing"), F.greatest(-F.col("rows"), F.lit(0)).alias("extra"),
    ).groupBy("source_rows", "copy_rows").agg(F.sum("missing").alias("missing_rows"), F.sum("extra").alias("extra_rows"))


def compare_databases(spark: SparkSession, source_db: str, copy_db: str) -> DataFrame:
    """``compare_tables`` for each table of ``source_db`` and the table of that name in ``copy_db``, by table_name.

    A table that the copy lacks has all its rows missing.
    """
    results = []
    for table in spark.catalog.listTables(source_db):
        if table.tableType != "VIEW" and not table.isTemporary:
            source, name = spark.table(f"{source_db}.{table.name}"), f"{copy_db}.{table.name}"
            copy = spark.table(name).select(*source.columns) if spark.catalog.tableExists(name) else source.limit(0)
            results.append(compare_tables(source, copy).select(F.lit(table.name.lower()).alias("table_name"), "*"))
    if not results:
        raise ValueError(f"database {source_db} has no tables")
    return reduce(DataFrame.union, results)
