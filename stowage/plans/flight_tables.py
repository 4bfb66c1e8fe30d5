"""Loading the flight records into staging, partitioned and bucketed tables.

Staging holds the 29 columns in delivery order. The target keeps the 27 data
columns followed by the partition columns year and month, stored as
snappy-compressed Parquet with one folder per year and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.relational import bucket_sample
from stowage.operators.tables import (
    create_table,
    overwrite_partitions,
    query_through_view,
    replace_rows,
    write_bucketed,
)
from stowage.session import read_table, register_parquet_table, scratch_database, table_path
from stowage.sources.delimited import delimited_options, read_delimited

FLIGHT_SCHEMA = (
    "year int, month int, dayofmonth int, dayofweek int, deptime int, crsdeptime int, arrtime int, "
    "crsarrtime int, uniquecarrier string, flightnum int, tailnum string, actualelapsedtime int, "
    "crselapsedtime int, airtime string, arrdelay int, depdelay int, origin string, dest string, "
    "distance int, taxiin string, taxiout string, cancelled int, cancellationcode string, diverted int, "
    "carrierdelay string, weatherdelay string, nasdelay string, securitydelay string, lateaircraftdelay string"
)
FLIGHT_COLUMNS = [c.split()[0] for c in FLIGHT_SCHEMA.split(", ")]
PARTITION_COLUMNS = ["year", "month"]
TARGET_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in PARTITION_COLUMNS] + PARTITION_COLUMNS
TARGET_SCHEMA = ", ".join(
    next(f for f in FLIGHT_SCHEMA.split(", ") if f.split()[0] == c) for c in TARGET_COLUMNS
)
BUCKETS = 10
BUCKET_COLUMN = "origin"
BUCKET_SORT = "dayofmonth"


def load_staging(spark: SparkSession, table: str, files: str | list[str]) -> DataFrame:
    """Create the staging table if absent and replace its rows with the comma-delimited files.

    The files are read in place (never moved) with the declared schema; a
    second run gives the same table.
    """
    create_table(spark, table, FLIGHT_SCHEMA)
    replace_rows(spark, table, read_delimited(spark, files, FLIGHT_SCHEMA, ","))
    return spark.table(table)


def create_partitioned_target(spark: SparkSession, table: str) -> str:
    return create_table(spark, table, TARGET_SCHEMA, partitioned_by=PARTITION_COLUMNS)


def load_partitioned(spark: SparkSession, staging: DataFrame, table: str, indexed: str | None = None) -> DataFrame:
    """Move staged rows into the year/month partitioned target.

    Partitions that receive rows are replaced whole; the others keep theirs. Values of
    an ``indexed`` column are kept apart in files, for lookups through an index.
    """
    create_partitioned_target(spark, table)
    overwrite_partitions(spark, table, staging, PARTITION_COLUMNS, indexed)
    return spark.table(table)


def flights_partitioned_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = scratch_database(spark, "flights")
    staging = register_parquet_table(spark, db, "flights_staging", table_path(data_dir, "flights"))
    return load_partitioned(spark, spark.table(staging), f"{db}.flights_by_month")


def load_bucketed(spark: SparkSession, staging: DataFrame, table: str) -> DataFrame:
    """Partition by year and month, cluster on origin into 10 buckets sorted by day of month."""
    write_bucketed(staging.select(*TARGET_COLUMNS), table, PARTITION_COLUMNS, BUCKET_COLUMN, BUCKETS, BUCKET_SORT)
    return spark.table(table)


def flights_bucketed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = scratch_database(spark, "flights")
    return load_bucketed(spark, read_table(spark, data_dir, "flights"), f"{db}.flights_bucketed")


def origin_sample(flights: DataFrame, x: int = 9, y: int = 9) -> DataFrame:
    """Repeatable sample of whole origin airports: bucket x out of y on origin."""
    return bucket_sample(flights, "origin", x, y).select("flightnum", "origin", "dest", "airtime", "deptime")


def flights_bucket_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_sample(read_table(spark, data_dir, "flights"))


FLIGHTS_BUCKET_SAMPLE_SQL = """
WITH h AS (
  SELECT flightnum, origin, dest, airtime, deptime, hex(encode(origin)) AS hx FROM flights),
b AS (
  SELECT *, list_transform(range(0, length(hx) // 2),
           lambda i: ('0x' || substr(hx, 2 * i + 1, 2))::INTEGER) AS bytes FROM h),
k AS (
  SELECT *, coalesce(list_reduce(list_transform(bytes, lambda x: CASE WHEN x > 127 THEN x - 256 ELSE x END),
                                 lambda acc, x: ((31 * acc + x) % 4294967296 + 4294967296) % 4294967296,
                                 0::BIGINT) % 2147483648, 0) AS hash FROM b)
SELECT flightnum, origin, dest, airtime, deptime FROM k WHERE hash % 9 = 8
"""


def cancelled_through_view(spark: SparkSession, flights_table: str, view: str) -> DataFrame:
    """Cancelled flights queried through a named view that is dropped afterwards."""
    return query_through_view(
        spark,
        view,
        flights_table,
        f"SELECT origin, dest, year, month, cancellationcode FROM {view} WHERE cancelled = 1",
    )


def flights_view_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = scratch_database(spark, "flights")
    table = register_parquet_table(spark, db, "flights", table_path(data_dir, "flights"))
    return cancelled_through_view(spark, table, f"{db}.cancelled_flights")


FLIGHTS_VIEW_QUERY_SQL = "SELECT origin, dest, year, month, cancellationcode FROM flights WHERE cancelled = 1"
FLIGHTS_PARTITIONED_LOAD_SQL = f"SELECT {', '.join(TARGET_COLUMNS)} FROM flights"
FLIGHTS_BUCKETED_LOAD_SQL = FLIGHTS_PARTITIONED_LOAD_SQL


def register_flight_files(spark: SparkSession, table: str, path: str) -> str:
    """Register comma-delimited flight files as an external table over ``path``.

    The files stay where they are; dropping the table leaves them in place.
    """
    options = {k: v for k, v in delimited_options(",").items() if k not in ("escape", "enforceSchema")}
    return create_table(spark, table, FLIGHT_SCHEMA, using="csv", options=options, location=path)


def flights_per_origin(spark: SparkSession, table: str, year: int) -> DataFrame:
    """Flights per origin airport in one year, read in place from the table's files."""
    return (
        spark.table(table)
        .where(F.col("year") == year)
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights").select(*[F.col(c) for c in FLIGHT_COLUMNS])
