"""Catalog tables: creating, loading, partitioning, bucketing, indexing and cloning.

Tables are Spark data-source tables (Parquet or delimited text). Loads are
read-and-write jobs that leave their input files in place. Writes that
replace data never read the files they replace in the same step: a
correction derived from a table is staged in the work folder first.
"""

from __future__ import annotations

import contextlib
import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stowage.session import work_dir

PARTITION_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
FILES_APART = 8
SPARE_FOLDER = "__spare"


def create_table(
    spark: SparkSession,
    name: str,
    schema: str,
    using: str = "parquet",
    partitioned_by: list[str] | None = None,
    buckets: tuple[int, str, str | None] | None = None,
    options: dict[str, str] | None = None,
    location: str | None = None,
) -> str:
    """Create ``name`` with a declared schema if it does not exist yet (keep it otherwise).

    ``buckets`` is (count, column, sort column or None). A ``location`` makes
    the table external: dropping it leaves the files.
    """
    parts = [f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {using}"]
    opts = dict(options or {})
    if using == "parquet":
        opts.setdefault("compression", "snappy")
    if opts:
        rendered = ", ".join(f"'{k}' '{_escape(v)}'" for k, v in opts.items())
        parts.append(f"OPTIONS ({rendered})")
    if partitioned_by:
        parts.append(f"PARTITIONED BY ({', '.join(partitioned_by)})")
    if buckets:
        count, column, sort = buckets
        parts.append(f"CLUSTERED BY ({column})" + (f" SORTED BY ({sort})" if sort else "") + f" INTO {count} BUCKETS")
    if location:
        parts.append(f"LOCATION '{_escape(location)}'")
    spark.sql(" ".join(parts))
    return name


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"table {name} has no location")
    return rows[0]["data_type"]


def _by_name(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    return df.select(*spark.table(table).columns)


def replace_rows(spark: SparkSession, table: str, df: DataFrame) -> int:
    """Replace every row of an existing table and return the new number of rows.

    The old rows stay until all new ones are written, so a failed load changes
    nothing. A partitioned table takes over whole partitions when the write commits,
    and then loses those that got no rows. Any other table has two folders that it
    uses in turn: rows go to the one it doesn't read, which then becomes its location.
    """
    rows, written = _by_name(spark, table, df), Observation()
    partitions = partition_columns(spark, table)
    count = F.count(F.lit(1)).alias("rows")
    if partitions:
        folder = F.to_json(F.struct(*partitions), {"ignoreNullFields": "false"})
        before = spark.table(table).select(folder.alias("folder")).distinct().collect()
        with _overwrite_mode(spark, "dynamic"):
            rows.observe(written, count, F.collect_set(folder).alias("filled")).write.insertInto(table, overwrite=True)
        for emptied in {r["folder"] for r in before} - set(written.get["filled"]):
            spec = ", ".join(f"{c} = {_literal(v)}" for c, v in json.loads(emptied).items())
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
    else:
        location = table_location(spark, table).rstrip("/")
        spare = location.removesuffix(SPARE_FOLDER) if location.endswith(SPARE_FOLDER) else location + SPARE_FOLDER
        twin = f"{table}_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {twin} LIKE {table} LOCATION '{_escape(spare)}'")
        try:
            with _overwrite_mode(spark, "static"):
                rows.observe(written, count).write.insertInto(twin, overwrite=True)
        finally:
            spark.sql(f"DROP TABLE {twin}")  # it has a location of its own, so the files stay
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{_escape(spare)}'")
    spark.catalog.refreshTable(table)
    return int(written.get["rows"])


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def append_rows(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append rows to an existing table, matching the target's columns by name."""
    _by_name(spark, table, df).write.insertInto(table, overwrite=False)


@contextlib.contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    previous = spark.conf.get(PARTITION_OVERWRITE_MODE, "static")
    spark.conf.set(PARTITION_OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        spark.conf.set(PARTITION_OVERWRITE_MODE, previous)


def overwrite_partitions(
    spark: SparkSession, table: str, df: DataFrame, partition_cols: list[str], apart: str | None = None
) -> None:
    """Replace only the partitions of ``table`` that receive rows.

    ``insertInto`` ignores the writer option, so the session setting is
    switched to dynamic for the write and restored after it. The rows are
    rebalanced on the partition columns first: adaptive execution keeps
    each partition in few files and splits a partition that is too large.
    With ``apart``, each partition gets several files instead, and a value of that
    column is in one of them only, so that an index on it leaves out most files.
    """
    balanced = _by_name(spark, table, df)
    if apart:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        balanced = balanced.repartition(tasks, *partition_cols, F.pmod(F.hash(apart), F.lit(FILES_APART)))
        balanced = balanced.sortWithinPartitions(*partition_cols, apart)
    else:
        balanced = balanced.hint("rebalance", *partition_cols)
    with _overwrite_mode(spark, "dynamic"):
        balanced.write.insertInto(table, overwrite=True)


def overwrite_static_partition(
    spark: SparkSession, table: str, df: DataFrame, spec: dict[str, object], stage_dir: str | None = None
) -> None:
    """Load ``df`` into exactly one stated partition, leaving all others untouched.

    The rows are written to a staging folder first, so the step that
    replaces the partition never reads the files it deletes.
    """
    stage = stage_dir or work_dir(spark, "partition-stage")
    data_cols = [c for c in spark.table(table).columns if c not in spec]
    df.select(*data_cols).write.mode("overwrite").parquet(stage)
    view = f"stage_{uuid.uuid4().hex[:12]}"
    spark.read.parquet(stage).createOrReplaceTempView(view)
    rendered = ", ".join(f"{k} = {_literal(v)}" for k, v in spec.items())
    try:
        with _overwrite_mode(spark, "static"):
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({rendered}) SELECT {', '.join(data_cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _literal(v: object) -> str:
    if v is None:
        return "NULL"
    return f"'{_escape(v)}'" if isinstance(v, str) else str(v)


def cluster_for_buckets(
    df: DataFrame, partition_cols: list[str], bucket_col: str, buckets: int, sort_col: str | None = None
) -> DataFrame:
    """Range-partition rows on (partition values, bucket id, sort column) before a bucketed write.

    The bucket id is Spark's own (Murmur3 hash modulo the bucket count), so most
    write tasks hold few buckets and write few files. A hot bucket spreads over
    several tasks, each with a range of the sort column that no other has. Adaptive
    execution fits the number of tasks to the data.
    """
    bucket_id = F.pmod(F.hash(F.col(bucket_col)), F.lit(buckets))
    last = F.col(sort_col) if sort_col else F.xxhash64(*df.columns[:3])
    return df.repartitionByRange(*partition_cols, bucket_id, last)


def write_bucketed(
    df: DataFrame,
    table: str,
    partition_cols: list[str],
    bucket_col: str,
    buckets: int,
    sort_col: str | None,
) -> None:
    """Load ``df`` into a Parquet table partitioned, hash-clustered into buckets and sorted.

    The table is created if it doesn't exist. Partitions that receive rows are
    replaced whole; the others keep theirs.
    """
    spark = df.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    create_table(spark, table, schema, partitioned_by=partition_cols, buckets=(buckets, bucket_col, sort_col))
    rows = cluster_for_buckets(_by_name(spark, table, df), partition_cols, bucket_col, buckets, sort_col)
    with _overwrite_mode(spark, "dynamic"):
        rows.write.insertInto(table, overwrite=True)


def bucket_spec(spark: SparkSession, table: str) -> tuple[int, list[str]] | None:
    """(bucket count, bucket columns) of a table, or None when it is not bucketed."""
    info = _description(spark, table)
    return (int(info["Num Buckets"]), _names(info, "Bucket Columns")) if "Num Buckets" in info else None


def _description(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def _names(info: dict[str, str], field: str) -> list[str]:
    return [c.strip(" `") for c in info.get(field, "").strip("[]").split(",") if c.strip()]


def query_through_view(spark: SparkSession, view: str, source_table: str, query: str) -> DataFrame:
    """Create a view over ``source_table``, run ``query`` through it, then drop the view.

    The query is analysed while the view exists, so the returned DataFrame
    keeps working after the drop.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {source_table}")
    try:
        result = spark.sql(query)
        result.schema  # analyse now, while the view exists
    finally:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
    return result


def build_value_index(spark: SparkSession, table: str, column: str, index_table: str) -> str:
    """(Re)build a table of distinct (value, data file) pairs for ``column``; see also :func:`refresh_value_index`."""
    _values_by_file(spark.table(table), column).write.mode("overwrite").format("parquet").saveAsTable(index_table)
    return index_table


INDEXED_FILE = ["file_path", "modified"]


def _values_by_file(rows: DataFrame, column: str) -> DataFrame:
    file = F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("modified")
    return rows.select(F.col(column).alias("value"), *file).distinct()


def refresh_value_index(spark: SparkSession, table: str, column: str, index_table: str) -> list[str]:
    """Bring an index of ``column`` up to date after writes, and return the data files that were read for it.

    The table's present files are listed and compared with those in the index. Entries
    of files that are gone or changed go, and only new or changed files are read. The
    index stays usable until the refreshed one is written.
    """
    location, index = table_location(spark, table), spark.table(index_table)
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "[!_.]*")
    present = listing.load(location).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("modified")
    )  # names and times only; no file is opened
    changed = [r["file_path"] for r in present.join(index, INDEXED_FILE, "left_anti").select("file_path").collect()]
    entries = index.join(present, INDEXED_FILE, "left_semi")
    if changed:
        rows = spark.read.schema(spark.table(table).schema).option("basePath", location).parquet(*changed)
        entries = entries.unionByName(_values_by_file(rows, column))
    replace_rows(spark, index_table, entries)
    return changed


def index_lookup(spark: SparkSession, table: str, index_table: str, column: str, value: object) -> DataFrame:
    """Rows of ``table`` with ``column == value``, reading only the files the index lists.

    Only the list of file paths reaches the driver.
    """
    files = [
        r["file_path"]
        for r in spark.table(index_table).where(F.col("value") == F.lit(value)).select("file_path").distinct().collect()
    ]
    schema = spark.table(table).schema
    if not files:
        return spark.createDataFrame([], schema)
    base = table_location(spark, table)
    rows = spark.read.schema(schema).option("basePath", base).parquet(*files)
    return rows.where(F.col(column) == F.lit(value))


def clone_database(
    spark: SparkSession,
    source_db: str,
    target_db: str,
    target_location: str | None = None,
    keep_location: bool = False,
    parallelism: int = 4,
) -> DataFrame:
    """Recreate every table and view of ``source_db`` in ``target_db`` with the same layout and rows.

    Each table is created with ``CREATE TABLE … LIKE`` (same columns, types,
    partition columns and buckets; names are never rewritten) and its rows
    copied by a distributed insert; several tables copy at once. Each source file holds
    rows of one partition and bucket, so the copy needs no shuffle to keep them in few files. With
    ``keep_location`` the clone registers external tables over the source
    files instead of copying them. Views follow (see :func:`clone_views`); if one
    can't be recreated, the clone fails after all else is done. Returns one row per
    table with the source and target row counts.
    """
    location = f" LOCATION '{_escape(target_location)}'" if target_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target_db}{location}")
    tables = [t.name for t in spark.catalog.listTables(source_db) if not t.isTemporary and t.tableType != "VIEW"]

    def copy(name: str) -> None:
        src, dst = f"{source_db}.{name}", f"{target_db}.{name}"
        if keep_location:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {dst} LIKE {src} LOCATION '{_escape(table_location(spark, src))}'")
            if partition_columns(spark, src):
                spark.sql(f"ALTER TABLE {dst} RECOVER PARTITIONS")
            return
        spark.sql(f"CREATE TABLE IF NOT EXISTS {dst} LIKE {src}")
        spark.table(src).write.insertInto(dst, overwrite=True)

    with _overwrite_mode(spark, "dynamic"), ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(copy, tables))
    if failed := clone_views(spark, source_db, target_db):
        raise RuntimeError(f"views of {source_db} that could not be recreated in {target_db}: {failed}")

    def counted(db: str, name: str, side: str) -> DataFrame:
        return spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name.lower()).alias("table_name"), F.lit(side).alias("side"), "n"
        )

    parts = [counted(db, t, side) for t in tables for db, side in ((source_db, "source"), (target_db, "target"))]
    if not parts:
        return spark.createDataFrame([], "table_name string, source_rows bigint, target_rows bigint")
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "source", F.col("n"))).cast("bigint").alias("source_rows"),
        F.sum(F.when(F.col("side") == "target", F.col("n"))).cast("bigint").alias("target_rows"),
    )


# Literals, comments and quoted names of a query, which may hold a database's name without naming it.
_NOT_NAMES = r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|--[^\n]*|/\*.*?\*/"


def renamed_database(query: str, source_db: str, target_db: str) -> str:
    """``query`` with tables of ``source_db`` taken from ``target_db``; texts and comments stay as they are."""
    name = re.escape(source_db)
    names = re.compile(rf"({_NOT_NAMES})|(?<![\w.`])(?:{name}|`{name}`)(?=\s*\.)", re.S | re.I)
    return names.sub(lambda found: found[1] or f"`{target_db}`", query)


def clone_views(spark: SparkSession, source_db: str, target_db: str) -> dict[str, str]:
    """Recreate the views of ``source_db`` in ``target_db``, where they read the tables and views of the same names.

    Views that read other views are tried again once those exist. Returns the views
    that could not be recreated, with the reason.
    """
    left = {}
    for view in spark.catalog.listTables(source_db):
        if view.tableType == "VIEW" and not view.isTemporary:
            info = _description(spark, f"{source_db}.{view.name}")
            columns = ", ".join(f"`{c.name}`" for c in spark.catalog.listColumns(f"{source_db}.{view.name}"))
            query = renamed_database(info["View Text"], source_db, target_db)
            left[view.name] = f"CREATE OR REPLACE VIEW `{target_db}`.`{view.name}` ({columns}) AS {query}"
    current = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(target_db)  # for names without a database
    try:
        while left:
            reasons = {}
            for name, statement in left.items():
                try:
                    spark.sql(statement)
                except Exception as error:
                    reasons[name] = str(error)
            if len(reasons) == len(left):
                return reasons
            left = {name: left[name] for name in reasons}
    finally:
        spark.catalog.setCurrentDatabase(current)
    return {}
