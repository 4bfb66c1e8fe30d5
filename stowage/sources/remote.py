"""Copying tables between a remote relational database and the warehouse.

``JdbcDatabase`` reads and writes over JDBC. The functions accept any object
with the methods of ``RemoteDatabase``, so the same jobs run against another
source of tables. Imports are snappy-compressed Parquet; parallel imports split
the key range into contiguous pieces read by concurrent tasks. Exports fill a
staging table in parallel and then change the target in one remote transaction.
"""

from __future__ import annotations

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stowage.session import work_dir

DELIVERED_ROW = "delivered_row"


class RemoteDatabase(Protocol):
    def list_tables(self) -> list[str]: ...

    def read(
        self,
        table: str,
        columns: list[str] | None = None,
        predicates: list[str] | None = None,
        schema: str | None = None,
    ) -> DataFrame: ...

    def query(self, query: str) -> DataFrame: ...

    def bounds(self, table: str, column: str) -> tuple[object, object]: ...

    def cuts(self, table: str, column: str, pieces: int) -> list:
        """The least values of ``pieces`` runs of about equally many rows, in order of ``column``."""

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table, which is created if there is none."""

    def take_over(self, staging: str, table: str, columns: list[str], key: list[str]) -> None:
        """In one transaction, bring the rows of ``staging`` into ``table`` (see :func:`take_over_statements`)."""

    def drop(self, table: str) -> None: ...


class JdbcDatabase:
    """A database reached over JDBC.

    ``tables_query`` lists the tables of the schema (its first column is the
    name); the default uses the standard information schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        schema: str | None = None,
        tables_query: str | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.schema = schema
        where = f" WHERE table_schema = '{schema}'" if schema else ""
        self.tables_query = tables_query or f"SELECT table_name FROM information_schema.tables{where}"

    def _qualified(self, table: str, schema: str | None = None) -> str:
        s = schema or self.schema
        return f"{s}.{table}" if s else table

    def _reader(self):
        return self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)

    def list_tables(self) -> list[str]:
        rows = self._reader().option("query", self.tables_query).load().collect()
        return [r[0] for r in rows]

    def read(self, table, columns=None, predicates=None, schema=None) -> DataFrame:
        name = self._qualified(table, schema)
        if predicates:
            df = self.spark.read.jdbc(self.url, name, predicates=predicates, properties=self.properties)
        else:
            df = self._reader().option("dbtable", name).load()
        return df.select(*columns) if columns else df

    def query(self, query) -> DataFrame:
        return self._reader().option("query", query).load()

    def bounds(self, table, column):
        q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self._qualified(table)}"
        row = self._reader().option("query", q).load().first()
        return row["lo"], row["hi"]

    def cuts(self, table, column, pieces):
        numbered = f"SELECT {column} AS k, NTILE({pieces}) OVER (ORDER BY {column}) AS piece FROM {self._qualified(table)}"
        query = f"SELECT MIN(k) AS cut FROM ({numbered} WHERE {column} IS NOT NULL) pieces GROUP BY piece"
        return sorted(r["cut"] for r in self.query(query).collect())

    def append(self, table, df) -> None:
        df.write.mode("append").jdbc(self.url, self._qualified(table), properties=self.properties)

    def take_over(self, staging, table, columns, key) -> None:
        self.transaction(take_over_statements(self._qualified(staging), self._qualified(table), columns, key))

    def drop(self, table) -> None:
        self.transaction([f"DROP TABLE IF EXISTS {self._qualified(table)}"])

    def transaction(self, statements: list[str]) -> None:
        """Run all statements in the remote database, or none of them."""
        jvm = self.spark._jvm
        options = jvm.java.util.Properties()
        for name, value in self.properties.items():
            options.setProperty(name, value)
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self.properties["driver"])
        connection = jvm.java.sql.DriverManager.getConnection(self.url, options)
        try:
            connection.setAutoCommit(False)
            for sql in statements:
                connection.createStatement().executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def take_over_statements(staging: str, table: str, columns: list[str], key: list[str]) -> list[str]:
    """Plain SQL that brings the rows of ``staging`` into ``table``.

    With a ``key``, rows that the table has get the delivered values, NULLs included, and
    the others are added. Without one, all are added. ``staging`` numbers its rows in
    ``delivered_row``, since a task that ran twice has delivered its rows twice.
    """
    names = ", ".join(columns)
    if not key:
        once = f"SELECT DISTINCT {DELIVERED_ROW}, {names} FROM {staging}"
        return [f"INSERT INTO {table} ({names}) SELECT {names} FROM ({once}) delivered"]
    same = " AND ".join(f"{staging}.{c} = {table}.{c}" for c in key)
    there = f"EXISTS (SELECT 1 FROM {staging} WHERE {same})"
    values = ", ".join(f"{c} = (SELECT MAX({staging}.{c}) FROM {staging} WHERE {same})" for c in columns if c not in key)
    update = [f"UPDATE {table} SET {values} WHERE {there}"] if values else []
    missing = f"NOT EXISTS (SELECT 1 FROM {table} WHERE {same})"
    return [*update, f"INSERT INTO {table} ({names}) SELECT DISTINCT {names} FROM {staging} WHERE {missing}"]


def range_predicates(column: str, lo: int, hi: int, pieces: int) -> list[str]:
    """Contiguous ranges about [lo, hi] that together hold every value once (NULLs in the first).

    The first and last are open-ended, so values beside whole numbers aren't lost.
    """
    span = hi - lo + 1
    return predicates_at(column, sorted({lo + (span * i) // pieces for i in range(1, pieces)} - {lo}))


def predicates_at(column: str, cuts: list) -> list[str]:
    """Contiguous ranges that begin at the ascending ``cuts``, and one before them that also has the NULLs."""
    if not cuts:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def _save(df: DataFrame, table: str) -> None:
    df.write.mode("overwrite").format("parquet").option("compression", "snappy").saveAsTable(table)


def import_table(spark: SparkSession, remote: RemoteDatabase, table: str, target_table: str) -> DataFrame:
    """Copy a remote table into a new catalog table with the remote columns and types."""
    _save(remote.read(table), target_table)
    return spark.table(target_table)


def import_to_directory(spark: SparkSession, remote: RemoteDatabase, table: str, path: str) -> DataFrame:
    """Copy a remote table to Parquet files under ``path``; no catalog entry is made."""
    remote.read(table).write.mode("overwrite").option("compression", "snappy").parquet(path)
    return spark.read.parquet(path)


def import_parallel(
    spark: SparkSession,
    remote: RemoteDatabase,
    table: str,
    split_column: str,
    target_table: str,
    readers: int = 4,
) -> DataFrame:
    """Import with ``readers`` concurrent readers, each taking one range of ``split_column``.

    The column's bounds are read first; the ranges cover them with no gap or
    overlap, so no row is lost or read twice.
    """
    lo, hi = remote.bounds(table, split_column)
    if lo is None:
        df = remote.read(table)
    else:
        df = remote.read(table, predicates=range_predicates(split_column, int(lo), int(hi), readers))
    _save(df, target_table)
    return spark.table(target_table)


def import_balanced(
    spark: SparkSession, remote: RemoteDatabase, table: str, split_column: str, target_table: str, readers: int = 4
) -> DataFrame:
    """Import with ``readers`` concurrent readers that get about equally many rows, however uneven the keys lie.

    The remote database says where to cut. Rows with equal keys stay together. Returns one
    row for each reader: reader (from 1), first_id, last_id and row_count.
    """
    cuts = sorted(set(remote.cuts(table, split_column, readers)))[1:]
    _save(remote.read(table, predicates=predicates_at(split_column, cuts)), target_table)
    key = F.col(split_column)
    reader = sum((F.when(key >= cut, 1).otherwise(0) for cut in cuts), F.lit(1))
    return spark.table(target_table).groupBy(reader.alias("reader")).agg(
        F.min(key).alias("first_id"), F.max(key).alias("last_id"), F.count(F.lit(1)).alias("row_count")
    )


class ImportFailed(RuntimeError):
    """An import of several tables that stopped at ``table``; ``done`` lists (table, rows) imported before it."""

    def __init__(self, table: str, done: list[tuple[str, int]]):
        super().__init__(f"importing remote table {table} failed; imported before it: {done}")
        self.table, self.done = table, done


def import_all(spark: SparkSession, remote: RemoteDatabase, database: str) -> DataFrame:
    """Import every remote table into ``database`` under the same (lower-case) name.

    Row counts are observed during each write. The run stops at the first failed
    import with an :class:`ImportFailed` that names it and the tables imported before.
    """
    done: list[tuple[str, int]] = []
    for name in remote.list_tables():
        observed = Observation()
        target = f"{database}.{name.lower()}"
        try:
            _save(remote.read(name).observe(observed, F.count(F.lit(1)).alias("rows")), target)
        except Exception as error:
            raise ImportFailed(name, done) from error
        done.append((name.lower(), int(observed.get["rows"])))
    return spark.createDataFrame(done, "table_name string, row_count bigint")


def import_query_into(
    spark: SparkSession,
    remote: RemoteDatabase,
    table: str,
    columns: list[str],
    target_table: str,
) -> DataFrame:
    """Insert a remote query's column list into an existing catalog table, by column name."""
    rows = remote.read(table, columns=columns)
    rows.select(*spark.table(target_table).columns).write.insertInto(target_table)
    return spark.table(target_table)


def import_result_into(spark: SparkSession, remote: RemoteDatabase, query: str, target_table: str) -> DataFrame:
    """Insert the rows of a query that the remote database runs into an existing catalog table, by column name.

    Joins and filters of the query happen there; only its result is read.
    """
    remote.query(query).select(*spark.table(target_table).columns).write.insertInto(target_table)
    return spark.table(target_table)


def export_to_remote(
    df: DataFrame,
    remote: RemoteDatabase,
    table: str,
    not_null: list[str] = (),
    max_lengths: dict[str, int] | None = None,
    key: list[str] = (),
) -> None:
    """Bring rows into an existing remote table, all or nothing.

    With a ``key``, rows that the table has are updated and the others added; without
    one, all are added. The rows are first loaded in parallel into a staging table. One
    remote transaction then changes the target, so users of the remote table never see
    part of an export, and a row that the database rejects leaves the table as it was.

    Constraints given here are checked before anything is sent, as is that no two rows
    have one key.
    """
    bad = F.lit(False)
    for c in not_null:
        bad = bad | F.col(c).isNull()
    for c, n in (max_lengths or {}).items():
        bad = bad | (F.length(F.col(c)) > n)
    if not df.where(bad).isEmpty():
        raise ValueError(f"rows violate the constraints of remote table {table}")
    if key and not df.dropna(subset=list(key)).groupBy(*key).count().where("count > 1").isEmpty():
        raise ValueError(f"several rows for one key of remote table {table}")
    delivered = work_dir(df.sparkSession, "export")
    df.write.parquet(delivered)  # a repeated task reads the same rows from files, so they get the same numbers
    rows = df.sparkSession.read.schema(df.schema).parquet(delivered).withColumn(DELIVERED_ROW, F.monotonically_increasing_id())
    staging = f"{table}_{uuid.uuid4().hex[:12]}"
    try:
        remote.append(staging, rows)
        remote.take_over(staging, table, df.columns, list(key))
    finally:
        remote.drop(staging)
