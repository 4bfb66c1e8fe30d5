import re
from decimal import Decimal

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowage.sources import remote


class FolderDatabase:
    """Parquet folders standing in for remote tables in these tests."""

    def __init__(self, spark, tables):
        self.spark, self.tables = spark, tables

    def list_tables(self):
        return list(self.tables)

    def read(self, table, columns=None, predicates=None, schema=None):
        df = self.spark.read.parquet(self.tables[table])
        if predicates:
            parts = [df.where(p) for p in predicates]
            df = parts[0]
            for p in parts[1:]:
                df = df.union(p)
        return df.select(*columns) if columns else df

    def bounds(self, table, column):
        r = self.read(table).agg(F.min(column), F.max(column)).first()
        return r[0], r[1]

    def cuts(self, table, column, pieces):
        keys = sorted(r[0] for r in self.read(table).select(column).dropna().collect())
        return [keys[len(keys) * i // pieces] for i in range(pieces)]

    def append(self, table, df):
        df.write.mode("append").parquet(self.tables.setdefault(table, f"{self.tables['home']}/{table}"))

    def take_over(self, staging, table, columns, key):
        self.append(table, self.read(staging).distinct().select(*columns))

    def drop(self, table):
        self.tables.pop(table, None)


def holds(predicate, value):
    """Whether a range predicate on ``k`` holds for a value."""
    number = r"-?\d+"
    if value is None:
        return "IS NULL" in predicate
    if "IS NOT NULL" in predicate:
        return True
    low, high = re.search(f">= ({number})", predicate), re.search(f"< ({number})", predicate)
    return (not low or value >= int(low[1])) and (not high or value < int(high[1]))


def test_parallel_import_equals_serial(spark, tmp_dir):
    rows = [(i, f"s{i}") for i in range(1, 101)] + [(None, "null key")]
    spark.createDataFrame(rows, "order_id long, s string").write.parquet(f"{tmp_dir}/src")
    db = FolderDatabase(spark, {"orders": f"{tmp_dir}/src"})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS rt LOCATION '{tmp_dir}/rt'")
    got = remote.import_parallel(spark, db, "orders", "order_id", "rt.par", readers=4)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    missing = FolderDatabase(spark, {"orders": f"{tmp_dir}/src", "missing": f"{tmp_dir}/nope", "later": f"{tmp_dir}/src"})
    with pytest.raises(remote.ImportFailed, match="missing") as failure:
        remote.import_all(spark, missing, "rt")
    assert failure.value.table == "missing" and failure.value.done == [("orders", 101)]
    assert spark.table("rt.orders").count() == 101 and not spark.catalog.tableExists("rt.later")


def test_parallel_import_keeps_decimal_keys(spark, tmp_dir):
    keys = [Decimal(k) for k in ("-3.5", "-3.1", "0", "0.5", "7.9")] + [None]
    spark.createDataFrame([(k,) for k in keys], "k decimal(5,1)").write.parquet(f"{tmp_dir}/src")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS rd LOCATION '{tmp_dir}/rd'")
    got = remote.import_parallel(spark, FolderDatabase(spark, {"t": f"{tmp_dir}/src"}), "t", "k", "rd.t", readers=3)
    assert sorted((r["k"] for r in got.collect()), key=str) == sorted(keys, key=str)


def test_export_rejects_without_partial_rows(spark, tmp_dir):
    spark.createDataFrame([], "contactid int, name string").write.parquet(f"{tmp_dir}/contacts")
    db = FolderDatabase(spark, {"contacts": f"{tmp_dir}/contacts", "home": tmp_dir})
    bad = spark.createDataFrame([(1, "ok"), (None, "no id")], "contactid int, name string")
    try:
        remote.export_to_remote(bad, db, "contacts", not_null=["contactid"], max_lengths={"name": 50})
        raised = False
    except ValueError:
        raised = True
    assert raised and spark.read.parquet(f"{tmp_dir}/contacts").count() == 0
    good = spark.createDataFrame([(1, " padded ")], "contactid int, name string")
    remote.export_to_remote(good, db, "contacts", not_null=["contactid"], max_lengths={"name": 50})
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/contacts").collect()] == [(1, " padded ")]


@settings(max_examples=200, deadline=None)
@given(st.integers(-10**12, 10**12), st.integers(0, 10**6), st.integers(1, 64))
def test_ranges_hold_every_value_once(lo, width, pieces):
    preds = remote.range_predicates("k", lo, lo + width, pieces)
    assert 1 <= len(preds) <= pieces
    for value in (None, lo - 0.5, lo, lo + 0.5, lo + width // 2, lo + width, lo + width + 0.9):
        assert sum(holds(p, value) for p in preds) == 1


def test_jdbc_names_and_listing_query(spark):
    db = remote.JdbcDatabase(spark, "jdbc:example://host/db", {"user": "u"}, schema="sales")
    assert db._qualified("orders") == "sales.orders"
    assert db._qualified("orders", "other") == "other.orders"
    assert "information_schema.tables" in db.tables_query and "'sales'" in db.tables_query
    plain = remote.JdbcDatabase(spark, "jdbc:example://host/db", tables_query="SELECT name FROM catalog")
    assert plain._qualified("t") == "t" and plain.tables_query == "SELECT name FROM catalog"


def test_balanced_import_of_uneven_keys(spark, tmp_dir):
    keys = list(range(1000)) + [10**15, 10**18, None]
    spark.createDataFrame([(k, "x") for k in keys], "k long, s string").write.parquet(f"{tmp_dir}/src")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS rb LOCATION '{tmp_dir}/rb'")
    shares = remote.import_balanced(spark, FolderDatabase(spark, {"t": f"{tmp_dir}/src"}), "t", "k", "rb.t", readers=8)
    shares = [tuple(r) for r in shares.orderBy("reader").collect()]
    assert [r[0] for r in shares] == list(range(1, 9)) and all(a[2] < b[1] for a, b in zip(shares, shares[1:]))
    assert sum(r[3] for r in shares) == len(keys) and max(r[3] for r in shares) <= 1.5 * len(keys) / 8
    assert sorted((r["k"] for r in spark.table("rb.t").collect()), key=str) == sorted(keys, key=str)


def test_export_that_fails_mid_way_leaves_the_target(spark, tmp_dir):
    class Failing(FolderDatabase):
        def append(self, table, df):
            half = F.when(F.col("id") == 7, F.raise_error(F.lit("connection lost"))).otherwise(F.col("id"))
            super().append(table, df.where("id < 5"))  # some tasks had delivered their rows
            super().append(table, df.withColumn("id", half))

    spark.createDataFrame([(1, "old")], "id long, v string").write.parquet(f"{tmp_dir}/target")
    db = Failing(spark, {"t": f"{tmp_dir}/target", "home": tmp_dir})
    with pytest.raises(Exception, match="connection lost"):
        remote.export_to_remote(spark.range(10).withColumn("v", F.lit("new")), db, "t")
    assert [tuple(r) for r in db.read("t").collect()] == [(1, "old")] and set(db.tables) == {"t", "home"}


def test_repeated_keys_are_not_exported(spark, tmp_dir):
    rows = spark.createDataFrame([(1, "a"), (1, "b")], "id long, v string")
    with pytest.raises(ValueError, match="several rows for one key"):
        remote.export_to_remote(rows, FolderDatabase(spark, {"home": tmp_dir}), "t", key=["id"])


def test_take_over_statements():
    """The SQL that the remote database gets, on tables in which one delivered row arrived twice."""
    con = duckdb.connect()
    con.execute("CREATE TABLE t (a INT, b INT, v VARCHAR, other INT)")
    con.execute("INSERT INTO t VALUES (1, 1, 'old', 5), (1, 2, 'old', 6), (3, 3, 'stays', 7)")
    con.execute("CREATE TABLE s (a INT, b INT, v VARCHAR, delivered_row BIGINT)")
    con.execute("INSERT INTO s VALUES (1, 1, 'new', 0), (1, 1, 'new', 0), (1, 2, NULL, 1), (4, 4, 'added', 2), (4, 4, 'added', 2)")
    for _ in range(2):
        for statement in remote.take_over_statements("s", "t", ["a", "b", "v"], ["a", "b"]):
            con.execute(statement)
        found = con.execute("SELECT * FROM t ORDER BY a, b").fetchall()
        assert found == [(1, 1, "new", 5), (1, 2, None, 6), (3, 3, "stays", 7), (4, 4, "added", None)]
    con.execute("INSERT INTO s VALUES (4, 4, 'added', 3)")
    con.execute("DELETE FROM t")
    for statement in remote.take_over_statements("s", "t", ["a", "b", "v"], []):
        con.execute(statement)
    assert con.execute("SELECT a, b, v, count(*) FROM t GROUP BY ALL ORDER BY a, b").fetchall() == [
        (1, 1, "new", 1), (1, 2, None, 1), (4, 4, "added", 2)
    ]
