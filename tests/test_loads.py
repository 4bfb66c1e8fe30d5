import time
import uuid

from pyspark.sql import functions as F

from stowage.operators import tables
from stowage.plans import loads
from tests.test_remote import FolderDatabase

SCHEMA = "driverid int, week int, hours_logged int, miles_logged int"


def new_db(spark, tmp_dir):
    name = f"l_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_dir}/{name}'")
    return name


def test_audited_load_success_and_failure(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    t = tables.create_table(spark, f"{db}.sheet", SCHEMA)
    tables.append_rows(spark, t, spark.createDataFrame([(0, 0, 0, 0)], SCHEMA))
    # Made-up delivery: a repeated row, an empty field and a value that is not a number.
    with open(f"{tmp_dir}/a.csv", "w") as f:
        f.write("1,2,3,\n1,2,3,\n2,,x,4\n")
    before = tables.table_location(spark, t)
    status = loads.audited_file_load(spark, f"{tmp_dir}/a.csv", SCHEMA, t, f"{db}.status").collect()
    assert [(r["row_count"], r["status"]) for r in status] == [(3, "C")]
    after = tables.table_location(spark, t)
    assert after != before
    assert sorted(map(tuple, spark.table(t).collect()), key=str) == sorted([(1, 2, 3, None), (1, 2, 3, None), (2, None, None, 4)], key=str)
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).cast("int").alias("driverid"), F.lit(1).alias("week"),
                                F.lit(1).alias("hours_logged"), F.lit(1).alias("miles_logged"))
    record = loads.load_with_audit(spark, bad, t, f"{db}.status", "test").collect()
    assert [(r["row_count"], r["status"]) for r in record] == [(0, "F")]
    assert spark.table(t).count() == 3
    assert spark.table(f"{db}.status").count() == 2


def test_manifest_stops_at_first_failure(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    spark.createDataFrame([(1, "a"), (2, None)], "id long, s string").write.parquet(f"{tmp_dir}/src")
    remote = FolderDatabase(spark, {"src": f"{tmp_dir}/src"})
    for name in ("t1", "t2", "t3"):
        tables.create_table(spark, f"{db}.{name}", "id long, s string")
        tables.append_rows(spark, f"{db}.{name}", spark.createDataFrame([(9, "old")], "id long, s string"))
    with open(f"{tmp_dir}/manifest.txt", "w") as f:
        f.write(f"{db}.t1~src~~id,s\n{db}.t2~absent~~id\n{db}.t3~src~~id,s\n")
    status = loads.refresh_from_manifest(spark, remote, f"{tmp_dir}/manifest.txt", f"{db}.status").collect()
    assert [(r["target"].split(".")[1], r["row_count"], r["status"]) for r in status] == [("t1", 2, "C"), ("t2", 0, "F")]
    assert sorted(map(tuple, spark.table(f"{db}.t1").collect()), key=str) == [(1, "a"), (2, None)]
    assert [tuple(r) for r in spark.table(f"{db}.t2").collect()] == [(9, "old")]
    assert [tuple(r) for r in spark.table(f"{db}.t3").collect()] == [(9, "old")]


def test_start_times_do_not_depend_on_the_time_zone(spark, tmp_dir, monkeypatch):
    db = new_db(spark, tmp_dir)
    t = tables.create_table(spark, f"{db}.t", "id long")
    loads.create_status_table(spark, f"{db}.status")
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        record = loads.load_with_audit(spark, spark.range(2), t, f"{db}.status", "test")
        age = record.select(F.unix_seconds(F.current_timestamp()) - F.unix_seconds("started_at")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert 0 <= age < 300
