import os
import uuid

import pytest
from pyspark.sql import functions as F

from stowage.operators import tables


def new_db(spark, tmp_dir):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_dir}/{name}'")
    return name


SCHEMA = "v string, n int, y int, m int"


def test_dynamic_partitions_keep_untouched(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    t = tables.create_table(spark, f"{db}.t", SCHEMA, partitioned_by=["y", "m"])
    tables.overwrite_partitions(spark, t, spark.createDataFrame([("a", 1, 2020, 1), ("b", 2, 2020, 2)], SCHEMA), ["y", "m"])
    tables.overwrite_partitions(spark, t, spark.createDataFrame([("c", 3, 2020, 2)], SCHEMA), ["y", "m"])
    assert sorted(r["v"] for r in spark.table(t).collect()) == ["a", "c"]
    assert spark.conf.get(tables.PARTITION_OVERWRITE_MODE) == "static"
    assert sorted(os.listdir(tables.table_location(spark, t).replace("file:", "") + "/y=2020")) == ["m=1", "m=2"]


def test_static_partition_rewrite(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    t = tables.create_table(spark, f"{db}.t", SCHEMA, partitioned_by=["y", "m"])
    tables.overwrite_partitions(spark, t, spark.createDataFrame([("a", 1, 2017, 6), ("b", 2, 2017, 7)], SCHEMA), ["y", "m"])
    fix = spark.table(t).where("y = 2017 AND m = 6").withColumn("n", F.lit(0))
    tables.overwrite_static_partition(spark, t, fix, {"y": 2017, "m": 6}, stage_dir=f"{tmp_dir}/stage")
    assert sorted((r["v"], r["n"], r["m"]) for r in spark.table(t).collect()) == [("a", 0, 6), ("b", 2, 7)]


def test_view_is_dropped_and_result_survives(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    t = tables.create_table(spark, f"{db}.t", SCHEMA)
    tables.append_rows(spark, t, spark.createDataFrame([("a", 1, 1, 1), ("b", 0, 1, 1)], SCHEMA))
    out = tables.query_through_view(spark, f"{db}.v", t, f"SELECT v FROM {db}.v WHERE n = 1")
    assert not spark.catalog.tableExists(f"{db}.v")
    assert [r["v"] for r in out.collect()] == ["a"]


def test_index_lookup_reads_only_listed_files(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    t = tables.create_table(spark, f"{db}.t", SCHEMA, partitioned_by=["y", "m"])
    rows = [(f"r{i}", i % 31 + 1, 2020, i % 3 + 1) for i in range(90)]
    tables.overwrite_partitions(spark, t, spark.createDataFrame(rows, SCHEMA), ["y", "m"])
    idx = tables.build_value_index(spark, t, "n", f"{db}.idx")
    got = tables.index_lookup(spark, t, idx, "n", 29)
    files = {r["f"] for r in got.select(F.col("_metadata.file_path").alias("f")).collect()}
    listed = {r["file_path"] for r in spark.table(idx).where("value = 29").collect()}
    assert files <= listed
    assert sorted(r["v"] for r in got.collect()) == sorted(r[0] for r in rows if r[1] == 29)
    assert tables.index_lookup(spark, t, idx, "n", 999).count() == 0


def test_indexed_values_are_in_few_files(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    t = tables.create_table(spark, f"{db}.t", SCHEMA, partitioned_by=["y", "m"])
    rows = [(f"r{i}", i % 31 + 1, 2020, i % 12 + 1) for i in range(3000)]
    tables.overwrite_partitions(spark, t, spark.createDataFrame(rows, SCHEMA), ["y", "m"], apart="n")
    index = spark.table(tables.build_value_index(spark, t, "n", f"{db}.idx"))
    files = index.select("file_path").distinct().count()
    assert index.where("value = 29").count() == 12 and files >= 24


def test_external_table_drop_keeps_files(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    data = f"{tmp_dir}/csv"
    os.makedirs(data)
    # Made-up files: empty fields and a short line.
    with open(f"{data}/a.csv", "w") as f:
        f.write("x,1,,\n,2,2020,3\nshort\n")
    t = tables.create_table(spark, f"{db}.ext", SCHEMA, using="csv", options={"sep": ",", "quote": ""}, location=data)
    assert sorted((tuple(r) for r in spark.table(t).collect()), key=str) == sorted(
        [("x", 1, None, None), (None, 2, 2020, 3), ("short", None, None, None)], key=str
    )
    spark.sql(f"DROP TABLE {t}")
    assert os.path.exists(f"{data}/a.csv")


def test_clone_keeps_layout_and_rows(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    src = spark.createDataFrame([(f"o{i % 4}", i, 2020, i % 2 + 1) for i in range(40)], SCHEMA)
    tables.write_bucketed(src, f"{db}.b", ["y", "m"], "v", 4, "n")
    src.write.format("parquet").saveAsTable(f"{db}.plain")
    counts = {r["table_name"]: (r["source_rows"], r["target_rows"]) for r in tables.clone_database(spark, db, f"{db}_c").collect()}
    assert counts == {"b": (40, 40), "plain": (40, 40)}
    desc = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}_c.b").collect()}
    assert desc.get("Num Buckets") == "4" and "v" in desc.get("Bucket Columns", "")
    assert [c.name for c in spark.catalog.listColumns(f"{db}_c.b") if c.isPartition] == ["y", "m"]


def test_clone_copies_without_a_shuffle_and_in_no_more_files(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    src = spark.range(4000).selectExpr("concat('o', id % 40) AS v", "int(id) AS n", "2020 AS y", "int(id % 12) AS m")
    tables.write_bucketed(src, f"{db}.b", ["y", "m"], "v", 4, "n")
    t = tables.create_table(spark, f"{db}.p", SCHEMA, partitioned_by=["y", "m"])
    tables.overwrite_partitions(spark, t, src, ["y", "m"])
    next_shuffle = spark.sparkContext._jsc.sc().newShuffleId
    before = next_shuffle()
    tables.clone_database(spark, db, f"{db}_c")
    assert next_shuffle() == before + 1
    for name in ("b", "p"):
        assert sorted(spark.table(f"{db}_c.{name}").collect()) == sorted(spark.table(f"{db}.{name}").collect())
        files = [len(spark.table(f"{d}.{name}").inputFiles()) for d in (db, f"{db}_c")]
        assert files[1] <= files[0]


def test_staging_load_is_repeatable_and_leaves_files(spark, tmp_dir):
    from stowage.plans import flight_tables as ft

    db = new_db(spark, tmp_dir)
    files = f"{tmp_dir}/flights"
    os.makedirs(files)
    # Made-up delivery: a full line, an empty tail number, a short line and a value that is not a number.
    full = "2017,6,1,4,900,905,1100,1104,AA,12,N1,120,119,100,4,-5,ORD,JFK,740,10,12,0,,0,NA,NA,NA,NA,NA"
    with open(f"{files}/part1.csv", "w") as f:
        f.write(full + "\n" + full.replace(",N1,", ",,") + "\n2017,6\n" + full.replace("740", "x7") + "\n")
    first = sorted(map(tuple, ft.load_staging(spark, f"{db}.stage", files).collect()), key=str)
    again = sorted(map(tuple, ft.load_staging(spark, f"{db}.stage", files).collect()), key=str)
    assert first == again and len(first) == 4
    assert os.path.exists(f"{files}/part1.csv")
    by_tail = [r for r in first if r[10] is None]
    assert len(by_tail) == 2 and any(r[2] is None for r in by_tail)
    assert sum(1 for r in first if r[18] is None) == 2


def test_clone_over_source_files(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    t = tables.create_table(spark, f"{db}.p", SCHEMA, partitioned_by=["y", "m"])
    tables.overwrite_partitions(spark, t, spark.createDataFrame([("a", 1, 2020, 1), ("b", 2, 2021, 2)], SCHEMA), ["y", "m"])
    counts = tables.clone_database(spark, db, f"{db}_ext", keep_location=True).collect()
    assert [(r["table_name"], r["source_rows"], r["target_rows"]) for r in counts] == [("p", 2, 2)]
    assert tables.table_location(spark, f"{db}_ext.p") == tables.table_location(spark, t)
    spark.sql(f"DROP TABLE {db}_ext.p")
    assert spark.table(t).count() == 2


def failing_rows(spark):
    return spark.range(50).select(
        F.when(F.col("id") > 40, F.raise_error(F.lit("broken delivery"))).cast("string").alias("v"),
        F.lit(1).alias("n"), F.lit(2020).alias("y"), F.lit(1).alias("m"),
    )


@pytest.mark.parametrize("layout", [{}, {"using": "csv", "options": {"sep": "|"}}, {"partitioned_by": ["y", "m"]}])
def test_reloads_repeat_and_failed_ones_keep_the_old_rows(spark, tmp_dir, layout):
    db = new_db(spark, tmp_dir)
    t = tables.create_table(spark, f"{db}.t", SCHEMA, **layout)
    for i in range(6):
        rows = [(f"a{i}", i, 2020, i % 3), (f"b{i}", i, 2021, 1)]
        assert tables.replace_rows(spark, t, spark.createDataFrame(rows, SCHEMA)) == 2
        assert sorted(map(tuple, spark.table(t).collect())) == rows
    with pytest.raises(Exception, match="broken delivery"):
        tables.replace_rows(spark, t, failing_rows(spark))
    assert sorted(map(tuple, spark.table(t).collect())) == rows
    assert len(os.listdir(f"{tmp_dir}/{db}")) <= 2
    assert [x.name for x in spark.catalog.listTables(db) if not x.isTemporary] == ["t"]


def test_bucketed_loads_keep_other_partitions_and_day_ranges_apart(spark, tmp_dir):
    db = new_db(spark, tmp_dir)

    def rows(month, count):
        return [(f"o{i % 7 if i % 3 else 0}", i % 31, 2020, month) for i in range(count)]

    june, july = rows(6, 3000), rows(7, 2000)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps many tasks for few rows
    try:
        for part in (june, rows(7, 10), july):
            tables.write_bucketed(spark.createDataFrame(part, SCHEMA), f"{db}.b", ["y", "m"], "v", 4, "n")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(map(tuple, spark.table(f"{db}.b").collect())) == sorted(june + july)
    files = spark.table(f"{db}.b").groupBy(
        "m", F.pmod(F.hash("v"), F.lit(4)).alias("bucket"), F.col("_metadata.file_path").alias("file")
    ).agg(F.min("n").alias("low"), F.max("n").alias("high")).orderBy("m", "bucket", "low", "high").collect()
    assert len({r["file"] for r in files}) == len(files)
    for one, two in zip(files, files[1:]):
        assert (one["m"], one["bucket"]) != (two["m"], two["bucket"]) or one["high"] < two["low"]


def test_clone_leaves_the_session_as_it_was_and_brings_views(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    for name in ("p", "q", "r"):
        spark.createDataFrame([(name, 1, 1, 1), ("x", 2, 1, 1)], SCHEMA).write.saveAsTable(f"{db}.{name}")
    spark.sql(f"CREATE VIEW {db}.first_view AS SELECT v FROM `{db}`.p WHERE n = 1")
    spark.sql(f"CREATE VIEW {db}.a_second AS SELECT v, '{db}.p' AS label FROM {db}.first_view /* {db}.p */")
    tables.clone_database(spark, db, f"{db}_c")
    assert spark.conf.get(tables.PARTITION_OVERWRITE_MODE) == "static"
    spark.sql(f"DROP DATABASE {db} CASCADE")
    assert [tuple(r) for r in spark.table(f"{db}_c.a_second").collect()] == [("p", f"{db}.p")]
    assert {t.name for t in spark.catalog.listTables(f"{db}_c") if t.tableType == "VIEW"} == {"a_second", "first_view"}


def test_index_refresh_reads_only_changed_files(spark, tmp_dir):
    db = new_db(spark, tmp_dir)
    t = tables.create_table(spark, f"{db}.t", SCHEMA, partitioned_by=["y", "m"])
    rows = [(f"r{i}", i % 31 + 1, 2020, i % 5 + 1) for i in range(200)]
    tables.overwrite_partitions(spark, t, spark.createDataFrame(rows, SCHEMA), ["y", "m"])
    index = tables.build_value_index(spark, t, "n", f"{db}.idx")
    assert tables.refresh_value_index(spark, t, "n", index) == []
    moved = spark.table(t).where("m = 2").withColumn("n", F.col("n") + 100)
    tables.overwrite_static_partition(spark, t, moved, {"y": 2020, "m": 2})
    spark.sql(f"ALTER TABLE {t} DROP PARTITION (y = 2020, m = 3)")
    changed = tables.refresh_value_index(spark, t, "n", index)
    assert changed and all("/m=2/" in file for file in changed)
    anew = tables.build_value_index(spark, t, "n", f"{db}.anew")
    assert sorted(spark.table(index).collect()) == sorted(spark.table(anew).collect())
    got = {r["v"] for r in tables.index_lookup(spark, t, index, "n", 129).collect()}
    assert got == {v for v, n, _, m in rows if n == 29 and m == 2}
