import pytest
from pyspark.sql import functions as F

from stowage.functions.masking import masked_number, masked_text
from stowage.plans.masked_copy import masked_tables, write_masked_copy
from stowage.session import read_table, scratch_database

# All secrets here are made up for the test.


def test_numbers_stay_apart_and_depend_on_the_secret_only(spark):
    edges = [-(2**31), -1, 0, 1, 2**31 - 1]
    numbers = spark.range(50_000).select(F.col("id").cast("int").alias("n")).union(spark.createDataFrame([(n,) for n in edges], "n int"))
    masked = numbers.distinct().select("n", masked_number(F.col("n"), "a", "int").alias("m"), masked_number(F.col("n"), "a").alias("wide"))
    assert dict(masked.dtypes) == {"n": "int", "m": "int", "wide": "bigint"}
    rows = masked.collect()
    assert len({r.m for r in rows}) == len({r.wide for r in rows}) == len(rows) == 50_003
    assert sum(r.m == r.n for r in rows) < 5
    few = spark.createDataFrame([(7,), (None,)], "n int").select("n", masked_number(F.col("n"), "a", "int"), masked_number(F.col("n"), "b", "int"))
    seven, null = sorted(few.collect(), key=lambda r: r.n is None)
    assert seven[1] == next(r.m for r in rows if r.n == 7) != seven[2] and null[1] is None


def test_texts(spark):
    df = spark.createDataFrame([("Ed 1 Ng",), ("ed 1 ng",), ("",), (None,)], "t string").select("t", masked_text(F.col("t"), "a").alias("m"))
    found = {r.t: r.m for r in df.collect()}
    assert found[None] is None and len(set(found.values())) == 4 and all(m.isdecimal() and len(m) == 38 for m in found.values() if m)


def test_copy_joins_like_the_original(spark, data_root):
    data_dir, database = f"{data_root}/sf0.001", scratch_database(spark, "masked")
    write_masked_copy(spark, data_dir, database, "made-up secret")
    sizes = []
    for read in (lambda n: read_table(spark, data_dir, n), lambda n: spark.table(f"{database}.{n}")):
        drivers, sheet, events = map(read, ("drivers", "timesheet", "truck_events"))
        by_name = events.join(drivers, events.drivername == drivers.name)
        key = F.substring_index("eventkey", "|", 1) == F.col("driverid").cast("string")
        sizes.append((sheet.join(drivers, "driverid").count(), events.join(drivers, "driverid").count(), by_name.count(), events.count()))
        schema = events.schema.simpleString()
        sizes[-1] += (schema,)
    assert sizes[0] == sizes[1] and events.where(~key).count() == 0
    kept = ["truckid", "eventtime", "eventtype", "correlationid", "routeid", "eventdate"]
    original = read_table(spark, data_dir, "truck_events").select(kept)
    assert original.exceptAll(events.select(kept)).count() == 0
    with pytest.raises(ValueError):
        masked_tables({}, "")
