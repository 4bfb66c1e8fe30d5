"""The archive of log requests, loaded delivery by delivery."""

import datetime as dt
import glob
import uuid

import pytest
from pyspark.sql import functions as F

from stowage.operators.tables import table_location
from stowage.plans.weblogs import add_to_archive

DELIVERY = "event_id long, received_at timestamp, line string"


def request(day, path="/"):
    """A made-up log line of 10 o'clock on a day of March 2024."""
    return f'192.0.2.7 - - [{day:02}/Mar/2024:10:00:00 +0000] "GET {path} HTTP/1.1" 200 1'


def march(day, hour=12):
    return dt.datetime(2024, 3, day, hour)


@pytest.fixture()
def archive(spark, tmp_dir):
    name = f"logs_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_dir}/{name}'")
    return f"{name}.archive"


def rows_of(spark, table):
    rows = spark.table(table).select("request_day", "event_id", "line", "first_received").collect()
    return sorted(map(tuple, rows), key=str)


def test_late_repeated_and_odd_rows(spark, archive):
    first = [(1, march(1), request(1)), (1, march(1, 11), request(1)), (1, march(1), request(1, "/other")),
             (None, march(1), request(1)), (2, None, request(1)), (3, march(1), None), (4, march(1), "junk"),
             (5, march(1), request(45))]
    second = [(6, march(2), request(2)), (7, march(2), request(1)), (2, march(2), request(1)), (1, march(2), request(1))]
    deliveries = [spark.createDataFrame(rows, DELIVERY) for rows in (first, second, second, [])]
    for delivery in deliveries:
        add_to_archive(spark, archive, delivery)
    day = dt.date(2024, 3, 1)
    assert rows_of(spark, archive) == sorted([
        (day, 1, request(1), march(1, 11)), (day, 1, request(1, "/other"), march(1)), (day, None, request(1), march(1)),
        (day, 2, request(1), march(2)), (day, 7, request(1), march(2)), (dt.date(2024, 3, 2), 6, request(2), march(2)),
    ], key=str)


def test_a_delivery_is_read_once(spark, archive):
    read = spark.sparkContext.accumulator(0)

    def counted(line):
        read.add(1)
        return line

    rows = spark.createDataFrame([(i, march(1 + i % 3), request(1 + i % 3)) for i in range(30)], DELIVERY)
    add_to_archive(spark, archive, rows.withColumn("line", F.udf(counted, "string").asNondeterministic()("line")))
    assert read.value == 30 and len(rows_of(spark, archive)) == 30


def test_days_without_new_requests_are_not_read(spark, archive):
    add_to_archive(spark, archive, spark.createDataFrame([(i, march(i), request(i)) for i in (1, 2)], DELIVERY))
    for file in glob.glob(f"{table_location(spark, archive).removeprefix('file:')}/request_day=2024-03-01/*.parquet"):
        with open(file, "w") as f:
            f.write("made up for this test: reading this file fails")
    add_to_archive(spark, archive, spark.createDataFrame([(3, march(3), request(2))], DELIVERY))
    second = spark.table(archive).where("request_day = DATE '2024-03-02'")
    assert sorted(r["event_id"] for r in second.collect()) == [2, 3]
