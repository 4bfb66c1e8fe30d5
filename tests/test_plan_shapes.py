"""Plan shape and file layout: what the result hash cannot see."""

import glob
import os
import uuid

from pyspark.sql import functions as F

from stowage.operators import tables
from stowage.plans import drivers, flight_tables, weblogs
from stowage.sources.access_log import with_parsed_log


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_lines_are_matched_once(spark):
    log = spark.createDataFrame([(1, 'h - - [03/Feb/2024:08:15:02 +0100] "GET / HTTP/1.1" 200 1')], "event_id long, line string")
    plan = with_parsed_log(log).select("p.*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace(") == 1


def test_dimension_join_is_broadcast_and_totals_are_partial(spark, data_root):
    plan = plan_of(drivers.driver_totals_job(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "partial_sum" in plan


def test_scans_prune_columns_and_push_filters(spark, data_root):
    plan = plan_of(weblogs.log_hits_by_address_job(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<line:string>" in plan
    orders = spark.read.parquet(os.path.join(data_root, "sf0.01", "retail_orders.parquet"))
    pushed = orders.where(F.col("order_customer_id") == 1).select("order_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_customer_id), EqualTo(order_customer_id,1)]" in pushed
    assert "ReadSchema: struct<order_id:bigint,order_customer_id:int>" in pushed


def test_partition_layout_codec_and_file_counts(spark, tmp_dir, data_root):
    name = f"p_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_dir}/{name}'")
    flights = spark.read.parquet(os.path.join(data_root, "sf0.001", "flights.parquet"))
    flight_tables.load_partitioned(spark, flights, f"{name}.by_month")
    root = tables.table_location(spark, f"{name}.by_month").replace("file:", "")
    months = glob.glob(f"{root}/year=*/month=*")
    assert months and all(os.path.basename(os.path.dirname(m)).startswith("year=") for m in months)
    files = glob.glob(f"{root}/year=*/month=*/*.parquet")
    assert files and all(f.endswith(".snappy.parquet") for f in files)
    assert max(len(glob.glob(f"{m}/*.parquet")) for m in months) <= 2
    flight_tables.load_bucketed(spark, flights, f"{name}.bucketed")
    broot = tables.table_location(spark, f"{name}.bucketed").replace("file:", "")
    per_month = [len(glob.glob(f"{m}/*.parquet")) for m in glob.glob(f"{broot}/year=*/month=*")]
    per_bucket = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 10)
    assert per_month and max(per_month) <= 10 * per_bucket + 2
    spec = tables.bucket_spec(spark, f"{name}.bucketed")
    assert spec == (10, ["origin"])


def test_delimited_line_is_joined_once(spark):
    from stowage.operators.sinks import delimited_lines

    df = spark.createDataFrame([(1, "a", None)], "a long, b string, c string")
    plan = delimited_lines(df, "~")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("concat_ws(") == 1


def test_sample_hashes_distinct_keys_only(spark):
    from stowage.operators.relational import bucket_sample

    df = spark.createDataFrame([(i, f"k{i % 5}") for i in range(50)], "id int, k string")
    plan = bucket_sample(df, "k", 1, 2)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "Scan ExistingRDD" in plan
