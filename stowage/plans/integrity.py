"""References between warehouse tables: rows that point to nothing, and keys that are listed twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.text import strip
from stowage.session import read_table

#: (source table, column, target table, column, what both columns are cleaned with before they are compared)
REFERENCES = [
    ("timesheet", "driverid", "drivers", "driverid", F.col),
    ("truck_events", "driverid", "drivers", "driverid", F.col),
    ("call_topics", "call_id", "calls", "call_id", F.col),
    ("schedule_changes", "job_id", "job_schedule", "job_id", strip),
    ("retail_orders", "order_customer_id", "customer", "c_custkey", F.col),
]


def check_reference(source: DataFrame, source_key: Column, target: DataFrame, target_key: Column) -> DataFrame:
    """One row on how ``source_key`` refers to ``target_key``.

    It has the source's row_count, the nulls among them, orphan_rows and orphan_keys (rows
    whose value the target lacks, and the values), and repeated_keys (values that several
    target rows have). Both sides are counted by value first, so a value that most rows
    share is one row when the two meet.
    """
    used = source.groupBy(source_key.alias("key")).agg(F.count(F.lit(1)).alias("used"))
    listed = target.groupBy(target_key.alias("key")).agg(F.count(F.lit(1)).alias("listed"))
    orphan = F.col("key").isNotNull() & F.col("listed").isNull()

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    return used.join(listed, "key", "full").agg(
        total(F.col("used")).alias("row_count"),
        total(F.when(F.col("key").isNull(), F.col("used"))).alias("nulls"),
        total(F.when(orphan, F.col("used"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.count_if(F.col("key").isNotNull() & (F.col("listed") > 1)).alias("repeated_keys"),
    )


def warehouse_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``check_reference`` for each reference of the warehouse, with the names of both columns."""
    reports = []
    for source, column, target, target_column, clean in REFERENCES:
        report = check_reference(
            read_table(spark, data_dir, source), clean(column), read_table(spark, data_dir, target), clean(target_column)
        )
        names = [F.lit(f"{source}.{column}").alias("source_column"), F.lit(f"{target}.{target_column}").alias("target_column")]
        reports.append(report.select(*names, "*"))
    return reduce(DataFrame.unionByName, reports)


WAREHOUSE_INTEGRITY_SQL = r"""
WITH used AS (
  SELECT 'timesheet.driverid' AS source_column, 'drivers.driverid' AS target_column, driverid::VARCHAR AS key FROM timesheet
  UNION ALL SELECT 'truck_events.driverid', 'drivers.driverid', driverid::VARCHAR FROM truck_events
  UNION ALL SELECT 'call_topics.call_id', 'calls.call_id', call_id::VARCHAR FROM call_topics
  UNION ALL SELECT 'schedule_changes.job_id', 'job_schedule.job_id',
                   regexp_replace(job_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM schedule_changes
  UNION ALL SELECT 'retail_orders.order_customer_id', 'customer.c_custkey', order_customer_id::VARCHAR FROM retail_orders),
listed AS (
  SELECT 'drivers.driverid' AS target_column, driverid::VARCHAR AS key FROM drivers
  UNION ALL SELECT 'calls.call_id', call_id::VARCHAR FROM calls
  UNION ALL SELECT 'job_schedule.job_id', regexp_replace(job_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM job_schedule
  UNION ALL SELECT 'customer.c_custkey', c_custkey::VARCHAR FROM customer),
repeated AS (
  SELECT target_column, count(*) AS repeated_keys
  FROM (SELECT target_column, key FROM listed WHERE key IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL),
orphans AS (
  SELECT source_column, count(*) AS orphan_rows, count(DISTINCT key) AS orphan_keys
  FROM used WHERE key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM listed WHERE listed.target_column = used.target_column AND listed.key = used.key)
  GROUP BY ALL)
SELECT source_column, target_column, count(*) AS row_count, count(*) - count(key) AS nulls,
       coalesce(any_value(orphan_rows), 0) AS orphan_rows, coalesce(any_value(orphan_keys), 0) AS orphan_keys,
       coalesce(any_value(repeated_keys), 0) AS repeated_keys
FROM used LEFT JOIN orphans USING (source_column) LEFT JOIN repeated USING (target_column)
GROUP BY source_column, target_column
"""
