"""Queries and exports over the retail order table copied from the remote database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.sinks import NULL_STRING_TOKEN, write_delimited
from stowage.session import read_table, work_dir

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]
MILLIS_PER_DAY = 86_400_000


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_orders")


def utc_day_of_millis(c: str) -> F.Column:
    """UTC calendar date of an epoch-milliseconds value; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(F.col(c) / MILLIS_PER_DAY).cast("int"))


ORDERS_BY_STATUS_DAY_SQL = """
SELECT CAST(to_timestamp(order_date / 1000) AT TIME ZONE 'UTC' AS DATE) AS order_day, order_status,
       count(*)::BIGINT AS orders
FROM retail_orders GROUP BY 1, 2
"""


def orders_by_status_day(orders: DataFrame) -> DataFrame:
    """Orders per UTC day and status (status as stored; NULL is its own group)."""
    return (
        orders.select(utc_day_of_millis("order_date").alias("order_day"), "order_status")
        .groupBy("order_day", "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def orders_by_status_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_status_day(_orders(spark, data_dir))


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT order_customer_id, count(*)::BIGINT AS orders, min(order_date) AS first_order, max(order_date) AS last_order
FROM retail_orders GROUP BY order_customer_id
"""


def customer_order_counts(orders: DataFrame) -> DataFrame:
    """Orders per customer with the first and last order time (epoch ms)."""
    return orders.groupBy("order_customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def customer_order_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_counts(_orders(spark, data_dir))


def orders_limit(orders: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows; Spark stops reading once it has them."""
    return orders.limit(n)


def orders_limit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_limit(_orders(spark, data_dir))


ORDERS_BY_DATE_SQL = "SELECT * FROM retail_orders ORDER BY order_date DESC NULLS LAST"


def orders_by_date(orders: DataFrame) -> DataFrame:
    """All orders, newest first, NULL dates last (a range-partitioned global sort)."""
    return orders.orderBy(F.col("order_date").desc_nulls_last())


def orders_by_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_date(_orders(spark, data_dir))


ORDERS_TEXT_EXPORT_SQL = """
SELECT concat_ws('~', coalesce(CAST(order_id AS VARCHAR), ''), coalesce(CAST(order_date AS VARCHAR), ''),
                 coalesce(CAST(order_customer_id AS VARCHAR), ''), coalesce(order_status, '\\N')) AS line
FROM retail_orders
"""


def export_text(orders: DataFrame, output_path: str, sep: str = "~") -> DataFrame:
    """Write orders as delimited text, NULL text as \\N and other NULLs as '', replacing earlier output.

    Returns the written lines read back.
    """
    write_delimited(orders.select(*ORDER_COLUMNS), output_path, sep, null_string=NULL_STRING_TOKEN, null_other="")
    return orders.sparkSession.read.text(output_path).withColumnRenamed("value", "line")


def orders_text_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_text(_orders(spark, data_dir), work_dir(spark, "orders_text"))
