"""A profile of every column of the warehouse's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.text import strip
from stowage.session import read_table

WAREHOUSE_TABLES = [
    "flights", "drivers", "timesheet", "truck_events", "calls", "call_topics", "call_clients", "job_schedule",
    "schedule_changes", "web_log", "trainer_cells", "retail_orders",
]


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, NULLs, texts padded with characters up to U+0020, and about how many values differ.

    The table is read once. ``padded`` is NULL for columns that aren't text.
    ``distinct_values`` comes from a sketch of 16 KB with a standard error below 1 %.
    """
    measures = []
    for column, kind in table.dtypes:
        value = F.col(f"`{column}`")
        sketch = F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), F.lit(14))  # it leaves out empty texts
        padded = F.count_if(strip(value) != value) if kind == "string" else F.lit(None).cast("long")
        measures.append(F.struct(
            F.lit(name.lower()).alias("table_name"), F.lit(column.lower()).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"), F.count_if(value.isNull()).alias("nulls"), padded.alias("padded"),
            F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("distinct_values"),
        ))
    return table.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))


def warehouse_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of all warehouse tables."""
    return reduce(DataFrame.union, [column_profile(read_table(spark, data_dir, t), t) for t in WAREHOUSE_TABLES])
