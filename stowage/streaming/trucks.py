"""Live telematics: forwarding abnormal truck events to an alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.streaming.feeds import TRUCK_EVENT_SCHEMA, await_all, land, read_feed

ALERT_COLUMNS = ["driverid", "correlationid", "eventtime", "eventtype", "routeid"]


def abnormal_alerts(events: DataFrame) -> DataFrame:
    """Events whose type is not exactly 'Normal' (NULL dropped), repeats kept."""
    return events.where(F.col("eventtype") != "Normal").select(*ALERT_COLUMNS)


def forward_abnormal(spark: SparkSession, feed: str, alerts: str, checkpoint: str) -> DataFrame:
    """Append abnormal events from the feed to the alert table; restartable from its checkpoint."""
    await_all(land(abnormal_alerts(read_feed(spark, feed, TRUCK_EVENT_SCHEMA)), alerts, checkpoint))
    return spark.read.parquet(alerts).select(*ALERT_COLUMNS)
