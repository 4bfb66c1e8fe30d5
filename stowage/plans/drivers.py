"""Truck-fleet analytics: drivers, weekly timesheets and telematics events.

One driver holds about a tenth of the timesheet and event rows. Every
aggregate therefore runs before any join (partial aggregation absorbs the hot
driver), and Spark broadcasts the driver list while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.relational import totals_by
from stowage.session import read_table

NORMAL_EVENT = "Normal"


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def abnormal(events: DataFrame) -> DataFrame:
    """Events whose type is not exactly 'Normal' (case and spaces matter; NULL dropped)."""
    return events.where(F.col("eventtype") != NORMAL_EVENT)


# --- nested bags ---------------------------------------------------------------------------


def abnormal_events(events: DataFrame) -> DataFrame:
    """Non-normal events nested as bags of whole rows, one for each driver and hour (``eventdate``).

    What a driver does in an hour bounds the size of a bag, however many events
    the table holds. Every event is in exactly one bag; the bags are unordered.
    """
    return (
        abnormal(events).groupBy("driverid", "eventdate")
        .agg(F.collect_list(F.struct(*events.columns)).alias("events"))
    )


def abnormal_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _read(spark, data_dir, "truck_events")
    return abnormal_events(events)


# --- totals ---------------------------------------------------------------------------

TIMESHEET_SUMS_SQL = """
SELECT driverid, sum(hours_logged)::BIGINT AS total_hours, sum(miles_logged)::BIGINT AS total_miles
FROM timesheet GROUP BY driverid
"""


def timesheet_sums(timesheet: DataFrame) -> DataFrame:
    """Hours and miles logged per driver id, including ids not in the driver list."""
    return totals_by(timesheet, ["driverid"], {"hours_logged": "total_hours", "miles_logged": "total_miles"})


def timesheet_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (timesheet,) = _read(spark, data_dir, "timesheet")
    return timesheet_sums(timesheet)


DRIVER_TOTALS_SQL = """
SELECT d.driverid, d.name, t.total_hours, t.total_miles
FROM drivers d
JOIN (SELECT driverid, sum(hours_logged)::BIGINT AS total_hours, sum(miles_logged)::BIGINT AS total_miles
      FROM timesheet GROUP BY driverid) t ON d.driverid = t.driverid
"""


def driver_totals(drivers: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Each driver joined to its timesheet totals; totals are reduced before the join."""
    sums = timesheet_sums(timesheet)
    return drivers.join(sums, "driverid").select("driverid", "name", "total_hours", "total_miles")


def driver_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers, timesheet = _read(spark, data_dir, "drivers", "timesheet")
    return driver_totals(drivers, timesheet)


# --- risk -------------------------------------------------------------------------------

DRIVER_RISK_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT driverid FROM drivers),
e AS (SELECT driverid, count(*) AS n FROM truck_events WHERE eventtype <> 'Normal' GROUP BY driverid),
t AS (SELECT driverid, sum(miles_logged) AS miles FROM timesheet GROUP BY driverid)
SELECT d.driverid, coalesce(e.n, 0)::BIGINT AS abnormal_events, t.miles::BIGINT AS total_miles,
       CASE WHEN t.miles IS NULL OR t.miles = 0 THEN NULL
            ELSE coalesce(e.n, 0) * 1000.0 / t.miles END::DOUBLE AS per_1000_miles
FROM d LEFT JOIN e ON d.driverid = e.driverid LEFT JOIN t ON d.driverid = t.driverid
"""


def driver_risk_summary(drivers: DataFrame, events: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Abnormal events per driver against miles logged, per distinct driver id."""
    ids = drivers.select("driverid").distinct()
    counts = abnormal(events).groupBy("driverid").agg(F.count(F.lit(1)).alias("abnormal_events"))
    miles = timesheet.groupBy("driverid").agg(F.sum("miles_logged").cast("bigint").alias("total_miles"))
    joined = ids.join(counts, "driverid", "left").join(miles, "driverid", "left")
    n = F.coalesce(F.col("abnormal_events"), F.lit(0)).cast("bigint")
    return joined.select(
        "driverid",
        n.alias("abnormal_events"),
        "total_miles",
        F.when(F.col("total_miles").isNull() | (F.col("total_miles") == 0), F.lit(None))
        .otherwise(n * 1000.0 / F.col("total_miles"))
        .cast("double")
        .alias("per_1000_miles"),
    )


def driver_risk_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers, events, timesheet = _read(spark, data_dir, "drivers", "truck_events", "timesheet")
    return driver_risk_summary(drivers, events, timesheet)


ROUTE_ABNORMAL_COUNTS_SQL = """
SELECT routeid, eventtype, count(*)::BIGINT AS events, count(DISTINCT driverid)::BIGINT AS drivers
FROM truck_events WHERE eventtype <> 'Normal'
GROUP BY routeid, eventtype
"""


def route_abnormal_counts(events: DataFrame) -> DataFrame:
    """Non-normal events and distinct drivers per route and event type."""
    return abnormal(events).groupBy("routeid", "eventtype").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("driverid").alias("drivers")
    )


def route_abnormal_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _read(spark, data_dir, "truck_events")
    return route_abnormal_counts(events)


# --- joins --------------------------------------------------------------------------------

EVENTS_WITH_DRIVERS_SQL = """
SELECT e.driverid AS event_driverid, d.driverid AS driver_driverid, e.correlationid, e.eventtype,
       e.eventtime, d.name, d.certified
FROM truck_events e JOIN drivers d ON e.driverid = d.driverid
"""


def events_with_drivers(events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Inner join of events to drivers on driver id, keeping both key columns.

    The driver list is broadcast when proven small, so the hot driver's
    events never meet in one reduce task.
    """
    dim = drivers.select("driverid", "name", "certified")
    e, d = events.alias("e"), dim.alias("d")
    return e.join(d, F.col("e.driverid") == F.col("d.driverid")).select(
        F.col("e.driverid").alias("event_driverid"),
        F.col("d.driverid").alias("driver_driverid"),
        F.col("e.correlationid"),
        F.col("e.eventtype"),
        F.col("e.eventtime"),
        F.col("d.name"),
        F.col("d.certified"),
    )


def events_with_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, drivers = _read(spark, data_dir, "truck_events", "drivers")
    return events_with_drivers(events, drivers)


DRIVERS_LEFT_TIMESHEET_SQL = """
SELECT d.driverid, d.name, t.week, t.hours_logged, t.miles_logged
FROM drivers d LEFT JOIN timesheet t ON d.driverid = t.driverid
"""


def drivers_left_timesheet(drivers: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Drivers left-joined to their timesheet rows; drivers without rows padded with NULL.

    A left join streams the driver side, and adaptive execution cannot
    split a hot key on the other side, so the hot driver's timesheet rows
    would land in one task. The join is written instead as an inner join
    (which adaptive execution can split, and which broadcasts the drivers
    when a bounded count proves them small) plus the drivers whose id
    appears in no timesheet row, found against the distinct timesheet ids.
    """
    left = drivers.select("driverid", "name")
    right = timesheet.select("driverid", "week", "hours_logged", "miles_logged")
    matched = right.join(left, "driverid").select("driverid", "name", "week", "hours_logged", "miles_logged")
    ids = right.select("driverid").where(F.col("driverid").isNotNull()).distinct()
    unmatched = left.join(ids, "driverid", "left_anti").select(
        "driverid",
        "name",
        F.lit(None).cast("int").alias("week"),
        F.lit(None).cast("int").alias("hours_logged"),
        F.lit(None).cast("int").alias("miles_logged"),
    )
    return matched.unionByName(unmatched)


def drivers_left_timesheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers, timesheet = _read(spark, data_dir, "drivers", "timesheet")
    return drivers_left_timesheet(drivers, timesheet)


TIMESHEET_DISTINCT_SQL = "SELECT DISTINCT driverid, week, hours_logged, miles_logged FROM timesheet"


def timesheet_distinct(timesheet: DataFrame) -> DataFrame:
    """Exact duplicate rows removed; NULLs in one column compare equal."""
    return timesheet.distinct()


def timesheet_distinct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (timesheet,) = _read(spark, data_dir, "timesheet")
    return timesheet_distinct(timesheet)
