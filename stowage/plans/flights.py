"""On-time performance analytics over the flight records table.

Every statistic is one grouped aggregation: Spark computes partial aggregates
before the shuffle, so the hub airport that originates about a tenth of all
flights only ever ships one partial row per task. The reachability search
iterates over the small table of distinct routes, not over flights.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stowage.functions.text import whole_number
from stowage.session import read_table, shared_dir

DELAY_CAUSES = [
    ("carrierdelay", "carrier_minutes"),
    ("weatherdelay", "weather_minutes"),
    ("nasdelay", "nas_minutes"),
    ("securitydelay", "security_minutes"),
    ("lateaircraftdelay", "late_aircraft_minutes"),
]


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


# --- monthly carrier statistics -------------------------------------------------

CARRIER_MONTH_DELAYS_SQL = """
SELECT uniquecarrier, year, month,
       count(*)::BIGINT AS flights,
       sum(cancelled)::BIGINT AS cancelled,
       sum(diverted)::BIGINT AS diverted,
       count(*) FILTER (WHERE arrdelay >= 15)::BIGINT AS late_arrivals,
       avg(arrdelay)::DOUBLE AS avg_arr_delay
FROM flights
GROUP BY uniquecarrier, year, month
"""


def carrier_month_delays(flights: DataFrame) -> DataFrame:
    """Flights, cancellations, diversions, late arrivals and mean delay per carrier-month."""
    return flights.groupBy("uniquecarrier", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").cast("bigint").alias("cancelled"),
        F.sum("diverted").cast("bigint").alias("diverted"),
        F.count(F.when(F.col("arrdelay") >= 15, 1)).alias("late_arrivals"),
        F.avg("arrdelay").alias("avg_arr_delay"),
    )


def carrier_month_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_month_delays(_flights(spark, data_dir))


# --- routes ----------------------------------------------------------------------

ROUTE_DELAY_SUMMARY_SQL = """
SELECT origin, dest,
       count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE cancelled = 0)::BIGINT AS operated,
       avg(depdelay)::DOUBLE AS avg_dep_delay,
       max(arrdelay)::INTEGER AS max_arr_delay,
       avg(distance)::DOUBLE AS avg_distance
FROM flights
GROUP BY origin, dest
"""


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Delay summary per directed origin-destination route."""
    return flights.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("cancelled") == 0, 1)).alias("operated"),
        F.avg("depdelay").alias("avg_dep_delay"),
        F.max("arrdelay").alias("max_arr_delay"),
        F.avg("distance").alias("avg_distance"),
    )


def route_delay_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_summary(_flights(spark, data_dir))


# --- airports per day ----------------------------------------------------------------

AIRPORT_DAILY_DEPARTURES_SQL = """
SELECT origin, make_date(year, month, dayofmonth) AS flight_date,
       count(*) FILTER (WHERE cancelled = 0)::BIGINT AS departures,
       count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancellations
FROM flights
GROUP BY origin, make_date(year, month, dayofmonth)
"""


def flight_date(year: str = "year", month: str = "month", day: str = "dayofmonth"):
    """Date of a flight from its year, month and day columns; NULL if impossible."""
    text = F.format_string("%04d-%02d-%02d", F.col(year), F.col(month), F.col(day))
    return F.try_to_date(text, "yyyy-MM-dd")


def airport_daily_departures(flights: DataFrame) -> DataFrame:
    """Departures and cancellations per origin airport and day.

    Flights are counted by the numbers of their day first, so dates are made for days and not for flights.
    """
    by_day = flights.groupBy("origin", "year", "month", "dayofmonth").agg(
        F.count_if(F.col("cancelled") == 0).alias("departures"), F.count_if(F.col("cancelled") == 1).alias("cancellations")
    )
    return (
        by_day.groupBy("origin", flight_date().alias("flight_date"))
        .agg(F.sum("departures").alias("departures"), F.sum("cancellations").alias("cancellations"))
    )


def airport_daily_departures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_daily_departures(_flights(spark, data_dir))


# --- delay causes -------------------------------------------------------------------

DELAY_CAUSE_TOTALS_SQL = """
WITH parsed AS (
  SELECT uniquecarrier, year,
    CASE WHEN regexp_full_match(trim(carrierdelay, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(carrierdelay, ' ') AS BIGINT) END AS c1,
    CASE WHEN regexp_full_match(trim(weatherdelay, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(weatherdelay, ' ') AS BIGINT) END AS c2,
    CASE WHEN regexp_full_match(trim(nasdelay, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(nasdelay, ' ') AS BIGINT) END AS c3,
    CASE WHEN regexp_full_match(trim(securitydelay, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(securitydelay, ' ') AS BIGINT) END AS c4,
    CASE WHEN regexp_full_match(trim(lateaircraftdelay, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(lateaircraftdelay, ' ') AS BIGINT) END AS c5
  FROM flights)
SELECT uniquecarrier, year,
       coalesce(sum(c1), 0)::BIGINT AS carrier_minutes,
       coalesce(sum(c2), 0)::BIGINT AS weather_minutes,
       coalesce(sum(c3), 0)::BIGINT AS nas_minutes,
       coalesce(sum(c4), 0)::BIGINT AS security_minutes,
       coalesce(sum(c5), 0)::BIGINT AS late_aircraft_minutes,
       count(*) FILTER (WHERE c1 IS NOT NULL OR c2 IS NOT NULL OR c3 IS NOT NULL
                         OR c4 IS NOT NULL OR c5 IS NOT NULL)::BIGINT AS delayed_flights
FROM parsed
GROUP BY uniquecarrier, year
"""


def delay_cause_totals(flights: DataFrame) -> DataFrame:
    """Minutes of delay per cause, carrier and year, from causes stored as text."""
    parsed = flights.select(
        "uniquecarrier", "year", *[whole_number(src).alias(dst) for src, dst in DELAY_CAUSES]
    )
    any_cause = F.lit(False)
    for _, dst in DELAY_CAUSES:
        any_cause = any_cause | F.col(dst).isNotNull()
    return parsed.groupBy("uniquecarrier", "year").agg(
        *[F.coalesce(F.sum(dst), F.lit(0)).cast("bigint").alias(dst) for _, dst in DELAY_CAUSES],
        F.count(F.when(any_cause, 1)).alias("delayed_flights"),
    )


def delay_cause_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_cause_totals(_flights(spark, data_dir))


# --- aircraft -------------------------------------------------------------------------

TAIL_NUMBER_UTILIZATION_SQL = """
SELECT tailnum, year, month, count(*)::BIGINT AS flights,
       coalesce(sum(CASE WHEN regexp_full_match(trim(airtime, ' '), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim(airtime, ' ') AS BIGINT) END), 0)::BIGINT AS air_minutes
FROM flights
GROUP BY tailnum, year, month
"""


def tail_number_utilization(flights: DataFrame) -> DataFrame:
    """Flights and airborne minutes per tail number and month, tail numbers as stored."""
    return flights.groupBy("tailnum", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum(whole_number("airtime")), F.lit(0)).cast("bigint").alias("air_minutes"),
    )


def tail_number_utilization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tail_number_utilization(_flights(spark, data_dir))


# --- approximate statistics ----------------------------------------------------------


def flight_delay_quantiles_approx(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so memory does not grow with the number of flights. Its rank
    error is at most n / accuracy.
    """
    q = F.percentile_approx("arrdelay", [0.5, 0.9], accuracy)
    return (
        flights.where(F.col("arrdelay").isNotNull())
        .groupBy("uniquecarrier")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select(
            "uniquecarrier",
            "flights",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def flight_delay_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_delay_quantiles_approx(_flights(spark, data_dir))


def origin_distinct_tails_approx(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tail numbers per origin (HyperLogLog++ sketch)."""
    return flights.groupBy("origin").agg(
        F.approx_count_distinct("tailnum", rsd).alias("tails")
    )


def origin_distinct_tails_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_distinct_tails_approx(_flights(spark, data_dir))


# --- user-written scalar function --------------------------------------------------------


@F.pandas_udf(LongType())
def square(values: pd.Series) -> pd.Series:
    """Square of each value, widened to 64 bits first; NULL stays NULL."""
    wide = values.astype("Int64")
    return wide * wide


FLIGHT_DISTANCE_SQUARE_SQL = """
SELECT flightnum, origin, dest, distance, (distance::BIGINT * distance::BIGINT) AS distance_sq
FROM flights
"""


def flight_distance_square(flights: DataFrame) -> DataFrame:
    """Apply the user function ``square`` to every flight's distance (Arrow-batched)."""
    return flights.select(
        "flightnum", "origin", "dest", "distance", square(F.col("distance")).alias("distance_sq")
    )


def flight_distance_square_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_distance_square(_flights(spark, data_dir))


# --- reachability from the hub ---------------------------------------------------------------


def busiest_origin(routes: DataFrame) -> str | None:
    """Origin with the most ``flights`` over its routes; ties go to the smallest code by bytes."""
    top = (
        routes.groupBy("origin")
        .agg(F.sum("flights").alias("flights"))
        .orderBy(F.desc("flights"), F.asc("origin"))
        .select("origin")
        .limit(1)
        .collect()
    )
    return top[0]["origin"] if top else None


def hub_reachability_legs(flights: DataFrame, start: str | None = None) -> DataFrame:
    """Fewest legs from the busiest origin to every reachable airport (breadth-first).

    Flights are summed by route once, for the busiest origin and for the graph of
    operated routes, which is tiny next to them; each level joins the current
    frontier to it and removes airports already reached. Every level's result
    is checkpointed so the plan does not grow with the number of levels.
    """
    spark = flights.sparkSession
    shared_dir(spark)
    operated = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    routes = flights.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(operated).alias("operated")
    ).checkpoint()
    if start is None:
        start = busiest_origin(routes)
    schema = "airport string, legs int"
    if start is None:
        return spark.createDataFrame([], schema)
    edges = routes.where("operated > 0").select(F.col("origin").alias("src"), F.col("dest").alias("dst")).dropna()
    reached = spark.createDataFrame([(start, 0)], schema)
    frontier = reached.select("airport")
    level = 0
    while True:
        level += 1
        step = (
            frontier.join(edges, frontier["airport"] == edges["src"])
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(reached.select("airport"), "airport", "left_anti")
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step.withColumn("legs", F.lit(level))).checkpoint()
        frontier = step
    return reached


def hub_reachability_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_reachability_legs(_flights(spark, data_dir))


HUB_REACHABILITY_LEGS_SQL = """
WITH RECURSIVE
start AS (SELECT origin FROM flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
edges AS (SELECT DISTINCT origin AS src, dest AS dst FROM flights WHERE cancelled = 0 AND diverted = 0),
bfs(airport, legs) AS (
  SELECT origin, 0 FROM start
  UNION
  SELECT e.dst, b.legs + 1 FROM bfs b JOIN edges e ON e.src = b.airport WHERE b.legs < 64)
SELECT airport, min(legs)::INTEGER AS legs FROM bfs GROUP BY airport
"""


MISSED_CONNECTIONS_SQL = """
WITH f AS (SELECT *, crsdeptime // 100 * 60 + crsdeptime % 100 AS dep, crsarrtime // 100 * 60 + crsarrtime % 100 AS arr FROM flights)
SELECT a.dest AS airport, a.year, a.month, count(*)::BIGINT AS connections,
       count(*) FILTER (a.arr + a.arrdelay > b.dep + b.depdelay)::BIGINT AS missed
FROM f a JOIN f b ON a.dest = b.origin AND a.year = b.year AND a.month = b.month AND a.dayofmonth = b.dayofmonth
WHERE a.crsarrtime > a.crsdeptime AND a.arrdelay IS NOT NULL AND b.depdelay IS NOT NULL AND b.dep - a.arr BETWEEN 45 AND 180
GROUP BY 1, 2, 3
"""


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Same-day connections per airport and month, and those missed by delays.

    The day is cut into slots about as long as a connection may take, and an arrival
    meets only departures in the slots it can connect to. Flights are shuffled once, by
    airport, day and slot. Those with equal minutes are counted there before they meet,
    so a busy hub makes pairs of minutes, not of flights.
    """
    def minute(c):
        return F.floor(F.col(c) / 100) * 60 + F.col(c) % 100

    slot = max(longest, 60)
    day = ["year", "month", "dayofmonth"]
    meeting = [*day, "airport", "slot"]
    arrivals = (
        flights.where((F.col("crsarrtime") > F.col("crsdeptime")) & F.col("arrdelay").isNotNull())
        .select(*day, F.col("dest").alias("airport"), minute("crsarrtime").alias("due"), (minute("crsarrtime") + F.col("arrdelay")).alias("came"))
        .withColumn("slot", F.explode(F.sequence(F.floor((F.col("due") + shortest) / slot), F.floor((F.col("due") + longest) / slot))))
    )
    departures = (
        flights.where(F.col("depdelay").isNotNull())
        .select(*day, F.col("origin").alias("airport"), minute("crsdeptime").alias("planned"), (minute("crsdeptime") + F.col("depdelay")).alias("left"))
        .withColumn("slot", F.floor(F.col("planned") / slot))
    )
    arrivals = _counted_in_place(arrivals.repartition(*meeting), [*meeting, "due", "came"], "arriving")
    departures = _counted_in_place(departures.repartition(*meeting), [*meeting, "planned", "left"], "leaving")
    pairs = F.col("arriving") * F.col("leaving")
    return (
        arrivals.join(departures, meeting)
        .where((F.col("planned") - F.col("due")).between(shortest, longest))
        .groupBy("airport", "year", "month")
        .agg(F.sum(pairs).alias("connections"), F.sum(F.when(F.col("came") > F.col("left"), pairs).otherwise(0)).alias("missed"))
    )


def _counted_in_place(rows: DataFrame, keys: list[str], count: str) -> DataFrame:
    """One row for each value of ``keys`` with its number of rows.

    Unlike a grouped count this keeps the rows sorted by ``keys``, so a merge join on the
    first of them needs no further sort, and no hash table is held beside it.
    """
    equal = Window.partitionBy(*keys).orderBy(keys[-1])
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        rows.withColumn(count, F.count(F.lit(1)).over(whole)).withColumn("nth", F.row_number().over(equal))
        .where(F.col("nth") == 1).drop("nth")
    )


def missed_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missed_connections(read_table(spark, data_dir, "flights"))
