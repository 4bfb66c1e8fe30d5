"""Connections between flights of one day at an airport."""

from stowage.plans.flights import missed_connections

FLIGHT = (
    "year int, month int, dayofmonth int, origin string, dest string, "
    "crsdeptime int, crsarrtime int, depdelay int, arrdelay int"
)


def arrival(due, delay=0, day=1, dest="HUB", year=2024):
    return year, 5, day, "AAA", dest, 100, due, None, delay


def departure(planned, delay=0, day=1, origin="HUB", year=2024):
    return year, 5, day, origin, "BBB", planned, 2359, delay, None


def connections(spark, rows, *limits):
    found = missed_connections(spark.createDataFrame(rows, FLIGHT), *limits).collect()
    return {(r["airport"], r["year"], r["month"]): (r["connections"], r["missed"]) for r in found}


def test_limits_and_delays(spark):
    rows = [arrival(1000), departure(1044), departure(1045), departure(1300), departure(1301), departure(1100, day=2)]
    assert connections(spark, rows) == {("HUB", 2024, 5): (2, 0)}
    assert connections(spark, [arrival(1000, 61), departure(1100), departure(1100, 1)]) == {("HUB", 2024, 5): (2, 1)}
    assert connections(spark, [arrival(1000), departure(1000), departure(1001)], 0, 0) == {("HUB", 2024, 5): (1, 0)}
    assert connections(spark, [arrival(2230), departure(2400, -50)]) == {("HUB", 2024, 5): (1, 0)}


def test_repeated_flights_count_each_time_and_nulls_never(spark):
    rows = [arrival(1000, 90)] * 3 + [departure(1100)] * 2 + [
        arrival(1000, None), departure(1100, None), departure(None), arrival(None), arrival(1000, dest=None),
        departure(1100, origin=None), arrival(1000, year=None), departure(1100, year=None),
        arrival(1000, day=None), departure(1100, day=None), arrival(1000, dest="hub"), arrival(50),
    ]
    assert connections(spark, rows) == {("HUB", 2024, 5): (6, 6)}


def test_flights_are_shuffled_once_on_each_side(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast
    try:
        found = missed_connections(spark.createDataFrame([arrival(1000), departure(1100)], FLIGHT))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert plan.count("Exchange hashpartitioning") == 3  # arrivals, departures and the totals
    assert plan.count("Sort [") == 2
