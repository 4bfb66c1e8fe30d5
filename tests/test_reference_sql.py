"""Each batch query against its reference SQL, run by DuckDB over the same Parquet files."""

import datetime as dt
import math
import os

import duckdb
import pytest

from stowage.plans import calls, drivers, flight_tables, flights, integrity, orders, profile, schedule, trainers, weblogs

CASES = [
    (flights.carrier_month_delays_job, flights.CARRIER_MONTH_DELAYS_SQL),
    (flights.route_delay_summary_job, flights.ROUTE_DELAY_SUMMARY_SQL),
    (flights.airport_daily_departures_job, flights.AIRPORT_DAILY_DEPARTURES_SQL),
    (flights.delay_cause_totals_job, flights.DELAY_CAUSE_TOTALS_SQL),
    (flights.tail_number_utilization_job, flights.TAIL_NUMBER_UTILIZATION_SQL),
    (flights.hub_reachability_legs_job, flights.HUB_REACHABILITY_LEGS_SQL),
    (flights.flight_distance_square_job, flights.FLIGHT_DISTANCE_SQUARE_SQL),
    (drivers.driver_totals_job, drivers.DRIVER_TOTALS_SQL),
    (drivers.driver_risk_summary_job, drivers.DRIVER_RISK_SUMMARY_SQL),
    (drivers.route_abnormal_counts_job, drivers.ROUTE_ABNORMAL_COUNTS_SQL),
    (drivers.events_with_drivers_job, drivers.EVENTS_WITH_DRIVERS_SQL),
    (drivers.drivers_left_timesheet_job, drivers.DRIVERS_LEFT_TIMESHEET_SQL),
    (drivers.timesheet_sums_job, drivers.TIMESHEET_SUMS_SQL),
    (drivers.timesheet_distinct_job, drivers.TIMESHEET_DISTINCT_SQL),
    (calls.call_report_job, calls.CALL_REPORT_SQL),
    (calls.client_call_volume_job, calls.CLIENT_CALL_VOLUME_SQL),
    (calls.topic_monthly_counts_job, calls.TOPIC_MONTHLY_COUNTS_SQL),
    (calls.calls_union_topic_calls_job, calls.CALLS_UNION_TOPIC_CALLS_SQL),
    (calls.topic_word_counts_job, calls.TOPIC_WORD_COUNTS_SQL),
    (schedule.keyed_update_job, schedule.KEYED_UPDATE_SQL),
    (schedule.unmatched_schedule_changes_job, schedule.UNMATCHED_SCHEDULE_CHANGES_SQL),
    (schedule.named_function_query_job, schedule.NAMED_FUNCTION_QUERY_SQL),
    (weblogs.parse_access_log_job, weblogs.PARSE_ACCESS_LOG_SQL),
    (weblogs.log_hits_by_address_job, weblogs.LOG_HITS_BY_ADDRESS_SQL),
    (weblogs.log_distinct_addresses_job, weblogs.LOG_DISTINCT_ADDRESSES_SQL),
    (weblogs.log_distinct_agents_job, weblogs.LOG_DISTINCT_AGENTS_SQL),
    (weblogs.log_distinct_requests_job, weblogs.LOG_DISTINCT_REQUESTS_SQL),
    (weblogs.log_distinct_visits_job, weblogs.LOG_DISTINCT_VISITS_SQL),
    (weblogs.log_status_by_hour_job, weblogs.LOG_STATUS_BY_HOUR_SQL),
    (weblogs.log_bytes_by_uri_job, weblogs.LOG_BYTES_BY_URI_SQL),
    (orders.orders_by_status_day_job, orders.ORDERS_BY_STATUS_DAY_SQL),
    (orders.customer_order_counts_job, orders.CUSTOMER_ORDER_COUNTS_SQL),
    (orders.orders_by_date_job, orders.ORDERS_BY_DATE_SQL),
    (orders.orders_text_export_job, orders.ORDERS_TEXT_EXPORT_SQL),
    (flight_tables.flights_partitioned_load_job, flight_tables.FLIGHTS_PARTITIONED_LOAD_SQL),
    (flight_tables.flights_bucket_sample_job, flight_tables.FLIGHTS_BUCKET_SAMPLE_SQL),
    (flight_tables.flights_view_query_job, flight_tables.FLIGHTS_VIEW_QUERY_SQL),
    (weblogs.log_late_events_job, weblogs.LOG_LATE_EVENTS_SQL),
    (weblogs.log_top_referrers_job, weblogs.LOG_TOP_REFERRERS_SQL),
    (trainers.cells_scan_job, trainers.CELLS_SCAN_SQL),
    (trainers.cells_to_table_job, trainers.CELLS_TO_TABLE_SQL),
    (flights.missed_connections_job, flights.MISSED_CONNECTIONS_SQL),
    (calls.repeat_contacts_job, calls.REPEAT_CONTACTS_SQL),
    (weblogs.visitor_sessions_job, weblogs.VISITOR_SESSIONS_SQL),
    (trainers.trainer_history_job, trainers.TRAINER_HISTORY_SQL),
    (integrity.warehouse_integrity_job, integrity.WAREHOUSE_INTEGRITY_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(small_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{small_dir}/{f}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, small_dir, job, sql):
    df = job(spark, small_dir)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=key)
    res = duck.execute(sql)
    assert [d[0] for d in res.description] == df.columns
    want = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=key)
    assert got == want


def test_orders_by_date_is_sorted(spark, small_dir):
    dates = [r["order_date"] for r in orders.orders_by_date_job(spark, small_dir).collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present, reverse=True) and all(d is None for d in dates[len(present):])


def test_approximate_statistics_within_bounds(spark, duck, small_dir):
    q = {r["uniquecarrier"]: r for r in flights.flight_delay_quantiles_approx_job(spark, small_dir).collect()}
    for carrier, n, values in duck.execute(
        "SELECT uniquecarrier, count(*), list(arrdelay ORDER BY arrdelay) FROM flights WHERE arrdelay IS NOT NULL GROUP BY 1"
    ).fetchall():
        assert q[carrier]["flights"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == q[carrier][col]]
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)
    tails = {r["origin"]: r["tails"] for r in flights.origin_distinct_tails_approx_job(spark, small_dir).collect()}
    for origin, exact in duck.execute("SELECT origin, count(DISTINCT tailnum) FROM flights GROUP BY 1").fetchall():
        assert abs(tails[origin] - exact) <= 0.05 * exact
    days = {r["day"].isoformat(): r["addresses"] for r in weblogs.log_distinct_addresses_daily_approx_job(spark, small_dir).collect()}
    exact = duck.execute(
        f"""SELECT CAST(timezone('UTC', {weblogs._TIME_SQL}) AS DATE)::VARCHAR AS day,
                   count(DISTINCT regexp_extract(line, '^{weblogs.LOG_LINE}$', 1)) AS n
            FROM web_log WHERE regexp_full_match(line, '{weblogs.LOG_LINE}') GROUP BY 1"""
    ).fetchall()
    assert sorted(days) == sorted(d for d, _ in exact)
    for day, n in exact:
        assert abs(days[day] - n) <= 0.05 * n


def test_column_profile(spark, small_dir, duck):
    rows = {(r["table_name"], r["column_name"]): r for r in profile.warehouse_profile_job(spark, small_dir).collect()}
    assert len({t for t, _ in rows}) == 12
    for table, column in rows:
        total, nulls, distinct = duck.execute(
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchone()
        row = rows[table, column]
        assert (row["row_count"], row["nulls"]) == (total, nulls)
        assert abs(row["distinct_values"] - distinct) <= 0.05 * distinct
    padded = "SELECT count(*) FROM calls WHERE regexp_matches(call_date, '^[\\x00-\\x20]|[\\x00-\\x20]$')"
    assert rows["calls", "call_date"]["padded"] == duck.execute(padded).fetchone()[0]
    assert rows["calls", "assc_id"]["padded"] is None
