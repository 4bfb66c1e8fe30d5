"""Batch analytics over the raw web-server access log.

The feed replays some events (same id and line, later arrival); queries that
count events remove replays with one shuffle on ``event_id``, which is
evenly spread even though one client address sends about a tenth of lines.
Per-address counts rely on partial aggregation to absorb that address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stowage.functions.text import regex_group_array
from stowage.operators.sinks import write_delimited
from stowage.operators.tables import create_table, overwrite_partitions
from stowage.sources.access_log import (
    COMBINED,
    PARSED_COLUMNS,
    reject_reason,
    rejected_lines,
    request_instant,
    request_prefix_address,
    split_field,
    utc_date,
    utc_hour,
    with_parsed_log,
)
from stowage.session import read_table, work_dir


def _web_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_log")


def request_events(log: DataFrame, *fields: str) -> DataFrame:
    """The named fields of each event id once, as in its earliest arrival; events that don't parse are left out.

    Lines are parsed before replays are dropped, so only these fields are shuffled.
    Arrivals at the same instant are told apart by the fields.
    """
    parsed = with_parsed_log(log.select("event_id", "received_at", "line"))
    wanted = F.when(F.col("p").isNotNull(), F.struct(*[F.col("p")[c].alias(c) for c in fields]))
    first = parsed.groupBy("event_id").agg(F.min(F.struct("received_at", wanted.alias("p"))).alias("first"))
    return first.where(F.col("first.p").isNotNull()).select("event_id", "first.p.*")


# --- parse with rejects ------------------------------------------------------------------

# The access-log patterns as DuckDB reads them, for the reference SQL of the jobs.
LOG_LINE = r'(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (.+?) (\S+)" (\S+) (\S+)( "([^"]*)" "([^"]*)")?'
LOG_LINE_START = r'(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" (\S+) (\S+)'
REFERER_AND_AGENT = r'\S+ \S+ \S+ \[[^\]]+\] "\S+ .+? \S+" \S+ \S+ "([^"]*)" "([^"]*)"'

PARSE_ACCESS_LOG_SQL = f"""
SELECT event_id,
  regexp_extract(line, '^{LOG_LINE}$', 1) AS addr,
  regexp_extract(line, '^{LOG_LINE}$', 2) AS logname,
  regexp_extract(line, '^{LOG_LINE}$', 3) AS "user",
  regexp_extract(line, '^{LOG_LINE}$', 4) AS time,
  regexp_extract(line, '^{LOG_LINE}$', 5) AS method,
  regexp_extract(line, '^{LOG_LINE}$', 6) AS uri,
  regexp_extract(line, '^{LOG_LINE}$', 7) AS proto,
  TRY_CAST(regexp_extract(line, '^{LOG_LINE}$', 8) AS INTEGER) AS status,
  TRY_CAST(regexp_extract(line, '^{LOG_LINE}$', 9) AS INTEGER) AS bytes,
  CASE WHEN regexp_full_match(line, '{REFERER_AND_AGENT}') THEN regexp_extract(line, '^{REFERER_AND_AGENT}$', 1) END AS referer,
  CASE WHEN regexp_full_match(line, '{REFERER_AND_AGENT}') THEN regexp_extract(line, '^{REFERER_AND_AGENT}$', 2) END AS agent
FROM web_log WHERE regexp_full_match(line, '{LOG_LINE}')
"""


def parse_access_log_to(log: DataFrame, output_path: str) -> DataFrame:
    """Parse every line once and write parsed rows and rejects side by side.

    Both outcomes go to one Parquet dataset partitioned by ``outcome`` in a
    single pass over the log; the parsed rows are read back from it.
    """
    rows = with_parsed_log(log.select("event_id", "received_at", "line")).select(
        F.when(F.col("p").isNull(), F.lit("rejected")).otherwise(F.lit("parsed")).alias("outcome"),
        "event_id",
        F.when(F.col("p").isNull(), F.col("received_at")).alias("received_at"),
        F.when(F.col("p").isNull(), F.col("line")).alias("line"),
        F.when(F.col("p").isNull(), reject_reason("line")).alias("reason"),
        *[F.col("p")[c].alias(c) for c in PARSED_COLUMNS],
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(output_path)
    back = log.sparkSession.read.parquet(output_path)
    return back.where(F.col("outcome") == "parsed").select("event_id", *PARSED_COLUMNS)


def read_rejects(spark: SparkSession, output_path: str) -> DataFrame:
    return (
        spark.read.parquet(output_path)
        .where(F.col("outcome") == "rejected")
        .select("event_id", "received_at", "line", "reason")
    )


def parse_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log_to(_web_log(spark, data_dir), work_dir(spark, "parsed_log"))



def log_rejected_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_lines(_web_log(spark, data_dir)).select("event_id", "received_at", "line", "reason")


# --- counts ------------------------------------------------------------------------------

LOG_HITS_BY_ADDRESS_SQL = f"""
SELECT regexp_extract(line, '^{LOG_LINE_START}', 1) AS addr, count(*)::BIGINT AS hits
FROM web_log WHERE regexp_matches(line, '^{LOG_LINE_START}')
GROUP BY 1
"""


def log_hits_by_address(log: DataFrame) -> DataFrame:
    """Request lines per client address, replays included."""
    return (
        log.select(request_prefix_address("line").alias("addr"))
        .where(F.col("addr").isNotNull())
        .groupBy("addr")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def log_hits_by_address_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_hits_by_address(_web_log(spark, data_dir))


def top_referrers(log: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent referrers of combined-format lines ('-' included), ties by text."""
    groups = log.select(regex_group_array("line", COMBINED, 11).alias("g"))
    counts = (
        groups.select(F.get("g", 9).alias("referer"))
        .where(F.col("referer").isNotNull())
        .groupBy("referer")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return counts.orderBy(F.desc("hits"), F.asc("referer")).limit(k)


LOG_TOP_REFERRERS_SQL = f"""
SELECT regexp_extract(line, '^{REFERER_AND_AGENT}$', 1) AS referer, count(*)::BIGINT AS hits
FROM web_log WHERE regexp_full_match(line, '{REFERER_AND_AGENT}')
GROUP BY 1 ORDER BY hits DESC, referer LIMIT 10
"""


def log_top_referrers_to(log: DataFrame, output_path: str, k: int = 10) -> DataFrame:
    """Write the top referrers as tab-separated text (replacing earlier output) and return them."""
    counts = top_referrers(log, k)
    top = log.sparkSession.createDataFrame(counts.collect(), counts.schema)  # k rows
    write_delimited(top, output_path, "\t", files=1)
    return top


def log_top_referrers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_top_referrers_to(_web_log(spark, data_dir), work_dir(spark, "top_referrers"))


# --- distinct fields ---------------------------------------------------------------------------


def distinct_field(log: DataFrame, sep: str, index: int) -> DataFrame:
    """Distinct values of piece ``index`` of every line cut at ``sep`` (NULL once if missing)."""
    return log.select(split_field("line", sep, index).alias("field")).distinct()


LOG_DISTINCT_ADDRESSES_SQL = "SELECT DISTINCT split_part(line, '-', 1) AS field FROM web_log"
LOG_DISTINCT_AGENTS_SQL = "SELECT DISTINCT string_split(line, '\"')[6] AS field FROM web_log"
LOG_DISTINCT_REQUESTS_SQL = "SELECT DISTINCT string_split(line, '\"')[2] AS field FROM web_log"
LOG_DISTINCT_VISITS_SQL = "SELECT DISTINCT split_part(line, '\"', 1) AS field FROM web_log"


def log_distinct_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_field(_web_log(spark, data_dir), "-", 0)


def log_distinct_agents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_field(_web_log(spark, data_dir), '"', 5)


def log_distinct_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_field(_web_log(spark, data_dir), '"', 1)


def log_distinct_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_field(_web_log(spark, data_dir), '"', 0)


# --- time-based ----------------------------------------------------------------------------------

_TIME_SQL = f"strptime(regexp_extract(line, '^{LOG_LINE}$', 4), '%d/%b/%Y:%H:%M:%S %z')"

LOG_STATUS_BY_HOUR_SQL = f"""
WITH f AS (SELECT event_id, line FROM web_log
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, line) = 1),
e AS (SELECT * FROM f WHERE regexp_full_match(line, '{LOG_LINE}'))
SELECT date_trunc('hour', timezone('UTC', {_TIME_SQL})) AS hour,
       TRY_CAST(regexp_extract(line, '^{LOG_LINE}$', 8) AS INTEGER) AS status,
       count(*)::BIGINT AS requests,
       coalesce(sum(TRY_CAST(regexp_extract(line, '^{LOG_LINE}$', 9) AS INTEGER)), 0)::BIGINT AS bytes
FROM e GROUP BY 1, 2
"""


def log_status_by_hour(log: DataFrame) -> DataFrame:
    """Distinct request events and bytes per UTC hour of request time and status."""
    events = request_events(log, "time", "status", "bytes")
    return (
        events.select(utc_hour(request_instant("time")).alias("hour"), "status", "bytes")
        .groupBy("hour", "status")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def log_status_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_status_by_hour(_web_log(spark, data_dir))


LOG_BYTES_BY_URI_SQL = f"""
WITH f AS (SELECT event_id, line FROM web_log
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, line) = 1),
e AS (SELECT * FROM f WHERE regexp_full_match(line, '{LOG_LINE}'))
SELECT split_part(regexp_extract(line, '^{LOG_LINE}$', 6), '?', 1) AS path,
       count(*)::BIGINT AS requests,
       coalesce(sum(TRY_CAST(regexp_extract(line, '^{LOG_LINE}$', 9) AS INTEGER)), 0)::BIGINT AS bytes
FROM e GROUP BY 1
"""


def log_bytes_by_uri(log: DataFrame) -> DataFrame:
    """Distinct request events and bytes per request path (URI up to the first '?')."""
    events = request_events(log, "uri", "bytes")
    return (
        events.select(F.substring_index("uri", "?", 1).alias("path"), "bytes")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def log_bytes_by_uri_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_bytes_by_uri(_web_log(spark, data_dir))


LOG_LATE_EVENTS_SQL = f"""
WITH t AS (SELECT event_id, received_at, {_TIME_SQL} AS request_time FROM web_log
           WHERE regexp_full_match(line, '{LOG_LINE}'))
SELECT event_id, request_time, received_at,
       ((epoch_us(received_at) - epoch_us(request_time)) // 1000000)::BIGINT AS lag_seconds
FROM t WHERE epoch_us(received_at) - epoch_us(request_time) > 3600000000
"""


def log_late_events(log: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Rows that arrived more than ``max_lag_seconds`` after their request time, replays included."""
    p = with_parsed_log(log.select("event_id", "received_at", "line")).where(F.col("p").isNotNull())
    t = p.select("event_id", request_instant(F.col("p")["time"]).alias("request_time"), "received_at")
    lag_micros = F.unix_micros("received_at") - F.unix_micros("request_time")
    return t.where(lag_micros > max_lag_seconds * 1_000_000).select(
        "event_id",
        "request_time",
        "received_at",
        F.floor(lag_micros / 1_000_000).cast("bigint").alias("lag_seconds"),
    )


def log_late_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_late_events(_web_log(spark, data_dir))


def log_distinct_addresses_daily_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses per UTC day of request (HyperLogLog++)."""
    p = with_parsed_log(log.select("line")).where(F.col("p").isNotNull())
    return (
        p.select(utc_date(request_instant(F.col("p")["time"])).alias("day"), F.col("p")["addr"].alias("addr"))
        .groupBy("day")
        .agg(F.approx_count_distinct("addr", rsd).alias("addresses"))
    )


def log_distinct_addresses_daily_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_distinct_addresses_daily_approx(_web_log(spark, data_dir))


# --- visits ----------------------------------------------------------------------------------

VISITOR_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT event_id, line FROM web_log WHERE regexp_full_match(line, '{LOG_LINE}')),
t AS (SELECT regexp_extract(line, '^{LOG_LINE}$', 1) AS addr, {_TIME_SQL} AS moment,
             regexp_extract(line, '^{LOG_LINE}$', 9) AS size FROM r),
s AS (SELECT *, epoch(moment) - epoch(lag(moment) OVER (PARTITION BY addr ORDER BY moment)) > 1800 AS fresh FROM t),
n AS (SELECT *, sum(CASE WHEN fresh THEN 1 ELSE 0 END) OVER (PARTITION BY addr ORDER BY moment) AS visit FROM s)
SELECT addr, min(moment) AS started_at, max(moment) AS ended_at, count(*)::BIGINT AS requests,
       coalesce(sum(CASE WHEN regexp_full_match(size, '[0-9]+') THEN size::BIGINT END), 0)::BIGINT AS bytes
FROM n GROUP BY addr, visit
"""


def timed_requests(log: DataFrame) -> DataFrame:
    """Lines that parse and have a valid time, with the raw fields in ``g`` and the time as ``at``."""
    parsed = with_parsed_log(log, typed=None, raw="g")
    return parsed.withColumn("at", request_instant(F.col("g.time"))).where(F.col("at").isNotNull())


def visitor_sessions(log: DataFrame, silence: int = 1800) -> DataFrame:
    """Requests of each client address grouped into visits parted by more than ``silence`` seconds.

    Requests in one slot of that length always belong together, so they are summed
    first. An address then has at most a row for each slot, however busy it is, when
    its visits are put together in time order.
    """
    size = F.when(F.col("g.bytes").rlike(r"\A[0-9]+\z"), F.col("g.bytes").try_cast("long"))
    requests = timed_requests(log.select("event_id", "line")).select(
        "event_id", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"),
        F.col("g.addr").alias("addr"), F.unix_seconds("at").alias("at"), size.alias("size"),
    ).distinct()
    slots = requests.groupBy("addr", F.floor(F.col("at") / silence).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")
    )
    in_order = Window.partitionBy("addr").orderBy("slot")
    fresh = F.when(F.col("first") - F.lag("last").over(in_order) > silence, 1).otherwise(0)
    return (
        slots.withColumn("fresh", fresh).withColumn("visit", F.sum("fresh").over(in_order))
        .groupBy("addr", "visit")
        .agg(F.timestamp_seconds(F.min("first")).alias("started_at"), F.timestamp_seconds(F.max("last")).alias("ended_at"),
             F.sum("n").alias("requests"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"))
        .drop("visit")
    )


def visitor_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_sessions(_web_log(spark, data_dir))


# --- archive ---------------------------------------------------------------------------------

ARCHIVE_SCHEMA = "event_id long, line string, first_received timestamp, request_day date"


def add_to_archive(spark: SparkSession, table: str, delivery: DataFrame) -> None:
    """Add a delivery's requests to an archive partitioned by the UTC day of the request.

    A request is an event id with its line and is kept once, with its earliest
    arrival. Only the days that the delivery touches are read and rewritten, so late
    arrivals join their day, and loading a delivery again changes nothing. The delivery
    is parsed once, into the work folder, and its days are noted on the way.
    """
    create_table(spark, table, ARCHIVE_SCHEMA, partitioned_by=["request_day"])
    new = timed_requests(delivery.select("event_id", "received_at", "line")).select(
        "event_id", "line", F.col("received_at").alias("first_received"), utc_date(F.col("at")).alias("request_day")
    )
    arrived, touched = work_dir(spark, "archive_delivery"), Observation()
    new.observe(touched, F.collect_set("request_day").alias("days")).write.parquet(arrived)
    merged = (
        spark.table(table).where(F.col("request_day").isin(touched.get["days"])).select(*new.columns)
        .union(spark.read.schema(new.schema).parquet(arrived))
        .groupBy("request_day", "event_id", "line").agg(F.min("first_received").alias("first_received"))
    )
    staged = work_dir(spark, "archive_days")  # the days read are about to be replaced
    merged.write.parquet(staged)
    overwrite_partitions(spark, table, spark.read.schema(merged.schema).parquet(staged), ["request_day"])
