"""Live access-log processing: routing, a searchable index and running counts.

A feed replays events (same id and line, later arrival). Each query removes
replays with streaming deduplication on ``event_id``; the ids seen live in
the state store. By default the state keeps every id, which is exact for
replays of any age; ``dedupe_horizon`` bounds the state instead by dropping
duplicates only within that event-time horizon.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowage.sources.access_log import PARSED_COLUMNS, request_prefix_address, with_parsed_log
from stowage.streaming.feeds import WEB_LOG_SCHEMA, await_all, land, read_feed

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Index fields: exact terms for these...
EXACT_FIELDS = ["addr", "method", "status"]
# ...and lower-cased words (maximal runs of Unicode letters and digits) for these.
WORD_FIELDS = ["uri", "agent"]
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def distinct_events(stream: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Each event id once, the first arrival kept."""
    if dedupe_horizon:
        return stream.withWatermark("received_at", dedupe_horizon).dropDuplicatesWithinWatermark(["event_id"])
    return stream.dropDuplicates(["event_id"])


@contextlib.contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, beyond the executors' memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def with_parsed(stream: DataFrame) -> DataFrame:
    """Adds ``p`` (typed fields) and ``g`` (the same fields as written)."""
    return with_parsed_log(stream, typed="p", raw="g")


def route_of(parsed: Column, status: Column) -> Column:
    """'rejects', 'server_errors' (5xx), 'client_errors' (4xx) or 'main'."""
    return (
        F.when(parsed.isNull(), F.lit("rejects"))
        .when(status.between(500, 599), F.lit("server_errors"))
        .when(status.between(400, 499), F.lit("client_errors"))
        .otherwise(F.lit("main"))
    )


def routed_events(stream: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """One row per event with its route and main fields (NULL for rejects)."""
    p = with_parsed(distinct_events(stream, dedupe_horizon))
    return p.select(
        "event_id",
        route_of(F.col("p"), F.col("p.status")).alias("route"),
        F.col("p.addr").alias("addr"),
        F.col("p.status").alias("status"),
        F.col("p.uri").alias("uri"),
    )


def route_stream(
    spark: SparkSession, feed: str, target: str, checkpoint: str, dedupe_horizon: str | None = None
) -> DataFrame:
    """Write each route to its own folder (``route=<name>``) and return all routed events."""
    events = routed_events(read_feed(spark, feed, WEB_LOG_SCHEMA), dedupe_horizon)
    with state_on_disk(spark):
        query = land(events, target, checkpoint, partition_by=["route"])
    await_all(query)
    return spark.read.parquet(target).select("event_id", "route", "addr", "status", "uri")


# --- index ---------------------------------------------------------------------------------


def _word_posting(field: str):
    return lambda w: F.struct(F.lit(field).alias("field"), F.lower(w).alias("term"))


def postings_array(g: Column) -> Column:
    """(field, term) postings of one event from its fields as written, each once.

    Exact terms for address, method and status (so a status such as '-' is
    indexed as it appears); lower-cased words for the URI and the agent.
    """
    exact = [F.struct(F.lit(f).alias("field"), g[f].alias("term")) for f in EXACT_FIELDS]
    words = [
        F.transform(F.regexp_extract_all(F.coalesce(g[f], F.lit("")), F.lit(WORD_PATTERN), 0), _word_posting(f))
        for f in WORD_FIELDS
    ]
    return F.array_distinct(F.filter(F.concat(F.array(*exact), *words), lambda x: x["term"].isNotNull()))


def postings_of(parsed: DataFrame) -> DataFrame:
    """(field, term, event_id) rows of parsed events (with raw fields in ``g``)."""
    return parsed.select("event_id", F.inline(postings_array(F.col("g")))).select("field", "term", "event_id")


def parsed_columns(parsed: DataFrame) -> DataFrame:
    return parsed.select("event_id", "received_at", *[F.col(f"p.{c}").alias(c) for c in PARSED_COLUMNS])


def index_stream(
    spark: SparkSession,
    feed: str,
    out: str,
    dedupe_horizon: str | None = None,
) -> dict[str, str]:
    """Keep a searchable index of the feed current; returns the folders it writes.

    - ``raw``: every received line with its event id, replays included.
    - ``parsed``: each event once, parsed in a single pass and written by
      outcome (``outcome=events`` with typed fields and postings,
      ``outcome=rejects`` with the unparsable line); this is the only query
      that keeps deduplication state.
    - ``postings``: (field, term, event_id), a folder for each field, read as a
      stream from the committed ``parsed`` output, so lines are parsed once.

    Each query has its own checkpoint under ``out``; read the results with
    :func:`index_tables`.
    """
    paths = {k: f"{out}/{k}" for k in ("raw", "parsed", "postings")}
    ck = {k: f"{out}/_checkpoints/{k}" for k in paths}
    parsed = with_parsed_log(distinct_events(read_feed(spark, feed, WEB_LOG_SCHEMA), dedupe_horizon), typed="p", raw="g")
    ok = F.col("p").isNotNull()
    rows = parsed.select(
        F.when(ok, F.lit("events")).otherwise(F.lit("rejects")).alias("outcome"),
        "event_id",
        "received_at",
        F.when(~ok, F.col("line")).alias("line"),
        *[F.col(f"p.{c}").alias(c) for c in PARSED_COLUMNS],
        F.when(ok, postings_array(F.col("g"))).alias("postings"),
    )
    with state_on_disk(spark):
        queries = [
            land(read_feed(spark, feed, WEB_LOG_SCHEMA), paths["raw"], ck["raw"]),
            land(rows, paths["parsed"], ck["parsed"], partition_by=["outcome"]),
        ]
    await_all(*queries)
    committed = read_feed(spark, paths["parsed"], _ddl(rows))
    postings = committed.where(F.col("outcome") == "events").select("event_id", F.inline("postings"))
    postings = postings.select("field", "term", "event_id")
    await_all(land(postings, paths["postings"], ck["postings"], partition_by=["field"]))
    return paths


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def index_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The index's tables: raw lines, parsed events, rejects and postings."""
    parsed = spark.read.parquet(paths["parsed"])
    return {
        "raw": spark.read.parquet(paths["raw"]),
        "events": parsed.where(F.col("outcome") == "events").select("event_id", "received_at", *PARSED_COLUMNS),
        "rejects": parsed.where(F.col("outcome") == "rejects").select("event_id", "received_at", "line"),
        "postings": spark.read.parquet(paths["postings"]).select("field", "term", "event_id"),
    }


def normalise_term(field: str, term: str) -> str:
    return term.lower() if field in WORD_FIELDS else term


def search(postings: DataFrame, events: DataFrame, terms: list[tuple[str, str]]) -> DataFrame:
    """Events whose postings hold every given (field, term); no ranking.

    Only the folders of the wanted fields are read, with the terms as a filter that
    Parquet can push down; events matching all pairs are kept by a semi join.
    """
    wanted = sorted({(f, normalise_term(f, t)) for f, t in terms})
    if not wanted:
        raise ValueError("give at least one term")
    cond = F.lit(False)
    for f, t in wanted:
        cond = cond | ((F.col("field") == f) & (F.col("term") == t))
    hits = (
        postings.where(cond)
        .groupBy("event_id")
        .agg(F.count_distinct("field", "term").alias("n"))
        .where(F.col("n") == len(wanted))
        .select("event_id")
    )
    return events.join(hits, "event_id", "left_semi").select("event_id", "addr", "uri")


# --- running counts ------------------------------------------------------------------------


def address_hits(stream: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Running count of distinct request events per client address."""
    requests = distinct_events(stream, dedupe_horizon).select(request_prefix_address("line").alias("addr"))
    return requests.where(F.col("addr").isNotNull()).groupBy("addr").agg(F.count(F.lit(1)).alias("hits"))


def keep_current_counts(counts: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Add the counts that a micro-batch changed to ``target``; read them with :func:`current_counts`.

    Each micro-batch has a folder of its own, so readers always find whole counts and
    a batch repeated after a restart replaces only itself.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, target: str) -> DataFrame:
    """The latest count of each address; counts only grow."""
    return spark.read.parquet(target).groupBy("addr").agg(F.max("hits").alias("hits"))


def hits_by_address_stream(
    spark: SparkSession, feed: str, target: str, checkpoint: str, dedupe_horizon: str | None = None
) -> DataFrame:
    counts = address_hits(read_feed(spark, feed, WEB_LOG_SCHEMA), dedupe_horizon)
    with state_on_disk(spark):
        query = keep_current_counts(counts, target, checkpoint)
    await_all(query)
    return current_counts(spark, target)
