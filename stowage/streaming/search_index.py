"""A search index of the live log that stays compact while the feed grows.

The index has two folders of Parquet files, partitioned by the day on which events first
arrived: ``postings`` with each event's (field, term) pairs, and ``terms`` with the number
of events for each pair. Every micro-batch adds small files. Once a day has many of them,
they are merged into few large ones that are sorted by field and term. Days that get no
more events are never touched again.

All postings of an event lie in one day. A search therefore asks the small terms folder
first, reads only the days that have all terms, and begins with the rarest one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.folders import exists
from stowage.sources.access_log import utc_date, with_parsed_log
from stowage.streaming.feeds import WEB_LOG_SCHEMA, await_all, read_feed
from stowage.streaming.logs import normalise_term, postings_array, state_on_disk

TERM = ["field", "term"]
SCHEMAS = {
    "postings": "field string, term string, event_id bigint, batch bigint, day date",
    "terms": "field string, term string, events bigint, batch bigint, day date",
}
MOST_SMALL_FILES = 8
ROWS_PER_FILE = 1_000_000


def first_arrivals(stream: DataFrame) -> DataFrame:
    """The row of each event id that arrived first; of rows that arrived together, the one with the smallest line.

    Each micro-batch is first brought down to one row for an event id, so that it doesn't
    matter which of its rows the deduplication sees first. Only the ids stay in the state.
    """

    def first_of_each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            rows = pa.Table.from_batches(held)
            order = pc.sort_indices(rows, [("received_at", "ascending"), ("line", "ascending")])
            ranked = pa.table({"event_id": rows["event_id"].take(order), "rank": np.arange(len(order))})
            first = order.take(ranked.group_by("event_id").aggregate([("rank", "min")])["rank_min"])
            kept = np.zeros(len(order), dtype=bool)
            kept[first.to_numpy()] = True
            yield from rows.filter(pa.array(kept)).to_batches()

    rows = stream.select("event_id", "received_at", "line").repartition("event_id")
    return rows.mapInArrow(first_of_each, WEB_LOG_SCHEMA).dropDuplicates(["event_id"])


def read_index(spark: SparkSession, index: str, part: str) -> DataFrame:
    """The ``postings`` or ``terms`` of an index."""
    return spark.read.schema(SCHEMAS[part]).parquet(f"{index}/{part}")


def merge_small_files(spark: SparkSession, index: str, days: list, most: int = MOST_SMALL_FILES) -> list:
    """Merge the files of those ``days`` that have files of more than ``most`` single micro-batches; returns these days.

    A day's old files stay readable until its new ones are complete.
    """
    postings = read_index(spark, index, "postings").where(F.col("day").isin(days))
    files = postings.groupBy("day", F.col("_metadata.file_path").alias("file"))
    files = files.agg(F.min("batch").alias("batch"), F.max("batch").alias("last")).where("batch = last")
    days = [r["day"] for r in files.groupBy("day").agg(F.count_distinct("batch").alias("n")).where(F.col("n") > most).collect()]
    if days:
        for part, order in (("terms", TERM), ("postings", [*TERM, "event_id"])):
            rows = read_index(spark, index, part).where(F.col("day").isin(days))
            if part == "terms":
                rows = rows.groupBy("day", *TERM).agg(F.sum("events").alias("events"), F.max("batch").alias("batch"))
            rows = rows.repartitionByRange("day", *order).sortWithinPartitions("day", *order)
            writer = rows.write.mode("overwrite").partitionBy("day").option("partitionOverwriteMode", "dynamic")
            writer.option("parquet.bloom.filter.enabled#term", "true").parquet(f"{index}/{part}")
    return days


def add_events(events: DataFrame, index: str, batch_id: int, rows_per_file: int = ROWS_PER_FILE) -> list:
    """Add log events that the index doesn't have yet and return the days they arrived on.

    A day gets one file, or several written at once where it has more than ``rows_per_file`` postings.
    What is there of this micro-batch, from a run that stopped before it was done, is not added again.
    """
    spark = events.sparkSession
    parsed = with_parsed_log(events, typed=None, raw="g")
    # Through explode, the filters below can't be moved to the lines, where each would match them anew.
    parsed = parsed.select("event_id", utc_date(F.col("received_at")).alias("day"), F.explode(F.array("g")).alias("g"))
    parsed = parsed.where(F.col("g").isNotNull()).select("event_id", "day", postings_array(F.col("g")).alias("terms"))
    postings = parsed.select("event_id", "day", F.inline("terms"), F.lit(batch_id).cast("long").alias("batch")).persist()
    terms = postings.groupBy(*TERM, "day", "batch").agg(F.count(F.lit(1)).alias("events"))
    try:
        sizes = {r["day"]: r["count"] for r in postings.groupBy("day").count().collect()}
        days, files = list(sizes), -(-max(sizes.values(), default=0) // rows_per_file)
        for part, rows in (("postings", postings), ("terms", terms)):
            path = f"{index}/{part}"
            present = exists(spark, path) and not read_index(spark, index, part).where(
                F.col("day").isin(days) & (F.col("batch") == batch_id)
            ).isEmpty()
            if days and not present:
                rows = rows.repartition(files * len(days), "day", F.pmod(F.xxhash64(*TERM), F.lit(files)))
                rows.write.mode("append").partitionBy("day").parquet(path)
    finally:
        postings.unpersist()
    return days


def index_events(
    spark: SparkSession, feed: str, index: str, checkpoint: str, most_small_files: int = MOST_SMALL_FILES,
    files_per_batch: int | None = None,
) -> None:
    """Add what has arrived in ``feed`` since the last run to the index, merging small files in between."""

    def add(batch: DataFrame, batch_id: int) -> None:
        days = add_events(batch, index, batch_id)
        if days:
            merge_small_files(spark, index, days, most_small_files)

    stream = first_arrivals(read_feed(spark, feed, WEB_LOG_SCHEMA, files_per_batch))
    with state_on_disk(spark):
        query = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    await_all(query)


def term_counts(spark: SparkSession, index: str) -> DataFrame:
    """(field, term, events): the number of events for each term."""
    return read_index(spark, index, "terms").groupBy(*TERM).agg(F.sum("events").alias("events"))


def find_events(spark: SparkSession, index: str, terms: list[tuple[str, str]]) -> DataFrame:
    """The event_id of each event that has all of the given (field, term) pairs."""
    wanted = sorted({(field, normalise_term(field, term)) for field, term in terms})
    if not wanted:
        raise ValueError("give at least one term")
    is_term = {(f, t): (F.col("field") == f) & (F.col("term") == t) for f, t in wanted}
    known = read_index(spark, index, "terms").where(functools.reduce(lambda a, b: a | b, is_term.values()))
    known = known.groupBy(*TERM).agg(F.sum("events").alias("events"), F.collect_set("day").alias("days")).collect()
    days = set.intersection(*(set(r["days"]) for r in known)) if len(known) == len(wanted) else set()
    postings = read_index(spark, index, "postings").where(F.col("day").isin(sorted(days)) if days else F.lit(False))
    rarest, *others = sorted(known, key=lambda r: r["events"]) if days else [wanted[0]]
    found = postings.where(is_term[rarest[0], rarest[1]]).select("event_id")
    if others:
        low, high = found.agg(F.min("event_id"), F.max("event_id")).first()
        postings = postings.where(F.col("event_id").between(low, high))  # files are sorted by it within a term
    for other in others:
        found = found.join(postings.where(is_term[other[0], other[1]]).select("event_id"), "event_id", "left_semi")
    return found
