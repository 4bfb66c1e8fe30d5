"""The compact search index against plain counting, over many small arrivals."""

import datetime as dt
import glob
import random

import pytest

from stowage.streaming import search_index

ARRIVALS = 7


def test_a_search_reads_only_days_with_all_terms(spark, tmp_dir):
    day = lambda d: dt.date(2024, 2, d)
    postings = [("uri", "rare", 5, 0, day(2))] + [("uri", "common", i, 0, day(1 + i % 3)) for i in range(30)]
    terms = [("uri", "rare", 1, 0, day(2))] + [("uri", "common", 10, 0, day(d)) for d in (1, 2, 3)]
    for part, rows in (("postings", postings), ("terms", terms)):
        spark.createDataFrame(rows, search_index.SCHEMAS[part]).write.partitionBy("day").parquet(f"{tmp_dir}/{part}")
    found = search_index.find_events(spark, tmp_dir, [("uri", "common"), ("uri", "rare")])
    plan = found._jdf.queryExecution().toString()
    assert [r["event_id"] for r in found.collect()] == []  # event 5 is a common one of the third day
    assert "day#" in plan and "2024-02-02" in plan and "2024-02-01" not in plan
