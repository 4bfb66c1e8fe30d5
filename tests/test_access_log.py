
from stowage.plans.weblogs import distinct_field, log_hits_by_address, request_events, top_referrers
from stowage.sources.access_log import parse_access_log, rejected_lines

# Made-up log lines: a common line with no size, a combined line, a URI with
# spaces, an IPv6 address with a zone, a truncated line and junk.
LINES = [
    (1, '192.0.2.7 - - [03/Feb/2024:08:15:00 +0100] "GET /a HTTP/1.1" 304 -'),
    (2, '192.0.2.8 - - [03/Feb/2024:08:15:02 +0100] "GET /b HTTP/1.1" 200 512 "https://example.org/" "probe/1.0 (test)"'),
    (3, '192.0.2.8 - - [03/Feb/2024:08:15:03 +0000] "GET /c d e HTTP/1.1" 404 10 "-" "x"'),
    (4, 'fe80::1%eth0 - - [03/Feb/2024:09:00:00 -0500] "POST /p HTTP/1.1" 500 7'),
    (5, '192.0.2.9 - - [03/Feb/2024:08:15:00 +0100] "GET /a HTT'),
    (6, "garbage"),
]


def log_df(spark, rows=LINES):
    return spark.createDataFrame(
        [(i, None, line) for i, line in rows], "event_id long, received_at timestamp, line string"
    )


def test_parse_fields(spark):
    got = {r["event_id"]: r for r in parse_access_log(log_df(spark)).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["bytes"] is None and got[1]["status"] == 304 and got[1]["referer"] is None
    assert got[2]["referer"] == "https://example.org/" and got[2]["agent"] == "probe/1.0 (test)"
    assert got[3]["uri"] == "/c d e"
    assert got[4]["addr"] == "fe80::1%eth0" and got[4]["time"] == "03/Feb/2024:09:00:00 -0500"


def test_rejects_and_prefix_counts(spark):
    reasons = {r["event_id"]: r["reason"] for r in rejected_lines(log_df(spark)).collect()}
    assert set(reasons) == {5, 6}
    assert reasons[5] == "unbalanced quotes (truncated line)" and reasons[6] == "no quoted request"
    hits = {r["addr"]: r["hits"] for r in log_hits_by_address(log_df(spark)).collect()}
    assert hits == {"192.0.2.7": 1, "192.0.2.8": 1, "fe80::1%eth0": 1}


def test_split_fields(spark):
    f5 = {r["field"] for r in distinct_field(log_df(spark), '"', 5).collect()}
    assert f5 == {"probe/1.0 (test)", "x", None}
    f1 = {r["field"] for r in distinct_field(log_df(spark), '"', 1).collect()}
    assert "GET /b HTTP/1.1" in f1 and None in f1
    f0 = {r["field"] for r in distinct_field(log_df(spark), "-", 0).collect()}
    assert "192.0.2.7 " in f0 and "garbage" in f0 and "fe80::1%eth0 " in f0


def test_first_arrival_and_top_k(spark):
    import datetime as dt

    t = dt.datetime(2024, 2, 3, 10)
    line = 'h - - [03/Feb/2024:08:15:02 +0100] "GET {} HTTP/1.1" 200 1'
    rows = spark.createDataFrame(
        [(1, t + dt.timedelta(hours=5), line.format("late")), (1, t, line.format("early")), (2, t, line.format("only")),
         (3, t, "junk"), (3, t + dt.timedelta(hours=1), line.format("after junk"))],
        "event_id long, received_at timestamp, line string",
    )
    got = {r["event_id"]: (r["uri"], r["bytes"]) for r in request_events(rows, "uri", "bytes").collect()}
    assert got == {1: ("early", 1), 2: ("only", 1)}
    combined = [(i, f'h - - [03/Feb/2024:08:15:02 +0100] "GET / HTTP/1.1" 200 1 "{ref}" "a"') for i, ref in enumerate("aabbbc-")]
    top = top_referrers(log_df(spark, combined), k=2).collect()
    assert [(r["referer"], r["hits"]) for r in top] == [("b", 3), ("a", 2)]


def test_parsed_and_rejected_written_together(spark, tmp_dir):
    from stowage.plans.weblogs import parse_access_log_to, read_rejects

    out = f"{tmp_dir}/parsed"
    parsed = {r["event_id"] for r in parse_access_log_to(log_df(spark), out).collect()}
    rejects = {r["event_id"]: r["line"] for r in read_rejects(spark, out).collect()}
    assert parsed == {1, 2, 3, 4} and set(rejects) == {5, 6}
    assert rejects[6] == "garbage"
