from stowage.plans.calls import call_report
from stowage.plans.schedule import TARGET_COLUMNS, apply_updates, named_function_query, prepare_changes

CHANGE_SCHEMA = (
    "upd string, client_id int, job_id string, schedule_date string, schedule_time string, "
    "type_code string, time_code string, time_code_new string, client_comments string"
)
TARGET_SCHEMA = ", ".join(f"{c} {'int' if c in ('client_id', 'mm_id', 'yy_id', 'yy_mm_id') else 'string'}" for c in TARGET_COLUMNS)


def target_row(job, date="2019-01-05", code="N", comment="old"):
    values = {c: "x" for c in TARGET_COLUMNS}
    values.update(client_id=1, mm_id=1, yy_id=2019, yy_mm_id=201901, job_id=job, schedule_date=date, time_code=code, client_comments=comment)
    return tuple(values[c] for c in TARGET_COLUMNS)


def change(job, comment, upd="01-update", new=" Y ", date="1/5/2019"):
    return (upd, 9, job, date, "10:00", "T", "N", new, comment)


def test_keyed_update_cases(spark):
    # Made-up schedule rows and change records, one key per case.
    targets = [
        target_row("J0"), target_row("J1"), target_row("J2"), target_row("J3"), target_row("J4"),
        target_row("J5"), target_row("J6 "), target_row("J7"), target_row("J8"),
    ]
    changes = [
        change("J1", "new"), change("J2", "new"), change("J2", "new"), change("J3", None), change("J4", "   "),
        change("J5", "a"), change("J5", "b"), change("J6", "new"), change("J7", "new", upd="02-insert"),
        change("J8", "new", new="y"), change("J9", "orphan"), change("J0", "bad date", date="13/45/2019"),
    ]
    t = spark.createDataFrame(targets, TARGET_SCHEMA)
    c = spark.createDataFrame(changes, CHANGE_SCHEMA)
    out = [(r["job_id"], r["time_code"], r["client_comments"]) for r in apply_updates(t, prepare_changes(c)).collect()]
    assert sorted(out) == sorted(
        [
            ("J0", "N", "old"), ("J1", "Y", "new"), ("J2", "Y", "new"), ("J3", "Y", "old"), ("J4", "Y", ""),
            ("J5", "Y", "a"), ("J5", "Y", "b"), ("J6", "N", "old"), ("J7", "N", "old"), ("J8", "N", "old"),
        ]
    )


def test_named_function(spark):
    c = spark.createDataFrame([change("\tJ1 ", None, upd=" 01-update")] + [(None,) * 9], CHANGE_SCHEMA)
    views = spark.catalog.listTables()
    got = named_function_query(spark, c).collect()
    assert spark.catalog.listTables() == views
    assert [(r["upd_clean"], r["job_id_clean"]) for r in got] == [("01-update", "J1"), (None, None)]


def test_call_report_rules(spark):
    calls_schema = "call_id long, clnt_id long, call_date string, call_beg_tm string, assc_id long"
    # Made-up calls: both ends of the period, a padded date on the last day, a NULL date, other years.
    calls = spark.createDataFrame(
        [
            (1, 10, "2018-03-01", " 09:00:00", 5),
            (2, 10, "2018-05-31", "08:00:00", 5),
            (3, 10, "2018-05-31 ", "08:00:00", 5),
            (4, 20, "2018-04-01", "07:00:00", 6),
            (5, 10, None, "07:00:00", 6),
            (6, 30, "2019-04-01", "07:00:00", 6),
        ],
        calls_schema,
    )
    topics = spark.createDataFrame(
        [
            (1, 10, "2018-03-01", "x", 5, 100, " Billing\t", None),
            (2, 10, "2018-05-31", "x", 5, 101, "Card", "lost card "),
            (2, 10, "2018-05-31", "x", 5, 102, "Card", "stolen"),
            (3, 10, "2018-05-31", "x", 5, 103, "Card", "x"),
            (4, 20, "2018-04-02", "x", 6, 104, "Other", "y"),
        ],
        calls_schema + ", call_topic_id long, call_topic_description string, call_subtopic_description string",
    )
    clients = spark.createDataFrame([(10, "A", "s"), (10, "A2", "s"), (20, "B", None)], "clnt_id long, clnt_name string, segment string")
    rows = call_report(calls, topics, clients, "2018-03-01", "2018-05-31").collect()
    got = sorted((r["call_id"], r["call_topic_id"], r["call_date"], r["call_beg_tm"], r["call_topic_description"]) for r in rows)
    assert got == sorted(
        [
            (1, 100, "03/01/2018", "09:00:00", "Billing"), (1, 100, "03/01/2018", "09:00:00", "Billing"),
            (2, 101, "05/31/2018", "08:00:00", "Card"), (2, 101, "05/31/2018", "08:00:00", "Card"),
            (2, 102, "05/31/2018", "08:00:00", "Card"), (2, 102, "05/31/2018", "08:00:00", "Card"),
            (4, 104, "04/01/2018", "07:00:00", "Other"),
        ]
    )
    assert [r["call_date"] for r in rows] == sorted(r["call_date"] for r in rows)
    assert all(r["alias1"] == "Inbound" for r in rows)


def test_call_report_keeps_its_order_over_several_files(spark, tmp_dir):
    from stowage.plans import calls

    rows = [(i, 1, f"2018-03-{i % 28 + 1:02d}", f"{i % 24:02d}:00:00", i) for i in range(400)]
    columns = "call_id long, clnt_id long, call_date string, call_beg_tm string, assc_id long"
    topics = [(*r, 1, "topic", "word " * (r[0] % 50)) for r in rows]
    spark.createDataFrame(rows, columns).createOrReplaceTempView("r_calls")
    more = columns + ", call_topic_id long, call_topic_description string, call_subtopic_description string"
    spark.createDataFrame(topics, more).createOrReplaceTempView("r_topics")
    spark.createDataFrame([(1,)], "clnt_id long").createOrReplaceTempView("r_clients")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report = calls.call_report_to_file(
            spark, "r_calls", "r_topics", "r_clients", "2018-03-01", "2018-03-31", "yyyy-MM-dd", f"{tmp_dir}/report"
        )
        found = [(r["call_date"], r["call_beg_tm"], r["assc_id"]) for r in report.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        for view in ("r_calls", "r_topics", "r_clients"):
            spark.catalog.dropTempView(view)
    assert len(found) == 400 and found == sorted(found)


def test_conflicting_changes_can_fail_the_update(spark):
    import pytest

    t = spark.createDataFrame([target_row("J5")], TARGET_SCHEMA)
    two = spark.createDataFrame([change("J5", "a"), change("J5", "b")], CHANGE_SCHEMA)
    with pytest.raises(Exception):
        apply_updates(t, prepare_changes(two), on_conflict="error").collect()
    one = spark.createDataFrame([change("J5", "a"), change("J5", "a")], CHANGE_SCHEMA)
    assert [r["client_comments"] for r in apply_updates(t, prepare_changes(one), on_conflict="error").collect()] == ["a"]
