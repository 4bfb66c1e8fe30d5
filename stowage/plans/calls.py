"""Call-centre reporting over inbound calls, their topics and the client list.

The period filter runs on both inputs before the join, so only the period's
rows are shuffled; the client list is joined to the calls first as a key-only
relation, so calls of other clients aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.functions.text import read_date, reformat_date, strip, tokenize, valid_iso_month
from stowage.operators.relational import union_by_position
from stowage.operators.sinks import NULL_STRING_TOKEN, write_delimited
from stowage.sources.delimited import read_delimited_lines
from stowage.session import read_table, register_parquet_table, scratch_database, table_path, work_dir

CALL_COLUMNS = ["call_id", "clnt_id", "call_date", "call_beg_tm", "assc_id"]
REPORT_COLUMNS = [
    "clnt_id",
    "alias1",
    "call_id",
    "call_date",
    "call_beg_tm",
    "assc_id",
    "call_topic_id",
    "call_topic_description",
    "call_subtopic_description",
]

REPORT_ORDER = ["call_date", "call_beg_tm", "assc_id"]


def call_report(
    calls: DataFrame,
    topics: DataFrame,
    clients: DataFrame,
    from_dt: str,
    thru_dt: str,
    date_fmt: str = "yyyy-MM-dd",
) -> DataFrame:
    """A period's inbound calls with their topics, for the listed clients, in report order.

    The period test compares the untrimmed date text, so it is a date range
    only for a sortable format and a padded date can fall outside it. Calls
    and topics join on client and call only; a client listed twice repeats
    its rows. Rows sort on the rendered MM/dd/yyyy text, as the report does.
    """
    in_period_calls = calls.where(F.col("call_date").between(from_dt, thru_dt)).select(
        "clnt_id",
        F.lit("Inbound").alias("alias1"),
        "call_id",
        reformat_date(strip("call_date"), date_fmt, "MM/dd/yyyy").alias("call_date"),
        strip("call_beg_tm").alias("call_beg_tm"),
        "assc_id",
    )
    in_period_topics = topics.where(F.col("call_date").between(from_dt, thru_dt)).select(
        "clnt_id",
        "call_id",
        "call_topic_id",
        strip("call_topic_description").alias("call_topic_description"),
        strip("call_subtopic_description").alias("call_subtopic_description"),
    )
    listed = in_period_calls.join(clients.select("clnt_id"), "clnt_id")
    return listed.join(in_period_topics, ["clnt_id", "call_id"]).select(*REPORT_COLUMNS).orderBy(*REPORT_ORDER)


def call_report_to_file(
    spark: SparkSession,
    calls_table: str,
    topics_table: str,
    clients_table: str,
    from_dt: str,
    thru_dt: str,
    date_fmt: str,
    output_path: str,
) -> DataFrame:
    """Read the three inputs as catalog tables, write the report as '~'-delimited text
    (replacing earlier output) and return the report rows read back from it.

    NULL text is written as \\N so the rows read back exactly; reading the
    file back is far cheaper than running the joins a second time. Part files are
    read in any order, so the rows are sorted again.
    """
    report = call_report(
        spark.table(calls_table), spark.table(topics_table), spark.table(clients_table), from_dt, thru_dt, date_fmt
    )
    write_delimited(report, output_path, "~", null_string=NULL_STRING_TOKEN)
    return read_delimited_lines(spark, output_path, report.schema, "~", null_string=NULL_STRING_TOKEN).orderBy(*REPORT_ORDER)


def call_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = scratch_database(spark, "calls")
    names = [register_parquet_table(spark, db, n, table_path(data_dir, n)) for n in ("calls", "call_topics", "call_clients")]
    return call_report_to_file(spark, *names, "2018-03-01", "2018-05-31", "yyyy-MM-dd", work_dir(spark, "call_report"))


CALL_REPORT_SQL = """
WITH a AS (
  SELECT clnt_id, 'Inbound' AS alias1, call_id,
         strftime(try_strptime(regexp_replace(call_date, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '%Y-%m-%d'), '%m/%d/%Y') AS call_date,
         regexp_replace(call_beg_tm, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS call_beg_tm, assc_id
  FROM calls WHERE call_date BETWEEN '2018-03-01' AND '2018-05-31'),
b AS (
  SELECT clnt_id, call_id, call_topic_id,
         regexp_replace(call_topic_description, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS call_topic_description,
         regexp_replace(call_subtopic_description, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS call_subtopic_description
  FROM call_topics WHERE call_date BETWEEN '2018-03-01' AND '2018-05-31')
SELECT a.clnt_id, a.alias1, a.call_id, a.call_date, a.call_beg_tm, a.assc_id,
       b.call_topic_id, b.call_topic_description, b.call_subtopic_description
FROM a JOIN b ON a.clnt_id = b.clnt_id AND a.call_id = b.call_id
JOIN call_clients c ON a.clnt_id = c.clnt_id
"""


# --- volumes -------------------------------------------------------------------------------

CLIENT_CALL_VOLUME_SQL = """
WITH c AS (SELECT call_id, clnt_id, regexp_replace(call_date, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS d FROM calls),
m AS (SELECT call_id, clnt_id, substr(d, 1, 7) AS month FROM c
      WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL)
SELECT m.clnt_id, m.month, count(DISTINCT m.call_id)::BIGINT AS calls
FROM m WHERE m.clnt_id IN (SELECT clnt_id FROM call_clients)
GROUP BY m.clnt_id, m.month
"""


def client_call_volume(calls: DataFrame, clients: DataFrame) -> DataFrame:
    """Distinct calls per listed client and month; repeated client rows do not multiply."""
    listed = clients.select("clnt_id").distinct()
    dated = calls.select("clnt_id", "call_id", valid_iso_month("call_date").alias("month")).where(
        F.col("month").isNotNull()
    )
    return (
        dated.join(listed, "clnt_id", "left_semi")
        .groupBy("clnt_id", "month")
        .agg(F.countDistinct("call_id").alias("calls"))
    )


def client_call_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_call_volume(read_table(spark, data_dir, "calls"), read_table(spark, data_dir, "call_clients"))


TOPIC_MONTHLY_COUNTS_SQL = """
WITH t AS (SELECT call_id,
                  regexp_replace(call_topic_description, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS topic,
                  regexp_replace(call_date, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS d
           FROM call_topics)
SELECT topic, substr(d, 1, 7) AS month, count(DISTINCT call_id)::BIGINT AS calls
FROM t WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
GROUP BY topic, substr(d, 1, 7)
"""


def topic_monthly_counts(topics: DataFrame) -> DataFrame:
    """Distinct calls per trimmed topic description and month."""
    return (
        topics.select(
            strip("call_topic_description").alias("topic"),
            valid_iso_month("call_date").alias("month"),
            "call_id",
        )
        .where(F.col("month").isNotNull())
        .groupBy("topic", "month")
        .agg(F.countDistinct("call_id").alias("calls"))
    )


def topic_monthly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_monthly_counts(read_table(spark, data_dir, "call_topics"))


CALLS_UNION_TOPIC_CALLS_SQL = """
SELECT call_id, clnt_id, call_date, call_beg_tm, assc_id FROM calls
UNION ALL
SELECT call_id, clnt_id, call_date, call_beg_tm, assc_id FROM call_topics
"""


def calls_union_topic_calls(calls: DataFrame, topics: DataFrame) -> DataFrame:
    """Calls followed by the first five columns of the topics, by position."""
    return union_by_position(calls.select(*CALL_COLUMNS), topics.select(*topics.columns[:5]))


def calls_union_topic_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls_union_topic_calls(read_table(spark, data_dir, "calls"), read_table(spark, data_dir, "call_topics"))


TOPIC_WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS occurrences
FROM (SELECT unnest(regexp_split_to_array(call_subtopic_description, '[ \\t",()*]+')) AS word
      FROM call_topics WHERE call_subtopic_description IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""


def topic_word_counts(topics: DataFrame) -> DataFrame:
    """Occurrences of each word of the subtopic descriptions, case kept."""
    words = topics.select(F.explode(tokenize("call_subtopic_description")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def topic_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_word_counts(read_table(spark, data_dir, "call_topics"))


REPEAT_CONTACTS_SQL = """
WITH c AS (SELECT DISTINCT call_id, clnt_id,
                  regexp_replace(call_date, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS day,
                  regexp_replace(call_beg_tm, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS start FROM calls),
t AS (SELECT DISTINCT call_id, regexp_replace(call_topic_description, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS topic
      FROM call_topics),
k AS (SELECT t.topic, c.*, strptime(day, '%Y-%m-%d')::DATE AS d FROM c JOIN t USING (call_id)
      WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL)
SELECT topic, substr(day, 1, 7) AS month, count(*)::BIGINT AS contacts,
       count(*) FILTER (EXISTS (SELECT 1 FROM k e WHERE e.clnt_id = k.clnt_id AND e.topic = k.topic
                                AND (e.d, e.start) < (k.d, k.start) AND k.d - e.d <= 7))::BIGINT AS repeats
FROM k GROUP BY 1, 2
"""


def repeat_contacts(calls: DataFrame, topics: DataFrame, days: int = 7) -> DataFrame:
    """Contacts per topic and month, and how many came within ``days`` days of the client's last one on that topic.

    A contact is a call and one of its topics. Contacts of a client that began at the
    same time are counted together, so the one before in time order decides for all.
    """
    dated = calls.select(
        "call_id", "clnt_id", valid_iso_month("call_date").alias("month"),
        read_date(strip("call_date"), "yyyy-MM-dd").alias("day"), strip("call_beg_tm").alias("start"),
    ).where(F.col("month").isNotNull()).distinct()
    known = topics.select("call_id", strip("call_topic_description").alias("topic")).distinct()
    contacts = dated.join(known, "call_id").groupBy("clnt_id", "topic", "month", "day", "start").agg(
        F.count(F.lit(1)).alias("n")
    )
    before = F.lag("day").over(Window.partitionBy("clnt_id", "topic").orderBy("day", "start"))
    repeated = F.when(F.date_diff("day", before) <= days, F.col("n")).otherwise(0)
    return (
        contacts.withColumn("repeated", repeated).groupBy("topic", "month")
        .agg(F.sum("n").alias("contacts"), F.sum("repeated").alias("repeats"))
    )


def repeat_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_contacts(read_table(spark, data_dir, "calls"), read_table(spark, data_dir, "call_topics"))
