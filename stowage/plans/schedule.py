"""Keyed updates of the job schedule from a change file.

Parquet tables take no row-level UPDATE, so an update is a left join of the
target to the prepared changes that produces a new full snapshot in a
separate directory; the target is never rewritten in place.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stowage.functions.text import reformat_date, strip
from stowage.operators.sinks import NULL_STRING_TOKEN, write_delimited
from stowage.sources.delimited import read_delimited_lines
from stowage.session import read_table, work_dir

CHANGE_SCHEMA = (
    "upd string, client_id int, job_id string, schedule_date string, schedule_time string, "
    "type_code string, time_code string, time_code_new string, client_comments string"
)
TARGET_COLUMNS = [
    "client_id",
    "schedule_date",
    "job_id",
    "type_code",
    "type_short_desc",
    "type_long_desc",
    "schedule_time",
    "run_date",
    "run_time",
    "time_code",
    "source_code",
    "load_date",
    "mm_id",
    "yy_id",
    "yy_mm_id",
    "client_comments",
]
APPLY_MARKER = "01-update"
NEW_CODE = "Y"


def prepare_changes(changes: DataFrame) -> DataFrame:
    """Trim every text field, render dates as yyyy-MM-dd and keep applicable distinct changes.

    A change applies when its marker is exactly '01-update' and its new code
    exactly 'Y' after trimming. The distinct covers the comment too, so two
    comments for one key stay two changes. A date that cannot be read
    becomes NULL and so matches nothing.
    """
    trimmed = changes.select(
        *[
            strip(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in changes.schema.fields
        ]
    )
    return (
        trimmed.where((F.col("upd") == APPLY_MARKER) & (F.col("time_code_new") == NEW_CODE))
        .select(
            "job_id",
            reformat_date("schedule_date", "M/d/yyyy", "yyyy-MM-dd").alias("schedule_date"),
            "time_code_new",
            "client_comments",
        )
        .distinct()
    )


def apply_updates(target: DataFrame, changes: DataFrame, on_conflict: str = "keep") -> DataFrame:
    """New snapshot of ``target`` with the prepared changes applied.

    The target's untrimmed date and job id are the key (the client is not),
    so a padded job id never matches. A matched row takes code 'Y' and the
    change's comment unless that is NULL. Several distinct changes for one key
    give one row each; with ``on_conflict="error"`` a target row that matches
    several changes fails the job instead.
    """
    prepared = changes.select(
        F.col("job_id").alias("c_job_id"),
        F.col("schedule_date").alias("c_schedule_date"),
        F.col("time_code_new").alias("c_time_code_new"),
        F.col("client_comments").alias("c_client_comments"),
    )
    if on_conflict == "error":
        keys = ["c_job_id", "c_schedule_date"]
        per_key = prepared.groupBy(*keys).agg(F.count(F.lit(1)).alias("_changes"))
        conflict = F.raise_error(F.concat(F.lit("several changes for job "), F.col("c_job_id")))
        prepared = (
            prepared.join(per_key, keys, "left")
            .withColumn("c_time_code_new", F.when(F.col("_changes") > 1, conflict).otherwise(F.col("c_time_code_new")))
            .drop("_changes")
        )
    elif on_conflict != "keep":
        raise ValueError("on_conflict must be 'keep' or 'error'")
    joined = target.join(
        prepared,
        (target["schedule_date"] == prepared["c_schedule_date"]) & (target["job_id"] == prepared["c_job_id"]),
        "left",
    )
    matched = F.col("c_job_id").isNotNull()
    out = {c: F.col(c) for c in TARGET_COLUMNS}
    for c in ("job_id", "type_code", "run_date", "run_time"):
        out[c] = strip(c)
    out["time_code"] = F.when(matched, F.col("c_time_code_new")).otherwise(strip("time_code"))
    out["client_comments"] = F.when(matched, F.coalesce("c_client_comments", "client_comments")).otherwise(
        F.col("client_comments")
    )
    return joined.select(*[out[c].alias(c) for c in TARGET_COLUMNS])


def keyed_update(
    target: DataFrame,
    changes: DataFrame,
    output_path: str,
    rejects_path: str | None = None,
) -> DataFrame:
    """Apply a change file to the target and write the snapshot as '~'-delimited text.

    NULL text is written as \\N so that the snapshot reads back exactly; the
    returned DataFrame reads the written files instead of recomputing the
    join. Changes whose date cannot be read are set aside to ``rejects_path``.
    """
    if rejects_path is not None:
        unreadable = changes.where(
            F.col("schedule_date").isNotNull()
            & reformat_date(strip("schedule_date"), "M/d/yyyy", "yyyy-MM-dd").isNull()
        )
        write_delimited(unreadable, rejects_path, "~")
    snapshot = apply_updates(target, prepare_changes(changes))
    write_delimited(snapshot, output_path, "~", null_string=NULL_STRING_TOKEN)
    return read_delimited_lines(target.sparkSession, output_path, snapshot.schema, "~", null_string=NULL_STRING_TOKEN)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change file with its declared nine-column schema."""
    return read_table(spark, data_dir, "schedule_changes").select(
        *[F.col(f.split()[0]).cast(f.split()[1]) for f in CHANGE_SCHEMA.split(", ")]
    )


def keyed_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "keyed_update")
    return keyed_update(
        read_table(spark, data_dir, "job_schedule"), read_changes(spark, data_dir), f"{out}/snapshot", f"{out}/rejects"
    )


_TRIM = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

PREPARED_CHANGES_SQL = f"""
SELECT DISTINCT {_TRIM.format(c='job_id')} AS job_id,
       strftime(try_strptime({_TRIM.format(c='schedule_date')}, '%m/%d/%Y'), '%Y-%m-%d') AS schedule_date,
       {_TRIM.format(c='time_code_new')} AS time_code_new,
       {_TRIM.format(c='client_comments')} AS client_comments
FROM schedule_changes
WHERE {_TRIM.format(c='upd')} = '01-update' AND {_TRIM.format(c='time_code_new')} = 'Y'
"""

KEYED_UPDATE_SQL = f"""
WITH c AS ({PREPARED_CHANGES_SQL})
SELECT t.client_id, t.schedule_date, {_TRIM.format(c='t.job_id')} AS job_id, {_TRIM.format(c='t.type_code')} AS type_code,
       t.type_short_desc, t.type_long_desc, t.schedule_time, {_TRIM.format(c='t.run_date')} AS run_date,
       {_TRIM.format(c='t.run_time')} AS run_time,
       CASE WHEN c.job_id IS NOT NULL THEN c.time_code_new ELSE {_TRIM.format(c='t.time_code')} END AS time_code,
       t.source_code, t.load_date, t.mm_id, t.yy_id, t.yy_mm_id,
       CASE WHEN c.job_id IS NOT NULL THEN coalesce(c.client_comments, t.client_comments) ELSE t.client_comments END AS client_comments
FROM job_schedule t LEFT JOIN c ON t.schedule_date = c.schedule_date AND t.job_id = c.job_id
"""

UNMATCHED_SCHEDULE_CHANGES_SQL = f"""
WITH c AS ({PREPARED_CHANGES_SQL})
SELECT c.job_id, c.schedule_date, c.time_code_new, c.client_comments FROM c
WHERE NOT EXISTS (SELECT 1 FROM job_schedule t WHERE t.schedule_date = c.schedule_date AND t.job_id = c.job_id)
"""


def unmatched_schedule_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Applicable distinct changes that match no target row (unreadable dates included).

    The target is reduced to its distinct keys first, so a key repeated in
    many target rows costs one partial-aggregate row per task.
    """
    prepared = prepare_changes(changes)
    keys = target.select("schedule_date", "job_id").distinct()
    return prepared.join(keys, ["schedule_date", "job_id"], "left_anti").select(
        "job_id", "schedule_date", "time_code_new", "client_comments"
    )


def unmatched_schedule_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_schedule_changes(read_table(spark, data_dir, "job_schedule"), read_changes(spark, data_dir))


# --- named user function ---------------------------------------------------------------------


@F.pandas_udf(StringType())
def strip_padding(values: pd.Series) -> pd.Series:
    """Strip every character up to U+0020 from both ends (Arrow-batched); NULL stays NULL."""
    return values.str.replace(r"^[\x00-\x20]+|[\x00-\x20]+$", "", regex=True)


STRIP_FUNCTION_NAME = "strip_padding"


def register_functions(spark: SparkSession) -> None:
    """Make the library's user functions callable by name from SQL."""
    spark.udf.register(STRIP_FUNCTION_NAME, strip_padding)


NAMED_FUNCTION_QUERY_SQL = f"""
SELECT {_TRIM.format(c='upd')} AS upd_clean, {_TRIM.format(c='job_id')} AS job_id_clean FROM schedule_changes
"""


def named_function_query(spark: SparkSession, changes: DataFrame) -> DataFrame:
    """Call the registered strip function by name from SQL on the change file."""
    register_functions(spark)
    return spark.sql(
        f"SELECT {STRIP_FUNCTION_NAME}(upd) AS upd_clean, {STRIP_FUNCTION_NAME}(job_id) AS job_id_clean FROM {{changes}}",
        changes=changes,
    )


def named_function_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_function_query(spark, read_changes(spark, data_dir))
