"""Audited loads of catalog tables from files and from a remote database.

Every load writes its rows before it replaces a table, counting them with an
observed metric during that write (no second pass); only then does the
target switch to the new rows. A failure before the switch leaves the
target's old rows in place. Each load appends one status record.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.tables import append_rows, create_table, replace_rows
from stowage.sources.delimited import read_delimited
from stowage.sources.remote import RemoteDatabase

LOG = logging.getLogger(__name__)
STATUS_SCHEMA = "process string, step string, target string, row_count bigint, started_at timestamp, status string"
STATUS_COLUMNS = [c.split()[0] for c in STATUS_SCHEMA.split(", ")]
SUCCEEDED, FAILED = "C", "F"


def create_status_table(spark: SparkSession, table: str) -> str:
    return create_table(spark, table, STATUS_SCHEMA)


def _record(spark: SparkSession, status_table: str, rows: list[tuple]) -> DataFrame:
    status = spark.createDataFrame(rows, STATUS_SCHEMA)
    append_rows(spark, status_table, status)
    return status


def load_with_audit(
    spark: SparkSession,
    df: DataFrame,
    target_table: str,
    status_table: str,
    process: str,
    step: str = "load",
) -> DataFrame:
    """Replace ``target_table``'s rows with ``df`` and append a status record; return the record.

    On failure the status is 'F' with 0 rows and the target keeps its rows.
    """
    started = dt.datetime.now(dt.timezone.utc)
    try:
        n = replace_rows(spark, target_table, df)
        row = (process, step, target_table, n, started, SUCCEEDED)
    except Exception:
        LOG.exception("%s: loading %s failed", process, target_table)
        row = (process, step, target_table, 0, started, FAILED)
    return _record(spark, status_table, [row])


def audited_file_load(
    spark: SparkSession,
    files: str | list[str],
    schema: str,
    target_table: str,
    status_table: str,
    sep: str = ",",
) -> DataFrame:
    """Load delimited files into an existing catalog table with an audit record."""
    create_status_table(spark, status_table)
    return load_with_audit(spark, read_delimited(spark, files, schema, sep), target_table, status_table, "audited_load")


def append_delimited(spark: SparkSession, table: str, files: str | list[str], schema: str, sep: str) -> DataFrame:
    """Append a delimited file's rows to an existing table, matching columns by name."""
    append_rows(spark, table, read_delimited(spark, files, schema, sep))
    return spark.table(table)


# --- manifest-driven refresh ------------------------------------------------------------------

MANIFEST_SCHEMA = "target_table string, source_table string, source_schema string, column_list string"


def read_manifest(spark: SparkSession, path: str) -> list[dict[str, str]]:
    """Entries ``target~source~schema~columns`` in file order (a small control file)."""
    lines = spark.read.text(path).where(F.trim("value") != "").collect()
    entries = []
    for r in lines:
        parts = (r["value"].split("~") + ["", "", "", ""])[:4]
        entries.append(dict(zip(["target_table", "source_table", "source_schema", "column_list"], parts)))
    return entries


def refresh_from_manifest(
    spark: SparkSession,
    remote: RemoteDatabase,
    manifest_path: str,
    status_table: str,
    process: str = "manifest_refresh",
) -> DataFrame:
    """Reload each manifest entry's target from the remote database, in order.

    Each import is written (and counted) before the target switches to it
    (see :func:`stowage.operators.tables.replace_rows`), so the definition is kept and a failed
    import leaves the old rows. The run stops at the first failure; every
    attempted entry appends a status row, and this run's rows are returned.
    """
    create_status_table(spark, status_table)
    rows: list[tuple] = []
    for entry in read_manifest(spark, manifest_path):
        started = dt.datetime.now(dt.timezone.utc)
        target = entry["target_table"]
        try:
            columns = [c.strip() for c in entry["column_list"].split(",") if c.strip()]
            imported = remote.read(entry["source_table"], columns=columns or None, schema=entry["source_schema"] or None)
            n = replace_rows(spark, target, imported)
            rows.append((process, "import", target, n, started, SUCCEEDED))
        except Exception:
            LOG.exception("%s: importing %s failed", process, target)
            rows.append((process, "import", target, 0, started, FAILED))
            break
    return _record(spark, status_table, rows)
