"""Web-server access logs in common and combined format.

A line is parsed with one whole-line match: the groups are extracted in a
single regex pass (see :func:`stowage.functions.text.regex_groups`) instead
of one pass per field. Request times stay text; ``request_instant`` turns
them into instants with their own offsets, independent of the session zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions.text import matches, regex_group_array

# The access-log grammars. (?d) limits line terminators to '\n', so '.'
# and '$' behave the same as in other regex engines.
COMMON_OR_COMBINED = (
    r'(?d)^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (.+?) (\S+)" (\S+) (\S+)( "([^"]*)" "([^"]*)")?$'
)
COMBINED = r'(?d)^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (.+?) (\S+)" (\S+) (\S+) "([^"]*)" "([^"]*)"$'
COMMON_PREFIX = r'(?d)^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" (\S+) (\S+)'

FIELDS = ["addr", "logname", "user", "time", "method", "uri", "proto", "status", "bytes"]
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
PARSED_COLUMNS = FIELDS + ["referer", "agent"]


_GROUP_NAMES = FIELDS + ["tail", "referer", "agent"]


def _typed(parts: Column) -> Column:
    combined = F.get(parts, 9) != ""
    return F.when(
        parts.isNotNull(),
        F.struct(
            *[F.get(parts, i).alias(n) for i, n in enumerate(FIELDS[:7])],
            F.get(parts, 7).try_cast("int").alias("status"),
            F.get(parts, 8).try_cast("int").alias("bytes"),
            F.when(combined, F.get(parts, 10)).alias("referer"),
            F.when(combined, F.get(parts, 11)).alias("agent"),
        ),
    )


def _raw(parts: Column) -> Column:
    combined = F.get(parts, 9) != ""
    return F.when(
        parts.isNotNull(),
        F.struct(
            *[F.get(parts, i).alias(n) for i, n in enumerate(FIELDS)],
            F.when(combined, F.get(parts, 10)).alias("referer"),
            F.when(combined, F.get(parts, 11)).alias("agent"),
        ),
    )


def with_parsed_log(df: DataFrame, line: str = "line", typed: str | None = "p", raw: str | None = None) -> DataFrame:
    """Add the parsed fields of each line, matching every line once.

    ``typed`` is a struct of the eleven fields with ``status`` and ``bytes``
    as integers (``-`` and other text become NULL); ``raw`` holds the same
    fields as written. Both are NULL for a line that does not parse, and
    ``referer`` and ``agent`` are NULL for common-format lines.
    """
    tmp = "__log_groups"
    staged = df.withColumn(tmp, regex_group_array(line, COMMON_OR_COMBINED, len(_GROUP_NAMES)))
    parts = F.col(tmp)
    if typed:
        staged = staged.withColumn(typed, _typed(parts))
    if raw:
        staged = staged.withColumn(raw, _raw(parts))
    return staged.drop(tmp)


def parse_line(line: str | Column = "line") -> Column:
    """The typed fields of one line as a column expression.

    Reading several fields of this column repeats the match per field;
    prefer :func:`with_parsed_log` on DataFrames.
    """
    return _typed(regex_group_array(line, COMMON_OR_COMBINED, len(_GROUP_NAMES)))


def parse_access_log(log: DataFrame, line: str = "line", keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Typed columns for every line that parses; other lines are dropped."""
    parsed = with_parsed_log(log, line).select(*keep, "p")
    return parsed.where(F.col("p").isNotNull()).select(*keep, *[F.col("p")[c].alias(c) for c in PARSED_COLUMNS])


def reject_reason(line: str | Column = "line") -> Column:
    """A short reason why a line is not an access-log entry."""
    c = F.col(line) if isinstance(line, str) else line
    return (
        F.when(F.trim(c) == "", F.lit("empty line"))
        .when(~c.contains('"'), F.lit("no quoted request"))
        .when(F.size(F.split(c, '"')) % 2 == 0, F.lit("unbalanced quotes (truncated line)"))
        .when(~c.rlike(r"\[[^\]]+\]"), F.lit("no bracketed time"))
        .otherwise(F.lit("does not match the common or combined format"))
    )


def rejected_lines(log: DataFrame, line: str = "line") -> DataFrame:
    """Lines that match neither format, unchanged, with a reason."""
    bad = F.coalesce(~matches(line, COMMON_OR_COMBINED), F.lit(True))
    return log.where(bad).withColumn("reason", reject_reason(line))


def request_instant(time_text: str | Column) -> Column:
    """The request time text (``dd/MMM/yyyy:HH:mm:ss Z``) as an instant."""
    c = F.col(time_text) if isinstance(time_text, str) else time_text
    return F.try_to_timestamp(c, F.lit(TIME_FORMAT))


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def request_prefix_address(line: str | Column = "line") -> Column:
    """Client address of a line that begins with a common-format entry; NULL otherwise."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.rlike(COMMON_PREFIX), F.regexp_extract(c, COMMON_PREFIX, 1))


def split_field(line: str | Column, sep: str, index: int) -> Column:
    """Piece ``index`` (from 0) of the line cut at every ``sep``; NULL if there are fewer pieces."""
    c = F.col(line) if isinstance(line, str) else line
    if index == 0:
        return F.substring_index(c, sep, 1)
    return F.get(F.split(c, re.escape(sep)), index)
