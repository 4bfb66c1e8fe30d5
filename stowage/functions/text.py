"""Column expressions for cleaning and reading text.

All of these are native Spark expressions, so they run inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character from U+0000 through U+0020 (controls and the space) counts
# as padding; Spark's own trim() only removes spaces, so tabs would survive.
_PADDING = r"[\x00-\x20]"
_LEADING_OR_TRAILING_PADDING = rf"\A{_PADDING}+|{_PADDING}+\z"

# Separators used when splitting text into words: space, tab, double quote,
# comma, parentheses and asterisk.
WORD_SEPARATORS = r'[ \t",()*]+'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove every character up to U+0020 from both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), _LEADING_OR_TRAILING_PADDING, "")


def matches(c: str | Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern``.

    ``rlike`` finds substrings and ``$`` accepts a final newline, so the
    pattern is anchored with ``\\A`` and ``\\z``. A NULL value yields NULL,
    which a filter treats as false, also under ``~``.
    """
    return _col(c).rlike(rf"\A(?:{pattern})\z")


def regex_group_array(c: str | Column, pattern: str, groups: int) -> Column:
    """All groups of one whole-string match as an array of strings; NULL when no match.

    The groups are joined with a control character by one ``regexp_replace``
    and split again, instead of one ``regexp_extract`` per group; only values that
    hold that character themselves take the slower way. A group
    that did not take part in the match comes back as ''. Select this into
    its own column before reading several groups from it, so that the match
    runs once per row.
    """
    sep = "\u0001"
    anchored = rf"\A(?:{pattern})\z"
    replacement = sep.join(f"${i}" for i in range(1, groups + 1))
    joined = F.split(F.regexp_replace(_col(c), anchored, replacement), sep)
    one_by_one = F.array(*[F.regexp_extract(_col(c), anchored, i) for i in range(1, groups + 1)])
    return F.when(_col(c).rlike(anchored), F.when(_col(c).contains(sep), one_by_one).otherwise(joined))


def regex_groups(c: str | Column, pattern: str, names: list[str]) -> Column:
    """All groups of one whole-string match as a struct of strings; NULL when no match."""
    parts = regex_group_array(c, pattern, len(names))
    return F.when(parts.isNotNull(), F.struct(*[F.get(parts, i).alias(n) for i, n in enumerate(names)]))


def with_regex_groups(df: DataFrame, c: str | Column, pattern: str, names: list[str], into: str) -> DataFrame:
    """Add a struct column ``into`` holding the groups, matching each row once.

    The group array is projected first and the struct built from it in a
    second projection; the optimizer keeps the two apart because the array
    is not cheap and is read several times.
    """
    tmp = f"__{into}_groups"
    staged = df.withColumn(tmp, regex_group_array(c, pattern, len(names)))
    parts = F.col(tmp)
    fields = F.struct(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])
    return staged.withColumn(into, F.when(parts.isNotNull(), fields)).drop(tmp)


def tokenize(c: str | Column) -> Column:
    """Split text into its non-empty words; NULL text gives NULL."""
    return F.array_remove(F.split(_col(c), WORD_SEPARATORS), "")


def read_date(c: str | Column, fmt: str) -> Column:
    """Parse text with a datetime pattern; unreadable text gives NULL."""
    return F.try_to_date(_col(c), fmt)


def reformat_date(c: str | Column, read_fmt: str, write_fmt: str) -> Column:
    """Read text as a date in one pattern and render it in another."""
    return F.date_format(read_date(c, read_fmt), write_fmt)


def whole_number(c: str | Column) -> Column:
    """The value as a long when, after trimming spaces, it is a whole number."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("long"))


def valid_iso_month(c: str | Column) -> Column:
    """First seven characters (yyyy-MM) of trimmed text that is a valid yyyy-MM-dd date."""
    t = strip(c)
    ok = t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & read_date(t, "yyyy-MM-dd").isNotNull()
    return F.when(ok, F.substring(t, 1, 7))
