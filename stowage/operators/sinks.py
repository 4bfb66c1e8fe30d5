"""Writers for delimited text and plain text files.

Spark's CSV writer quotes, trims and rewrites empty strings, so delimited
text is rendered with ``concat_ws`` over columns whose NULLs were replaced
by tokens first. A value that holds the delimiter or a line break could not
be read back, so it fails the write from inside the same projection: no
second pass over the data, and the file commit protocol leaves no output
behind from a failed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stowage.operators.folders import replace_folder

NULL_STRING_TOKEN = r"\N"


def delimited_lines(
    df: DataFrame,
    sep: str,
    null_string: str = "",
    null_other: str = "",
    column: str = "value",
) -> DataFrame:
    """Render each row as one line of ``sep``-joined fields.

    Text columns use ``null_string`` for NULL and every other column
    ``null_other``; numbers are written in plain decimal. One check on the
    joined line (exactly ``columns - 1`` separators and no line break)
    catches any value holding the delimiter or a line break and fails the
    job; checking each column separately costs several times more.
    """
    if not sep:
        raise ValueError("the delimiter must not be empty")
    if sep in null_string or sep in null_other:
        raise ValueError("a NULL token must not contain the delimiter")
    fields = []
    for field in df.schema.fields:
        token = null_string if isinstance(field.dataType, StringType) else null_other
        fields.append(F.coalesce(F.col(field.name).cast("string"), F.lit(token)))
    joined = df.select(F.concat_ws(sep, *fields).alias(column))
    line = F.col(column)
    separators = (F.length(line) - F.length(F.replace(line, F.lit(sep), F.lit("")))) / len(sep)
    bad = (separators != len(fields) - 1) | (F.instr(line, "\n") > 0) | (F.instr(line, "\r") > 0)
    message = F.concat(F.lit("a value holds the delimiter or a line break: "), F.substring(line, 1, 200))
    return joined.select(F.when(bad, F.raise_error(message)).otherwise(line).alias(column))


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str,
    null_string: str = "",
    null_other: str = "",
    mode: str = "overwrite",
    files: int | None = None,
) -> None:
    """Write ``df`` as unquoted delimited text; by default replaces earlier output.

    Earlier output stays readable until all of the new one is written, also if the
    write fails (see :func:`stowage.operators.folders.replace_folder`).
    ``files`` fixes the number of output files (by a shuffle, not by
    collapsing the upstream work into few tasks).
    """
    lines = delimited_lines(df, sep, null_string, null_other)
    if files is not None:
        lines = lines.repartition(files)
    if mode == "overwrite":
        replace_folder(df.sparkSession, path, lambda folder: lines.write.mode("overwrite").text(folder))
    else:
        lines.write.mode(mode).text(path)


def append_text_files(df: DataFrame, column: str, path: str, files: int) -> None:
    """Append one text column to ``path`` as exactly ``files`` new files.

    Rows are spread round-robin over ``files`` partitions, so every new file
    is non-empty as long as there are at least that many rows; files already
    at the path are kept.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    df.select(F.col(column).cast("string").alias("value")).repartition(files).write.mode("append").text(path)
