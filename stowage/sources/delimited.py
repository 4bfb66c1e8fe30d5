"""Readers for unquoted delimited text.

The double quote is itself used as a field separator in these feeds, so
quoting is switched off. With a declared schema, short lines are padded with
NULL, extra fields are dropped, empty fields are NULL and a value that does
not fit its type is NULL (the CSV reader's permissive mode). Where blank
lines or untyped positions matter, :func:`read_positional` splits raw lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def delimited_options(sep: str, header: bool = False, null_value: str = "") -> dict[str, str]:
    """Reader options for unquoted text split by ``sep``, values kept as written."""
    return {
        "sep": sep,
        "header": "true" if header else "false",
        "quote": "",
        "escape": "\u0000",
        "nullValue": null_value,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
        "enforceSchema": "true",
    }


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType,
    sep: str = ",",
    header: bool = False,
    null_value: str = "",
) -> DataFrame:
    """Read delimited text into typed columns.

    With ``header`` the first line of every file is dropped and nothing else.
    """
    return spark.read.schema(schema).options(**delimited_options(sep, header, null_value)).csv(path)


def read_positional(spark: SparkSession, path: str | list[str], sep: str, fields: int) -> DataFrame:
    """Split every line (blank ones included) into ``fields`` untyped columns f0, f1, …

    A line with fewer pieces gives NULL for the missing positions.
    """
    parts = F.split(F.col("value"), re.escape(sep))
    return spark.read.text(path).select(*[F.get(parts, i).alias(f"f{i}") for i in range(fields)])


def read_delimited_lines(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    sep: str,
    null_string: str = "\\N",
    null_other: str = "",
) -> DataFrame:
    """Exact inverse of :func:`stowage.operators.sinks.write_delimited`.

    Text fields equal to ``null_string`` and other fields equal to
    ``null_other`` are NULL; every other text value, the empty string
    included, comes back unchanged, which the CSV reader cannot promise.
    """
    parts = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if field.dataType.simpleString() == "string":
            cols.append(F.when(raw != null_string, raw).alias(field.name))
        else:
            cols.append(F.when(raw != null_other, raw).try_cast(field.dataType).alias(field.name))
    return spark.read.text(path).select(*cols)
