"""Delimited text whose fields hold arrays, maps and structs.

Fields split on one character; inside a field, array items, map entries and
struct members split on a second, and map keys split from values on a
third (see :mod:`stowage.functions.nested` for the decoding rules).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.nested import decode_array, decode_map, decode_struct, null_if_token

# A field is (name, kind, detail): kind "scalar" with a type, "array" (of
# strings), "map" with the value type, or "struct" with [(member, type)].
Field = tuple[str, str, object]


def decode_fields(lines: DataFrame, fields: list[Field], sep: str = ",", item_sep: str = "$", key_sep: str = "#", column: str = "value") -> DataFrame:
    """Decode each line into typed, possibly nested, columns."""
    parts = F.split(F.col(column), re.escape(sep))
    out: list[Column] = []
    for i, (name, kind, detail) in enumerate(fields):
        raw = F.coalesce(F.get(parts, i), F.lit(""))
        if kind == "scalar":
            value = null_if_token(F.get(parts, i))
            out.append((value if detail == "string" else value.try_cast(str(detail))).alias(name))
        elif kind == "array":
            out.append(decode_array(raw, item_sep).alias(name))
        elif kind == "map":
            out.append(decode_map(raw, str(detail), item_sep, key_sep).alias(name))
        elif kind == "struct":
            out.append(decode_struct(raw, list(detail), item_sep).alias(name))
        else:
            raise ValueError(f"unknown field kind {kind}")
    return lines.select(*out)


def read_nested_text(spark: SparkSession, path: str | list[str], fields: list[Field], **separators: str) -> DataFrame:
    return decode_fields(spark.read.text(path), fields, **separators)


# The layout of the employee-style nested records: id, name, salary, a list
# of subjects, a map of deductions and an address struct.
PERSON_FIELDS: list[Field] = [
    ("id", "scalar", "int"),
    ("name", "scalar", "string"),
    ("sal", "scalar", "bigint"),
    ("sub", "array", None),
    ("dud", "map", "int"),
    ("addr", "struct", [("city", "string"), ("state", "string"), ("pin", "bigint")]),
]


def nested_field_values(df: DataFrame, index: int = 2, keys: tuple[str, str] = ("plan", "epf")) -> DataFrame:
    """An array element by zero-based index, two map values by key and a struct field.

    Out-of-range indexes and absent keys give NULL instead of an error.
    """
    return df.select(
        "id",
        F.get("sub", index).alias(f"sub_{index}"),
        F.try_element_at("dud", F.lit(keys[0])).alias(f"dud_{keys[0]}"),
        F.try_element_at("dud", F.lit(keys[1])).alias(f"dud_{keys[1]}"),
        F.col("addr.city").alias("addr_city"),
    )
