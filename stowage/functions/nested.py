"""Decoding of arrays, maps and structs packed into delimited text.

Item, entry and member separators are single characters; map keys are split
from values by another. An empty field is an empty collection, the token
``\\N`` is NULL, the first of repeated map keys wins, struct members are
positional and a member that does not fit its type is NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = r"\N"


def _regex_literal(ch: str) -> str:
    return re.escape(ch)


def null_if_token(c: Column, token: str = NULL_TOKEN) -> Column:
    return F.when(c != F.lit(token), c)


def decode_array(field: Column, item_sep: str = "$") -> Column:
    """``a$b$c`` to an array of strings; '' gives an empty array."""
    return F.when(field == NULL_TOKEN, F.lit(None)).when(
        field == "", F.array().cast("array<string>")
    ).otherwise(F.split(field, _regex_literal(item_sep)))


def decode_map(field: Column, value_type: str = "int", entry_sep: str = "$", key_sep: str = "#") -> Column:
    """``k#v$k2#v2`` to a map; the first of repeated keys wins.

    ``map_from_entries`` rejects repeated keys, so entries whose key already
    occurred earlier are dropped with a positional filter first.
    """
    entries = F.split(field, _regex_literal(entry_sep))
    pairs = F.transform(
        entries,
        lambda e: F.struct(
            F.get(F.split(e, _regex_literal(key_sep), 2), 0).alias("key"),
            F.get(F.split(e, _regex_literal(key_sep), 2), 1).try_cast(value_type).alias("value"),
        ),
    )
    keys = F.transform(pairs, lambda p: p["key"])
    first_only = F.filter(pairs, lambda p, i: F.array_position(keys, p["key"]) == i + 1)
    decoded = F.map_from_entries(first_only)
    empty = F.create_map().cast(f"map<string,{value_type}>")
    return F.when(field == NULL_TOKEN, F.lit(None)).when(field == "", empty).otherwise(decoded)


def decode_struct(field: Column, members: list[tuple[str, str]], member_sep: str = "$") -> Column:
    """Positional members to a struct; missing members and bad values are NULL."""
    parts = F.split(field, _regex_literal(member_sep))
    values = []
    for i, (name, dtype) in enumerate(members):
        raw = null_if_token(F.get(parts, i))
        values.append((raw if dtype == "string" else raw.try_cast(dtype)).alias(name))
    return F.when(field == NULL_TOKEN, F.lit(None)).otherwise(F.struct(*values))
