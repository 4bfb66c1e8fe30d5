"""Replacing personal data by values that depend on a secret only, so that equal values stay equal.

Numbers go through a keyed permutation (a Feistel network): different numbers always
get different replacements, without a table of those given out. Texts become digits of
a keyed hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6


def _keyed_hash(secret: str, *parts: Column) -> Column:
    """64 hexadecimal digits; the secret stands on both sides of what is hashed."""
    return F.sha2(F.concat_ws("\x1f", F.lit(secret), *parts, F.lit(secret)), 256)


def _number(digits: Column, start: int, length: int) -> Column:
    return F.conv(F.substring(digits, start, length), 16, 10).cast("long")


def masked_number(column: Column, secret: str, kind: str = "long") -> Column:
    """Another number of the same ``kind`` ("int" or "long") for each number; NULL stays NULL."""
    half = {"int": 16, "long": 32}[kind]
    mask = F.lit(2**half - 1).cast("long")
    value = column.cast("long")

    def mixed(halves: Column, turn: Column) -> Column:
        digits = _keyed_hash(secret, turn.cast("string"), halves["right"].cast("string"))
        turned = halves["left"].bitwiseXOR(_number(digits, 1, 8).bitwiseAND(mask))
        return F.struct(halves["right"].alias("left"), turned.alias("right"))

    halves = F.struct(
        F.shiftrightunsigned(value, half).bitwiseAND(mask).alias("left"), value.bitwiseAND(mask).alias("right")
    )
    return F.when(value.isNotNull(), F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), halves, mixed,
        lambda h: F.shiftleft(h["left"].cast(kind), half).bitwiseOR(h["right"].cast(kind)),
    ))


def masked_text(column: Column, secret: str) -> Column:
    """38 digits for each text, so that no word of it can remain; NULL stays NULL."""
    digits = _keyed_hash(secret, column)
    parts = [F.lpad(_number(digits, start, 15).cast("string"), 19, "0") for start in (1, 16)]
    return F.when(column.isNotNull(), F.concat(*parts))
