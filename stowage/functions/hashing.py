"""Stable key hashing for repeatable samples of whole keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def key_hash(c: str | Column) -> Column:
    """Hash of a key that does not depend on Spark's internal hash.

    An integer hashes to itself; NULL hashes to 0; text folds
    ``h = (31 * h + b) mod 2^32`` over its UTF-8 bytes read as signed values
    (-128..127), starting from 0, and keeps the low 31 bits. The fold is a
    higher-order ``aggregate`` over the bytes, so it stays in the JVM.
    """
    col = F.col(c) if isinstance(c, str) else c
    hex_text = F.hex(F.encode(col.cast("string"), "UTF-8"))
    n_bytes = (F.length(hex_text) / 2).cast("int")
    byte_values = F.transform(
        F.sequence(F.lit(0), n_bytes - 1),
        lambda i: F.conv(F.substring(hex_text, i * 2 + 1, 2), 16, 10).cast("long"),
    )
    signed = F.transform(byte_values, lambda b: F.when(b > 127, b - 256).otherwise(b))
    folded = F.aggregate(
        signed,
        F.lit(0).cast("long"),
        lambda h, b: F.pmod(h * 31 + b, F.lit(_TWO_32)),
    )
    text_hash = F.when(n_bytes > 0, F.pmod(folded, F.lit(_TWO_31))).otherwise(F.lit(0).cast("long"))
    return F.coalesce(text_hash, F.lit(0).cast("long"))


def integer_key_hash(c: str | Column) -> Column:
    """Hash of an integer key: the value itself (masked to 31 bits); NULL is 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.pmod(col.cast("long"), F.lit(_TWO_31)), F.lit(0).cast("long"))


def in_bucket_sample(hash_col: Column, x: int, y: int) -> Column:
    """Predicate for sample ``x`` out of ``y`` (x counts from 1)."""
    if not 1 <= x <= y:
        raise ValueError(f"bucket {x} out of {y} is not a valid sample")
    return F.pmod(hash_col, F.lit(y)) == x - 1
