"""Relational building blocks shared by the jobs.

Joins carry no broadcast hints: Spark broadcasts a side whose size in bytes is
known to be small, before or during the run, and splits hot keys of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions.hashing import in_bucket_sample, key_hash
from stowage.session import shared_dir


def totals_by(df: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    """Sum several columns per key; a sum over only NULLs is NULL."""
    return df.groupBy(*keys).agg(*[F.sum(src).cast("bigint").alias(dst) for src, dst in sums.items()])


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The k first rows under ``order`` (planned as a per-task top-k, then a merge)."""
    return df.orderBy(*order).limit(k)


def union_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """Concatenate two tables by column position, keeping duplicates and the first's names."""
    if len(first.columns) != len(second.columns):
        raise ValueError("union by position needs the same number of columns")
    aligned = second.select(
        *[F.col(s).cast(t).alias(n) for s, (n, t) in zip(second.columns, first.dtypes)]
    )
    return first.union(aligned)


def bucket_sample(df: DataFrame, key: str, x: int, y: int) -> DataFrame:
    """Repeatable sample of whole keys: bucket ``x`` out of ``y`` under :func:`key_hash`.

    The hash folds each key's bytes with array functions, which is costly per row, so
    the distinct keys are hashed once and the chosen ones joined back, null-safe so
    that a NULL key (hash 0) is kept when its bucket is chosen. The keys are
    checkpointed, or the optimizer would hash every row after all.
    """
    shared_dir(df.sparkSession)
    keys = df.select(key).distinct().checkpoint()
    chosen = keys.where(in_bucket_sample(key_hash(key), x, y)).withColumnRenamed(key, "_sample_key")
    return df.join(chosen, df[key].eqNullSafe(chosen["_sample_key"]), "left_semi")
