"""Working through the rows of one key together, whatever the key's share of the data."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.session import shared_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs one task and not
    the whole history.
    """
    path = f"{shared_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(rows: DataFrame, key: str, member: str, block_rows: int) -> DataFrame:
    """Rows of groups with at least two rows, with columns ``block``, ``lo`` and ``hi``.

    A group of up to ``block_rows`` rows is one block. A larger one is divided by
    a hash of ``member``, and each pair of its blocks gets a (lo, hi) of its own, so
    every two rows of a group meet under some (key, lo, hi) and none of these holds
    much more than two blocks.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1")
    blocks = F.ceil(F.col("group_rows") / block_rows)
    return (
        rows.join(sizes, key)
        .withColumn("block", F.pmod(F.xxhash64(member), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("lo", F.least("block", "other"))
        .withColumn("hi", F.greatest("block", "other"))
        .drop("group_rows", "other")
    )


def together(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of equal ``keys`` together, one run after the other in each partition."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def runs(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """One table for each run of equal ``keys`` (integers without nulls) in sorted batches."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        starts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        bounds = [0, *starts.tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            key = tuple(values[:, start])
            if held and key != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            held_key = key
    if held:
        yield pa.Table.from_batches(held)


def numbers(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix with a row for each list."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks])
    return flat.astype(dtype, copy=False).reshape(len(column), -1)
