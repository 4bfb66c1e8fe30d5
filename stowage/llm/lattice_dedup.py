"""Near-duplicate embeddings: hashing to cells of the E8 lattice, confirmed by cosine.

Unit vectors are projected at random to two blocks of eight dimensions, and each
block is decoded to the two nearest points of the E8 lattice that lie in different
halves of it (E8 is the lattice D8 and D8 moved by one half): the vector's own cell
and a neighbouring one. Vectors that share a pair of cells in one of twelve tables
are compared. A pair at cosine 0.98 shares one with a probability above 99.99 %, two
unrelated vectors with one of about 1 in 100,000.

The links found give the groups; within a group every vector is compared with every
other, in blocks, to count its links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.components import connected_components, local_components
from stowage.llm.groups import in_blocks, runs, saved, together
from stowage.session import read_table

TABLES = 12
CELL_WIDTH = 0.5
BLOCK_VECTORS = 1024


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum, for rows of eight numbers."""
    near = np.rint(x)
    error = x - near
    worst = np.abs(error).argmax(axis=1)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    near[odd, worst[odd]] += np.where(error[odd, worst[odd]] >= 0, 1, -1)
    return near


def lattice_cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point of each half of E8, doubled so that all coordinates are whole."""
    return (2 * _nearest_d8(x)).astype(np.int64), (2 * _nearest_d8(x - 0.5) + 1).astype(np.int64)


def _mixed(points: np.ndarray, seed: np.ndarray) -> np.ndarray:
    key = seed
    for coordinate in points.T:
        key = (key ^ coordinate.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key = key ^ (key >> np.uint64(29))
    return key


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.array(vectors.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cell_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, vec_id) for each table and pair of cells; vectors of one key have one label and length."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        lengths = np.array([len(v) for v in batch.column("embedding")])
        for length in np.unique(lengths):
            part = table.take(np.flatnonzero(lengths == length))
            unit = _unit(part.column("embedding"))
            kind = part.column("kind").to_numpy().astype(np.uint64) + np.uint64(length)
            draw = np.random.default_rng(8)
            for number in range(TABLES):
                blocks = [_projected(unit, draw) for _ in range(2)]
                seed = kind * np.uint64(TABLES) + np.uint64(number)
                for first in blocks[0]:
                    for second in blocks[1]:
                        key = _mixed(second, _mixed(first, seed)).view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key), part.column("vec_id").combine_chunks()], names=["key", "vec_id"]
                        )


def _projected(unit: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    length = unit.shape[1]
    directions = draw.normal(size=(length, 8)) / np.sqrt(8)  # unit vectors keep a length of about one
    if length >= 8:
        directions = np.linalg.qr(directions)[0] * np.sqrt(length / 8)
    return lattice_cells(unit @ directions / CELL_WIDTH)


def linked_embeddings(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Vectors of equal label and length are linked if their cosine is at least
    ``cosine``, computed in double precision. n_links counts the other vectors
    linked to this one, component_id is the smallest vec_id reachable over links,
    and kept marks the vector that has it. Rows without a label, or whose vector is
    null, zero, or holds a null or an infinite or undefined number, are linked with
    nothing. Rows without a vec_id are kept and have no component. Other columns
    are ignored.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    rows = rows.select(
        "vec_id", "embedding", F.xxhash64("label").alias("kind"), F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64("label", "embedding").alias("hash_a"), F.xxhash64("embedding", "label", F.lit(1)).alias("hash_b"),
    )
    classes = saved(
        rows.where("usable").groupBy("hash_a", "hash_b").agg(
            F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("kind").alias("kind"),
            F.first("embedding").alias("embedding"),
        ),
        "embeddings",
    )
    distinct = classes.select(F.col("first_id").alias("vec_id"), "kind", "embedding", "copies")

    def compare(group: pa.Table) -> np.ndarray:
        unit = _unit(group.column("embedding"))
        kind = group.column("kind").to_numpy()
        return (unit @ unit.T >= cosine) & (kind[:, None] == kind[None, :])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "key", "lo", "hi"):
            if len(group) > 1 and len({len(v) for v in group.column("embedding")}) == 1:
                vec_id = group.column("vec_id").to_numpy()
                first = local_components(compare(group))
                moved = np.flatnonzero(first != np.arange(len(first)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(vec_id[moved]), pa.array(vec_id[first[moved]])], names=["a", "b"]
                )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "component", "lo", "hi"):
            block = group.column("block").to_numpy()
            once = (block[:, None] != block[None, :]) | (group.column("lo")[0].as_py() == group.column("hi")[0].as_py())
            linked = compare(group) & once
            np.fill_diagonal(linked, False)
            yield pa.RecordBatch.from_arrays(
                [group.column("vec_id").combine_chunks(), pa.array(linked @ group.column("copies").to_numpy())],
                names=["vec_id", "others"],
            )

    keyed = in_blocks(distinct.mapInArrow(_cell_keys, "key long, vec_id long"), "key", "vec_id", BLOCK_VECTORS)
    links = together(keyed.join(distinct, "vec_id"), "key", "lo", "hi").mapInArrow(link, "a long, b long")
    components = saved(connected_components(links).withColumnRenamed("node", "vec_id"), "embedding-groups")
    blocks = in_blocks(components, "component", "vec_id", BLOCK_VECTORS).join(distinct, "vec_id")
    others = (
        together(blocks, "component", "lo", "hi").mapInArrow(count, "vec_id long, others long")
        .groupBy("vec_id").agg(F.sum("others").alias("others"))
    )
    found = (
        classes.select("hash_a", "hash_b", F.col("first_id").alias("vec_id"), "copies")
        .join(components, "vec_id", "left").join(others, "vec_id", "left")
        .select("hash_a", "hash_b", F.lit(True).alias("usable"), F.coalesce("component", "vec_id").alias("component"),
                (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return (
        rows.select("vec_id", "hash_a", "hash_b", "usable").join(found, ["hash_a", "hash_b", "usable"], "left")
        .select("vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def linked_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links among all embeddings of equal label at a cosine of at least 0.98."""
    return linked_embeddings(read_table(spark, data_dir, "embeddings"))
