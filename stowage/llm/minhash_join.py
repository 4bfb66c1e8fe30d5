"""Near-duplicate documents: a Hamming join of MinHash signatures, confirmed on whole shingle sets.

Each document becomes the set of its word shingles and a signature of 40 MinHash
values cut to 16 bits. Two sets of Jaccard similarity J differ in about 40 * (1 - J)
positions, so similar documents are those whose signatures are at a small Hamming
distance. To find all pairs up to distance t, the positions are divided into more
than t / 2 chunks: some chunk then has at most one wrong position, and leaving out
each position of a chunk in turn gives keys of which such a pair shares one.

Signatures only propose groups. Links are confirmed by the exact similarity of the
shingle sets, and groups of any size are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.components import connected_components, local_components
from stowage.llm.groups import in_blocks, numbers, runs, saved, together
from stowage.llm.words import kept_in_worker
from stowage.session import read_table

POSITIONS = 40
WORDS_KEPT = 300_000
BLOCK_SIGNATURES = 512
BLOCK_SETS = 256

# One hash function of shingles for each position: exclusive or with a mask, then times an odd factor.
MASKS, FACTORS = np.random.default_rng(20).integers(0, 2**63, (2, POSITIONS, 1), dtype=np.uint64)
FACTORS = FACTORS | np.uint64(1)


@dataclass(frozen=True)
class Likeness:
    """Documents are near duplicates if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100."""

    words: int = 5
    percent: int = 80

    @property
    def distance(self) -> int:
        """Signature distance that a pair at the limit exceeds about once in 10,000 times."""
        differ = 1 - self.percent / 100
        return math.ceil(POSITIONS * differ + 3.9 * math.sqrt(POSITIONS * differ * (1 - differ)))

    @property
    def chunks(self) -> list[np.ndarray]:
        """Chunks of positions; a pair within ``distance`` has one with at most one difference."""
        return np.array_split(np.arange(POSITIONS), self.distance // 2 + 1)


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen last."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text with fewer words than a shingle is one shingle; a text without
    words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    word = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(word))
    shingle = np.full(len(word) - width + 1, width, np.uint64)
    for i in range(width):
        shingle = (shingle ^ word[i : len(word) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        shingle ^= shingle >> np.uint64(29)
    return np.unique(shingle)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The 40 MinHash values of a set, cut to 16 bits."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 2048):
        mixed = shingles[None, start : start + 2048] ^ MASKS
        mixed *= FACTORS
        least = np.minimum(least, mixed.min(axis=1))
    return (least >> np.uint64(48)).astype(np.uint16)


def signatures(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles, the set's 128-bit hash and its packed signature."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kept_in_worker(WordHashes)
        for batch in batches:
            sizes, set_hashes, packed = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), likeness.words, hashes)
                sizes.append(len(shingles))
                set_hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                packed.append(_signature(shingles).view(np.int64))
            halves = np.frombuffer(b"".join(set_hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 pa.array(packed, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"
    )


def signature_groups(signed: DataFrame, likeness: Likeness) -> DataFrame:
    """(node, component): documents connected by signatures within the distance.

    ``signed`` has a row (doc_id, signature) for each different shingle set.
    """
    chunks, distance = likeness.chunks, likeness.distance

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signature = numbers(batch.column("signature"), np.int64).view(np.uint16).astype(np.uint64)
            for chunk in chunks:
                for wrong in chunk:
                    key = np.full(len(signature), wrong, np.uint64)
                    for position in chunk[chunk != wrong]:
                        key = (key ^ signature[:, position]) * np.uint64(0x9E3779B97F4A7C15)
                        key ^= key >> np.uint64(31)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), batch.column("doc_id")], names=["key", "doc_id"]
                    )

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "key", "lo", "hi"):
            if len(group) < 2:
                continue
            doc_id = group.column("doc_id").to_numpy()
            signature = numbers(group.column("signature"), np.int64).view(np.uint16)
            differing = np.zeros((len(doc_id), len(doc_id)), np.uint8)
            width = POSITIONS if len(doc_id) < 50 else 1
            for start in range(0, POSITIONS, width):
                part = signature[:, start : start + width]
                differing += (part[:, None] != part[None, :]).sum(axis=2, dtype=np.uint8)
            yield from _links(doc_id, differing <= distance)

    members = signed.mapInArrow(keys, "key long, doc_id long")
    blocks = in_blocks(members, "key", "doc_id", BLOCK_SIGNATURES).join(signed, "doc_id")
    return connected_components(together(blocks, "key", "lo", "hi").mapInArrow(near, "a long, b long"))


def confirmed_links(docs: DataFrame, groups: DataFrame, likeness: Likeness) -> DataFrame:
    """Links (a, b) that connect what the exact similarity of whole shingle sets connects in each group."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kept_in_worker(WordHashes)
        for batch in batches:
            shingles = [shingle_set(t.as_py(), likeness.words, hashes).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("component"), batch.column("doc_id"), pa.array(shingles, pa.binary())],
                names=["component", "doc_id", "shingles"],
            )

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "component", "lo", "hi"):
            if len(group) > 1:
                shingles = [np.frombuffer(s.as_py(), np.uint64) for s in group.column("shingles")]
                yield from _links(group.column("doc_id").to_numpy(), similar(shingles, likeness.percent))

    blocks = in_blocks(groups.select("component", F.col("node").alias("doc_id")), "component", "doc_id", BLOCK_SETS)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    members = texts.join(groups.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id")
    shingled = members.mapInArrow(sets, "component long, doc_id long, shingles binary").drop("component")
    return together(blocks.join(shingled, "doc_id"), "component", "lo", "hi").mapInArrow(confirm, "a long, b long")


def similar(shingles: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of at least ``percent`` / 100, as a matrix."""
    sizes = np.array([len(s) for s in shingles])
    owner = np.repeat(np.arange(len(shingles)), sizes)
    values, place, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = count[place] > 1
    owner, place = owner[shared], (np.cumsum(count > 1) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(shingles), len(shingles)), np.float64)
    width = 8192
    for start in range(0, int((count > 1).sum()), width):
        part = slice(*np.searchsorted(place, [start, start + width]))
        has = np.zeros((len(shingles), width), np.float32)
        has[owner[part], place[part] - start] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    return (100 * common >= percent * union) & (common > 0)


def _links(doc_id: np.ndarray, linked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A link from each row to the first one it is connected to, if that is another."""
    first = local_components(linked)
    moved = np.flatnonzero(first != np.arange(len(first)))
    if len(moved):
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[moved]), pa.array(doc_id[first[moved]])], names=["a", "b"])


def near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id reachable over links between similar
    documents, and kept marks the document that has it. Texts that are null or
    without words are linked with nothing. Rows that share a doc_id count as one
    document; rows without a doc_id are kept and have no component. Other columns
    are ignored.
    """
    signed = saved(signatures(docs, likeness), "signatures")
    classes = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.min_by("signature", "doc_id").alias("signature"))
    )
    classes = saved(classes, "shingle-sets")
    groups = saved(
        signature_groups(classes.select(F.col("first_id").alias("doc_id"), "signature"), likeness), "signature-groups"
    )
    components = connected_components(confirmed_links(docs, groups, likeness)).withColumnRenamed("node", "first_id")
    classes = classes.drop("signature").join(components, "first_id", "left")
    component_id = F.coalesce("component", "first_id", "doc_id")
    return (
        signed.drop("signature").join(classes, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component_id))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: sets of 3-word shingles that are at least 85 % alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), Likeness(words=3, percent=85))
