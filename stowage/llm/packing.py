"""Packing of tokenised documents into training sequences of one length.

Documents longer than a sequence are cut at its length, and what remains of each is
packed with others. Which lengths go together is a cutting-stock problem over the
histogram of lengths, whose size does not depend on the number of documents. Each
pattern of lengths is used a number of times; documents are ranked within their
length, and the rank tells the pattern, the use and the place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.cutting_stock import patterns
from stowage.llm.groups import saved
from stowage.llm.words import Kept, Pieces, kept_in_worker, read_definition, white_space_words
from stowage.session import read_table

LENGTH_STEP = 8
WORDS_KEPT = 700_000
RANKED_TOGETHER = 1_000_000


class WordIds:
    """The ids of a text as little-endian 32-bit numbers, under a JSON tokenizer file's text ``definition``."""

    def __init__(self, definition: str):
        pieces = Pieces(definition)
        tokens = pieces.tokenizer.model.tokenize
        special = lambda number: number.to_bytes(4, "little")
        in_piece = Kept(lambda piece: b"".join([t.id.to_bytes(4, "little") for t in tokens(piece)]))
        self.in_word = Kept(lambda word: b"".join(pieces.of(word, in_piece.__getitem__, special)), WORDS_KEPT)

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.in_word.__getitem__, white_space_words(text)))


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int) -> DataFrame:
    """The ids of each document and the end id, cut at every ``length``: doc_id, start, length, ids_crc32, doc_tokens."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = kept_in_worker(WordIds, definition.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(ids_of(text.as_py() or "") + end)
                for start in range(0, len(ids), 4 * length):
                    piece = ids[start : start + 4 * length]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    )


class Places:
    """Where the pieces of each size class go, by their rank in the class."""

    def __init__(self, classes: np.ndarray, found: list[tuple[np.ndarray, int]]):
        counts = np.array([c for c, _ in found], np.int64).reshape(len(found), len(classes))
        uses = np.array([u for _, u in found], np.int64)
        position, number = np.nonzero(counts.T)
        self.each = counts[number, position]
        self.sequence = (np.cumsum(uses) - uses)[number]
        pieces = self.each * uses[number]
        before = np.cumsum(pieces) - pieces
        first = np.searchsorted(position, np.arange(len(classes)))
        self.class_start = dict(zip(classes.tolist(), before[first].tolist()))
        self.before = before

    def of(self, size_class: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence, and the place among its pieces of that class, of the pieces with these ranks from 0."""
        at = rank + np.array([self.class_start[c] for c in size_class.tolist()], np.int64)
        run = np.searchsorted(self.before, at, "right") - 1
        use, place = np.divmod(at - self.before[run], self.each[run])
        return self.sequence[run] + use, place


def packed_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = 4096, length_step: int = LENGTH_STEP
) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text) in sequences of at most ``length`` tokens.

    Returns for each piece: doc_id, start (the document's ids before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens (with the end
    id), sequence_id and offset (in the sequence, from 0 without gaps). A null text
    has no ids but the end id. Rows that share a doc_id, or have none, are packed each
    for itself. Lengths are rounded up to a multiple of ``length_step`` to find the
    patterns, which leaves less than one step of padding for each piece.
    """
    capacity = -(-length // length_step)
    pieces = saved(
        token_pieces(docs, tokenizer_path, end_id, length)
        .withColumn("size_class", F.ceil(F.col("length") / length_step)),
        "token-pieces",
    )
    demand = np.array(sorted(map(tuple, pieces.groupBy("size_class").count().collect())), np.int64).reshape(-1, 2)
    alone = demand[:, 0] >= capacity
    found = patterns(demand[~alone, 0], demand[~alone, 1], length // length_step)
    found = [(np.append(column, np.zeros(alone.sum(), np.int64)), uses) for column, uses in found]
    found += [(np.eye(len(demand), dtype=np.int64)[i], int(demand[i, 1])) for i in np.flatnonzero(alone)]
    places = docs.sparkSession.sparkContext.broadcast(Places(demand[:, 0], found))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, number = places.value.of(batch.column("size_class").to_numpy(), batch.column("rank").to_numpy())
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(sequence), pa.array(number)],
                names=[*kept, "sequence_id", "place"],
            )

    parts = int(demand[:, 1].sum()) // RANKED_TOGETHER + max(
        1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    keys = ["size_class", "part"]
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    earlier = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = spread.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    order = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "start", "ids_crc32"))
    ranked = spread.withColumn("within", order).join(firsts, keys)
    ranked = ranked.withColumn("rank", F.col("first") + F.col("within") - 1).drop("part", "first", "within")
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    placed = ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "size_class", "rank").mapInArrow(
        place, f"{columns}, size_class long, sequence_id long, place long"
    )
    ahead = Window.partitionBy("sequence_id").orderBy("size_class", "place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("size_class", "place")


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, with the word tokenizer in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(read_table(spark, data_dir, "documents"), path)
