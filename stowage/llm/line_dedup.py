"""Lines that repeat across documents: only the first document keeps them.

Hashes of lines are range-partitioned and sorted by hash, document and position, so
that each task streams over its lines and knows a repeated line by the one before. A
line shared by very many documents spreads over several tasks, since document and
position are part of the range; each task then leaves the lines of its first
document open until the first documents of all tasks are compared. What comes back
is a compressed bitmap of the lines to keep for each document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from stowage.llm.groups import saved
from stowage.session import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
DROPPED, OPEN, LAST = 0, 1, 2
ROW = ["doc_id", "text_hash"]


def line_hashes(docs: DataFrame, least: int) -> DataFrame:
    """(hash_a, hash_b, doc_id, text_hash, position) of each line whose key has at least ``least`` characters,
    and a row without hashes for each document, whose position is its number of lines."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, owners, positions, counts = [], [], [], []
            usable = batch.column("doc_id").is_valid().to_pylist()
            for row, text in enumerate(batch.column("text")):
                lines = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split(b"\n")
                counts.append(len(lines))
                for position, line in enumerate(lines if usable[row] else []):
                    key = line.strip(WHITE_SPACE)
                    if len(key) >= least and len(key.decode("utf-8", "surrogatepass")) >= least:
                        digests.append(xxhash.xxh3_128_digest(key))
                        owners.append(row)
                        positions.append(position)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            hashes = [pa.concat_arrays([pa.array(h), pa.nulls(len(counts), pa.int64())]) for h in halves.T]
            rows = pa.array(owners + list(range(len(counts))), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*hashes, batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
                 pa.array(positions + counts, pa.int64())],
                names=["hash_a", "hash_b", *ROW, "position"],
            )

    return docs.select(*ROW, "text").mapInArrow(
        split, "hash_a long, hash_b long, doc_id long, text_hash long, position long"
    )


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted lines: those not in their key's first document (DROPPED), those in the first document of the
    first key (OPEN), and one line of the last key's first document (LAST)."""
    opening = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc = (batch.column(n).to_numpy() for n in ("hash_a", "hash_b", "doc_id"))
        starts = np.ones(len(doc), bool)
        starts[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        opening = opening or (a[0], b[0])
        starts[0] = last is None or last[:2] != (a[0], b[0])
        first = doc[np.maximum.accumulate(np.where(starts, np.arange(len(doc)), 0))]
        if not starts[0]:
            first[: np.argmax(starts) if starts.any() else len(doc)] = last[2]
        last = (a[-1], b[-1], first[-1])
        state = np.where(doc != first, DROPPED, np.where((a == opening[0]) & (b == opening[1]), OPEN, -1))
        told = np.flatnonzero(state >= 0)
        yield pa.RecordBatch.from_arrays(
            [*(c.take(pa.array(told)) for c in batch.columns), pa.array(state[told], pa.int64())],
            names=[*batch.schema.names, "state"],
        )
    if last:
        values = [*last, 0, 0, LAST]
        yield pa.RecordBatch.from_arrays([pa.array([int(v)]) for v in values], names=[*batch.schema.names, "state"])


def keep_bitmaps(docs: DataFrame, least: int = 10) -> DataFrame:
    """For each document: doc_id, text_hash, n_lines, n_dropped and keep (see ``unpack_bitmap``).

    Texts are split at line feeds; a null or empty text is one empty line. A line's key
    is the line without ASCII white space at both ends, A-Z in lower case. Keys of at
    least ``least`` characters that are in at least two documents lose all their lines
    except those in the document of smallest doc_id. Rows without a doc_id keep all
    lines and take none from others; repeated rows are one document, and different
    texts under one doc_id are told apart by text_hash.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lines = saved(line_hashes(texts.withColumn("text_hash", F.xxhash64("text")), least), "line-hashes")
    order = ["hash_a", "hash_b", "doc_id", "position", "text_hash"]
    ranges = lines.where("hash_a IS NOT NULL").repartitionByRange(*order).sortWithinPartitions(*order)
    found = saved(
        ranges.select("hash_a", "hash_b", "doc_id", "text_hash", "position").mapInArrow(
            _repeats, "hash_a long, hash_b long, doc_id long, text_hash long, position long, state long"
        ),
        "line-repeats",
    )
    firsts = found.where(F.col("state") != DROPPED).groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("first_id"))
    later = found.where(F.col("state") == OPEN).join(firsts, ["hash_a", "hash_b"]).where("doc_id > first_id")
    dropped = (
        found.where(F.col("state") == DROPPED).select(*ROW, "position").union(later.select(*ROW, "position"))
        .groupBy(*ROW).agg(F.collect_set("position").alias("dropped"))
    )
    counts = lines.where("hash_a IS NULL").select(*ROW, F.col("position").alias("n_lines")).distinct()
    return (
        counts.join(dropped, ROW, "left")
        .select(*ROW, "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                F.when(F.col("dropped").isNotNull(), _bitmap("n_lines", "dropped")).alias("keep"))
    )


@F.pandas_udf(BinaryType())
def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    """A compressed bitmap with a set bit for each line that is not dropped."""

    def pack(lines, positions):
        if positions is None:
            return None
        keep = np.ones(int(lines), bool)
        keep[np.asarray(positions, np.int64)] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(n, d) for n, d in zip(n_lines, dropped)], dtype=object)


def unpack_bitmap(keep: bytes, n_lines: int) -> np.ndarray:
    """Which of a document's lines stay, as booleans."""
    return np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines).astype(bool)


@F.pandas_udf(StringType())
def _kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(whole, bitmap):
        if bitmap is None:
            return None
        lines = whole.split("\n")
        return "\n".join(lines[i] for i in np.flatnonzero(unpack_bitmap(bitmap, len(lines))))

    return pd.Series([cut(t, k) for t, k in zip(text, keep)], dtype=object)


def without_repeated_lines(docs: DataFrame, least: int = 10, report: str = "lines") -> DataFrame:
    """``docs`` with only the lines that ``keep_bitmaps`` keeps in ``text``; a text that loses no line is as it was.

    Every other column stays. A struct column named ``report`` is added, with n_lines
    and n_dropped.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    found = keep_bitmaps(docs, least).select(F.struct("*").alias("found"))
    same = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("found.doc_id"))
    same &= F.xxhash64(F.col("doc.text").cast("string")) == F.col("found.text_hash")
    shortened = F.col("found.n_dropped") > 0
    text = F.when(shortened, _kept_lines(F.when(shortened, F.col("doc.text")), "found.keep")).otherwise(F.col("doc.text"))
    columns = [text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]
    return rows.join(found.hint("merge"), same).select(*columns, F.struct("found.n_lines", "found.n_dropped").alias(report))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents keep of their lines: counts, and a digest of the text that is left."""
    docs = without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(text, 256).alias("kept_sha256"))
