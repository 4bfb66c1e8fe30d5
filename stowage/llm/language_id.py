"""Language identification with blended-spectrum string kernels.

Two texts are alike as far as they hold the same character n-grams, whatever their
number: the kernel is the mean, over n from 1 to 3, of the shared distinct n-grams
divided by the root of the product of both numbers of distinct n-grams. Kernel
values against a few landmark texts stand for a text (Nyström's method), and ridge
regression on them separates each language from the rest.

The kernel is linear in which n-grams are present, so landmarks and regression fold
into one weight for each n-gram and language, and batches of documents are scored by
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.labelled import some_of_each
from stowage.session import read_table

ORDERS = 3
PLACES = 2**14
SAMPLED = 2000
LANDMARKS = 400
SLICE = 1_000_000
UNKNOWN = "und"


def present_grams(text: str) -> np.ndarray:
    """Which n-grams the lower-case text holds: a row of ``PLACES`` hash places for each n."""
    found = np.zeros((ORDERS, PLACES), bool)
    text = text.lower()
    for start in range(0, len(text), SLICE):
        part = text[start : start + SLICE + ORDERS - 1].encode("utf-32-le", "surrogatepass")
        character = np.frombuffer(part, np.uint32)
        gram = np.zeros(len(character), np.uint32)
        for order in range(min(ORDERS, len(character))):
            end = len(character) - order
            gram = (gram[:end] ^ character[order:]) * np.uint32(2654435769)
            gram ^= gram >> np.uint32(15)
            found[order, gram & np.uint32(PLACES - 1)] = True
    return found


def scaled(present: np.ndarray) -> np.ndarray:
    """Presence over the root of the number present, for each text and n; products of rows are kernel values."""
    present = present.reshape(-1, ORDERS, PLACES).astype(np.float32)
    size = np.maximum(present.sum(axis=2, keepdims=True), 1) * ORDERS
    return (present / np.sqrt(size)).reshape(len(present), -1)


@dataclass
class LanguageModel:
    """The languages, and for each a weight of each n-gram place and a constant in the last row."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        return scaled(present) @ self.weights[:-1] + self.weights[-1]


def fit_model(grams: list[bytes], languages: list[str], ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on packed n-gram presence.

    The first ``LANDMARKS`` texts are the landmarks.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((ORDERS * PLACES + 1, 0), np.float32))

    def rows(start, end):
        return scaled(np.stack([np.unpackbits(np.frombuffer(g, np.uint8)) for g in grams[start:end]]))

    landmarks = rows(0, LANDMARKS)
    values, vectors = np.linalg.eigh(landmarks.astype(np.float64) @ landmarks.T)
    used = values > 1e-6 * values.max()
    root = vectors[:, used] / np.sqrt(values[used])
    features = np.concatenate([rows(i, i + 100) @ landmarks.T for i in range(0, len(grams), 100)]) @ root
    features = np.column_stack([features, np.ones(len(features))])
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    square = features.T @ features + ridge * len(features) * np.eye(features.shape[1])
    solved = np.linalg.solve(square, features.T @ target)
    weights = landmarks.T @ (root @ solved[:-1])
    return LanguageModel(names, np.concatenate([weights, solved[-1:]]).astype(np.float32))


def learn_languages(docs: DataFrame, usable: Column, sampled: int = SAMPLED) -> LanguageModel:
    """A model from at most ``sampled`` of the rows where ``usable`` holds and text and lang are not null.

    Rows are taken in turn from each language, in the order of a hash of doc_id.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    chosen = some_of_each(known.select("doc_id", "lang"), "lang", "doc_id", sampled)
    chosen = chosen.orderBy("rank", "lang").limit(sampled).select(F.col("doc_id").alias("_doc"), "rank", "lang")

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(present_grams(t.as_py())).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("rank"), batch.column("lang"), pa.array(packed, pa.binary())], names=["rank", "lang", "grams"]
            )

    texts = docs.select(F.col("doc_id").alias("_doc"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    sample = texts.join(F.broadcast(chosen), "_doc").select("rank", "lang", "text")  # at most ``sampled`` rows
    rows = sample.mapInArrow(grams, "rank int, lang string, grams binary").orderBy("rank", "lang").collect()
    return fit_model([r.grams for r in rows], [r.lang for r in rows])


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, lang_pred and score (0 to 1).

    lang_pred is a language of the model, or ``und`` with a score of 0 where the text
    is null or has no letter, or the model knows no language. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = [t.as_py() or "" for t in part.column("text")]
                known = np.array([len(languages) > 1 and any(map(str.isalpha, t)) for t in texts])
                best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
                if known.any():
                    values = shared.value.scores(np.stack([present_grams(t) for t, k in zip(texts, known) if k]))
                    best[known] = values.argmax(axis=1)
                    score[known] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(languages[best], pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def held_out() -> Column:
    """A third of all documents, by a checksum of doc_id, from which nothing is learned; so are rows without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def predicted_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.select("doc_id", "text", "lang"), ~held_out())
    return predicted_languages(docs, model).withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
