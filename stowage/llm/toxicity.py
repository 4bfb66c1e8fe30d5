"""Graded toxicity of documents by cumulative-link ordinal regression on the words they hold.

Features are words and their beginnings, so that all forms of a word count together.

Grades are ordered: 0 for clean documents, and three grades of toxic ones. One set of
word weights serves all thresholds: the probability of a grade above k is
sigmoid(weights . words - threshold k). The severity of a document is its expected
grade.

Labels only say toxic or not. Toxic documents of the training sample are therefore
graded by how many words they hold that tell toxic from clean documents, in thirds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.groups import saved
from stowage.llm.labelled import adam, labelled_sample, sigmoid
from stowage.llm.words import Kept, kept_in_worker
from stowage.session import read_table

SAMPLED = 4000
WORDS_USED = 1000
TELLING = 3  # standard errors between a feature's log odds ratio and none
BEGINNINGS = range(4, 8)
GRADES = 3
MARKS = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + "«»„“”‘’…–—¿¡"


def features_of(word: str) -> list[str]:
    """The word without marks and, if it is longer, its first four to seven characters."""
    plain = word.strip(MARKS).lower()
    return [plain, *(plain[:n] + "*" for n in BEGINNINGS if len(plain) > n)] if plain else []


@dataclass
class OrdinalModel:
    """Weights of words and their beginnings, and the thresholds between grades."""

    words: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray) -> np.ndarray:
        """The probability of a grade above each threshold."""
        return sigmoid((features @ self.weights)[:, None] - self.thresholds)


def word_features(texts: Iterable[str | None], place: Kept, size: int) -> np.ndarray:
    """log(1 + count) of the known features in each whole text; ``place`` gives the columns of a word's features."""
    found = np.zeros((len(texts), size), np.float32)
    for row, text in enumerate(texts):
        counts = Counter(map(place.__getitem__, (text or "").split()))
        for columns, count in counts.items():
            for column in columns:
                found[row, column] += count
    return np.log1p(found, out=found)


def _columns(features: tuple[str, ...]) -> Kept:
    """For each word, the places of its features in ``features``."""
    place = {feature: i for i, feature in enumerate(features)}
    return Kept(lambda word: tuple(place[f] for f in features_of(word) if f in place))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, weight: np.ndarray, penalty: float = 3e-5) -> tuple:
    """Weights and thresholds of the most likely cumulative-link model, with a penalty on large weights."""
    levels = int(grades.max())
    above = grades[:, None] > np.arange(levels)
    share = (weight / weight.sum())[:, None]
    features = features.astype(np.float32, copy=False)  # products of mixed precision would copy it each time

    def unpack(x):
        gaps = np.exp(x[1:levels])
        return x[levels:], np.concatenate([x[:1], x[0] + np.cumsum(gaps)]), gaps

    def gradient(x):
        weights, thresholds, gaps = unpack(x)
        upper = sigmoid((features @ weights.astype(np.float32))[:, None] - thresholds)  # P(grade > k)
        edge = np.column_stack([np.ones(len(upper)), upper, np.zeros(len(upper))])
        row = np.arange(len(edge))
        chance = np.maximum(edge[row, grades] - edge[row, grades + 1], 1e-9)
        slope = upper * (1 - upper) / chance[:, None] * share
        low, high = np.zeros_like(slope), np.zeros_like(slope)
        low[above & (np.arange(levels) == grades[:, None] - 1)] = 1  # the threshold just below the grade
        high[np.arange(levels) == grades[:, None]] = 1
        signed = (high - low) * slope  # of the negative log-likelihood, by weights . words - threshold
        by_threshold = -signed.sum(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        return np.concatenate(
            [later[:1], later[1:] * gaps, signed.sum(axis=1, dtype=np.float32) @ features + penalty * weights]
        )

    start = np.zeros(levels + features.shape[1])
    start[0] = 2
    weights, thresholds, _ = unpack(adam(gradient, start, steps=400, rate=0.1))
    return weights, thresholds


def fit_toxicity(docs: DataFrame, labels: DataFrame, sampled: int = SAMPLED) -> OrdinalModel:
    """A model fitted on at most ``sampled`` toxic and as many clean documents that ``labels`` (doc_id, toxic) names.

    Without documents of both kinds no word counts, and every severity is 0.
    """

    def distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column("label"), batch.column("text")):
                words = pa.array({f for w in set((text.as_py() or "").split()) for f in features_of(w)}, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [words, pa.array(np.full(len(words), label.as_py(), np.int32))], names=["word", "label"]
                )

    sample = saved(labelled_sample(docs, labels, "toxic", sampled), "toxicity-sample")
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return OrdinalModel({}, np.zeros(0), np.full(GRADES, np.inf))
    toxic, clean = F.sum("label") + 0.5, F.count(F.lit(1)) - F.sum("label") + 0.5
    odds = F.log(toxic / (sizes[1] + 1 - toxic)) - F.log(clean / (sizes[0] + 1 - clean))
    telling = (
        sample.mapInArrow(distinct_words, "word string, label int").groupBy("word")
        .agg((odds / F.sqrt(1 / toxic + 1 / clean)).alias("z")).where(F.abs("z") >= TELLING)
        .orderBy(F.abs("z").desc(), "word").limit(WORDS_USED).collect()
    )
    words = {r.word: i for i, r in enumerate(telling)}
    marks = np.array([r.z > 0 for r in telling], bool)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = _columns(tuple(words))
        for batch in batches:
            rows = word_features(batch.column("text").to_pylist(), place, len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("weight"), pa.array([r.tobytes() for r in rows], pa.binary())],
                names=["label", "weight", "features"],
            )

    rows = sample.mapInArrow(features, "label int, weight double, features binary").orderBy("label", "features").collect()
    x = np.array([np.frombuffer(r.features, np.float32) for r in rows])
    label, weight = np.array([r.label for r in rows]), np.array([r.weight for r in rows])
    marked = x[:, marks].sum(axis=1)
    thirds = np.quantile(marked[label == 1], [1 / 3, 2 / 3])
    grades = np.where(label == 1, 1 + np.searchsorted(thirds, marked, "left"), 0)
    grades[(grades == 0) & (label == 1)] = 1
    weights, thresholds = fit_ordinal(x, grades, weight)
    return OrdinalModel(words, weights, np.concatenate([thresholds, np.full(GRADES - len(thresholds), np.inf)]))


def toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, severity (the expected grade), toxic and kept.

    A document is toxic if a grade above 0 is more likely than not; the others are
    kept. A null text has no words, as an empty one. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, above in _scored(batches, shared.value):
            toxic = above[:, 0] > 0.5
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(above.sum(axis=1), pa.float64()), pa.array(toxic), pa.array(~toxic)],
                names=["doc_id", "severity", "toxic", "kept"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, severity double, toxic boolean, kept boolean"
    )


def without_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows of ``docs`` that ``toxicity`` keeps, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, above in _scored(batches, shared.value):
            yield part.filter(pa.array(above[:, 0] <= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def _scored(batches: Iterable[pa.RecordBatch], model: OrdinalModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches, with the probabilities of a grade above each threshold for their texts."""
    place = kept_in_worker(_columns, tuple(model.words))
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            yield part, model.above(word_features(part.column("text").to_pylist(), place, len(model.words)))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of all documents, learned from the labels table."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
