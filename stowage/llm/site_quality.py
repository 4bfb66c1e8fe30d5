"""Document quality from the document itself and from the site it comes from.

A classifier turns the shape of a text (symbols, capitals, repetition, tables) into a
probability of good quality. The same probabilities, summed over a host and over each
path below it, say what to expect of a further document there. A small site says
little, so its mean is drawn towards its host's, and a host's towards the mean of all
documents; how far depends on how much sites differ in these data (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.groups import saved
from stowage.llm.labelled import adam, labelled_sample, sigmoid
from stowage.session import read_table

SAMPLED = 4000
MARKS = [b"#$%&*+<=>@\\^_`{}~", b"|", b"!?", b".,;:", b"0123456789", bytes(range(65, 91)), b"\n", bytes(range(128, 256))]
KINDS = np.zeros((256, len(MARKS)))
for _place, _marks in enumerate(MARKS):
    KINDS[list(_marks), _place] = 1
CERTAIN = 1e-4
LEAST_STRENGTH = 1e-3  # so that a document alone on its site is judged by what is expected there


def text_shape(text: str | None) -> np.ndarray:
    """Logarithms of what share of a text are marks of each kind, repeated words and new words, and of its length."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    words = (text or "").split()
    count = max(1, len(words))
    shares = np.bincount(raw, minlength=256) @ KINDS / max(1, len(raw))
    repeated = sum(map(eq, words, words[1:])) / count
    return np.log([*(shares + 1e-3), repeated + 1e-3, len(set(words)) / count + 1e-3, len(raw) / count + 1, count + 1])


@dataclass
class QualityModel:
    """A logistic model of text shapes, their squares and products."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def probability(self, shapes: np.ndarray) -> np.ndarray:
        return sigmoid(_terms((shapes - self.centre) / self.spread) @ self.weights)


def _terms(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -5, 5)
    first, second = np.triu_indices(x.shape[1])
    return np.column_stack([np.ones(len(x)), x, x[:, first] * x[:, second]])


def fit_quality(docs: DataFrame, labels: DataFrame, sampled: int = SAMPLED) -> QualityModel:
    """A model fitted on at most ``sampled`` documents each of good and of poor quality in ``labels`` (doc_id, quality).

    Without any labels every document has the probability one half.
    """

    def shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_shape(t.as_py()).tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("weight"), pa.array(found, pa.list_(pa.float64()))],
                names=["label", "weight", "shape"],
            )

    sample = labelled_sample(docs, labels, "quality", sampled)
    rows = sample.mapInArrow(shapes, "label int, weight double, shape array<double>").orderBy("label", "shape").collect()
    x = np.array([r.shape for r in rows]).reshape(len(rows), len(text_shape("")))
    if not len(x):
        x = np.zeros((1, x.shape[1]))
    centre, spread = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3)
    terms = _terms((x - centre) / spread)
    if not rows:
        return QualityModel(centre, spread, np.zeros(terms.shape[1]))
    label, weight = np.array([r.label for r in rows]), np.array([r.weight for r in rows])
    share = weight / weight.sum()

    def gradient(weights):
        return terms.T @ (share * (sigmoid(terms @ weights) - label)) + 1e-5 * weights

    return QualityModel(centre, spread, adam(gradient, np.zeros(terms.shape[1]), steps=1500, rate=0.1))


def _log_odds(share: Column) -> Column:
    bounded = F.least(F.greatest(share, F.lit(CERTAIN)), F.lit(1 - CERTAIN))
    return F.log(bounded / (1 - bounded))


def _with_site_means(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Adds ``expected``: what the other documents of the row's site, host and the whole corpus lead to expect.

    Documents are totalled once, by their full path. Hosts and the corpus are totals of
    these totals, and each document meets only the finished row of its path.
    """
    names = list(levels)
    sites = saved(rows.groupBy(*names).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares"),
    ), "quality-sites")
    totals = [F.sum(c).alias(c) for c in ("rows", "total", "squares")]
    overall = sites.agg(F.coalesce(F.try_divide(F.sum("total"), F.sum("rows")), F.lit(0.5)).alias("overall"))
    found = sites.select(*names).crossJoin(F.broadcast(overall))  # one row beside each
    for depth in range(1, len(names) + 1):
        level = sites.groupBy(*names[:depth]).agg(*totals)
        between_sites = F.sum(F.col("total") ** 2 / F.col("rows"))
        spread = level.agg(
            (F.greatest(F.sum("squares") - between_sites, F.lit(0.0)) / F.sum("rows")).alias("noise"),
            (between_sites / F.sum("rows") - (F.sum("total") / F.sum("rows")) ** 2).alias("between"),
            (F.count(F.lit(1)) / F.sum("rows")).alias("sites_per_row"),
        )
        # The number of documents after which a site's own mean counts as much as what is expected of it.
        apart = F.greatest(F.col("between") - F.col("noise") * F.col("sites_per_row"), F.col("noise") * 1e-4)
        strength = F.greatest(F.coalesce(F.try_divide(F.col("noise"), apart), F.lit(1.0)), F.lit(LEAST_STRENGTH))
        level = level.drop("squares").crossJoin(F.broadcast(spread.select(strength.alias(f"strength_{depth}"))))
        level = level.withColumnsRenamed({"rows": f"rows_{depth}", "total": f"total_{depth}"})
        found = found.join(level, names[:depth])
    rows = rows.join(found, names).withColumn("expected", F.col("overall"))
    for depth in range(1, len(names) + 1):
        strength = F.col(f"strength_{depth}")
        others = F.col(f"total_{depth}") - F.col("evidence") + strength * F.col("expected")
        rows = rows.withColumn("expected", others / (F.col(f"rows_{depth}") - 1 + strength))
    return rows


def site_quality(docs: DataFrame, model: QualityModel, levels: Sequence[str] = ("source", "lang")) -> DataFrame:
    """For each row of ``docs`` (doc_id, text and ``levels``): doc_id, evidence, expected, quality and kept.

    ``levels`` are the columns of the host and of the path parts below it, in order.
    evidence is the probability of good quality by the text alone, expected the one by
    the other documents of its site, and quality combines both; documents with a
    quality of at least one half are kept. Rows without a host or path part share
    one unnamed site. A null text is judged as an empty one, and a repeated row counts
    as a further document of its site. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"level_{i}" for i in range(len(levels))]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shapes = np.stack([text_shape(t.as_py()) for t in batch.column("text")])
                kept = [batch.column(n) for n in ("doc_id", *names)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(shared.value.probability(shapes))], names=["doc_id", *names, "evidence"]
                )

    sites = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(levels, names)]
    schema = ", ".join(["doc_id long", *(f"{n} string" for n in names), "evidence double"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *sites)
    rows = _with_site_means(saved(texts.mapInArrow(judge, schema), "quality-evidence"), names)
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("expected")) - _log_odds(F.col("overall"))
    quality = 1 / (1 + F.exp(-odds))
    return rows.select("doc_id", "evidence", "expected", quality.alias("quality"), (quality >= 0.5).alias("kept"))


def site_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, with their source as host and their language as path below it."""
    docs = read_table(spark, data_dir, "documents")
    return site_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
