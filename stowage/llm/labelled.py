"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def some_of_each(rows: DataFrame, value: str, key: str, most: int) -> DataFrame:
    """Up to ``most`` rows for each of the ``most`` commonest values, with their ``rank`` and the value's ``total``.

    The choice depends on a hash of ``key`` only. Rows whose hash is too large for
    their value's share are left out first, so few are ranked however many there are.
    """
    totals = rows.groupBy(value).agg(F.count(F.lit(1)).alias("total")).orderBy(F.desc("total"), value).limit(most)
    draw = F.pmod(F.xxhash64(key), F.lit(2**31))
    likely = rows.join(F.broadcast(totals), value).where(draw * F.col("total").cast("double") < 2.0**32 * most)
    rank = F.row_number().over(Window.partitionBy(value).orderBy(draw, key))
    return likely.withColumn("rank", rank).where(F.col("rank") <= most)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int) -> DataFrame:
    """(label, weight, text) of up to ``per_value`` documents for each of the values 0 and 1 of ``label``.

    The weight is the number of labelled rows that a chosen one stands for.
    """
    value = F.col(label).cast("int")
    known = labels.select(F.col("doc_id").cast("long").alias("_doc"), value.alias("label")).where("label IN (0, 1)").dropna()
    weight = F.col("total") / F.least(F.col("total"), F.lit(per_value))
    chosen = some_of_each(known, "label", "_doc", per_value).select("_doc", "label", weight.alias("weight"))
    chosen = F.broadcast(chosen)  # at most 2 * per_value rows
    texts = docs.select(F.col("doc_id").cast("long").alias("_doc"), F.col("text").cast("string").alias("text"))
    return texts.join(chosen, "_doc").select("label", "weight", "text")


def adam(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Follow ``gradient`` down from ``start`` with Adam's step sizes, slowing towards the end."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(x)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        size = rate * (1 - step / (steps + 1))
        x -= size * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
