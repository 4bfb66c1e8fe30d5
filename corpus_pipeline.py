"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and returns
what it keeps of ``docs``, with the same columns; the last returns packed sequences.
``run`` applies them to the documents table and writes what each stage returns to the
shared folder, from which the next one reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm import decontamination, line_dedup, minhash_join, packing, toxicity
from stowage.llm.groups import saved
from stowage.session import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those of which nothing is left go."""
    report = "_".join(["lines", *docs.columns])  # a name that no column has
    kept = line_dedup.without_repeated_lines(docs, report=report)
    emptied = (F.col(f"`{report}`.n_dropped") > 0) & ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    kept = kept.where(~emptied).drop(report)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return kept


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is linked by at least 80 % equal five-word shingles."""
    found = minhash_join.near_duplicates(docs)
    return _without(docs, found.where("NOT kept"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, reworded or not."""
    return _without(docs, decontamination.benchmark_matches(docs, read_table(spark, data_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096, with the word tokenizer in the folder that TOKENIZER_DIR names."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected = rejected.select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(rejected.hint("merge"), docs["doc_id"] == rejected["rejected_id"], "left_anti")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
