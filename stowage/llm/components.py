"""Connected components of links between rows, in the cluster and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): component is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both shrink the
    graph towards stars around the smallest nodes in a number of rounds that grows
    with the logarithm of the graph's size. Links of a node to itself are ignored.
    """
    shared_dir(links.sparkSession)
    edges = _downward(links).checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = _neighbours(both, F.least(F.min("low"), F.first("high")))
        edges = _downward(_handed_over(both.where("low > high"), least, state[0])).checkpoint()
        least = _neighbours(edges, F.min("low"))
        smaller = _handed_over(edges, least, state[0])
        edges = _downward(smaller.union(least.select("high", "least"))).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.toDF("node", "component")
    return stars.union(stars.select("component", "component").distinct())


def _neighbours(edges: DataFrame, least: Column) -> DataFrame:
    """(high, least, links) for each node ``high``; written, as each of the joins that follow reads it."""
    return edges.groupBy("high").agg(least.alias("least"), F.count("low").alias("links")).checkpoint()


def _handed_over(edges: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """A link (a, b) for each of ``edges`` (high, low): from low to the least neighbour of high.

    ``least`` has the number of links of each node, and ``total`` is at least half their
    sum. So fewer than 2000 nodes have more than a thousandth of ``total``, however large
    the graph is. These are broadcast, and their links stay where they are; by a shuffle,
    all links of the centre of a large group would meet in one task.
    """
    busy = F.col("links") > total / 1000
    centres = F.broadcast(least.where(busy))
    others = edges.join(centres, "high", "left_anti").join(least.where(~busy), "high")
    return edges.join(centres, "high").union(others).select(F.col("low").alias("a"), F.col("least").alias("b"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return (
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row it is connected to."""
    n = len(linked)
    label = np.arange(n)
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least
