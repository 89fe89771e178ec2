"""Connected components of a graph that is given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.storage import settle


def local_labels(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component, for nodes 0 to ``count - 1``."""
    labels = np.arange(count)
    while True:
        before = labels.copy()
        low = np.minimum(labels[left], labels[right])
        np.minimum.at(labels, left, low)
        np.minimum.at(labels, right, low)
        labels = labels[labels]
        if np.array_equal(before, labels):
            return labels


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (``a``, ``b``: long) with the smallest node it can reach.

    Alternates two steps that hang every node's neighbours on the smallest
    one, until nothing changes; that takes a logarithmic number of rounds. A
    node with very many links is aggregated before the shuffle, and its joins
    are split by adaptive execution.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = settle(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select("a", F.col("m").alias("b"))).distinct()
