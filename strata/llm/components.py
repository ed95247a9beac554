"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import Workspace


def linked_components(work: Workspace, links: DataFrame) -> DataFrame:
    """For each node of ``links`` (long columns a and b), the smallest node it is connected with.

    Returns ``node`` and ``component``. Alternates the large-star and small-star
    steps of Kiveris et al. (2014): every step hangs the neighbours of a node
    under their smallest one, until only stars are left. The steps take a minimum
    per node, which is combined before the shuffle, and never gather a node's
    neighbours in one place.
    """
    links = work.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = work.keep(large.distinct(), "large-star")
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("node")).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.union(least.select("node", "least"))
        links = work.keep(small.distinct(), "small-star")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the smallest item that the pairs (a, b) connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        after = np.minimum(after, after[root])
        if np.array_equal(after, root):
            return root
        root = after
