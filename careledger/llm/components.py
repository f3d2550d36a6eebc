"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach: ``node``, ``component``.

    Each round moves every node's neighbours to the smallest node around it,
    first from the larger side, then from the smaller one, until every node
    hangs on its component's smallest.  A node with very many links costs one
    minimum and a join that Spark can split.  Every round is written with
    ``checkpoint()``, so a lost executor costs a re-read.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        hung = links.join(smallest, "a")
        links = hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", "m")).distinct().checkpoint()
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def join_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``groups`` (each item's smallest known companion) after linking items ``a`` with items ``b``."""
    while True:
        x, y = groups[a], groups[b]
        apart = x != y
        if not apart.any():
            return groups
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(groups, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(groups, shorter := groups[groups]):
            groups = shorter
