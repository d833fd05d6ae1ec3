"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.tables import materialize


def local_stars(n: int, left: np.ndarray, right: np.ndarray,
                parent: np.ndarray | None = None) -> np.ndarray:
    """Root of each of ``n`` nodes after joining the given pairs; continues from ``parent``."""
    parent = np.arange(n) if parent is None else parent
    while True:
        roots_left, roots_right = parent[left], parent[right]
        apart = roots_left != roots_right
        if not apart.any():
            return parent
        low = np.minimum(roots_left[apart], roots_right[apart])
        high = np.maximum(roots_left[apart], roots_right[apart])
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _minimum_of_neighbours(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("a").agg(F.least("a", F.min("b")).alias("lowest")))


def _joined(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Both sides are stored tables, so a node with very many links can be split over tasks."""
    return links.join(lowest.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    ``links`` has two columns of node ids (long), in any direction; rows with
    a NULL end or equal ends say nothing.  Nodes without links are not
    returned.  A step moves every node closer to its smallest reachable one;
    the number of steps grows with the logarithm of the longest path.
    """
    first, second = links.columns[:2]
    edges = materialize(
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(
            _joined(both, _minimum_of_neighbours(both)).where("b > a")
            .select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct())
        lowest = _minimum_of_neighbours(large)
        edges = materialize(
            _joined(large, lowest).where("b != lowest")
            .select(F.col("b").alias("a"), F.col("lowest").alias("b"))
            .unionByName(lowest.select("a", F.col("lowest").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select("b").distinct().select(F.col("b").alias("node"),
                                                    F.col("b").alias("component")))
        state = now
