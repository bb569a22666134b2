"""Connected components of large graphs, and the comparing of large groups in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` of the edges (a, b) to the least node of its component.

    Large-star and small-star steps take turns until the edges form stars
    (Kiveris et al., 2014), in about log n turns.  Minima are summed up before
    they are joined back, so a node with very many edges burdens no single task.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
        before = mark
        both = edges.unionAll(edges.select("b", "a"))
        least = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        large = staged(large, "large-stars")
        least = staged(large.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least)
        edges = staged(small.where("a <> b").distinct(), "small-stars")


def in_blocks(rows: DataFrame, group: str, node: str, size: int) -> DataFrame:
    """Split large groups so that all pairs of a group still meet: adds the block numbers ``left`` and ``right``
    of the comparison and the row's own ``block``.

    Rows of a group of k blocks are repeated k times, once for each block
    they must meet.  Groups of up to ``size`` rows stay whole.
    """
    large = staged(rows.groupBy(group).count().where(F.col("count") > size), "large-groups")
    k = F.coalesce(F.ceil(F.col("count") / size), F.lit(1)).cast("int")
    rows = rows.join(large, group, "left").withColumn("_k", k).withColumn("block", F.pmod(F.xxhash64(node), "_k").cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    return rows.withColumns({"left": F.least("block", "_other"), "right": F.greatest("block", "_other")}).drop("count", "_k", "_other")


def least_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n items the least one reachable over the pairs (i, j)."""
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before = label.copy()
        both = np.minimum(label[i], label[j])
        np.minimum.at(label, i, both)
        np.minimum.at(label, j, both)
        label = label[label]
    return label


class Forest:
    """Sets of numbered items that are joined one pair at a time."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return int(i)

    def join(self, i: int, j: int) -> bool:
        """Whether the two were apart before."""
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j
