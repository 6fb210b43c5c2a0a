"""Connected components of a graph held as a table of links.

``merge_links`` joins groups inside one task's arrays, so that a task sends on
one link per member instead of every pair; ``connected_components`` then joins
what the tasks found, as DataFrame steps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked members in place; ``roots`` leads to the smallest member."""
    while len(left):
        a, b = find_roots(roots, left), find_roots(roots, right)
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))


def find_roots(roots: np.ndarray, members: np.ndarray) -> np.ndarray:
    found = roots[members]
    while True:
        above = roots[found]
        if np.array_equal(above, found):
            return found
        found = above


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    Nodes without a link to another node are not returned.  Every round ties
    each node's larger neighbours and then its smaller ones to the smallest
    neighbour, which about halves the depth of the graph.  A node with very
    many neighbours is only ever one side of a join with one row per node,
    whose partitions Spark splits.  Rounds are cut from each other with
    ``checkpoint``, in the folder all executors share.
    """
    pairs = _ordered(links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b"))).checkpoint()
    before = None
    while (now := _digest(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # ``high`` is the node here, ``low`` its neighbour.
        nearest = both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.col("node")).alias("smallest"))
        larger = _ordered(both.join(nearest, F.col("high") == F.col("node")).where("low > high")
                          .select(F.col("low").alias("a"), F.col("smallest").alias("b")))
        nearest = larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
        tied = larger.join(nearest, F.col("high") == F.col("node"))
        pairs = _ordered(tied.select(F.explode(F.array(
            F.struct(F.col("low").alias("a"), F.col("smallest").alias("b")),
            F.struct(F.col("high").alias("a"), F.col("smallest").alias("b")))).alias("p")).select("p.a", "p.b")).checkpoint()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
