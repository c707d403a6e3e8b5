"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymon.session import cut_lineage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    With ``larger`` a node passes on its larger neighbours, else its smaller
    ones and itself; alternating the two leaves one star per component.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("of"), F.least("of", "m").alias("m"))
    joined = both.join(least, F.col("a") == F.col("of"))
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select(F.col("of").alias("a"), F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that is not the smallest of its component.

    ``edges`` has columns a and b in either order; loops and repeats are allowed.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    state = None
    while True:
        edges = cut_lineage(_star(_star(edges, True), False))
        new = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new


def smallest_members(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest member of the component of each of ``n`` nodes."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
