"""Connected components: in one task with numpy, and over a whole edge table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved

MAX_ROUNDS = 60


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``n`` nodes, given links ``a[i] - b[i]``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        high = np.maximum(label[a], label[b])
        differ = low != high
        if not differ.any():
            break
        a, b = a[differ], b[differ]
        np.minimum.at(label, high[differ], low[differ])
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up
    return label


def _star(edges: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, move to its smallest.

    Both steps keep the components and together at least halve the length of
    chains.  The minimum of a node is aggregated before the shuffle, and the
    joins back to the edges can be split, so a node with very many
    neighbours does not end in one task.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    large = (both.where("v > u").join(least, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    joined = large.join(least, "u")
    return (joined.select("u", F.col("m").alias("v"))
            .unionByName(joined.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where("u <> v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that has a link.

    ``edges`` has two long columns ``a`` and ``b``; loops, repeated edges and
    edges with a NULL end are ignored.  ``component`` is the smallest node that
    can be reached.  Each round is written to the shared folder; the rounds end
    when the edges no longer change, after a number that grows with the
    logarithm of the longest chain.
    """
    now = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                .distinct(), "components")
    state = None
    for _ in range(MAX_ROUNDS):
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == state:
            break
        state = mark
        now = saved(_star(now), "components")
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
