"""Connected components of a link table, found by rounds of joins and map-side combined minima.

Each round replaces the links of every node by links to the smallest node in
its neighbourhood: first for larger neighbours, then for smaller ones. The
number of links never grows, and the rounds needed grow with the logarithm of
the longest path. Every round is written to the shared folder, so a lost
executor costs one round at most and the plan stays short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.llm.tables import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each (u, v) with the smallest of u and everything u links to."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _to_smallest(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    near = _to_smallest(large)
    ends = F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
    return near.select(ends.alias("e")).select("e.*").where(F.col("u") != F.col("v")).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the smallest node it reaches.

    Links are undirected; repeated links and links of a node to itself are
    allowed, links with a NULL end are ignored. A node that only links to itself
    is not returned. No links give no rows.
    """
    step = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    step, before = saved(spark, step.distinct(), "links"), None
    while True:
        # Order-free signature of the links: unchanged means every node links to its root alone.
        now = step.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if now == before or not now[0]:
            return step.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                step.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        step, before = saved(spark, _round(step), "links"), now


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place; ``label`` holds each position's smallest known member."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]
