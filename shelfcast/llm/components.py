"""Connected components of link tables, on one machine's arrays and over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import settled


def local_stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links among one batch of nodes by at most one link a node: to the smallest node it reaches."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that some link joins to a smaller one; component is its smallest reachable node.

    Nodes missing from the result are the smallest of their component. Each round first points all
    larger neighbours of a node at its smallest neighbour, then does the same with the smaller ones
    (the large-star and small-star steps), until the links no longer change. Rounds grow with the
    logarithm of the longest chain. Minima are combined before each shuffle, so a node with very
    many links is no hot key there.
    """
    edges = settled(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where("u <> v")
        .distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003), F.sum(F.xxhash64("v", "u") % 999_983)).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = settled(smaller.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct())
