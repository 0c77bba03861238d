"""Near-duplicate vectors by a forest of random-projection trees whose splits overlap.

Each tree halves its vectors again and again at the median of their projection on a random
direction; vectors close to a cut go to both sides. Vectors are compared within the leaves, in double
precision, and what is close enough in any tree is linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, local_stars
from shelfcast.llm.runtime import settled, with_workers

#: Vectors that the trees are grown on, picked by hash; all vectors are then sorted into them. Leaves
#: stay small up to about 30 times as many vectors; raise it for more, as the driver's memory allows.
SAMPLE_ROWS = 50_000
#: Vectors that one task compares with each other at most; larger leaves are compared block by block.
BLOCK_ROWS = 2_048


@dataclass(frozen=True)
class Node:
    leaf: int = -1
    direction: np.ndarray | None = None
    cut: float = 0.0
    low: Node | None = None
    high: Node | None = None


class Forest:
    """Trees by group (label and dimension); leaves are numbered over all trees.

    A group without trees, as none of its vectors was sampled, is one leaf. All such groups share the
    number after the last, so only group and number together name a leaf.
    """

    def __init__(self, trees: int, leaf_rows: int, least_cosine: float, seed: int = 7) -> None:
        self.trees, self.leaf_rows, self.seed = trees, leaf_rows, seed
        self.distance = float(np.sqrt(max(2 - 2 * least_cosine, 1e-6)))
        self.roots: dict[str, list[Node]] = {}
        self.leaves = 0

    def grow(self, group: str, sample: np.ndarray, weight: float) -> None:
        """Grow the group's trees on sampled unit vectors, each of which stands for ``weight`` vectors."""
        draw = np.random.default_rng([self.seed, self.leaves])
        self.roots[group] = [self._node(sample, weight, draw) for _ in range(self.trees)]

    def _node(self, sample: np.ndarray, weight: float, draw: np.random.Generator) -> Node:
        if len(sample) * weight > self.leaf_rows and len(sample) >= 16:
            # A pair at the greatest distance still linked differs this much along a random direction, in the mean square.
            margin = 0.6 * self.distance / np.sqrt(sample.shape[1])
            for _ in range(4):
                direction = draw.standard_normal(sample.shape[1])
                direction /= np.linalg.norm(direction)
                at = sample @ direction
                cut = float(np.median(at))
                low, high = at <= cut + margin, at >= cut - margin
                if max(low.sum(), high.sum()) < 0.8 * len(sample):  # else a dense cluster would go to both sides
                    return Node(-1, direction, cut, self._node(sample[low], weight, draw), self._node(sample[high], weight, draw))
        self.leaves += 1
        return Node(self.leaves - 1)

    def places(self, group: str, unit: np.ndarray) -> list[list[int]]:
        """The leaves of each unit vector, in ascending order."""
        if group not in self.roots:
            return [[self.leaves] for _ in range(len(unit))]
        found: list[list[int]] = [[] for _ in range(len(unit))]
        margin = 0.6 * self.distance / np.sqrt(max(unit.shape[1], 1))

        def walk(node: Node, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if node.direction is None:
                for r in rows.tolist():
                    found[r].append(node.leaf)
                return
            at = unit[rows] @ node.direction
            walk(node.low, rows[at <= node.cut + margin])
            walk(node.high, rows[at >= node.cut - margin])

        for root in self.roots[group]:
            walk(root, np.arange(len(unit)))
        return found


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def leaf_links(
    node: np.ndarray, copies: np.ndarray, unit: np.ndarray, side: np.ndarray, leaves: list[np.ndarray], leaf: int, least: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(links each node gains here, and links (a, b) that connect them) among the vectors of one block pair.

    ``side`` is 0 or 1 for two different blocks and -1 within one. A pair that meets in several
    leaves counts only in the lowest of them.
    """
    width = max(map(len, leaves))
    at = np.array([[*row, *[-1] * (width - len(row))] for row in leaves])
    gained, first, second = np.zeros(len(node), np.int64), [], []
    for start in range(0, len(node), 512):
        part = slice(start, start + 512)
        a, b = np.nonzero(unit[part] @ unit.T >= least)
        a += start
        pair = (a < b) & ((side[a] < 0) | (side[a] != side[b]))
        a, b = a[pair], b[pair]
        lowest = np.full(len(a), leaf)
        for k in range(width):
            mine = at[a, k]
            lower = (mine >= 0) & (mine < lowest)
            lower[lower] = (at[b[lower]] == mine[lower, None]).any(axis=1)
            lowest[lower] = mine[lower]
        a, b = a[lowest == leaf], b[lowest == leaf]
        np.add.at(gained, a, copies[b])
        np.add.at(gained, b, copies[a])
        a, b = local_stars(node[a], node[b])
        first.append(a)
        second.append(b)
    return gained, *local_stars(np.concatenate(first), np.concatenate(second))


def similar_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    trees: int = 5,
    leaf_rows: int = 400,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """One row per vector: key, n_links (other vectors linked directly), component_id (smallest key reachable).

    Vectors of one label and length are linked if a tree brings them together and their cosine is
    least_cosine or more; exact copies always are. Vectors that are null or zero, hold null or
    non-finite components or have no label link with nothing. Every row counts, repeated ones too.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    group = F.concat_ws("/", F.size(vector), F.col(label).cast("string"))
    rows = settled(
        with_workers(vectors).select(
            F.col(key).cast("long").alias("key"), F.when(usable, group).alias("group"), F.when(usable, F.col(vector)).alias("vector")
        )
    )
    distinct = settled(
        rows.where("group is not null").groupBy("group", "vector").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    )
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(sample_rows).select("group", "vector").toPandas()
    forest = Forest(trees, leaf_rows, least_cosine)
    for name, part in sample.groupby("group"):
        forest.grow(name, unit_vectors(part["vector"]), total / len(sample))
    shared = spark.sparkContext.broadcast(forest)  # as large as the sample at most

    def sort_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby("group"):
                places = shared.value.places(name, unit_vectors(part["vector"]))
                yield part.assign(leaves=places)

    placed = settled(
        distinct.select("group", "node", "copies", "vector").mapInPandas(
            sort_in, "group string, node long, copies long, vector array<float>, leaves array<int>"
        )
    )
    sizes = placed.select("group", F.explode("leaves").alias("leaf")).groupBy("group", "leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    cells = (
        placed.select("*", F.explode("leaves").alias("leaf"))
        .join(F.broadcast(sizes.where("blocks > 1")), ["group", "leaf"], "left")  # one row a large leaf
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("group", "node", "copies", "vector", "leaves", "leaf", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        leaf, low, high = (int(rows[c].iat[0]) for c in ("leaf", "low", "high"))
        own = rows["own"].to_numpy()
        side = np.full(len(rows), -1) if low == high else (own == high).astype(int)
        node = rows["node"].to_numpy()
        gained, a, b = leaf_links(node, rows["copies"].to_numpy(), unit_vectors(rows["vector"]), side, list(rows["leaves"]), leaf, least_cosine)
        some = gained > 0
        links = pd.DataFrame({"node": node[some], "links": gained[some]})
        return pd.concat([links.assign(other=links["node"]), pd.DataFrame({"node": a, "links": 0, "other": b})])

    found = settled(cells.groupBy("group", "leaf", "low", "high").applyInPandas(compare, "node long, links long, other long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("node <> other"), "node", "other")
    groups = distinct.join(counts, "node", "left").join(joined, "node", "left")
    groups = groups.select("group", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(groups, ["group", "vector"], "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id")
    )
