"""Clusters of vectors by k-means on whole numbers, with distances read from scalar lookup tables.

Components are scaled to whole numbers once. They take few different values, so each round tabulates
the squared difference of every occurring value to every centroid in every dimension; a distance is
then a sum of table entries, without any multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import settled, with_workers

#: Scaled components stay below this size, so that squared distances fit 64-bit integers.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Centroids:
    points: np.ndarray  # one row a centroid, whole numbers

    def nearest(self, values: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid; of equally near ones, the first.

        ``codes`` holds one row a dimension and one column a vector: places in ``values``.
        """
        total = np.zeros((codes.shape[1], len(self.points)), np.int64)
        for own, centres in zip(codes, self.points.T):
            total += np.take((values[:, None] - centres) ** 2, own, axis=0)
        at = total.argmin(axis=1)
        return at, total[np.arange(len(at)), at]

    def moved(self, sums: dict[int, tuple[int, list[int]]]) -> Centroids:
        """Centroids at the rounded-down means of their vectors (count, sums); those without vectors stay."""
        points = self.points.copy()
        for k, (count, total) in sums.items():
            points[k] = [s // count for s in total]
        return Centroids(points)

    def checksums(self) -> list[str]:
        """SHA-256 of each centroid's components, written as decimal numbers with commas between."""
        return [sha256(",".join(map(str, p)).encode()).hexdigest() for p in self.points.tolist()]


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """Vectors in blocks: their keys, the values that occur in the block, and each component's place among these."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                values, codes = np.unique(numbers.T, return_inverse=True)
                data = codes.astype(np.uint32).tobytes()
                keys = pa.ListArray.from_arrays([0, batch.num_rows], batch.column("key"))
                yield pa.RecordBatch.from_arrays([keys, pa.array([values]), pa.array([data], pa.binary())], ["keys", "values", "codes"])

    kind = rows.schema["key"].dataType.simpleString()
    return with_workers(rows).mapInArrow(encode, f"keys array<{kind}>, values array<long>, codes binary")


def _decoded(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for keys, values, codes in zip(batch.column("keys"), batch.column("values"), batch.column("codes")):
        numbers = values.values.to_numpy(zero_copy_only=False)
        yield keys.values, numbers, np.frombuffer(codes.as_buffer(), np.uint32).reshape(width, -1)


def _cluster_sums(blocks: DataFrame, centroids: Centroids) -> dict[int, tuple[int, list[int]]]:
    """Count and componentwise sums of each centroid's vectors; tasks add up their own rows first."""
    clusters, width = centroids.points.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, width), np.int64)
        for batch in batches:
            for _, values, codes in _decoded(batch, width):
                at, _ = centroids.nearest(values, codes)
                counts += np.bincount(at, minlength=clusters)
                for k in range(clusters):
                    sums[k] += values[codes[:, at == k]].sum(axis=1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "n": counts[used], "sums": list(sums[used])})

    parts = blocks.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)))
    return {r["cluster"]: (r["n"], list(r[2:])) for r in totals.collect()}  # one row a cluster


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    width: int = 64,
    scale: int = 1024,
    seed: int = 3,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """One row per usable vector: key, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    A component x counts as floor(scale * x). The first centroids are the vectors whose SHA-256 of
    ``seed:key`` is smallest. Each round assigns every vector to its nearest centroid (the first of
    equally near ones) and moves the centroids to the rounded-down means of their vectors; then
    vectors are assigned once more. Vectors that are null, of another length, or hold null,
    non-finite or huge components (``LARGEST`` after scaling) are left out. Repeated rows all count.
    With fewer usable vectors than clusters there are as many clusters as vectors.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * F.lit(float(scale)))
    rows = vectors.select(F.col(key).alias("key"), scaled.alias("point")).where(F.size("point") == width)
    usable = F.forall("point", lambda x: x.isNotNull() & (x < LARGEST) & (x >= -LARGEST))  # NaN counts as the largest number
    rows = rows.where(usable).select("key", F.transform("point", lambda x: F.floor(x)).alias("point"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = [r["point"] for r in rows.select("point", draw.alias("draw")).orderBy("draw", "point").limit(clusters).collect()]
    centroids = Centroids(np.array(first, np.int64).reshape(-1, width))
    blocks = settled(_blocks(rows, width))
    for _ in range(rounds if first else 0):
        centroids = centroids.moved(_cluster_sums(blocks, centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, values, codes in _decoded(batch, width):
                at, distance = centroids.nearest(values, codes)
                yield pa.RecordBatch.from_arrays([keys, pa.array(at.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    kind = rows.schema["key"].dataType.simpleString()
    assigned = settled(blocks.mapInArrow(assign, f"key {kind}, cluster int, distance long"))
    inertia = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    facts = [(k, inertia.get(k, 0), sum(inertia.values()), c) for k, c in enumerate(centroids.checksums())]
    summary = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
