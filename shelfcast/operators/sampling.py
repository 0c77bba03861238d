"""Exact, seeded, uniform samples that do not depend on partitioning.

Every row gets a 64-bit hash of its key and the seed; the sample is the ``n`` rows with the
smallest hashes. That is a uniform draw without replacement that any run reproduces. Finding
those rows never sorts the data or funnels it through one task:

1. count the rows (done when there are at most ``n``);
2. keep rows whose hash is below a threshold set a few standard deviations above the expected
   ``n``-th hash, and count their keys; copies can leave too few, then the threshold rises;
3. drop the surplus, the handful of candidates with the largest hashes (about
   ``6 * sqrt(n)`` rows), found with a small top-k.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_HASH = "_sample_hash"
_SPAN = 2.0**64


def _hash_column(seed: int, key: list[str]):
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *[F.col(k) for k in key])


def exact_sample(df: DataFrame, n: int, seed: int, key: list[str]) -> DataFrame:
    """Exactly ``min(n, keys)`` rows of ``df``, one a key, uniform and seeded.

    Copies of a row share their key and so their hash: they are removed from the candidates alone.
    """
    if n < 0:
        raise ValueError("sample size must be non-negative")
    total = df.count()
    if total <= n:
        return df.dropDuplicates(key)
    if n == 0:
        return df.limit(0)
    hashed = df.withColumn(_HASH, _hash_column(seed, key))
    sigmas = 6.0
    while True:
        p = min(1.0, n / total)
        q = min(1.0, p + sigmas * math.sqrt(p * (1.0 - p) / total) + 1.0 / total)
        if q >= 1.0:
            candidates = hashed.dropDuplicates(key)
        else:
            threshold = int(-(2**63) + q * _SPAN)
            candidates = hashed.where(F.col(_HASH) < F.lit(threshold)).dropDuplicates(key)
        found = candidates.count()
        if found >= n or q >= 1.0:
            break
        total = max(found, 1) / q  # rows were copies: this is about the number of keys
        sigmas *= 2.0
    surplus = found - n
    if surplus <= 0:
        return candidates.drop(_HASH)
    order = [F.col(_HASH).desc()] + [F.col(k).desc() for k in key]
    dropped = candidates.select(_HASH, *key).orderBy(*order).limit(surplus).select(*key)
    return candidates.join(dropped, key, "left_anti").drop(_HASH)


def sample_sales(sales: DataFrame, n: int = 2_000_000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly ``min(n, ids)`` typed sales rows; repeated deliveries of an id count once."""
    return exact_sample(sales, n, seed, ["id"])


def cap_training_rows(train: DataFrame, cap: int = 500_000, seed: int = 42) -> DataFrame:
    """At most ``cap`` training rows: all of them when there are fewer, else a seeded uniform sample."""
    return exact_sample(train, cap, seed, ["date", "store_nbr", "item_nbr"])
