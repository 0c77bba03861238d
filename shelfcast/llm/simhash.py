"""Near-duplicate texts by SimHash fingerprints, with candidates pruned by the pigeonring principle.

A fingerprint has four boxes of 16 bits in a ring. If two fingerprints differ in at most t bits,
then some box starts a chain of neighbours whose summed differences never exceed t/4 a box: for
t = 3 at most 0, 1, 2 and 3 after one to four boxes. So the first box must be equal and the second
may differ in one bit, which makes a 32-bit search key; the third sum is tested before all bits are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, local_stars
from shelfcast.llm.runtime import settled, whole_text, with_workers

BOXES, BOX_BITS = 4, 16
#: Shingles hashed at a time, so that a very long text needs no more memory than its words.
SHINGLE_BLOCK = 200_000
#: From this many fingerprints with one key on, links are followed one fingerprint at a time instead of pair by pair.
LONG_RUN = 64

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str, shingle_words: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles; no words: 0.

    Only A-Z are lower-cased, and words end at ASCII white space, as bytes.lower and bytes.split do.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n, ones = max(len(words) - shingle_words + 1, 1), np.zeros(64, np.int64)
    for at in range(0, n, SHINGLE_BLOCK):
        part = words[at : at + SHINGLE_BLOCK + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.fromiter(map(_hash, map(b" ".join, shingles)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _budgets(max_distance: int) -> list[int]:
    if not 0 <= max_distance < BOXES:
        raise ValueError(f"max_distance must be 0 to {BOXES - 1}, not {max_distance}")
    return [(k + 1) * max_distance // BOXES for k in range(BOXES)]


def _linked(a: np.ndarray, b: np.ndarray, budgets: list[int]) -> np.ndarray:
    """Which pairs of rotated fingerprints keep every budget of the chain that starts at their first box."""
    differ = a ^ b
    kept = np.flatnonzero(np.bitwise_count(differ >> np.uint64(32)) <= budgets[1])
    kept = kept[np.bitwise_count(differ[kept] >> np.uint64(16)) <= budgets[2]]
    return kept[np.bitwise_count(differ[kept]) <= budgets[3]]


def _follow(node: np.ndarray, ring: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all connected fingerprints of a long run; what is reached is compared no more."""
    left, a, b = np.arange(len(node)), [], []
    while left.size:
        frontier, left = [left[0]], left[1:]
        while frontier and left.size:
            x = frontier.pop()
            near = np.bitwise_count(ring[left] ^ ring[x]) <= max_distance
            found, left = left[near], left[~near]
            frontier.extend(found)
            a.append(node[found])
            b.append(np.full(len(found), node[x]))
    return np.concatenate([*a, node[:0]]), np.concatenate([*b, node[:0]])


def link_runs(key: np.ndarray, node: np.ndarray, ring: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal key (sorted), reduced to one a node."""
    budgets, a, b = _budgets(max_distance), [node[:0]], [node[:0]]
    edge = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True]) if len(key) else np.zeros(1, int)
    size = np.diff(edge)
    for start, n in zip(edge[:-1][size > LONG_RUN], size[size > LONG_RUN]):
        x, y = _follow(node[start : start + n], ring[start : start + n], max_distance)
        a.append(x)
        b.append(y)
    short = np.repeat((size > 1) & (size <= LONG_RUN), size)
    key, node, ring = key[short], node[short], ring[short]
    for shift in range(1, LONG_RUN):
        same = np.flatnonzero(key[shift:] == key[:-shift])
        if not same.size:
            break
        same = same[_linked(ring[same], ring[same + shift], budgets)]
        a.append(node[same])
        b.append(node[same + shift])
    return local_stars(np.concatenate(a), np.concatenate(b))


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints within max_distance bits of each other, directly or in steps.

    ``fingerprints`` has distinct values: node long, fingerprint long. Each gets 68 rows, one for
    each box as the start and each value of the next box within one bit, so work grows with the
    number of fingerprints and a 32-bit key holds few of them unless they are alike.
    """
    spark_ring = lambda k: F.expr(
        f"shiftleft(fingerprint, {k * BOX_BITS}) | shiftrightunsigned(fingerprint, {64 - k * BOX_BITS})" if k else "fingerprint"
    )
    _budgets(max_distance)
    starts = F.explode(F.array(*(F.struct(F.lit(k).alias("start"), spark_ring(k).alias("ring")) for k in range(BOXES))))
    flips = F.explode(F.array(F.lit(0).cast("long"), *(F.lit(1 << k).cast("long") for k in range(BOX_BITS))))
    keyed = (
        fingerprints.select("node", starts.alias("s"))
        .select("node", "s.start", "s.ring", flips.alias("flip"))
        .select("node", "ring", F.expr("shiftrightunsigned(ring, 32) ^ flip | shiftleft(cast(start as long), 32)").alias("key"))
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["key"].iat[-1]
            if kept and kept[0]["key"].iat[0] == last:
                kept.append(batch)
                continue
            whole = pd.concat([*kept, batch], ignore_index=True)
            cut = int(np.searchsorted(whole["key"].to_numpy(), last))
            kept = [whole.iloc[cut:]]
            yield found(whole.iloc[:cut])
        if kept:
            yield found(pd.concat(kept))

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        ring = rows["ring"].to_numpy().astype(np.int64).view(np.uint64)
        node, other = link_runs(rows["key"].to_numpy(), rows["node"].to_numpy(), ring, max_distance)
        return pd.DataFrame({"node": node, "other": other})

    return with_workers(keyed.repartition("key").sortWithinPartitions("key")).mapInPandas(link, "node long, other long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: key, fingerprint (16 hex digits), component_id (smallest key reachable by links).

    Two documents are linked if their fingerprints differ in at most max_distance bits. Null and
    empty texts have fingerprint zero and are linked like any other; a null key stays null, takes
    part in no link and is its own component. Other columns of ``docs`` are ignored.
    """
    prints = settled(
        with_workers(docs).select(
            F.col(key).cast("long").alias("node"), fingerprint_column(whole_text(text), shingle_words).alias("fingerprint")
        )
    )
    distinct = settled(prints.where("node is not null").groupBy("fingerprint").agg(F.min("node").alias("node")))
    links = fingerprint_links(distinct, max_distance)
    joined = connected_components(links, "node", "other")
    groups = distinct.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(groups, "fingerprint", "left").select(
        F.col("node").alias(key),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("node").isNotNull(), F.col("component")).alias("component_id"),
    )


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest key, with its own columns.

    Rows with a null key are kept. Of rows that repeat a kept key one is kept.
    """
    groups = near_duplicates(docs, key, text, **options)
    first = groups.where(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count("*").alias("_rows"))
    columns = [F.col(c) for c in docs.columns]
    kept = docs.join(first.hint("shuffle_hash"), key)
    once, repeated = kept.where("_rows = 1"), kept.where("_rows > 1").dropDuplicates([key])
    return once.select(columns).unionByName(repeated.select(columns)).unionByName(docs.where(F.col(key).isNull()))
