"""Shards of a table along a Hilbert curve through its metadata, so that files can be skipped by several columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.runtime import settled, whole_text, with_workers

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place within its partition in so many bits


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points whose coordinates are integers below 2**bits (Skilling's transform)."""
    x = [np.asarray(c, np.int64).copy() for c in coordinates]
    for k in range(bits - 1, 0, -1):
        q, low = 1 << k, (1 << k) - 1
        for i in range(len(x)):
            hit = (x[i] & q) != 0
            swap = np.where(hit, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(hit, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        turn = np.where(x[-1] & (1 << k), turn ^ ((1 << k) - 1), turn)
    index = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for c in x:
            index = index << 1 | ((c ^ turn) >> k & 1)
    return index


def _text_cuts(df: DataFrame, name: str, parts: int) -> list[str | bytes]:
    """At most ``parts`` - 1 values that cut the rows, ordered by the whole text, into about equal parts.

    Distinct values are ranked and added up in at most 4,096 groups of neighbours.
    """
    values = ranked(df.groupBy(name).agg(F.count("*").alias("rows")), name)
    groups = values.groupBy(F.expr("rank * 4096 div total").alias("group")).agg(F.min(name).alias("least"), F.sum("rows").alias("rows"))
    upto, total = F.sum("rows").over(Window.orderBy("group")), F.sum("rows").over(Window.partitionBy())
    passed = [F.floor(n * parts / total) for n in (upto - F.col("rows"), upto)]
    cuts = groups.select("least", (F.least(passed[1], F.lit(parts - 1)) > passed[0]).alias("cut"))
    return [r["least"] for r in cuts.where("cut AND least IS NOT NULL").collect()]


def _ordinal(df: DataFrame, name: str, parts: int) -> Column:
    """A number that orders rows as the column does, null first; texts by which of about ``parts`` equal parts they lie in."""
    kind, column = df.schema[name].dataType, F.col(name)
    if isinstance(kind, (T.StringType, T.BinaryType)):
        cuts = F.array(*(F.lit(c) for c in _text_cuts(df, name, parts)))
        number = F.when(column.isNotNull(), F.size(F.filter(cuts, lambda c: c <= column)))
    elif isinstance(kind, (T.DateType, T.TimestampType)):
        number = F.unix_seconds(column.cast("timestamp"))
    else:
        number = column
    return F.coalesce(number.cast("double"), F.lit(-1.0))


def curve_positions(rows: DataFrame, dimensions: Sequence[str], bits: int = 5) -> DataFrame:
    """Add ``curve``: each row's place on the Hilbert curve through the dimensions, each cut into 2**bits quantiles."""
    numbers = rows.withColumn("_at", F.array(*(_ordinal(rows, d, 2**bits) for d in dimensions)))
    share = [k / 2**bits for k in range(1, 2**bits)]
    cuts = numbers.agg(*(F.percentile_approx(F.col("_at")[i], share, 10_000) for i in range(len(dimensions)))).first()
    cuts = [np.unique(c or []) for c in cuts]

    @F.pandas_udf("long")
    def curve(at: pd.Series) -> pd.Series:
        points = np.array(at.tolist(), float).reshape(-1, len(cuts))
        return pd.Series(hilbert_index([np.searchsorted(c, points[:, i], "right") for i, c in enumerate(cuts)], bits))

    return with_workers(numbers).withColumn("curve", curve("_at")).drop("_at")


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``rank`` (from 0, gapless) in the given order, and ``total``, without sorting all rows in one task."""
    placed = settled(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    )
    part, place = F.shiftright("_row", _ROW_BITS), F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))  # one row a partition
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(Window.partitionBy()).alias("total"),
    )
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn("rank", F.col("_before") + place)
        .drop("_row", "_part", "_before")
    )


def hilbert_shards(
    docs: DataFrame,
    shards: int = 16,
    dimensions: Sequence[str] = ("lang", "source", "size"),
    key: str = "doc_id",
    text: str = "text",
    whole: bool = False,
) -> DataFrame:
    """Deal documents into shards whose row counts differ by at most one, in Hilbert order of their metadata.

    Returns key, size (UTF-8 bytes of the text plus 1), text_crc32, curve, shard (0 to shards - 1)
    and slot (place in the shard, gapless from 0). ``dimensions`` name columns of ``docs`` or
    ``size``. Null texts have no bytes, null metadata sorts first, and rows with equal metadata
    are ordered by key, so a metadata value that most rows share is split like any other.
    ``whole`` adds ``document``, a struct of all columns of ``docs``.
    """
    body = whole_text(text)
    own = [d for d in dimensions if d != "size"]
    carried = [F.struct(*docs.columns).alias("document")] if whole else []
    kept = ["document"] if whole else []
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        *(F.col(d).alias(f"by_{d}") for d in own),
        *carried,
    )
    rows = curve_positions(settled(rows), ["size" if d == "size" else f"by_{d}" for d in dimensions])
    at = ranked(rows.select(key, "size", "text_crc32", "curve", *kept), "curve", key, "text_crc32")
    shard = F.expr(f"rank * {shards} div total")
    slot = F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot")
    return at.withColumn("shard", shard.cast("int")).select(key, "size", "text_crc32", "curve", "shard", slot, *kept)


def write_shards(docs: DataFrame, path: str, shards: int = 16, **options: object) -> None:
    """Write documents to one folder a shard, in curve order, so that readers skip files by column ranges.

    Every row is written once, whatever its key. ``options`` are those of :func:`hilbert_shards`; a column
    of ``docs`` named ``shard`` gives way to the shard's number.
    """
    placed = hilbert_shards(docs, shards, whole=True, **options).sortWithinPartitions("shard", "slot")
    own = [F.col("document")[c].alias(c) for c in docs.columns if c != "shard"]
    placed.select(*own, "shard").write.partitionBy("shard").parquet(path)
