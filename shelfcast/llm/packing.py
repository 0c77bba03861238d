"""Packing of tokenised documents into training sequences of bounded length by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import settled, whole_text, with_workers
from shelfcast.llm.tokens import word_encoder

#: Pieces packed together by one task. A group leaves a few unfilled sequences, far under 0.1 % of its own.
GROUP_PIECES = 100_000
#: Token ids that a worker gathers before it hands pieces on.
HELD_BYTES = 4_000_000


def token_pieces(
    docs: DataFrame,
    vocabulary_file: str,
    capacity: int = 2048,
    separator: int = 0,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise whole texts, end each with the separator id and cut only those longer than capacity.

    Returns key, piece (from 0), start (the document's ids before it), length, ids_crc32 (of the ids
    as little-endian unsigned 32-bit numbers), and with_ids these numbers as ``ids``. A null or empty
    text is one piece that holds the separator alone.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end, width = np.array([separator], "<u4").tobytes(), 4 * capacity

    columns = [key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def frame(rows: list[tuple], kind: np.dtype) -> pd.DataFrame:
        result = pd.DataFrame(rows, columns=columns)
        return result.astype({key: kind}) if len(result) else result

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for name, ids in zip(batch["_key"], word_encoder(vocabulary).encode(batch["_text"])):
                ids += end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((name, k, at // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids))
                held += len(ids)
                if with_ids and held > HELD_BYTES:
                    yield frame(rows, batch["_key"].dtype)
                    rows, held = [], 0
            yield frame(rows, batch["_key"].dtype)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return with_workers(docs).select(F.col(key).alias("_key"), whole_text(text).alias("_text")).mapInPandas(pieces, schema)


def sum_of_squares_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length, placed one by one.

    Each goes where the sum, over all gaps, of the squared number of open bins with that gap becomes
    smallest; among equals the fullest bin wins. That keeps bins of many different gaps open, so
    that later lengths find one they fill exactly.
    """
    count = np.zeros(capacity + 1, np.int64)  # of open bins by gap
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    number, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    far = np.iinfo(np.int64).max
    for i, n in enumerate(lengths.tolist()):
        after = count[: capacity + 1 - n]  # by the gap that is left
        change = np.where(count[n:] > 0, after - count[n:] + 1, far)
        change[-1] = after[-1] + 1  # a new bin; twice its change less one, as for the others
        if count[n]:
            change[0] = min(change[0], -count[n] + 1)
        left = int(change.argmin())
        if left + n < capacity and count[left + n]:
            b = bins[left + n].pop()
            count[left + n] -= 1
        else:
            b, used = used, used + 1
        number[i], offset[i] = b, capacity - left - n
        if left:
            bins[left].append(b)
            count[left] += 1
    return number, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces, so that each sequence holds at most capacity tokens without gaps.

    Pieces are dealt at random into groups of about GROUP_PIECES, each packed by one task, longest
    first. Other columns are kept.
    """
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("length", ascending=False, kind="stable", ignore_index=True)
        number, offset = sum_of_squares_bins(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(rows["_group"].to_numpy().astype(np.int64) << 32) + number, offset=offset).drop(columns="_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("ids_crc32", "start", *pieces.columns[:1]), F.lit(groups)).cast("int"))
    return with_workers(dealt).groupBy("_group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, with_ids: bool = False, **options: object) -> DataFrame:
    """Tokenise and pack documents; see token_pieces for the options and pack_pieces for the result.

    Packing itself moves lengths alone; the ids join their places afterwards. A sequence is what its
    pieces' ids give in order of offset.
    """
    pieces = token_pieces(docs, vocabulary_file, capacity, with_ids=with_ids, **options)
    if not with_ids:
        return pack_pieces(settled(pieces), capacity)
    pieces = settled(pieces.withColumn("_row", F.monotonically_increasing_id()))
    return pack_pieces(pieces.drop("ids"), capacity).join(pieces.select("_row", "ids"), "_row").drop("_row")
