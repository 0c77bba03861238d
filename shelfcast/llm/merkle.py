"""Document fingerprints: Merkle trees over sections and paragraphs, written as one string.

The root is a digest of the sections' digests, and those of their paragraphs'. Equal roots mean equal
texts; where roots differ, the branches that differ say where. Paragraphs also list digests of
their pieces, runs of 1, 1, 2, 4, 8 and then 16 words, so that a short text or a single long
paragraph shows how much of it stayed.

Form: ``root/section;section``, a section ``digest:paragraph,paragraph``, a paragraph its 16-digit
digest and then 8 digits a piece.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import accumulate, chain, repeat

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import whole_text, with_workers

_PIECE_WORDS = (1, 1, 2, 4, 8)
_LONG_PIECE = 16


def _digest(data: bytes, size: int = 8) -> str:
    return blake2b(data, digest_size=size).hexdigest()


def fingerprint(text: str) -> str:
    """The tree of a text; sections end at blank lines, paragraphs at line ends."""
    sections = []
    for section in text.split("\n\n"):
        paragraphs = []
        for paragraph in section.split("\n"):
            words = paragraph.split(" ")
            ends = accumulate(chain(_PIECE_WORDS, repeat(_LONG_PIECE)))
            start, pieces = 0, [_digest(paragraph.encode("utf-8", "surrogatepass"))]
            while start < len(words):
                end = next(ends)
                pieces.append(_digest(" ".join(words[start:end]).encode("utf-8", "surrogatepass"), 4))
                start = end
            paragraphs.append("".join(pieces))
        sections.append(_digest("".join(p[:16] for p in paragraphs).encode()) + ":" + ",".join(paragraphs))
    return _digest("".join(s[:16] for s in sections).encode(), 16) + "/" + ";".join(sections)


def branches(tree: str) -> list[list[str]]:
    """Paragraphs (digest and pieces) by section."""
    return [section[17:].split(",") for section in tree.partition("/")[2].split(";")]


def _pieces(paragraph: str) -> Iterator[tuple[str, int]]:
    weights = chain(_PIECE_WORDS, repeat(_LONG_PIECE))
    return ((paragraph[at : at + 8], next(weights)) for at in range(16, len(paragraph), 8))


def likeness(one: str, other: str) -> float:
    """Share of two trees that is equal, from 0 to 1, weighed by words; equal roots give 1, and only they do.

    Equal paragraphs match wherever they stand, and pieces match among the paragraphs that differ.
    """
    if one.partition("/")[0] == other.partition("/")[0]:
        return 1.0
    a, b = (Counter(chain.from_iterable(branches(tree))) for tree in (one, other))
    same = a & b
    weight = lambda paragraphs: sum(n * sum(w for _, w in _pieces(p)) for p, n in paragraphs.items())
    shared, total = 2 * weight(same), weight(a) + weight(b)
    counts = []
    for rest in (a - same, b - same):
        counts.append(Counter())
        for paragraph, n in rest.items():
            for piece in _pieces(paragraph):
                counts[-1][piece] += n
    shared += 2 * sum(n * piece[1] for piece, n in (counts[0] & counts[1]).items())
    return min(shared / total, 0.999999)


def differing_paragraphs(one: str, other: str) -> list[tuple[int, int]]:
    """(section, paragraph) places in the first tree whose content the second does not hold at that place."""
    places = []
    theirs = branches(other)
    for i, section in enumerate(branches(one)):
        there = theirs[i] if i < len(theirs) else []
        places += [(i, j) for j, p in enumerate(section) if j >= len(there) or p[:16] != there[j][:16]]
    return places


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(_key, _order, _text, _run, _own) in runs of descending keys, each run followed by the first row of the next run.

    A row's follower is thus in its own run, and no task needs more than some of the runs. Rows that
    repeat a run's head elsewhere have _own false; the last run ends with the head of the first.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("_key"), F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("_order"), whole_text(text).alias("_text")
    )
    runs = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(F.col("_order").cast("double"), [k / runs for k in range(1, runs)], 100 * runs)).first()[0]
    splits = [-float("inf"), *sorted(set(cuts or [0.0])), float("inf")]
    bucket = Bucketizer(splits=splits, inputCol="_number", outputCol="_bucket")
    rows = bucket.transform(rows.withColumn("_number", F.col("_order").cast("double"))).withColumn("_run", -F.col("_bucket").cast("int"))
    found = rows.groupBy("_run").agg(F.max("_order").alias("head")).orderBy("_run").collect()  # one row a run
    before = [(found[i]["head"], found[i - 1]["_run"]) for i in range(len(found))]
    heads = spark.createDataFrame(before, "_order long, _before int")
    places = F.array(
        F.struct(F.col("_run").alias("run"), F.lit(True).alias("own")),
        F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("run"), F.lit(False).alias("own"))),
    )
    return (
        rows.join(F.broadcast(heads), "_order", "left")
        .select("_key", "_order", "_text", F.explode(F.array_compact(places)).alias("_at"))
        .select("_key", "_order", "_text", F.col("_at.run").alias("_run"), F.col("_at.own").alias("_own"))
        .repartition("_run")
        .sortWithinPartitions("_run", F.desc("_own"), F.desc("_order"))
    )


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, an edited form of it and compare them with each other and with the next document.

    The edit replaces the last half of a text's characters (rounded down) by as many from the start
    of the next document, in order of descending key; the first follows the last. Returns key,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. Null texts
    count as empty. A single document follows itself. Of rows that share a key each keeps its row.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # (run, key, text, tree)
        for batch in batches:
            rows = []
            for name, body, run, own in zip(batch["_key"], batch["_text"], batch["_run"], batch["_own"]):
                tree = fingerprint(body)
                if last is not None and last[0] == run:
                    rows.append(edited(*last[1:], body, tree))
                last = (run, name, body, tree) if own else None
            yield pd.DataFrame(rows, columns=names)

    def edited(name: object, body: str, tree: str, following: str, following_tree: str) -> tuple:
        half = len(body) // 2
        text = body[: len(body) - half] + following[:half]
        new = fingerprint(text)
        digest = sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        return name, len(body), digest, tree, new, likeness(tree, new), likeness(tree, following_tree)

    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(with_workers(docs), key, text).mapInPandas(compare, schema)
