"""Benchmark passages in training texts, found by word windows, and their removal.

The hashes of all word windows of the benchmark make up a small set that every task holds. Windows of
the texts whose hash is in the set are compared word by word; what is equal marks its words as hit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.runtime import once, settled, whole_text

#: So many window hashes (about 50 bytes each) are sent to every task; beyond, windows are shuffled to their hashes.
BROADCAST_WINDOWS = 5_000_000

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # once A to Z are in lower case
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """Words of letters and digits, A to Z in lower case; all characters beyond ASCII count as letters."""
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, _GAP), "")


def item_windows(items: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(item, window, size, hash) for every window of ``width`` words; a shorter item is one window of its own size."""
    words = items.select(F.col(key).cast("string").alias("item"), normal_words(whole_text(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = words.select("item", "words", F.explode(starts).alias("start")).select("item", F.slice("words", F.col("start"), width).alias("window"))
    return windows.select("*", F.size("window").alias("size"), F.xxhash64("window").alias("hash")).distinct()


def find_windows(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the windows occur in ``texts`` (document, words): document, at (first word, from 0), size, window and hash."""
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # no more than the words of a window
    known = windows.select(F.col("hash").alias("known"), F.col("size").alias("known_size")).distinct()
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    # The outer form keeps Spark from splitting each text twice more, to leave out wordless ones beforehand.
    places = texts.select("document", "words", F.posexplode_outer("words").alias("at", "word"))
    if len(sizes) == 1:
        places = places.withColumn("size", F.lit(sizes[0]))
    else:
        places = places.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    places = places.where(F.col("at") + F.col("size") <= F.size("words"))
    # From here on a row holds its window alone: all words of its text in every row would grow with their square.
    places = places.select("document", "at", "size", F.slice("words", F.col("at") + 1, F.col("size")).alias("window"))
    places = places.withColumn("hash", F.xxhash64("window"))
    hits = places.join(known, (F.col("hash") == F.col("known")) & (F.col("size") == F.col("known_size")), "left_semi")
    return hits.join(windows.select("hash", "window").distinct(), ["hash", "window"], "left_semi")


def contamination(
    docs: DataFrame, items: DataFrame, width: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document: key, text_hash, n_words, n_hit, items and spans.

    A word is hit if it lies in any occurrence of a window of ``width`` consecutive words of an item;
    an item of fewer words counts as a whole. ``items`` are the ids of the items with such windows,
    sorted as text; ``spans`` are the runs of hit words (first and last, from 0). Null and wordless
    texts have no words and no hits; wordless items match nothing. Repeated documents each keep their row;
    items that share an id count as one.
    """
    body = whole_text(text)
    document = F.struct(F.col(key).alias("id"), F.xxhash64(body).alias("text"))  # as a struct, null ids find each other
    texts = docs.select(document.alias("document"), normal_words(body).alias("words"))
    windows = settled(item_windows(items, item, item_text, width))
    hits = settled(find_windows(texts, windows).distinct())

    upto, end = Window.partitionBy("document").orderBy("at", "size"), F.col("at") + F.col("size")
    runs = hits.withColumn("reach", F.coalesce(F.max(end).over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1)))
    runs = runs.withColumn("run", F.count_if(F.col("at") > F.col("reach")).over(upto))
    runs = runs.groupBy("document", "run").agg(F.min("at").alias("first"), (F.max(end) - 1).alias("last"))
    spans = runs.groupBy("document").agg(
        F.sum(F.col("last") - F.col("first") + 1).alias("n_hit"), F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")
    )
    found = hits.select("document", "hash", "window").distinct().join(windows, ["hash", "window"]).select("document", "item").distinct()
    found = found.groupBy("document").agg(F.sort_array(F.collect_list("item")).alias("items"))

    whole = texts.select("document", F.size("words").cast("long").alias("n_words"))
    return whole.join(spans, "document", "left").join(found, "document", "left").select(
        F.col("document.id").alias(key),
        F.col("document.text").alias("text_hash"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
    )


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of the spans and what follows each of these words up to the next."""
    gaps, words = F.split(text, _WORD, -1), F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    follow = once(gaps, lambda gap: F.concat(F.array(F.element_at(gap, 1)), F.zip_with(words, F.slice(gap, F.lit(2), F.size(gap)), lambda word, after: F.concat(word, after))))

    def kept(pieces: Column) -> Column:
        """What stands between each two spans; piece 0 is what comes before the first word."""

        def between(at: Column) -> Column:
            start = F.when(at == 0, F.lit(0)).otherwise(F.get(spans, at - 1)["last"] + 2)
            stop = F.coalesce(F.get(spans, at)["first"] + 1, F.size(pieces))
            return F.array_join(F.slice(pieces, start + 1, stop - start), "")

        return F.transform(F.sequence(F.lit(0), F.size(spans)), between)

    return F.array_join(once(follow, kept), "")


def decontaminated(docs: DataFrame, items: DataFrame, most: float = 0.5, width: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the benchmark's passages, with their own columns.

    Documents of which more than the share ``most`` is hit are dropped; from others the hit words go.
    """
    found = contamination(docs, items, width, key, text).where("n_hit > 0").dropDuplicates([key, "text_hash"])
    found = found.select(F.col(key).alias("_key"), "text_hash", "spans", (F.col("n_hit") / F.col("n_words")).alias("_share"))
    found = found.withColumnsRenamed({"text_hash": "_hash", "spans": "_spans"})
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(whole_text(text)) == F.col("_hash"))
    rows = docs.join(found, same, "left").where(F.coalesce("_share", F.lit(0.0)) <= most)
    cut = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(without_spans(F.col(text), F.col("_spans")))
    return rows.withColumn(text, cut).select(*docs.columns)
