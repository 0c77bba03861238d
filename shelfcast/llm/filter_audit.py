"""How text filters interact: what each one removes, in every order in which they could run.

Each document is reduced to the set of filters that it fails. Documents that fail the same set behave
alike in every order, so all orders are worked out from one small table of counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import hot_keys, settled, whole_text

#: The filter that texts fail which an earlier document already has.
COPY = "E"


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Condition under which a text fails each filter: too short, repetitive, shouting, or with unusual signs."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals * 100 > F.length(text) * 3,
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of ``texts`` (id, hash, text, ...) whose exact text a row with a smaller id has too.

    ``hashes`` holds the column hash of the same rows. A row needs only one earlier match, so each repeated
    text is first reduced to its smallest id. The few texts that very many rows hold are dealt over several
    tasks, each with a copy of that text's entry.
    """
    hot, shares = F.broadcast(hot_keys(hashes, "hash")), F.coalesce("shares", F.lit(1))
    firsts = texts.groupBy("hash", "text").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    firsts = firsts.join(hot, "hash", "left").select("hash", "text", "first", F.explode(F.sequence(F.lit(1), shares)).alias("share"))
    dealt = texts.join(hot, "hash", "left").withColumn("share", F.pmod(F.xxhash64("id"), shares).cast("int") + 1).drop("shares")
    same = [dealt[c] == firsts[c] for c in ("hash", "share", "text")]
    return dealt.join(firsts, [*same, firsts["first"] < dealt["id"]], "left_semi").drop("share")


def failure_counts(docs: DataFrame, labels: DataFrame, part: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents by part, by the letters of the filters they fail (``fails``) and by label: n, good and toxic."""
    name = F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    texts = docs.select(F.col(key).alias("id"), name, whole_text(text).alias("text")).withColumn("hash", F.xxhash64("text"))
    worded = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    failed = F.concat(*(F.when(c, letter).otherwise("") for letter, c in text_failures(F.col("text"), F.col("words")).items()))
    own = settled(worded.select("id", "part", "hash", failed.alias("fails")))
    copies = later_copies(texts, own.select("hash"))
    # Repeated rows stand together in one row here and are counted; a copy only adds its letter.
    rows = own.withColumn("n", F.lit(1)).unionByName(copies.select("id", "part", "hash", F.lit(COPY).alias("fails"), F.lit(0).alias("n")))
    combined = rows.groupBy("id", "part", "hash").agg(
        F.concat(F.max(F.when(F.col("n") == 1, F.col("fails"))), F.max(F.when(F.col("n") == 0, COPY).otherwise(""))).alias("fails"),
        F.sum("n").alias("n"),
    )
    marked = lambda label: F.coalesce(F.max(F.col(label) == 1).cast("long"), F.lit(0)).alias(label)
    known = labels.groupBy(F.col(key).alias("id")).agg(marked("quality"), marked("toxic"))
    return combined.join(known, "id", "left").groupBy("part", "fails").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.coalesce("quality", F.lit(0))).alias("good"),
        F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
    )


def removal_orders(counts: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of every order of the filters, from failure_counts."""
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    steps = counts.withColumn("filter_order", F.explode(orders)).select(
        "*", F.posexplode(F.split(F.rtrim(F.regexp_replace("filter_order", "(.)", "$1 ")), " ")).alias("at", "filter")
    )
    fails = F.contains("fails", "filter")
    before = F.expr("translate(substring(filter_order, 1, at), fails, '') <> substring(filter_order, 1, at)")
    total = lambda condition, what="n": F.sum(F.when(condition, F.col(what)).otherwise(F.lit(0)))
    effects = steps.groupBy("part", "filter_order", (F.col("at") + 1).alias("step"), "filter").agg(
        total(~fails & ~before).alias("kept"),
        total(fails & ~before).alias("removed"),
        total(fails & before).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(fails & ~before, "good").alias("good_lost"),
        total(fails & ~before, "toxic").alias("toxic_lost"),
    )
    whole = effects.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return effects.join(whole, ["part", "filter"])


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per part, order of the five filters and step.

    Filters: A fewer than 200 words, B fewer than half of the words distinct, C over 3 % capitals,
    D any of ``#$%&*|``, E the same text as a document with a smaller key. Counts of documents: kept
    after the step, removed by it, redundant (failing its filter but gone before), unique_fails
    (failing its filter alone), good_lost and toxic_lost (removed, with that label), and shapley
    (removed by its filter, summed over all orders; divide by their number for the Shapley value).
    Null texts count as empty, null parts as the empty name. Repeated rows all count; a null key
    is no smaller or larger than another. Without documents there are no rows.
    """
    return removal_orders(failure_counts(docs, labels, part, key, text), "ABCDE")
