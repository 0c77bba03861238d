"""The corpus operators as jobs over a folder of tables, each with the columns that its users compare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    centroids,
    decontamination,
    embeddings,
    filter_audit,
    merkle,
    packing,
    quality,
    secrets,
    sentencepiece,
    sharding,
    simhash,
    toxicity,
)
from shelfcast.llm.runtime import id_checksum, read_table

#: From these scores on a text counts as good, and as toxic.
GOOD, TOXIC = 0.3, 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts along a Hilbert curve through language, source and size."""
    layout = sharding.hilbert_shards(read_table(spark, folder, "documents"), 16)
    return layout.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def sentencepiece_nbest(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every document."""
    return sentencepiece.nbest_segmentations(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), 3)


def _judged(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt without the fifth of the documents that is held out."""
    held_out = id_checksum("doc_id") % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    return _judged(quality.quality_scores(read_table(spark, folder, "documents"), labels), held_out, GOOD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the third of the documents that is held out."""
    held_out = id_checksum("doc_id") % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    return _judged(toxicity.toxicity_scores(read_table(spark, folder, "documents"), labels), held_out, TOXIC)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, compared within its label."""
    found = embeddings.similar_vectors(read_table(spark, folder, "embeddings"), 0.93)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, scanned from an empty ledger."""
    paths, _ = secrets.scan_ledger(read_table(spark, folder, "documents"), "text", "doc_id")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return paths.select(
        "doc_id",
        *(count(r.kind) for r in secrets.RULES),
        F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def merkle_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprint of every document, against an edited text and the next document."""
    return merkle.edited_fingerprints(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, in every order in which they could run."""
    audit = filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return audit.select("part", "filter_order", "step", *counts)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and which items these are."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, out of eight."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"), clusters=8, rounds=10)
