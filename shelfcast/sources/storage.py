"""Saved result tables: Parquet folders written whole, with a completion marker and an input fingerprint.

A table counts as complete only when Spark's job commit has written ``_SUCCESS`` *and* the
fingerprint file written after it is present, so a stopped run never leaves a table that looks
complete. Both files start with ``_``, which Spark's readers skip when reading the rows.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINGERPRINT_FILE = "_fingerprint"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any previous table there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or ``None`` when nothing readable is there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def file_exists(spark: SparkSession, file_path: str) -> bool:
    """True when ``file_path`` can be opened (an empty marker file counts)."""
    try:
        spark.read.text(file_path).limit(1).collect()
        return True
    except AnalysisException:
        return False


def input_fingerprint(spark: SparkSession, paths: list[str], options: dict | None = None) -> str:
    """Digest of the input files (path, size, modification time) and the job's options.

    The file listing is read with Spark's binary-file source without loading any content and
    combined in Spark with an order-independent sum of row hashes, so it scales with the number
    of files, not their size.
    """
    parts = []
    for p in sorted(paths):
        try:
            listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
            h, n = listing.agg(
                F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).cast("string"),
                F.count("*"),
            ).first()
            parts.append(f"{p}:{n}:{h}")
        except AnalysisException:
            parts.append(f"{p}:absent")
    parts.append(json.dumps(options or {}, sort_keys=True, default=str))
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def mark_complete(spark: SparkSession, path: str, fingerprint: str) -> None:
    """Record that the table at ``path`` was fully written from inputs with ``fingerprint``."""
    marker = spark.createDataFrame([(fingerprint,)], "fingerprint string")
    marker.coalesce(1).write.mode("overwrite").json(f"{path.rstrip('/')}/{FINGERPRINT_FILE}")


def is_complete(spark: SparkSession, path: str, fingerprint: str | None = None) -> bool:
    """True when the table was committed and, if given, was written from the same inputs."""
    base = path.rstrip("/")
    if not file_exists(spark, f"{base}/_SUCCESS"):
        return False
    try:
        saved = spark.read.json(f"{base}/{FINGERPRINT_FILE}").select("fingerprint").first()
    except AnalysisException:
        return False
    if saved is None:
        return False
    return fingerprint is None or saved[0] == fingerprint


def write_complete_table(df: DataFrame, path: str, fingerprint: str, partition_by: list[str] | None = None) -> None:
    """Write the table, then its fingerprint; the table is complete only after both."""
    write_table(df, path, partition_by)
    mark_complete(df.sparkSession, path, fingerprint)
