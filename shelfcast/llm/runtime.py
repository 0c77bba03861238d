"""Small helpers shared by the corpus operators: input tables, Python workers, tables cut off from their lineage."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import work_root

#: A key held by more than one in HOT_SHARE rows, and by over HOT_ROWS, has its rows dealt over several tasks.
HOT_SHARE, HOT_ROWS = 2_000, 200

PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_workers(df: DataFrame) -> DataFrame:
    """Let Python workers import this package from the folder the driver loaded it from.

    An installed package needs no such hint; the folder then only comes last on the workers' path.
    """
    environment = df.sparkSession.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if PACKAGE_PARENT not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(p for p in (known, PACKAGE_PARENT) if p)
    return df


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, so a lost executor costs no recompute."""
    work_root(df.sparkSession)
    return df.checkpoint()


def whole_text(text: str) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def id_checksum(key: str) -> Column:
    """CRC-32 of a key written as text: a stable way to split rows into folds."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row.

    Functions over array elements compute any other column they use again for each element.
    """
    return F.transform(F.array(value), use)[0]


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """(key, shares): into how many equal shares to deal the rows of each very common key; always fewer than HOT_SHARE rows."""
    most = max(rows.count() / HOT_SHARE, HOT_ROWS)
    common = rows.groupBy(key).count().where(F.col("count") > most)
    return settled(common.select(key, F.ceil(F.col("count") / most).cast("int").alias("shares")))


def join_dealt(rows: DataFrame, facts: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Left join on ``key``, which is unique in ``facts``; rows of hot keys meet a copy of their fact in several tasks."""
    hot, shares = F.broadcast(hot), F.coalesce("shares", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("_share", (F.rand(7) * shares).cast("int")).drop("shares")
    copies = facts.join(hot, key, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares")
    return dealt.join(copies, [key, "_share"], "left").drop("_share")
