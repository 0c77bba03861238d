"""Incremental merge of newly arrived sales rows into a saved enriched table.

The table is stored partitioned by sales month. A merge takes the feed rows that arrived after
the last recorded arrival time, cleans and enriches them, and rewrites only the months they
touch: saved rows with the same (date, store_nbr, item_nbr) are replaced, others are kept. The
merged months are first written to a staging folder (Spark cannot overwrite a table it is
reading), and once that is complete it is noted as pending and swapped in with dynamic partition
overwrite. The new arrival time is recorded only after the swap. A merge stopped before the note is
simply run again; one stopped within the swap, when saved months may be missing, is completed from
the staging folder first.

The oil price is not carried: its as-of rule depends on which sales dates exist, which changes
as late rows arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.cleaning import clean_sales, quarantine_bad_sales
from shelfcast.operators.enrichment import enrich_sales
from shelfcast.plans.inputs import materialized
from shelfcast.sources.storage import read_table

PARTITION = "sales_month"
UPSERT_COLUMNS = [c for c in schemas.ENRICHED_COLUMNS if c != "oil_price"]


def _paths(table_path: str) -> dict[str, str]:
    base = table_path.rstrip("/")
    return {
        "table": base,
        "state": base + "_state",
        "staging": base + "_staging",
        "pending": base + "_pending",
        "quarantine": base + "_quarantine",
    }


def last_merged_arrival(spark: SparkSession, table_path: str) -> dt.datetime | None:
    """The latest arrival time already merged into the table, or None before the first merge."""
    state = read_table(spark, _paths(table_path)["state"])
    if state is None:
        return None
    return state.agg(F.max("merged_until")).first()[0]


def read_enriched_upsert(spark: SparkSession, table_path: str) -> DataFrame | None:
    table = read_table(spark, _paths(table_path)["table"])
    return None if table is None else table.select(*UPSERT_COLUMNS)


def merge_arrivals(
    spark: SparkSession,
    table_path: str,
    feed: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    holidays: DataFrame,
    traffic: DataFrame | None,
    until: dt.datetime | None = None,
) -> dt.datetime | None:
    """Merge feed rows that arrived after the last merge (and not after ``until``) into the table.

    Returns the arrival time recorded for this merge, or the previous one when nothing new arrived.
    """
    paths = _paths(table_path)
    since = last_merged_arrival(spark, table_path)
    unfinished = read_table(spark, paths["pending"])
    if unfinished is not None:
        mark = unfinished.agg(F.max("merged_until")).first()[0]
        if since is None or mark > since:  # a run stopped within its swap
            _swap_in(spark, paths, feed if since is None else feed.where(F.col("ingested_at") > F.lit(since)), mark)
            since = mark
    arrived = feed
    if since is not None:
        arrived = arrived.where(F.col("ingested_at") > F.lit(since))
    if until is not None:
        arrived = arrived.where(F.col("ingested_at") <= F.lit(until))
    newest = arrived.agg(F.max("ingested_at")).first()[0]
    if newest is None:
        return since
    mark = until or newest

    new_rows = enrich_sales(clean_sales(arrived), stores, products, holidays, traffic, None)
    if traffic is None:  # as for a store day without traffic
        new_rows = new_rows.withColumn("transactions", F.lit(0).cast("bigint"))
    new_rows = new_rows.withColumn(PARTITION, F.date_format("date", "yyyy-MM"))
    new_rows = materialized(new_rows, "arrivals")  # read for its months, its keys and the merge
    months = [r[0] for r in new_rows.select(PARTITION).distinct().collect()]
    saved = read_table(spark, paths["table"])
    if saved is not None and months:
        kept = saved.where(F.col(PARTITION).isin(months)).join(
            new_rows.select(*schemas.ROW_KEY), schemas.ROW_KEY, "left_anti"
        )
        merged = kept.select(*UPSERT_COLUMNS, PARTITION).unionByName(new_rows.select(*UPSERT_COLUMNS, PARTITION))
    else:
        merged = new_rows.select(*UPSERT_COLUMNS, PARTITION)
    merged.write.mode("overwrite").parquet(_staging(paths, mark))
    _record(spark, paths["pending"], mark)
    _swap_in(spark, paths, arrived, mark)
    return mark


def _tag(mark: dt.datetime) -> str:
    return mark.strftime("%Y%m%dT%H%M%S%f")


def _staging(paths: dict[str, str], mark: dt.datetime) -> str:
    return f"{paths['staging']}/merge={_tag(mark)}"


def _record(spark: SparkSession, path: str, mark: dt.datetime) -> None:
    spark.createDataFrame([(mark,)], "merged_until timestamp").write.mode("append").parquet(path)


def _swap_in(spark: SparkSession, paths: dict[str, str], arrived: DataFrame, mark: dt.datetime) -> None:
    """Put the staged months in place of the saved ones, then record the arrival time. May be repeated."""

    def replace(rows: DataFrame, partition: str, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)

    replace(spark.read.parquet(_staging(paths, mark)), PARTITION, paths["table"])
    bad = quarantine_bad_sales(arrived.where(F.col("ingested_at") <= F.lit(mark)))
    replace(bad.withColumn("merge", F.lit(_tag(mark))), "merge", paths["quarantine"])
    _record(spark, paths["state"], mark)


def arrival_cuts(feed: DataFrame, batches: int) -> list[dt.datetime]:
    """Arrival times splitting the feed into ``batches`` parts of about equal size."""
    if batches <= 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    cuts = feed.agg(F.percentile_approx("ingested_at", probs, 1000).alias("q")).first()[0] or []
    return sorted(set(cuts))
