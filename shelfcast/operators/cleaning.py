"""Cleaning and auditing of the raw sales feed.

The feed re-delivers some batches, so a row id can arrive more than once as an exact copy;
every job here counts each id once. Deduplication is an aggregate on ``id``: Spark combines
copies inside each map task before the shuffle, and ids are unique apart from copies, so no
key is hot. Jobs that go on with windows over series drop copies there instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.flags import promo_flag, promo_missing, promo_unreadable
from shelfcast.functions.numbers import safe_ratio

QUARANTINE_REASON = "unreadable onpromotion"

# A row that lands this many whole days after its sales date (or later) counts as late.
LATE_AFTER_DAYS = 3


def delay_days(date: Column, ingested_at: Column) -> Column:
    """Whole days from midnight UTC of ``date`` to ``ingested_at``, rounded down."""
    seconds = F.unix_seconds(ingested_at) - F.unix_date(date).cast("bigint") * F.lit(86400)
    return F.floor(seconds / F.lit(86400)).cast("int")


def readable_sales(feed: DataFrame) -> DataFrame:
    """Typed feed rows whose promotion flag is readable, before repeated deliveries are removed.

    Copies of a row are exact, so any set of values that ignores multiplicity (the sales dates,
    the stores and items present) is the same here as in :func:`clean_sales`, and can be taken
    from these rows without the shuffle that removes copies.
    """
    flag = promo_flag(F.col("onpromotion"))
    return feed.select(
        "id",
        "date",
        "store_nbr",
        "item_nbr",
        F.when(F.col("unit_sales") < 0, F.lit(0.0)).otherwise(F.col("unit_sales")).alias("unit_sales"),
        flag.alias("onpromotion"),
    ).where(F.col("onpromotion").isNotNull())


def clean_sales(feed: DataFrame) -> DataFrame:
    """One typed row per delivered id whose promotion flag is readable.

    onpromotion becomes 0/1 (true/1/1.0 and false/0/0.0 in any case or padding; empty and null
    mean 0). Returns (negative sales) become 0, null sales stay null. Rows with an unreadable
    flag are left out here and listed by :func:`quarantine_bad_sales`. Rows naming unknown
    stores or items are kept.
    """
    return readable_sales(feed).dropDuplicates(["id"])


def clean_series_sales(feed: DataFrame) -> DataFrame:
    """The rows of :func:`clean_sales` without their id, for jobs that go on with windows over store-item series.

    A series sells once a day, so rows of the same day are copies. They lie next to each other in their
    series, where they are dropped: the windows that follow share its shuffle and sort, and no table of
    all ids is kept in memory.
    """
    before = F.lag("date").over(Window.partitionBy(*schemas.SERIES_KEY).orderBy("date"))
    rows = readable_sales(feed).drop("id").withColumn("_before", before)
    return rows.where(~F.col("_before").eqNullSafe(F.col("date"))).drop("_before")


def quarantine_bad_sales(feed: DataFrame) -> DataFrame:
    """Feed rows whose promotion flag cannot be read, once per id, with the raw text kept."""
    return (
        feed.where(promo_unreadable(F.col("onpromotion")))
        .select("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion")
        .dropDuplicates(["id"])
        .withColumn("reason", F.lit(QUARANTINE_REASON))
    )


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows and quarantined rows of the same feed."""
    return clean_sales(feed), quarantine_bad_sales(feed)


def sales_quality_report(feed: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """One row counting each kind of defect, for accepting or rejecting a load.

    rows, distinct_ids, repeated_rows and the date range cover the feed as delivered; the other
    counts are over distinct ids.
    """
    # Flags instead of text keep the grouping a hash aggregate, without sorting the feed.
    flags = feed.withColumns(
        {"missing": promo_missing(F.col("onpromotion")), "unreadable": promo_unreadable(F.col("onpromotion"))}
    )
    per_id = flags.groupBy("id").agg(
        F.count("*").alias("copies"),
        F.first("date").alias("date"),
        F.first("store_nbr").alias("store_nbr"),
        F.first("item_nbr").alias("item_nbr"),
        F.first("unit_sales").alias("unit_sales"),
        F.first("missing").alias("missing"),
        F.first("unreadable").alias("unreadable"),
        F.first("ingested_at").alias("ingested_at"),
    )
    known_items = products.select("item_nbr", F.lit(True).alias("known_item")).dropDuplicates(["item_nbr"])
    known_stores = stores.select("store_nbr", F.lit(True).alias("known_store")).dropDuplicates(["store_nbr"])
    flagged = per_id.join(known_items, "item_nbr", "left").join(known_stores, "store_nbr", "left")
    rows = F.coalesce(F.sum("copies").cast("bigint"), F.lit(0).cast("bigint"))  # an empty feed has none
    return flagged.agg(
        rows.alias("rows"),
        F.count("*").alias("distinct_ids"),
        (rows - F.count("*")).alias("repeated_rows"),
        F.count_if(F.col("unit_sales") < 0).alias("negative_sales"),
        F.count_if(F.col("unit_sales").isNull()).alias("null_sales"),
        F.count_if("missing").alias("missing_promo"),
        F.count_if("unreadable").alias("unreadable_promo"),
        F.count_if(F.col("known_item").isNull()).alias("unknown_items"),
        F.count_if(F.col("known_store").isNull()).alias("unknown_stores"),
        F.count_if(delay_days(F.col("date"), F.col("ingested_at")) >= LATE_AFTER_DAYS).alias("late_rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def late_arrival_audit(feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per store: rows, rows landing ``late_after_days`` or more days late, their share, the worst delay."""
    per_id = feed.select("id", "store_nbr", delay_days(F.col("date"), F.col("ingested_at")).alias("delay")).dropDuplicates(
        ["id"]
    )
    return per_id.groupBy("store_nbr").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("delay") >= late_after_days).alias("late_rows"),
        safe_ratio(F.count_if(F.col("delay") >= late_after_days), F.count("*")).alias("late_share"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


__all__ = [
    "QUARANTINE_REASON",
    "clean_sales",
    "clean_series_sales",
    "delay_days",
    "late_arrival_audit",
    "quarantine_bad_sales",
    "readable_sales",
    "sales_quality_report",
    "split_feed",
]
