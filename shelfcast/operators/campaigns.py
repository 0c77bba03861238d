"""Past promotion campaigns of each item, and its sales before, during and after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def campaign_review(clean: DataFrame, dates: DataFrame | None = None, days: int = 7) -> DataFrame:
    """One row per campaign: promoted days of an item of which each is at most ``days`` after the one before.

    ``units_before`` and ``units_after`` are mean daily units in the ``days`` days next to the campaign, null if
    the sales don't cover all of them. ``dates`` may be any frame with the same dates as ``clean``.
    The rows are first summed up by item and date, so an item's history has one row a day at most.
    """
    first, last = (clean if dates is None else dates).agg(F.min("date"), F.max("date")).first()
    daily = clean.groupBy("item_nbr", "date").agg(
        F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("units"),
        F.collect_set(F.when(F.col("onpromotion") == 1, F.col("store_nbr"))).alias("stores"),
    )
    item, day = Window.partitionBy("item_nbr"), F.unix_date("date")
    promoted = F.when(F.size("stores") > 0, F.col("date"))
    in_order = item.orderBy("date")

    def mean_units(start: int, end: int) -> Column:
        return F.coalesce(F.sum("units").over(item.orderBy(day).rangeBetween(start, end)), F.lit(0.0)) / days

    marked = daily.select(
        "*",
        F.last(promoted, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("since"),
        F.last(promoted, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("previous"),
        F.first(promoted, ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing)).alias("until"),
        mean_units(-days, -1).alias("before"),
        mean_units(1, days).alias("after"),
    )
    starts = (F.size("stores") > 0) & (F.col("previous").isNull() | (F.datediff("date", "previous") > days))
    within = marked.withColumn("campaign", F.count_if(starts).over(in_order)).where(F.datediff("until", "since") <= days)
    campaigns = within.groupBy("item_nbr", "campaign").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_if(F.size("stores") > 0).alias("promo_days"),
        F.size(F.array_distinct(F.flatten(F.collect_list("stores")))).cast("bigint").alias("stores"),
        F.min_by("before", "date").alias("before"),
        F.sum("units").alias("units"),
        F.max_by("after", "date").alias("after"),
    )
    return campaigns.select(
        "item_nbr",
        "first_day",
        "last_day",
        "promo_days",
        "stores",
        F.when(F.date_sub("first_day", days) >= F.lit(first), F.col("before")).alias("units_before"),
        (F.col("units") / (F.datediff("last_day", "first_day") + 1)).alias("units_during"),
        F.when(F.date_add("last_day", days) <= F.lit(last), F.col("after")).alias("units_after"),
    )
