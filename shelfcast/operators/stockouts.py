"""Gaps in an item's sales that its usual selling rate can't explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas

PAIR = schemas.SERIES_KEY


def stockout_gaps(clean: DataFrame, traffic: DataFrame | None = None, least_expected: float = 0.01) -> DataFrame:
    """One row per run of a store's open days without sales of an item, between two days with sales.

    A store is open when it sold anything or counted checkouts. ``expected_gaps`` is how many gaps this
    long chance would bring at the pair's selling rate; below ``least_expected`` a gap is suspicious.
    """
    days = clean.select("store_nbr", "date")
    opened = (days if traffic is None else days.unionByName(traffic.select("store_nbr", "date"))).distinct()
    calendar = Window.partitionBy("store_nbr").orderBy("date")
    opened = opened.select(
        "store_nbr",
        "date",
        F.row_number().over(calendar).alias("day"),
        F.lag("date").over(calendar).alias("day_before"),
        F.lead("date").over(calendar).alias("day_after"),
    )
    sold = clean.groupBy(*PAIR, "date").agg(F.sum("unit_sales").alias("units"), F.count("unit_sales").alias("known"))
    series, whole = Window.partitionBy(*PAIR).orderBy("date"), Window.partitionBy(*PAIR)
    rows = sold.join(opened, ["store_nbr", "date"]).select(
        *PAIR,
        F.lag("day_after").over(series).alias("first_day"),
        F.col("day_before").alias("last_day"),
        (F.col("day") - F.lag("day").over(series) - 1).cast("bigint").alias("gap_days"),
        F.count("*").over(whole).alias("selling_days"),
        (F.count("*").over(whole) / (F.max("day").over(whole) - F.min("day").over(whole) + 1)).alias("rate"),
        F.try_divide(F.sum("units").over(whole), F.sum("known").over(whole)).alias("mean_units"),
    )
    expected = F.col("selling_days") * F.pow(1 - F.col("rate"), F.col("gap_days"))
    return rows.where("gap_days > 0").select(
        *PAIR,
        "first_day",
        "last_day",
        "gap_days",
        expected.alias("expected_gaps"),
        (expected < least_expected).alias("suspicious"),
        (F.col("gap_days") * F.col("rate") * F.col("mean_units")).alias("missed_units"),
    )
