"""Sales in the days around holidays and events, against what the same stores usually sell on such weekdays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holiday_window_effect(clean: DataFrame, stores: DataFrame, holidays: DataFrame, days: int = 7) -> DataFrame:
    """Per type and locale of event and day from it: the number of store days and their median ratio to usual sales.

    National events concern all stores, regional and local ones those of the named state or city;
    transferred events don't count. A store's usual total is the exact median of its totals on that
    weekday. A day near several events counts once for each.
    """
    totals = clean.groupBy("store_nbr", "date").agg(F.sum("unit_sales").alias("total")).where("total IS NOT NULL")
    totals = totals.withColumn("weekday", F.dayofweek("date"))
    usual = totals.groupBy("store_nbr", "weekday").agg(F.median("total").alias("usual"))
    ratios = totals.join(usual, ["store_nbr", "weekday"]).where("usual <> 0").select("store_nbr", "date", (F.col("total") / F.col("usual")).alias("ratio"))

    place = lambda locale, name: F.struct(F.lit(locale).alias("locale"), name.alias("place"))
    reach = F.array(place("National", F.lit("")), place("Regional", F.col("state")), place("Local", F.col("city")))
    concerned = stores.select("store_nbr", F.explode(reach).alias("r")).select("store_nbr", "r.*")
    events = holidays.where(~F.col("transferred")).select(
        "type",
        "locale",
        F.when(F.col("locale") == "National", "").otherwise(F.col("locale_name")).alias("place"),
        F.col("date").alias("event"),
        F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("days_from_event"),
    )
    near = events.withColumn("date", F.date_add("event", F.col("days_from_event"))).join(concerned, ["locale", "place"])
    return near.join(ratios, ["store_nbr", "date"]).groupBy("type", "locale", "days_from_event").agg(
        F.count("*").alias("store_days"), F.median("ratio").alias("median_ratio")
    )
