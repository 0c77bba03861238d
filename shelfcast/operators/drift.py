"""Shifts of the model's features between the training and the validation period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import work_root


def feature_drift(model_input: DataFrame, names: list[str]) -> DataFrame:
    """Per feature: its mean on both sides of the split and the largest gap between their cumulative shares.

    Rows are counted by feature and value (to 6 places) first. Those counts lie in ranges of values, so
    that each range is added up on its own from the totals of the ranges before it; no feature has to fit one task.
    """
    spark = model_input.sparkSession
    work_root(spark)
    values = model_input.select("split", F.posexplode("features").alias("at", "value"))
    counts = (
        values.groupBy("at", F.round("value", 6).alias("value"))
        .agg(F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "validation").alias("validation"))
        .repartitionByRange("at", "value")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.partitionBy("at").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sides, whole = ("train", "validation"), Window.partitionBy("at")
    totals = counts.groupBy("at", "range").agg(*(F.sum(s).alias(s) for s in sides)).select(
        "at",
        "range",
        *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides),
        *(F.sum(s).over(whole).alias(f"{s}_rows") for s in sides),
    )
    upto = Window.partitionBy("at", "range").orderBy("value")
    shares = counts.join(F.broadcast(totals), ["at", "range"]).select(  # one row a feature and range
        "*",
        *(F.try_divide(F.col(f"{s}_before") + F.sum(s).over(upto), F.col(f"{s}_rows")).alias(f"{s}_share") for s in sides),
    )
    drift = shares.groupBy("at").agg(
        *(F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in sides),
        F.max(F.abs(F.col("train_share") - F.col("validation_share"))).alias("drift"),
    )
    features = spark.createDataFrame(list(enumerate(names)), "at int, feature string")
    return features.join(drift, "at", "left").select("feature", "train_mean", "validation_mean", "drift")
