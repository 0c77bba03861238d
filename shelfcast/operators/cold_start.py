"""Forecasts for items that a store has never sold, from stores and items that sell alike."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.session import work_root

#: Rows' worth of trust in what a store's and an item's usual sales say about a pair of them.
PRIOR_ROWS = 2


def cold_start_forecast(fit: DataFrame, traits: int = 4, seed: int = 42) -> DataFrame:
    """One row per store and item of ``fit`` (see baseline_fit) that it doesn't pair: the expected units on a selling day.

    Pair means are taken apart into hidden traits of stores and items (non-negative matrix factorisation).
    A mean of few rows leans on the product of its store's and item's relative sales. Store and item
    numbers must fit 32 bits. The stores are listed in one value, the items never.
    """
    work_root(fit.sparkSession)  # the factorisation checkpoints there
    pairs = fit.where(" AND ".join(f"{c} IS NOT NULL" for c in schemas.SERIES_KEY)).checkpoint()
    level, stores = pairs.agg(F.avg("mean_sales"), F.collect_set("store_nbr")).first()
    if not stores:
        return fit.sparkSession.createDataFrame([], "store_nbr bigint, item_nbr bigint, prediction double")
    usual = {c: pairs.groupBy(c).agg(F.avg("mean_sales").alias(f"by_{c}")) for c in schemas.SERIES_KEY}
    expected = F.coalesce(F.try_divide(F.col("by_store_nbr") * F.col("by_item_nbr"), F.lit(level)), F.lit(0.0))
    rated = pairs.join(usual["store_nbr"], "store_nbr").join(usual["item_nbr"], "item_nbr")
    rated = rated.withColumn("rating", (F.col("mean_sales") * F.col("rows") + expected * PRIOR_ROWS) / (F.col("rows") + PRIOR_ROWS))
    learner = ALS(rank=traits, maxIter=15, regParam=0.02, nonnegative=True, userCol="store_nbr", itemCol="item_nbr", ratingCol="rating", seed=seed)
    model = learner.fit(rated.select(*schemas.SERIES_KEY, "rating"))
    every = usual["item_nbr"].select("item_nbr", F.explode(F.array(*map(F.lit, sorted(stores))).cast("array<bigint>")).alias("store_nbr"))
    unsold = every.join(pairs, schemas.SERIES_KEY, "left_anti")
    known = F.nanvl(F.col("prediction").cast("double"), F.lit(None).cast("double"))
    return model.transform(unsold).select(*schemas.SERIES_KEY, F.greatest(F.coalesce(known, F.lit(level)), F.lit(0.0)).alias("prediction"))
