"""Forecasts of items, families, stores and the whole chain that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.session import work_root

#: What tells the groups of each level apart. A struct makes the missing family equal to itself in joins.
LEVELS = {"item": schemas.SERIES_KEY, "store": ["store_nbr"], "family": ["family_key"], "chain": []}


def weekday_rates(train: DataFrame, level: str) -> DataFrame:
    """Per group of a level: mean sales a row, as ``<level>_rates`` for Sunday to Saturday, and ``<level>_spread``.

    A weekday without sales takes the group's mean. The spread is the variance around the weekday means.
    """
    weekday, sales = F.dayofweek("date"), F.col("unit_sales")
    days = [F.when(weekday == k, sales) for k in range(1, 8)]
    mean = F.avg(sales)
    explained = sum((F.coalesce(F.count(d) * F.pow(F.avg(d) - mean, F.lit(2)), F.lit(0.0)) for d in days), F.lit(0.0))
    return train.where(sales.isNotNull()).groupBy(*LEVELS[level]).agg(
        F.array(*(F.coalesce(F.avg(d), mean) for d in days)).alias(f"{level}_rates"),
        F.greatest(F.var_pop(sales) - explained / F.count(sales), F.lit(0.0)).alias(f"{level}_spread"),
    )


def reconciled(rows: DataFrame) -> DataFrame:
    """Add ``forecast``: each row's own forecast, moved towards those of its store, its family and the chain.

    A level's gap, its own forecast less the sum of its rows' forecasts, is shared out by the rows' variances,
    and the less of it the more the level itself varies. The three corrections are averaged.
    """
    moves: list[Column] = []
    base = rows
    for level in ("store", "family", "chain"):
        keys = ["date", *LEVELS[level]]
        room = F.sum("item_spread") + F.sum(f"{level}_spread")
        gap = F.try_divide(F.sum(f"{level}_own") - F.sum("item_own"), room)
        rows = rows.join(base.groupBy(*keys).agg(gap.alias(f"{level}_gap")), keys)
        moves.append(F.coalesce(F.col(f"{level}_gap"), F.lit(0.0)))
    moved = F.col("item_own") + F.col("item_spread") * sum(moves, F.lit(0.0)) / len(moves)
    return rows.withColumn("forecast", F.when(F.col("item_own").isNotNull(), F.greatest(moved, F.lit(0.0))))


def coherent_forecasts(split: DataFrame) -> DataFrame:
    """Daily sales of the validation dates at four levels: own_forecast from the level's past, and forecast, which adds up.

    ``split`` has date, store_nbr, item_nbr, family, unit_sales and split. A group's own forecast is its usual
    sales a row on that weekday times its rows of the day. Items that a store never sold take their family's
    rate, new families and stores the chain's. Without any known training sale all forecasts are null.
    """
    work_root(split.sparkSession)
    split = split.withColumn("family_key", F.struct("family"))
    train = split.where(F.col("split") == "train")
    rows = split.where(F.col("split") == "validation")
    rates, spread = weekday_rates(train, "chain").first()
    rows = rows.withColumns(
        {"chain_rates": F.lit(rates).cast("array<double>"), "chain_spread": F.lit(spread).cast("double")}
    )
    for level in ("family", "store", "item"):
        rows = rows.join(weekday_rates(train, level), LEVELS[level], "left")
    chosen = {"chain": ["chain"], "store": ["store", "chain"], "family": ["family", "chain"], "item": ["item", "family", "chain"]}
    rows = reconciled(
        rows.select(
            "date",
            *schemas.SERIES_KEY,
            "family",
            "family_key",
            "unit_sales",
            *(
                F.coalesce(*(F.element_at(f"{c}_rates", F.dayofweek("date")) for c in use)).alias(f"{level}_own")
                for level, use in chosen.items()
            ),
            *(F.coalesce(*(F.col(f"{c}_spread") for c in use)).alias(f"{level}_spread") for level, use in chosen.items()),
        ).checkpoint()
    ).checkpoint()

    def at(level: str, **ids: Column) -> DataFrame:
        groups = rows.groupBy("date", *LEVELS[level], *(["family"] if level == "item" else []))
        sums = groups.agg(F.sum(f"{level}_own").alias("own_forecast"), F.sum("forecast").alias("forecast"), F.sum("unit_sales").alias("actual"))
        return sums.select(
            "date",
            F.lit(level).alias("level"),
            ids.get("store_nbr", F.lit(None).cast("bigint")).alias("store_nbr"),
            ids.get("family", F.lit(None).cast("string")).alias("family"),
            ids.get("item_nbr", F.lit(None).cast("bigint")).alias("item_nbr"),
            "own_forecast",
            "forecast",
            "actual",
        )

    store, item = F.col("store_nbr"), F.col("item_nbr")
    upper = at("chain").unionByName(at("store", store_nbr=store)).unionByName(at("family", family=F.col("family_key.family")))
    return upper.unionByName(at("item", store_nbr=store, family=F.col("family"), item_nbr=item))
