"""One linear demand model per store, fitted on that store's sales alone.

A store can hold a large share of all rows, so no task ever takes a whole store: every task sums the
products of its own rows' features per store, Spark adds these sums up, and what is left to solve is
one small system of equations for each store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.matrices import row_matrix


def _scaled(width: int) -> Column:
    """The features less their mean in the store, over their deviation there; 0 where they never vary."""
    scaled = [
        F.when(F.col(f"sd{i}") > 0, (F.col("features")[i] - F.col(f"mean{i}")) / F.col(f"sd{i}")).otherwise(F.lit(0.0))
        for i in range(width)
    ]
    return F.array(*scaled)


def store_statistics(training: DataFrame, width: int) -> DataFrame:
    """Per store: the mean label, and each feature's mean and population deviation."""
    features = [F.col("features")[i] for i in range(width)]
    return training.groupBy("store_nbr").agg(
        F.avg("label").alias("mean_label"),
        *[F.avg(x).alias(f"mean{i}") for i, x in enumerate(features)],
        *[F.stddev_pop(x).alias(f"sd{i}") for i, x in enumerate(features)],
    )


def summed_products(rows: DataFrame) -> DataFrame:
    """Per store, the summed products of each two values of ``row`` (an array) over all its rows, as one flat array."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums over all rows of one task."""
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            stores, values = batch.column("store_nbr").to_numpy(), row_matrix(batch, "row")
            for store in np.unique(stores).tolist():
                own = values[stores == store]
                sums[store] = sums.get(store, 0.0) + own.T @ own
        if sums:
            flat = pa.array([s.ravel() for s in sums.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), flat], ["store_nbr", "products"])

    known = rows.where(F.col("store_nbr").isNotNull()).select(F.col("store_nbr").cast("long").alias("store_nbr"), "row")
    parts = known.mapInArrow(products, "store_nbr long, products array<double>")
    entries = parts.select("store_nbr", F.posexplode("products").alias("at", "value"))
    sums = entries.groupBy("store_nbr", "at").agg(F.sum("value").alias("value"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "value")))
    return sums.groupBy("store_nbr").agg(F.transform(ordered, lambda e: e["value"]).alias("products"))


def store_weights(scaled: DataFrame, width: int, alpha: float) -> DataFrame:
    """Ridge weights per store from rows (store_nbr, row), a row being the scaled features and the centred label."""

    @F.pandas_udf("array<double>")
    def solve(systems: pd.Series) -> pd.Series:
        solved = []
        for products in systems:
            sums = np.reshape(products, (width + 1, width + 1))
            solved.append(np.linalg.solve(sums[:-1, :-1] + alpha * np.eye(width), sums[:-1, -1]))
        return pd.Series(solved)

    return summed_products(scaled).select("store_nbr", solve("products").alias("weights"))


def store_demand_models(model_input: DataFrame, width: int, alpha: float = 1.0) -> DataFrame:
    """Validation rows scored by their own store's ridge model, clipped at 0.

    Minimises, for each store, the squared errors plus ``alpha`` times the squared weights of the
    features, standardised within the store; features that never vary there count as 0. Rows of a
    store without known training sales get a null prediction.
    """
    training = model_input.where((F.col("split") == "train") & F.col("label").isNotNull())
    statistics = store_statistics(training, width)
    row = F.concat(_scaled(width), F.array(F.col("label") - F.col("mean_label")))
    weights = store_weights(training.join(statistics, "store_nbr").select("store_nbr", row.alias("row")), width, alpha)
    models = statistics.join(weights, "store_nbr")
    effects = F.zip_with(_scaled(width), "weights", lambda z, w: z * w)
    raw = F.col("mean_label") + F.aggregate(effects, F.lit(0.0), lambda total, x: total + x)
    scored = model_input.where(F.col("split") == "validation").join(models, "store_nbr", "left")
    # greatest() skips nulls, so a store without a model must be kept apart.
    prediction = F.when(raw.isNotNull(), F.greatest(raw, F.lit(0.0)))
    return scored.select(*schemas.ROW_KEY, F.col("label").alias("actual"), prediction.alias("prediction"))
