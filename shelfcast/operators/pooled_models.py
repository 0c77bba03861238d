"""Linear demand models per store whose weights lean on weights shared by the whole chain.

Each store's weights are taken as drawn around the shared ones. How far they spread is estimated from
all stores together, so stores are drawn together where they respond alike, and a store with few or
noisy rows more than others. Only sums of products per store are needed, whatever the number of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.forecasting import fit_standardizer, without_bulk
from shelfcast.operators.store_models import summed_products
from shelfcast.session import work_root

#: Rows' worth of trust in the chain's noise when a store's own is estimated.
NOISE_ROWS = 10


@dataclass(frozen=True)
class Pool:
    """Shared weights, how far stores spread around each (variance), and the chain's noise (variance)."""

    weights: np.ndarray
    spread: np.ndarray
    noise: float

    def store(self, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A store's weights and their remaining variances, from its summed products of (1, features, label)."""
        size = len(self.weights)
        sums = np.reshape(products, (size + 1, size + 1))
        inner, outer, rows = sums[:-1, :-1], sums[:-1, -1], sums[0, 0]
        noise = self.noise
        for _ in range(4):
            left = np.linalg.inv(inner / noise + np.diag(1 / self.spread))
            weights = left @ (outer / noise + self.weights / self.spread)
            errors = sums[-1, -1] - 2 * weights @ outer + weights @ inner @ weights + np.trace(inner @ left)
            noise = max((errors + NOISE_ROWS * self.noise) / (rows + NOISE_ROWS), 1e-9)
        return weights, np.diag(left)


def fit_pool(stores: DataFrame, size: int, rounds: int = 15) -> Pool:
    """Fit on (store_nbr, products): each round estimates all stores, then the pool from these (expectation-maximisation)."""

    def totals(function) -> np.ndarray:
        """The sum of a function over all stores; one row a task reaches the driver."""

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            values = [function(np.asarray(p)) for batch in batches for p in batch["products"]]
            if values:
                yield pd.DataFrame({"total": [np.sum(values, axis=0)]})

        return np.sum([r["total"] for r in stores.mapInPandas(add_up, "total array<double>").collect()], axis=0)

    sums = totals(lambda p: p).reshape(size + 1, size + 1)
    shared = np.linalg.solve(sums[:-1, :-1] + np.eye(size), sums[:-1, -1])
    errors = sums[-1, -1] - 2 * shared @ sums[:-1, -1] + shared @ sums[:-1, :-1] @ shared
    noise = max(errors / sums[0, 0], 1e-9)
    pool = Pool(shared, np.full(size, max(noise / 10, 1e-6)), noise)
    for _ in range(rounds):

        def moments(products: np.ndarray, pool: Pool = pool) -> np.ndarray:
            weights, left = pool.store(products)
            return np.concatenate([[1], weights, weights**2 + left])

        found = totals(moments)
        mean, square = found[1 : size + 1] / found[0], found[size + 1 :] / found[0]
        pool = Pool(mean, np.maximum(square - mean**2, 1e-8), noise)
    return pool


def pooled_store_models(model_input: DataFrame, width: int) -> DataFrame:
    """Validation rows scored by their store's pooled model, clipped at 0.

    Fitted on training rows with a label, bulk orders toned down. Stores without such rows are scored by the shared weights;
    without any such row at all, predictions are null.
    """
    training = model_input.where((F.col("split") == "train") & F.col("label").isNotNull())
    rows = model_input.where(F.col("split") == "validation")
    if training.isEmpty():
        return rows.select(*schemas.ROW_KEY, F.col("label").alias("actual"), F.lit(None).cast("double").alias("prediction"))
    own = F.concat(F.array(F.lit(1.0)), fit_standardizer(model_input, width).z_column(F.col("features")))
    work_root(model_input.sparkSession)
    stores = summed_products(without_bulk(training).select("store_nbr", F.concat(own, F.array("label")).alias("row"))).checkpoint()
    pool = fit_pool(stores, width + 1)

    @F.pandas_udf("array<double>")
    def weights(products: pd.Series) -> pd.Series:
        return pd.Series([pool.store(np.asarray(p))[0] for p in products])

    models = stores.select("store_nbr", weights("products").alias("weights"))
    shared = F.array(*(F.lit(float(w)) for w in pool.weights))
    effects = F.zip_with(own, F.coalesce("weights", shared), lambda z, w: z * w)
    raw = F.aggregate(effects, F.lit(0.0), lambda total, x: total + x)
    scored = rows.join(models, "store_nbr", "left")
    return scored.select(*schemas.ROW_KEY, F.col("label").alias("actual"), F.greatest(raw, F.lit(0.0)).alias("prediction"))
