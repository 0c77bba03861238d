import random

import numpy as np
import pytest

from builders import D
from shelfcast.operators import forecasting, store_models

SCHEMA = "date date, store_nbr bigint, item_nbr bigint, split string, features array<double>, label double"


def _rows(store, n=120, slope=3.0):
    draw = random.Random(store)
    rows = []
    for i in range(n):
        x = [float(store), draw.uniform(0, 10), 2016.0 + draw.randint(0, 1)]
        label = None if i % 17 == 0 else max(0.0, slope * x[1] + draw.gauss(0, 1))
        rows.append((D(2016, 1, 1), store, i, "train" if i < 90 else "validation", x, label))
    return rows


def _predictions(df):
    return {(r.store_nbr, r.item_nbr): r.prediction for r in df.collect()}


def test_one_store_gives_the_common_ridge_forecast(spark):
    rows = spark.createDataFrame(_rows(7), SCHEMA)
    own, common = _predictions(store_models.store_demand_models(rows, 3)), _predictions(forecasting.ridge_forecast(rows))
    assert own.keys() == common.keys() and len(own) == 30
    assert all(own[k] == pytest.approx(common[k], rel=1e-6) for k in own)


def test_each_store_is_fitted_alone(spark):
    unsold = [(D(2016, 1, 1), 3, 1, "train", [3.0, 1.0, 2016.0], None), (D(2017, 1, 1), 3, 2, "validation", [3.0, 1.0, 2017.0], 4.0)]
    first, second = _rows(1), _rows(2, slope=0.5)
    both = _predictions(store_models.store_demand_models(spark.createDataFrame(first + second + unsold, SCHEMA).repartition(5), 3))
    for store, rows in ((1, first), (2, second)):
        train = [(r[4], r[5]) for r in rows if r[3] == "train" and r[5] is not None]
        x, y = np.array([f for f, _ in train]), np.array([v for _, v in train])
        mean, sd = x.mean(axis=0), x.std(axis=0)
        sd[0] = np.inf  # the store's own number never varies
        z = (x - mean) / sd
        w = np.linalg.solve(z.T @ z + np.eye(3), z.T @ (y - y.mean()))
        for r in rows:
            if r[3] == "validation":
                expected = max(0.0, y.mean() + ((np.array(r[4]) - mean) / sd) @ w)
                assert both[store, r[2]] == pytest.approx(expected, rel=1e-9)
    assert both[3, 2] is None


def test_no_rows(spark):
    assert store_models.store_demand_models(spark.createDataFrame([], SCHEMA), 3).count() == 0
