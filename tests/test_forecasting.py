import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import D, daily
from shelfcast.operators import forecasting


def _split_frame(spark, rows):
    return spark.createDataFrame(rows, "date date, store_nbr bigint, item_nbr bigint, unit_sales double")


def test_split_by_weeks(spark):
    days = daily(D(2017, 1, 1), 60)
    df = _split_frame(spark, [(d, 1, 1, 1.0) for d in days])
    sides = {r.split: r for r in forecasting.split_summary(forecasting.with_split(df, 4)).collect()}
    assert sides["train"].rows == 32 and sides["validation"].rows == 28
    assert sides["train"].max_date < sides["validation"].min_date


def test_baseline_global_mean_is_over_rows(spark):
    train = _split_frame(spark, [(D(2017, 1, i), 1, 1, 1.0) for i in (1, 2, 3)] + [(D(2017, 1, 1), 2, 2, 5.0), (D(2017, 1, 2), 2, 2, None)])
    fit = forecasting.baseline_fit(train)
    rows = {(r.store_nbr, r.item_nbr): (r.mean_sales, r.rows) for r in fit.collect()}
    assert rows == {(1, 1): (1.0, 3), (2, 2): (5.0, 1), (None, None): (2.0, 4)}
    val = _split_frame(spark, [(D(2017, 2, 1), 1, 1, 3.0), (D(2017, 2, 1), 9, 9, None)])
    pred = {r.store_nbr: r.prediction for r in forecasting.baseline_predict(val, fit).collect()}
    assert pred == {1: 1.0, 9: 2.0}


def _model_input(spark, n=200, seed=5, width=4):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.uniform(0, 10), rng.uniform(-1, 1), 7.0, float(rng.randint(0, 3))][:width]
        label = None if i % 37 == 0 else max(0.0, 3 * x[0] - 2 * x[1] + x[3] + rng.gauss(0, 1))
        split = "train" if i < 150 else "validation"
        rows.append((D(2016, 1, 1), i, 1, split, x, label))
    return spark.createDataFrame(
        rows, "date date, store_nbr bigint, item_nbr bigint, split string, features array<double>, label double"
    )


def _numpy_ridge(rows, alpha):
    train = [(r.features, r.label) for r in rows if r.split == "train" and r.label is not None]
    X = np.array([f for f, _ in train])
    y = np.array([label for _, label in train])
    mean, sd = X.mean(axis=0), X.std(axis=0)
    Z = np.where(sd > 0, (X - mean) / np.where(sd > 0, sd, 1), 0.0)
    w = np.linalg.solve(Z.T @ Z + alpha * np.eye(Z.shape[1]), Z.T @ (y - y.mean()))
    preds = {}
    for r in rows:
        if r.split == "validation":
            z = np.where(sd > 0, (np.array(r.features) - mean) / np.where(sd > 0, sd, 1), 0.0)
            preds[r.store_nbr] = max(0.0, y.mean() + z @ w)
    return preds


@pytest.mark.parametrize("alpha", [1.0, 25.0])
def test_ridge_matches_closed_form(spark, alpha):
    mi = _model_input(spark)
    expected = _numpy_ridge(mi.collect(), alpha)
    got = {r.store_nbr: r.prediction for r in forecasting.ridge_forecast(mi, alpha).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-6 * max(1.0, abs(v))


def test_standardized_training_rows(spark):
    mi = _model_input(spark)
    z = forecasting.standardize_features(mi, 4).where("split = 'train'")
    labelled = z.join(mi.select("store_nbr", "label"), "store_nbr").where(F.col("label").isNotNull())
    stats = labelled.agg(*[F.avg(F.col("z")[i]).alias(f"m{i}") for i in range(4)], *[F.stddev_pop(F.col("z")[i]).alias(f"s{i}") for i in range(4)]).first()
    for i in (0, 1, 3):
        assert abs(stats[f"m{i}"]) < 1e-9 and abs(stats[f"s{i}"] - 1) < 1e-9
    assert stats["m2"] == 0.0 and stats["s2"] == 0.0


def test_forest_is_repeatable_and_bounded(spark):
    mi = _model_input(spark, n=400).repartition(4, "store_nbr")
    model = forecasting.fit_forest(mi, num_trees=10, max_depth=5, min_rows_per_leaf=5)
    again = forecasting.fit_forest(mi, num_trees=10, max_depth=5, min_rows_per_leaf=5)
    val = mi.where("split = 'validation'")
    a = sorted((r.store_nbr, r.prediction) for r in forecasting.score(model, val).collect())
    b = sorted((r.store_nbr, r.prediction) for r in forecasting.score(again, val).collect())
    assert a == b
    top = max(r.label for r in mi.where("split = 'train' AND label IS NOT NULL").collect())
    assert all(0 <= p <= top for _, p in a)
    imp = {r.feature: r.importance for r in forecasting.feature_importances(spark, model, ["x0", "x1", "flat", "x3"]).collect()}
    assert abs(sum(imp.values()) - 1) < 1e-6 and imp["flat"] == 0.0 and imp["x0"] == max(imp.values())


def test_forest_beats_baseline_on_signal(spark):
    mi = _model_input(spark, n=600)
    forest = forecasting.score(forecasting.fit_forest(mi, num_trees=20, max_depth=6, min_rows_per_leaf=5), mi.where("split = 'validation'"))
    mean = mi.where("split = 'train' AND label IS NOT NULL").agg(F.avg("label")).first()[0]
    val = mi.where("split = 'validation' AND label IS NOT NULL")
    base_mae = val.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
    forest_mae = forest.where("actual IS NOT NULL").agg(F.avg(F.abs(F.col("actual") - F.col("prediction")))).first()[0]
    assert forest_mae < base_mae


def test_unknown_model_name_fails_first(spark):
    with pytest.raises(ValueError, match="MeanBaseline, ridge, random_forest"):
        forecasting.predict_demand(None, "lasso")


def test_metrics_and_change(spark):
    preds = spark.createDataFrame(
        [("MeanBaseline", 1.0, 2.0), ("MeanBaseline", 3.0, 1.0), ("ridge", 1.0, 1.5), ("ridge", None, 9.0)],
        "model string, actual double, prediction double",
    )
    m = {r.model: (r.MAE, r.RMSE) for r in forecasting.forecast_metrics(preds).collect()}
    assert m == {"MeanBaseline": (1.5, 1.5811), "ridge": (0.5, 0.5)}
    change = {r.model: r.mae_change_pct for r in forecasting.model_vs_baseline(forecasting.forecast_metrics(preds)).collect()}
    assert change["MeanBaseline"] == 0.0 and abs(change["ridge"] - (0.5 / 1.5 - 1) * 100) < 1e-9


def test_ridge_ignores_what_never_varies(spark):
    """Training rows spread over tasks; a large constant feature must not gain weight from rounding."""
    rows = [(i, 2015.1, float(i % 7), 3.0 * (i % 7) + 5) for i in range(400)]
    table = spark.createDataFrame(rows, "id int, a double, b double, label double").repartition(7)
    model = forecasting.fit_ridge(table.selectExpr("'train' split", "array(a, b) features", "label"), alpha=1e-6)
    assert model.coefficients[0] == 0 and abs(model.coefficients[1] - 3) < 1e-6 and abs(model.intercept - 5) < 1e-5


def test_ridge_reads_the_rows_once(spark):
    rows = [("train", [float(i % 5), float(i % 3)], float(i % 5)) for i in range(100)]
    model_input = spark.createDataFrame(rows, "split string, features array<double>, label double")
    spark.sparkContext.setJobGroup("ridge fit", "one pass")
    try:
        forecasting.fit_ridge(model_input)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("ridge fit")) == 1
