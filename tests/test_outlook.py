import random

import pytest
from pyspark.sql import functions as F

from builders import D, daily
from shelfcast.operators import forecasting, pricing
from shelfcast.plans import catalog, inputs

SALES = "id bigint, date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion int"


def test_next_day_forecast_of_every_pair(spark, sf0001):
    clean = inputs.clean(spark, sf0001)
    rows = catalog.next_day_forecast(spark, sf0001).collect()
    pairs = {(r.store_nbr, r.item_nbr) for r in rows}
    assert len(rows) == len(pairs) == clean.select("store_nbr", "item_nbr").distinct().count()
    assert {r.date for r in rows} == {clean.agg(F.date_add(F.max("date"), 1)).first()[0]}
    gains = [r.prediction_promoted - r.prediction for r in rows if r.prediction > 0 and r.prediction_promoted > 0]
    assert gains and max(gains) - min(gains) < 1e-6 and abs(gains[0]) > 1e-6
    assert all(r.prediction >= 0 and r.prediction_promoted >= 0 for r in rows)


def _sales_with_signal(spark):
    draw = random.Random(3)
    rows = []
    for day in daily(D(2017, 1, 1), 70):
        for item in range(6):
            x = draw.uniform(0, 10)
            rows.append((day, 1, item, 2 * x + item, x))
    return spark.createDataFrame(rows, "date date, store_nbr bigint, item_nbr bigint, unit_sales double, x double")


def test_boosted_trees_beat_the_mean(spark):
    split = forecasting.with_split(_sales_with_signal(spark), 4)
    forecast = forecasting.boosted_forecast(forecasting.prepare_model_input(split, ["x", "item_nbr"]), num_trees=15)
    base = forecasting.predict_demand(split, "MeanBaseline")
    error = lambda df: df.agg(F.avg(F.abs(F.col("actual") - F.col("prediction")))).first()[0]
    assert forecast.count() == 168 and forecast.where("prediction IS NULL OR prediction < 0").count() == 0
    assert error(forecast) < error(base) / 2


def test_backtest_at_the_later_response(spark):
    def days(start, elasticity, family, n=40):
        return [(d, family, 1, i % 2 / 1.0, 2.0 + elasticity * (i % 2)) for i, d in enumerate(daily(start, n))]

    early, late = D(2017, 1, 1), D(2017, 3, 1)
    rows = days(early, 0.5, "A") + days(late, 0.3, "A") + days(early, 0.5, "B") + days(late, 0.3, "B", 20)
    rows += days(early, -0.2, "C") + days(late, 0.9, "C") + days(late, 0.9, "D")
    table = spark.createDataFrame(rows, "date date, family string, cluster int, promo_rate double, log_demand double")
    got = {r.family: tuple(r)[2:] for r in pricing.promotion_backtest(table, D(2017, 2, 28)).collect()}
    assert got == {
        "A": (0.5, True, 20.0, 2.72, 0.3, pytest.approx(-7.05)),
        "B": (0.5, True, 20.0, 2.72, None, None),
        "C": (-0.2, False, 0.0, 0.0, 0.9, 0.0),
    }
