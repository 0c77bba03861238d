"""Intervals, pooled models, response curves and level shifts on data with planted effects, and against plain versions."""

import datetime as dt

import numpy as np
import pytest

from shelfcast import schemas
from shelfcast.operators import cleaning, cold_start, demand_levels, forecasting, intervals, pooled_models, response_curves, store_models
from shelfcast.sources import readers

D = dt.date


def test_intervals_hold_nine_in_ten(spark):
    """Errors grow with the forecast, so each band needs its own range."""
    draw = np.random.default_rng(1)

    def rows(n):
        size = draw.choice([2.0, 20.0, 200.0], n)
        return [(D(2017, 1, 1), 1, i, float(s + e), float(s)) for i, (s, e) in enumerate(zip(size, draw.standard_normal(n) * size / 4))]

    past = spark.createDataFrame([(p, a - p) for *_, a, p in rows(6000)], "prediction double, error double")
    frame = spark.createDataFrame(rows(6000), "date date, store_nbr bigint, item_nbr bigint, actual double, prediction double")
    got = intervals.with_intervals(frame, past).collect()
    for size in (2.0, 20.0, 200.0):
        held = [r["lower"] <= r["actual"] <= r["upper"] for r in got if r["prediction"] == size]
        assert 0.88 <= np.mean(held) <= 0.92
    assert {r["lower"] for r in intervals.with_intervals(frame, past.limit(0)).collect()} == {None}


def test_bands_with_few_errors_borrow_from_lower_ones(spark):
    past = [(0.0, 1.0)] * 30 + [(1.0, 5.0)] * 25 + [(4.0, 99.0)] * 3
    frame = spark.createDataFrame([(D(2017, 1, 1), 1, i, None, p) for i, p in enumerate([0.9, 1.0, 3.0, 7.0])], "date date, store_nbr bigint, item_nbr bigint, actual double, prediction double")
    got = intervals.with_intervals(frame, spark.createDataFrame(past, "prediction double, error double")).orderBy("item_nbr").collect()
    assert [r["upper"] for r in got] == [1.9, 6.0, 8.0, 12.0]


def test_pooled_models_beat_separate_and_shared_ones(spark):
    """Stores respond alike but not equally; half of them have few rows."""
    draw, rows = np.random.default_rng(2), []
    for store in range(1, 25):
        weights = np.array([6.0, 3.0, -4.0, 2.0, 1.0, 0.5]) + draw.standard_normal(6) * 1.2
        known = 12 if store % 2 else 200
        for i in range(known + 30):
            x = draw.standard_normal(6)
            label = float(60 + x @ weights + draw.standard_normal() * 6)
            rows.append((D(2017, 1, 1), store, i, "train" if i < known else "validation", x.tolist(), label))
    rows += [(D(2017, 1, 1), 99, 1, "validation", [0.0] * 6, None)]
    frame = spark.createDataFrame(rows, "date date, store_nbr bigint, item_nbr bigint, split string, features array<double>, label double")

    def error(predictions):
        return np.mean([abs(r["actual"] - r["prediction"]) for r in predictions.where("actual is not null").collect()])

    pooled = pooled_models.pooled_store_models(frame, 6)
    assert error(pooled) < min(error(store_models.store_demand_models(frame, 6)), error(forecasting.ridge_forecast(frame)))
    assert pooled.where("store_nbr = 99").first()["prediction"] > 0


def test_rising_fit_equals_the_largest_smallest_mean():
    draw = np.random.default_rng(3)
    for n in (1, 2, 9, 30):
        values, weights = draw.standard_normal(n), draw.integers(1, 5, n)
        mean = lambda a, b: np.average(values[a : b + 1], weights=weights[a : b + 1])
        expected = [max(min(mean(a, b) for b in range(k, n)) for a in range(k + 1)) for k in range(n)]
        assert response_curves.rising_fit(values, weights) == pytest.approx(expected)


def test_response_by_rate_and_by_season(spark):
    rows, day = [], D(2016, 1, 1)
    while day < D(2017, 1, 1):
        rate = day.toordinal() % 5 / 4
        rows.append((day, "A", 1, 1.0, rate, 2 + (0.5 if day.month < 7 else 1.0) * rate))
        day += dt.timedelta(days=1)
    daily = spark.createDataFrame(rows, "date date, family string, cluster int, total_demand double, promo_rate double, log_demand double")
    seasons = {r["month"].month: r["elasticity"] for r in response_curves.seasonal_elasticity(daily).collect()}
    assert seasons[6] == 0.5 and seasons[9] == 1.0 and sorted(seasons) == list(range(1, 13))
    curve = response_curves.monotone_response(daily).orderBy("promo_rate").collect()
    assert [r["promo_rate"] for r in curve] == [0, 0.25, 0.5, 0.75, 1] and sum(r["days"] for r in curve) == 366
    assert curve[0]["demand_lift_x"] == 1 and all(a["expected_log_demand"] <= b["expected_log_demand"] for a, b in zip(curve, curve[1:]))
    assert response_curves.monotone_response(daily.limit(0)).count() == response_curves.seasonal_elasticity(daily.limit(0)).count() == 0


def test_unsold_items_are_forecast_from_alike_ones(spark):
    """Sales are a store's factor times an item's; a tenth of the pairs is hidden."""
    draw = np.random.default_rng(5)
    store, item = np.exp(draw.standard_normal(20) * 0.6), 10 * np.exp(draw.standard_normal(60) * 0.8)
    truth = {(s, i): float(store[s] * item[i] * np.exp(draw.standard_normal() * 0.05)) for s in range(20) for i in range(60)}
    hidden = {k for k in truth if draw.random() < 0.1}
    rows = [(s, i, m, int(draw.integers(1, 50))) for (s, i), m in truth.items() if (s, i) not in hidden]
    mean = sum(m * n for *_, m, n in rows) / sum(n for *_, n in rows)
    fit = spark.createDataFrame([*rows, (None, None, mean, 1)], "store_nbr bigint, item_nbr bigint, mean_sales double, rows bigint")
    got = {(r["store_nbr"], r["item_nbr"]): r["prediction"] for r in cold_start.cold_start_forecast(fit).collect()}
    assert set(got) == hidden and min(got.values()) >= 0
    error = np.mean([abs(truth[k] - p) for k, p in got.items()])
    assert error <= 0.5 * np.mean([abs(truth[k] - mean) for k in hidden])
    assert cold_start.cold_start_forecast(fit.limit(0)).count() == 0


def test_stretches_equal_brute_force():
    draw = np.random.default_rng(4)
    for n in (5, 6, 11, 14):
        for _ in range(10):
            sales = np.exp(draw.standard_normal(n) * 0.4 + 2 * (np.arange(n) >= n // 2))
            y = np.log1p(sales)
            penalty = 1.5 * np.mean(np.diff(y) ** 2) * np.log(n)

            def divisions(start):
                yield (start,)
                for end in range(start + 3, n - 2):
                    yield from ((start, *rest) for rest in divisions(end))

            cost = lambda starts: sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(starts, (*starts[1:], n))) + penalty * (len(starts) - 1)
            assert tuple(demand_levels.stretch_starts(sales, 3)) == (min(divisions(0), key=cost) if n >= 6 else (0,))


def test_planted_level_shift_is_found(spark):
    days = [D(2016, 1, 1) + dt.timedelta(days=2 * i) for i in range(100)]
    rows = [(d, 1, 7, 5.0 + i % 2 + 20 * (i >= 60)) for i, d in enumerate(days)] + [(d, 2, 7, 3.0) for d in days] + [(days[0], 3, 7, None)]
    got = demand_levels.demand_breaks(spark.createDataFrame(rows, "date date, store_nbr bigint, item_nbr bigint, unit_sales double"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 7, 1, days[0], days[59], 60, 5.5),
        (1, 7, 2, days[60], days[99], 40, 25.5),
        (2, 7, 1, days[0], days[99], 100, 3.0),
    ]


def test_csv_text_may_hold_line_breaks(spark, tmp_path):
    products = tmp_path / "products.csv"
    products.write_text('item_nbr,family,class,perishable\n1,"SOFT\nDRINKS, ""cold""",3,0\n2,DAIRY,4,1\n', encoding="utf-8")
    assert {tuple(r) for r in readers.read_products(spark, str(products), "csv").collect()} == {(1, 'SOFT\nDRINKS, "cold"', 3, 0), (2, "DAIRY", 4, 1)}
    sales = tmp_path / "daily_sales.csv"
    sales.write_text('note,date,store_nbr,item_nbr,unit_sales,onpromotion\n"a\nb",2017-01-01,40000,1,2.5,True\nc,2017-01-01,7232,1,1,\n', encoding="utf-8")
    rows = readers.read_sales_feed(spark, str(sales), "csv").collect()
    assert {(r["store_nbr"], r["unit_sales"]) for r in rows} == {(40000, 2.5), (7232, 1.0)} and len({r["id"] for r in rows}) == 2


def test_empty_feed_has_no_rows(spark):
    feed = spark.createDataFrame([], schemas.SALES_FEED)
    row = cleaning.sales_quality_report(feed, spark.createDataFrame([], schemas.PRODUCTS), spark.createDataFrame([], schemas.STORES)).first()
    assert row["rows"] == row["repeated_rows"] == row["distinct_ids"] == 0


def test_series_searched_together_keep_their_own_breaks():
    rng = np.random.default_rng(4)
    series = [np.round(rng.gamma(2, 3, n)) * np.where(np.arange(n) < n // 2, 1, 5) for n in (3, 60, 61, 200, 90, 200)]
    series += [np.tile([0.0, 1.0], 40), np.ones(70)]
    together = demand_levels.all_stretch_starts(series)
    assert together == [demand_levels.stretch_starts(s) for s in series]
    assert [len(starts) for starts in together[-2:]] == [1, 1] and together[3][1] in range(95, 106)
