"""Reports and comparisons on tables small enough to work out by hand. All values are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from builders import D
from shelfcast.operators import forecasting, pricing, reports

MONDAY, SATURDAY, LATER_MONDAY = D(2017, 1, 2), D(2017, 1, 7), D(2017, 2, 6)


def _set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def sales(spark):
    rows = [(MONDAY, 1, 5, 4.0, 1), (MONDAY, 1, 6, None, 0), (SATURDAY, 1, 5, 2.0, 0), (SATURDAY, 2, 5, 6.0, 0), (LATER_MONDAY, 2, 5, 8.0, 1)]
    return spark.createDataFrame(rows, "date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion int")


@pytest.fixture(scope="module")
def elasticities(spark):
    rows = [("A", 1, 0.5), ("A", 2, 0.1), ("B", 1, -0.2), ("C", 1, 0.9)]
    return spark.createDataFrame(rows, "family string, cluster int, elasticity double")


def test_trend_and_seasons(sales):
    assert _set(reports.daily_trend(sales)) == {(MONDAY, 4.0, 0.5, 2), (SATURDAY, 8.0, 0.0, 2), (LATER_MONDAY, 8.0, 1.0, 1)}
    assert _set(reports.weekday_seasonality(sales)) == {(0, 6.0, 2), (5, 4.0, 2)}
    assert _set(reports.month_seasonality(sales)) == {(1, 4.0, 3), (2, 8.0, 1)}


def test_holiday_effect(sales):
    flagged = sales.withColumn("is_national_holiday", (F.col("date") == F.lit(SATURDAY)).cast("int"))
    assert _set(reports.holiday_effect(flagged)) == {(0, "Regular day", 6.0, 2), (1, "National holiday", 4.0, 2)}


def test_series_and_store_openings(sales):
    assert _set(reports.series_profile(sales)) == {
        (1, 5, 2, MONDAY, SATURDAY, 3.0, 0.5),
        (1, 6, 1, MONDAY, MONDAY, None, 0.0),
        (2, 5, 2, SATURDAY, LATER_MONDAY, 7.0, 0.5),
    }
    assert _set(reports.store_opening_effect(sales)) == {
        (1, MONDAY, False, 2, 3.0, 0, None, None),
        (2, SATURDAY, True, 1, 6.0, 1, 8.0, 0.75),
    }


def test_histograms(spark, elasticities):
    logs = reports.log_sales_histogram(spark.createDataFrame([(0.0,), (2.0,), (3.0,), (None,)], "unit_sales double"), bins=2).collect()
    assert [r.rows for r in logs] == [1, 2] and logs[0].upper == pytest.approx(0.693147) and logs[1].upper == pytest.approx(1.386294)
    assert [r.segments for r in reports.elasticity_histogram(elasticities, bins=2).collect()] == [2, 2]


def test_segment_reports(elasticities):
    by_family = [(r.rank, r.family, round(r.mean_elasticity, 9), r.segments) for r in reports.elasticity_by_family(elasticities).collect()]
    assert by_family == [(1, "C", 0.9, 1), (2, "A", 0.3, 2), (3, "B", -0.2, 1)]
    plan = pricing.pricing_recommendations(elasticities)
    assert _set(pricing.top_revenue_segments(plan)) == {(1, "C", 1, 0.9, 30.0, 9.78), (2, "A", 1, 0.5, 20.0, 2.72)}
    assert _set(pricing.discount_distribution(plan)) == {(20.0, 1), (30.0, 1)}
    assert _set(pricing.elasticity_vs_uplift(plan)) == {("A", 1, 0.5, 2.72), ("C", 1, 0.9, 9.78)}


def test_promotion_calendar_and_overlap(spark):
    rows = [(MONDAY, "A", 1, 0.0), (MONDAY, "A", 2, 0.5), (LATER_MONDAY, "A", 1, 0.25)]
    daily = spark.createDataFrame(rows, "date date, family string, cluster int, promo_rate double")
    assert _set(reports.promo_calendar(daily)) == {("A", 1, 2, 0.5, 0.25), ("A", 2, 1, 1.0, 0.25)}
    assert _set(reports.promo_overlap(daily)) == {(MONDAY, "A", 2, 1), (LATER_MONDAY, "A", 1, 1)}


def test_top_features_break_ties_by_name(spark):
    importances = spark.createDataFrame([("b", 0.4), ("a", 0.4), ("c", 0.2)], "feature string, importance double")
    assert _set(forecasting.top_features(importances, 2)) == {(1, "a", 0.4), (2, "b", 0.4)}


def test_errors_by_store_and_family(spark):
    rows = [("ridge", 1, 5, 4.0, 2.0), ("ridge", 1, 6, 1.0, 2.0), ("ridge", 2, 5, None, 9.0)]
    predictions = spark.createDataFrame(rows, "model string, store_nbr bigint, item_nbr bigint, actual double, prediction double")
    assert _set(forecasting.forecast_error_by_store(predictions)) == {("ridge", 1, 2, 1.5, 1.5811)}
    families = spark.createDataFrame([(5, "X")], "item_nbr bigint, family string")
    assert _set(forecasting.forecast_error_by_family(predictions, families)) == {("ridge", "X", 1, 2.0, 2.0), ("ridge", None, 1, 1.0, 1.0)}


def test_all_models_learn_a_constant(spark):
    rows = [(D(2017, 1, i), 1, 5, "train", 3.0, float(i)) for i in range(1, 29)] + [(D(2017, 2, 1), 1, 5, "validation", 5.0, 1.0)]
    table = spark.createDataFrame(rows, "date date, store_nbr bigint, item_nbr bigint, split string, unit_sales double, x double")
    compared = forecasting.compare_models(table, ["x"])
    assert _set(compared.results) == {(m, 2.0, 2.0) for m in ("MeanBaseline", "ridge", "random_forest")}
