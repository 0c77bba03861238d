import math

import pytest

from builders import D, daily
from shelfcast.operators import pricing, promotions


def _daily(spark, segments):
    """segments: {(family, cluster): [(promo_rate, log_demand), ...]} as daily rows."""
    rows = []
    for (fam, cl), points in segments.items():
        for day, (x, y) in zip(daily(D(2016, 1, 1), len(points)), points):
            rows.append((day, fam, cl, math.exp(y), x, y))
    return spark.createDataFrame(rows, "date date, family string, cluster int, total_demand double, promo_rate double, log_demand double")


def test_eligibility_thresholds(spark):
    def points(days, promo_days):
        return [(0.5 if i < promo_days else 0.0, 1.0 + 0.01 * i) for i in range(days)]

    df = _daily(spark, {("A", 1): points(29, 5), ("B", 1): points(30, 4), ("C", 1): points(30, 5)})
    got = {r.family: (r.days, r.promo_days, r.eligible) for r in promotions.segment_eligibility(df).collect()}
    assert got == {"A": (29, 5, False), "B": (30, 4, False), "C": (30, 5, True)}


def test_exact_fit_and_degenerate_segments(spark):
    xs = [i / 40 for i in range(40)]
    df = _daily(
        spark,
        {
            ("exact", 1): [(x, 2 + 0.5 * x) for x in xs],
            ("always", 1): [(1.0, 1.0 + (i % 3)) for i in range(40)],
            ("flat", 1): [(x, 3.0) for x in xs],
        },
    )
    got = {r.family: (r.elasticity, r.r_squared, r.n_obs) for r in promotions.segment_elasticity(df).collect()}
    assert got == {"exact": (0.5, 1.0, 40), "always": (0.0, 0.0, 40), "flat": (0.0, 1.0, 40)}


def test_daily_promo_groups(spark):
    rows = [
        (D(2017, 1, 1), 1, 1, 2.0, 1, "A", 1),
        (D(2017, 1, 1), 2, 1, None, 0, "A", 1),
        (D(2017, 1, 1), 3, 1, 0.0, 0, "B", 1),
        (D(2017, 1, 1), 4, 1, 5.0, 0, None, 1),
    ]
    df = spark.createDataFrame(rows, "date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion int, family string, cluster int")
    got = promotions.daily_promo(df).collect()
    assert len(got) == 1 and (got[0].family, got[0].total_demand, got[0].promo_rate) == ("A", 2.0, 0.5)
    assert abs(got[0].log_demand - math.log(2.0)) < 1e-12


GOLDEN = [
    (2.0, True, 30.0, 2.7183, 90.28),
    (1.5, True, 30.0, 2.1170, 48.19),
    (0.5, True, 20.0, 1.2840, 2.72),
    (0.3, True, 10.0, 1.1618, 4.57),
    (0.11, True, 5.0, 1.0565, 0.37),
    (0.1, False, 0.0, 1.0513, 0.0),
    (0.01, False, 0.0, 1.0050, 0.0),
    (-0.5, False, 0.0, 0.7788, 0.0),
]


def _segments(spark, elasticities):
    rows = [(f"F{i}", 1, e, 40, 0.5) for i, e in enumerate(elasticities)]
    return spark.createDataFrame(rows, "family string, cluster int, elasticity double, n_obs bigint, r_squared double")


def test_recommendation_golden_cases(spark):
    recs = pricing.recommend_discount(_segments(spark, [g[0] for g in GOLDEN])).orderBy("family").collect()
    for r, (e, promote, pct, lift, delta) in zip(recs, GOLDEN):
        assert (r.elasticity, r.promote, r.recommended_discount_pct, r.demand_lift_x, r.revenue_delta_pct) == (e, promote, pct, lift, delta)


def test_lift_floor_binds_on_custom_grid(spark):
    r = pricing.recommend_discount(_segments(spark, [0.06]), candidates=[0.01]).first()
    assert (r.promote, r.demand_lift_x) == (False, 1.0305)
    s = promotions.revenue_impact(_segments(spark, [0.06]), discount_pct=0.01).first()
    assert s.is_profitable


def test_revenue_example(spark):
    r = promotions.revenue_impact(_segments(spark, [1.0]), discount_pct=0.2, base_price=50, base_demand=200).first()
    assert (r.base_revenue, r.promo_revenue, r.revenue_delta_pct) == (10000.0, 13189.77, 31.9)


def test_scenarios_cover_every_candidate(spark):
    rows = promotions.discount_scenarios(_segments(spark, [0.5, 1.0])).collect()
    assert len(rows) == 12
    assert all(r.is_profitable == ((1 - r.discount_pct) * math.exp(r.elasticity * 0.5) >= 1) for r in rows)


def test_reasoning_text(spark):
    recs = pricing.recommend_discount(_segments(spark, [0.5, 0.01]))
    text = {r.family: r.reasoning for r in pricing.recommendation_text(recs).collect()}
    assert text["F0"] == "A 20% discount is projected to lift demand by 28.4% and grow revenue by 2.7%."
    assert text["F1"] == "No tested discount rate produces a revenue gain for this segment. Promotion not recommended."


@pytest.mark.parametrize("value,scale,text", [(0.35, 100, "0.4"), (2.25, 100, "2.3"), (-0.03, 100, "-0.0"), (-1.25, 100, "-1.3"), (0.284, 10000, "28.4")])
def test_one_decimal_rounding(spark, value, scale, text):
    from pyspark.sql import functions as F

    from shelfcast.functions.numbers import one_decimal_from_hundredths

    got = spark.range(1).select(one_decimal_from_hundredths(F.lit(value), scale).alias("t")).first().t
    assert got == text


def test_recommendation_table_ranked(spark):
    recs = pricing.pricing_recommendations(_segments(spark, [0.3, 2.0, 0.01, 0.5])).orderBy("rank").collect()
    assert [r.rank for r in recs] == [1, 2, 3, 4]
    assert [r.elasticity for r in recs] == [2.0, 0.3, 0.5, 0.01]
    summary = pricing.pricing_summary(pricing.pricing_recommendations(_segments(spark, [0.3, 2.0, 0.01, 0.5]))).first()
    assert (summary.segments, summary.promoted, summary.not_promoted, summary.pct_promoted) == (4, 3, 1, 75.0)
    empty = pricing.pricing_recommendations(_segments(spark, [])).collect()
    assert empty == []
