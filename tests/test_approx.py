"""Laws of the approximate reports and the samplers on the test tables."""

from pyspark.sql import functions as F

from shelfcast.operators import reports, sampling
from shelfcast.plans import inputs


def test_approximate_profile_within_bounds(spark, sf0001):
    enriched = inputs.enriched(spark, sf0001)
    exact = reports.dataset_profile(enriched).first()
    approx = reports.dataset_profile_approx(enriched).first()
    for col in ("rows", "min_date", "max_date", "promo_rate", "zero_sales_share"):
        assert approx[col] == exact[col]
    for col in ("stores", "items"):
        assert approx[col] >= 1 and abs(approx[col] - exact[col]) <= 0.05 * exact[col]


def test_approximate_median_rank_within_one_percent(spark, sf0001):
    enriched = inputs.enriched(spark, sf0001)
    approx = {r.onpromotion: r for r in reports.promo_effect_approx(enriched).collect()}
    exact = {r.onpromotion: r for r in reports.promo_effect(enriched).collect()}
    sales = enriched.where(F.col("unit_sales").isNotNull())
    for flag, row in approx.items():
        assert row.rows == exact[flag].rows and abs(row.mean_sales - exact[flag].mean_sales) < 1e-9
        group = sales.where(F.col("onpromotion") == flag)
        below = group.where(F.col("unit_sales") < row.median_sales).count()
        upto = group.where(F.col("unit_sales") <= row.median_sales).count()
        middle = (row.rows - 1) / 2
        slack = 0.01 * row.rows
        assert below - slack <= middle <= upto - 1 + slack


def test_sample_of_clean_sales(spark, sf0001):
    clean = inputs.segment_rows(spark, sf0001).select("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion")
    n = clean.count()
    s = sampling.sample_sales(clean, n // 3, seed=1)
    ids = [r.id for r in s.collect()]
    assert len(ids) == n // 3 == len(set(ids))
    # Sampled rows carry their clean values unchanged (null sales included).
    assert set(map(tuple, s.collect())) <= set(map(tuple, clean.collect()))
