import math

from builders import D
from shelfcast.functions.histogram import equal_width_histogram
from shelfcast.operators import reports


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double")


def test_histogram_edges_and_empty_bins(spark):
    h = equal_width_histogram(_values(spark, [0.0, 1.0, 1.0, 10.0, None]), "v", 10, "rows").collect()
    assert [r.bin for r in h] == list(range(10))
    assert [r.rows for r in h] == [1, 2, 0, 0, 0, 0, 0, 0, 0, 1]
    assert h[0].lower == 0.0 and abs(h[-1].upper - 10.0) < 1e-12


def test_histogram_zero_range_and_empty(spark):
    h = equal_width_histogram(_values(spark, [3.0, 3.0]), "v", 4, "rows").collect()
    assert h[0].lower == 2.5 and h[-1].upper == 3.5 and sum(r.rows for r in h) == 2
    assert equal_width_histogram(_values(spark, [None]), "v", 4, "rows").collect() == []


def _enriched(spark, rows):
    return spark.createDataFrame(
        rows, "date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion int, is_national_holiday int"
    )


def test_sales_histogram_clips_and_skips_nulls(spark):
    df = _enriched(spark, [(D(2017, 1, 1), 1, 1, v, 0, 0) for v in (0.0, 50.0, 250.0, None)])
    h = reports.sales_histogram(df).collect()
    assert len(h) == 60 and sum(r.rows for r in h) == 3 and h[-1].rows == 1 and h[30].rows == 1 and h[0].rows == 1


def test_skewness_is_bias_corrected(spark):
    values = [1.0, 2.0, 2.0, 3.0, 10.0]
    df = _enriched(spark, [(D(2017, 1, 1), 1, i, v, 0, 0) for i, v in enumerate(values)])
    n = len(values)
    mean = sum(values) / n
    m2 = sum((v - mean) ** 2 for v in values) / n
    m3 = sum((v - mean) ** 3 for v in values) / n
    expected = math.sqrt(n * (n - 1)) / (n - 2) * m3 / m2**1.5
    r = reports.sales_skewness(df).first()
    assert r.n == 5 and abs(r.skewness - expected) < 1e-9
    flat = _enriched(spark, [(D(2017, 1, 1), 1, i, 2.0, 0, 0) for i in range(4)])
    assert reports.sales_skewness(flat).first().skewness is None


def test_promo_effect_median_and_lift(spark):
    df = _enriched(spark, [(D(2017, 1, 1), 1, i, v, p, 0) for i, (v, p) in enumerate([(1.0, 0), (3.0, 0), (2.0, 1), (6.0, 1), (10.0, 1), (None, 1)])])
    eff = {r.onpromotion: r for r in reports.promo_effect(df).collect()}
    assert (eff[0].median_sales, eff[0].rows) == (2.0, 2) and (eff[1].median_sales, eff[1].rows) == (6.0, 3)
    lift = reports.promo_lift(reports.promo_effect(df)).first().promo_lift_pct
    assert abs(lift - (6.0 / 2.0 - 1) * 100) < 1e-9
    only_promo = reports.promo_effect(df.where("onpromotion = 1"))
    assert reports.promo_lift(only_promo).first().promo_lift_pct is None


def _elasticities(spark, values):
    rows = [(f"F{i % 3}", i, v, 40, 0.5) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "family string, cluster int, elasticity double, n_obs bigint, r_squared double")


def test_elasticity_summary_quartiles(spark):
    r = reports.elasticity_summary(_elasticities(spark, [0.1, 0.2, -0.3, 0.9, 0.5])).first()
    assert (r.segments, r.positive, r.negative) == (5, 4, 1)
    assert (r.min, r.q25, r.median, r.q75, r.max) == (-0.3, 0.1, 0.2, 0.5, 0.9)
    empty = reports.elasticity_summary(_elasticities(spark, [])).first()
    assert empty.segments == 0 and empty.mean is None and empty.q25 is None


def test_top_and_bottom_segments(spark):
    df = _elasticities(spark, [0.5, 0.5, 0.1, 0.9, -0.2, 0.3])
    top = reports.most_elastic_segments(df, 3).collect()
    assert [(r.rank, r.elasticity) for r in top] == [(1, 0.9), (2, 0.5), (3, 0.5)]
    assert (top[1].family, top[2].family) == ("F0", "F1")
    low = reports.least_elastic_segments(df, 3).collect()
    assert [(r.rank, r.elasticity) for r in low] == [(1, 0.3), (2, 0.1), (3, -0.2)]


def test_exact_median_matches_numpy_when_narrowed(spark):
    import random

    import numpy as np

    from shelfcast.operators.quantiles import exact_median

    rng = random.Random(11)
    rows = [(g, float(rng.choice([rng.randint(0, 50), rng.random() * 100]))) for g in (0, 1) for _ in range(4001 + g)]
    rows += [(2, 5.0)] * 7
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.median for r in exact_median(df, "g", "v", band_rows=100, accuracy=50).collect()}
    for g in (0, 1, 2):
        assert got[g] == float(np.median([v for k, v in rows if k == g]))
