import random
from statistics import mean, stdev

from builders import D, daily, enriched
from shelfcast.operators import features


def _rows(series):
    """series: {(store, item): [sales...]} on consecutive days from 2017-01-01."""
    out = []
    for (store, item), values in series.items():
        for day, v in zip(daily(D(2017, 1, 1), len(values)), values):
            out.append((day, store, item, v, 0, "GROCERY", 1))
    return out


def test_series_never_borrow(spark):
    df = enriched(spark, _rows({(1, 1): [10.0, 20.0, 30.0], (1, 2): [1.0, 2.0, 3.0]}))
    got = [r.rolling_mean_7 for r in features.rolling_means(df).where("item_nbr = 2").orderBy("date").collect()]
    assert got == [0.0, 1.0, 1.5]


def test_rolling_std_needs_two_values(spark):
    df = enriched(spark, _rows({(1, 1): [1.0, 2.0, 3.0]}))
    got = [r.rolling_std_7 for r in features.rolling_std(df).orderBy("date").collect()]
    assert got[:2] == [0.0, 0.0] and abs(got[2] - 0.7071068) < 1e-6


def test_lags_count_rows_not_days(spark):
    df = enriched(spark, [(D(2017, 1, 1), 1, 1, 5.0, 0, "G", 1), (D(2017, 1, 10), 1, 1, 7.0, 0, "G", 1)])
    assert [r.lag_1 for r in features.lag_features(df).orderBy("date").collect()] == [0.0, 5.0]


def test_lags_of_null_sales_are_zero(spark):
    df = enriched(spark, _rows({(1, 1): [None, 4.0, 6.0]}))
    got = features.build_feature_table(df).orderBy("date").collect()
    assert [r.lag_1 for r in got] == [0.0, 0.0, 4.0]
    assert [r.rolling_mean_7 for r in got] == [0.0, 0.0, 4.0]


def test_recent_promo_excludes_current_row(spark):
    rows = [(d, 1, 1, 1.0, p, "G", 1) for d, p in zip(daily(D(2017, 1, 1), 10), [1, 0, 0, 0, 0, 0, 0, 0, 0, 0])]
    got = [r.promo_lag_7 for r in features.recent_promo(enriched(spark, rows)).orderBy("date").collect()]
    assert got == [0, 1, 1, 1, 1, 1, 1, 1, 0, 0]


def test_calendar_fields(spark):
    df = enriched(spark, [(D(2017, 1, 1), 1, 1, 1.0, 0, "G", 1), (D(2017, 1, 2), 1, 1, 1.0, 0, "G", 1)])
    a, b = features.calendar_features(df).orderBy("date").collect()
    assert (a.day_of_week, a.week_of_year, a.year, a.is_weekend, a.quarter, a.month, a.day_of_month) == (6, 52, 2017, 1, 1, 1, 1)
    assert (b.day_of_week, b.week_of_year, b.is_weekend) == (0, 1, 0)


def test_codes_in_code_point_order(spark):
    rows = [(D(2017, 1, i + 1), 1, i + 1, 1.0, 0, fam, 1) for i, fam in enumerate(["b", "B", "a", None, "b"])]
    df = enriched(spark, rows)
    got = {r.item_nbr: r.family_code for r in features.encode_categoricals(df).collect()}
    assert got == {1: 2, 2: 0, 3: 1, 4: -1, 5: 2}


def test_features_do_not_depend_on_row_order(spark):
    rng = random.Random(3)
    rows = _rows({(s, i): [float(rng.randint(0, 9)) for _ in range(40)] for s in (1, 2) for i in (1, 2, 3)})
    a = features.build_feature_table(enriched(spark, rows)).drop("family_code")
    rng.shuffle(rows)
    b = features.build_feature_table(enriched(spark, rows).repartition(7)).drop("family_code")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_changing_one_series_leaves_others(spark):
    base = {(1, 1): [1.0, 2.0, 3.0, 4.0], (1, 2): [5.0, 6.0, 7.0, 8.0]}
    changed = {(1, 1): [9.0, 9.0, 9.0, 9.0], (1, 2): [5.0, 6.0, 7.0, 8.0]}
    a = features.build_feature_table(enriched(spark, _rows(base))).where("item_nbr = 2").drop("family_code")
    b = features.build_feature_table(enriched(spark, _rows(changed))).where("item_nbr = 2").drop("family_code")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_feature_list_and_matrix(spark):
    cols = features.select_features(["transactions", "oil_price", "perishable", "unit_sales"])
    assert len(cols) == 24 and cols[-3:] == ["transactions", "oil_price", "perishable"] and cols[20] == "family_code"
    assert features.select_features(["perishable"])[-1] == "perishable" and len(features.select_features([])) == 21
    df = enriched(spark, _rows({(1, 1): [1.0, None, 3.0]}))
    ft = features.build_feature_table(df)
    m = features.feature_matrix(ft).collect()
    assert len(m) == 2 and all(len(r.features) == 21 for r in m)


def test_a_later_row_never_changes_earlier_features(spark):
    series = {(1, 1): [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]}
    before = features.build_feature_table(enriched(spark, _rows(series)))
    longer = {(1, 1): series[(1, 1)] + [100.0]}
    after = features.build_feature_table(enriched(spark, _rows(longer))).where(f"date < '{D(2017, 1, 9)}'")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_rolling_features_of_long_series_with_gaps(spark):
    rng = random.Random(8)
    sales = [rng.choice([None, 0.1, 2.5, 7.0, 1e6]) for _ in range(80)] + [0.1] * 8
    got = features.build_feature_table(enriched(spark, _rows({(1, 1): sales}))).orderBy("date").collect()
    for i, row in enumerate(got):
        week, month = ([v for v in sales[max(0, i - n) : i] if v is not None] for n in (7, 28))
        expected = mean(week or [0]), mean(month or [0]), stdev(week) if len(week) > 1 else 0
        for value, right in zip((row.rolling_mean_7, row.rolling_mean_28, row.rolling_std_7), expected):
            assert abs(value - right) <= 1e-9 * max(1, right)
    assert got[-1].rolling_std_7 == 0


def test_rolling_means_add_sales_from_the_earliest_on(spark):
    rng = random.Random(9)
    sales = [round(rng.uniform(0, 100), 3) for _ in range(60)]
    got = features.rolling_means(enriched(spark, _rows({(1, 1): sales}))).orderBy("date").collect()
    for i, row in enumerate(got[1:], 1):
        total = 0.0
        for value in sales[max(0, i - 28) : i]:
            total += value
        assert row.rolling_mean_28 == total / min(i, 28)
