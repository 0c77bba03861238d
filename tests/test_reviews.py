"""Campaigns, drift, redrawn decisions, adding-up forecasts and smoothed demand on made-up rows."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from shelfcast.operators import campaigns, coherent, confidence, drift
from shelfcast.operators.promotions import segment_elasticity

START = dt.date(2017, 1, 1)
CLEAN = "date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion int"


def day(n):
    return START + dt.timedelta(days=n)


def test_campaigns_join_promoted_days_a_week_apart(spark):
    rows = [
        (day(0), 1, 5, 7.0, 0),
        (day(6), 2, 5, 7.0, 0),
        (day(8), 1, 5, 10.0, 1),
        (day(9), 2, 5, None, 0),
        (day(15), 2, 5, 20.0, 1),  # seven days after the last promoted day: the same campaign
        (day(15), 3, 5, 2.0, 0),
        (day(17), 1, 5, 14.0, 0),
        (day(23), 1, 5, 9.0, 1),  # eight days after it: a new one
        (day(24), 1, 6, 1.0, 0),
    ]
    got = campaigns.campaign_review(spark.createDataFrame(rows, CLEAN)).orderBy("first_day").collect()
    assert [tuple(r) for r in got] == [
        (5, day(8), day(15), 2, 2, 1.0, 32 / 8, 2.0),
        (5, day(23), day(23), 1, 1, 2.0, 9.0, None),
    ]
    assert campaigns.campaign_review(spark.createDataFrame([], CLEAN)).count() == 0


def test_drift_is_the_largest_gap_of_cumulative_shares(spark):
    draw = np.random.default_rng(1)
    train, later = np.round(draw.normal(0, 2, 400), 1), np.round(draw.normal(1, 2, 150), 1)
    rows = [("train", [float(i % 4 + 1), float(v), 0.0]) for i, v in enumerate(train)]
    rows += [("validation", [float(i % 2 + 3), float(v), 0.0]) for i, v in enumerate(later)]
    frame = spark.createDataFrame(rows, "split string, features array<double>")
    got = {r["feature"]: r for r in drift.feature_drift(frame, ["a", "b", "c"]).collect()}
    assert got["a"]["drift"] == 0.5 and got["c"]["drift"] == 0
    assert got["b"]["drift"] == pytest.approx(max(abs((train <= x).mean() - (later <= x).mean()) for x in [*train, *later]))
    assert (got["b"]["train_mean"], got["b"]["validation_mean"]) == pytest.approx((train.mean(), later.mean()))
    one_side = drift.feature_drift(frame.where("split = 'train'"), ["a", "b", "c"]).collect()
    assert len(one_side) == 3 and {(r["validation_mean"], r["drift"]) for r in one_side} == {(None, None)}
    assert drift.feature_drift(frame.limit(0), ["a", "b"]).count() == 2


def test_redrawn_decisions_equal_plain_redraws(spark):
    draw, rows = np.random.default_rng(2), []
    for n in range(70):
        rate = float(draw.integers(0, 5)) / 4
        rows.append((day(n), "A", 1, 1.0, rate, float(3 + 0.15 * rate + draw.normal() * 0.3)))
        rows.append((day(n), "B", 2, 1.0, 0.5, float(draw.normal())))
    daily = spark.createDataFrame(rows, "date date, family string, cluster int, total_demand double, promo_rate double, log_demand double")
    got = {r["family"]: r for r in confidence.plan_confidence(daily).collect()}
    own = {r["family"]: r["elasticity"] for r in segment_elasticity(daily).collect()}
    assert {f: r["elasticity"] for f, r in got.items()} == own
    assert tuple(got["B"])[3:] == (0, 0, 0)
    weeks = {}
    for date, family, *_, x, y in rows:
        if family == "A":
            weeks.setdefault(date.isocalendar()[:2], []).append((x, y))
    weeks = [np.array(w) for w in weeks.values()]
    slopes = [np.polyfit(*np.vstack([weeks[i] for i in draw.integers(0, len(weeks), len(weeks))]).T, 1)[0] for _ in range(3000)]
    low, high = got["A"]["elasticity_low"], got["A"]["elasticity_high"]
    assert 0.03 <= np.mean(np.array(slopes) <= low) <= 0.07 and 0.93 <= np.mean(np.array(slopes) <= high) <= 0.97
    assert got["A"]["pays_share"] == pytest.approx(np.mean(np.exp(np.array(slopes) / 2) >= 1 / 0.95), abs=0.05)
    assert confidence.plan_confidence(daily.limit(0)).count() == 0


def _weekly_sales(noise):
    """A weekday pattern of its own for each of 48 series; a tenth of the rows is absent."""
    draw, rows = np.random.default_rng(3), []
    pattern = np.exp(draw.normal(2, 1, (6, 8, 7)))
    for n in range(26 * 7):
        for store in range(6):
            for item in range(8):
                if draw.random() < 0.9:
                    sales = float(pattern[store, item, n % 7] * np.exp(noise * draw.normal()))
                    family = None if item < 2 else f"F{item // 3}"
                    rows.append((day(n), store, item, family, sales, "train" if n < 18 * 7 else "validation"))
    rows.append((day(180), 77, 78, "new", None, "validation"))
    return rows


SPLIT = "date date, store_nbr bigint, item_nbr bigint, family string, unit_sales double, split string"


@pytest.mark.parametrize("noise", [0.0, 0.5])
def test_forecasts_add_up_without_growing_errors(spark, noise):
    rows = _weekly_sales(noise)
    got = coherent.coherent_forecasts(spark.createDataFrame(rows, SPLIT)).toPandas()
    items = got[got.level == "item"]
    assert len(items) == sum(r[-1] == "validation" for r in rows) and (got.forecast >= 0).all()
    for level, keys in {"chain": ["date"], "store": ["date", "store_nbr"], "family": ["date", "family"]}.items():
        sums = items.groupby(keys, dropna=False).forecast.sum()
        told = got[got.level == level].set_index(keys).forecast
        assert len(sums) == len(told)
        assert sorted(sums) == pytest.approx(sorted(told), rel=1e-9)
    known = got[got.actual.notna()]
    for _, level in known.groupby("level"):
        assert (level.forecast - level.actual).abs().mean() <= 1.02 * (level.own_forecast - level.actual).abs().mean() + 1e-9


def test_forecasts_ignore_later_sales(spark):
    rows = _weekly_sales(0.5)[-3000:]
    changed = [(*r[:4], 1e6, r[5]) if r[5] == "validation" else r for r in rows]
    first, second = (
        {tuple(r)[:5]: (r["own_forecast"], r["forecast"]) for r in coherent.coherent_forecasts(spark.createDataFrame(x, SPLIT)).collect()} for x in (rows, changed)
    )
    assert first.keys() == second.keys() and all(first[k] == pytest.approx(second[k]) for k in first)
    unknown = coherent.coherent_forecasts(spark.createDataFrame([(day(0), 1, 2, None, 5.0, "validation")], SPLIT)).collect()
    assert len(unknown) == 4 and {r["forecast"] for r in unknown} == {None}


def _plain_smoothing(rows):
    """(id, date, store, item, sales, ...) to the weighted mean of the earlier known sales of each."""
    result = {}
    for r in rows:
        past = [(0.5 ** ((r[1] - p[1]).days / 28), p[4]) for p in rows if p[2:4] == r[2:4] and p[1] < r[1] and p[4] is not None]
        result[r[0]] = sum(w * s for w, s in past) / sum(w for w, _ in past) if past else None
    return result
