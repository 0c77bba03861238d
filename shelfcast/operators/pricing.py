"""Discount recommendations per segment and the tables of the pricing report.

The recommendation is a projection over the elasticity table, with the candidate discounts as
an array literal, so it needs no shuffle. The rule picks the *deepest* discount that still pays
for itself with enough demand lift; a smaller one may earn more, which is the documented rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import one_decimal_from_hundredths, safe_ratio
from shelfcast.operators.promotions import (
    BASE_DEMAND,
    BASE_PRICE,
    DISCOUNT_CANDIDATES,
    PROMO_CHANGE,
    SEGMENT,
    lift,
    scenario_columns,
    segment_elasticity,
)

MIN_DEMAND_LIFT = 1.05

# Reasoning sentences of the recommendation table.
PROMOTE_TEXT = "A {d}% discount is projected to lift demand by {l}% and grow revenue by {r}%."
NO_PROMOTION_TEXT = "No tested discount rate produces a revenue gain for this segment. Promotion not recommended."

RECOMMENDATION_COLUMNS = [
    "family",
    "cluster",
    "elasticity",
    "promote",
    "recommended_discount_pct",
    "demand_lift_x",
    "revenue_delta_pct",
]


def recommend_discount(
    elasticities: DataFrame,
    promo_change: float = PROMO_CHANGE,
    candidates: list[float] = DISCOUNT_CANDIDATES,
    min_lift: float = MIN_DEMAND_LIFT,
    base_price: float = BASE_PRICE,
    base_demand: float = BASE_DEMAND,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per segment: promote, the chosen discount in percent, the 4-place lift and revenue change.

    A candidate passes when its unrounded promoted revenue is at least the base revenue and the
    4-place lift reaches ``min_lift``; the highest passing candidate is chosen. Without one the
    segment is not promoted and discount and revenue change are 0. Columns named in ``keep`` stay.
    """
    m = lift(F.col("elasticity"), promo_change)
    price, demand = F.lit(float(base_price)), F.lit(float(base_demand))
    base = price * demand

    def promo_revenue(d: Column) -> Column:
        return (price * (F.lit(1.0) - d)) * (demand * m)

    grid = F.array(*[F.lit(float(d)) for d in candidates])
    passing = F.filter(grid, lambda d: (promo_revenue(d) >= base) & (F.round(m, 4) >= F.lit(float(min_lift))))
    chosen = F.array_max(passing)
    promote = chosen.isNotNull()
    return elasticities.select(
        *SEGMENT,
        "elasticity",
        promote.alias("promote"),
        F.when(promote, F.round(chosen * F.lit(100.0), 1)).otherwise(F.lit(0.0)).alias("recommended_discount_pct"),
        F.round(m, 4).alias("demand_lift_x"),
        F.when(promote, F.round((promo_revenue(chosen) - base) / base * F.lit(100.0), 2))
        .otherwise(F.lit(0.0))
        .alias("revenue_delta_pct"),
        *keep,
    )


def reasoning_column() -> Column:
    """The sentence explaining a recommendation row."""
    discount = F.round(F.col("recommended_discount_pct")).cast("bigint").cast("string")
    lift_pct = one_decimal_from_hundredths(F.col("demand_lift_x") - F.lit(1.0), 10000)
    revenue = one_decimal_from_hundredths(F.col("revenue_delta_pct"), 100)
    head, rest = PROMOTE_TEXT.split("{d}")
    mid1, rest = rest.split("{l}")
    mid2, tail = rest.split("{r}")
    sentence = F.concat(F.lit(head), discount, F.lit(mid1), lift_pct, F.lit(mid2), revenue, F.lit(tail))
    return F.when(F.col("promote"), sentence).otherwise(F.lit(NO_PROMOTION_TEXT))


def recommendation_text(recommendations: DataFrame) -> DataFrame:
    """Per segment, the one-sentence reasoning of its recommendation."""
    return recommendations.select(*SEGMENT, reasoning_column().alias("reasoning"))


def _ranked(df: DataFrame, *order: Column) -> DataFrame:
    # The ranked tables have one row per segment, a few hundred at most.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def pricing_recommendations(
    elasticities: DataFrame,
    promo_change: float = PROMO_CHANGE,
    candidates: list[float] = DISCOUNT_CANDIDATES,
    min_lift: float = MIN_DEMAND_LIFT,
) -> DataFrame:
    """The recommendation table with reasoning, ranked by revenue change (ties by family, cluster)."""
    recs = recommend_discount(elasticities, promo_change, candidates, min_lift)
    with_text = recs.select(*RECOMMENDATION_COLUMNS, reasoning_column().alias("reasoning"))
    ranked = _ranked(with_text, F.col("revenue_delta_pct").desc(), F.col("family").asc(), F.col("cluster").asc())
    return ranked.select("rank", *RECOMMENDATION_COLUMNS, "reasoning")


def top_revenue_segments(recommendations: DataFrame, k: int = 10) -> DataFrame:
    """The k promoted segments with the largest revenue change, ranked from 1."""
    promoted = recommendations.where("promote")
    ranked = _ranked(promoted, F.col("revenue_delta_pct").desc(), F.col("family").asc(), F.col("cluster").asc())
    return ranked.where(F.col("rank") <= k).select(
        "rank", "family", "cluster", "elasticity", "recommended_discount_pct", "revenue_delta_pct"
    )


def pricing_summary(recommendations: DataFrame) -> DataFrame:
    """One row: segment counts and shares by decision, and averages among promoted segments."""
    promoted = F.col("promote")
    n = F.count("*")
    return recommendations.agg(
        n.alias("segments"),
        F.count_if(promoted).alias("promoted"),
        F.count_if(~promoted).alias("not_promoted"),
        (safe_ratio(F.count_if(promoted).cast("double"), n) * F.lit(100.0)).alias("pct_promoted"),
        (safe_ratio(F.count_if(~promoted).cast("double"), n) * F.lit(100.0)).alias("pct_not_promoted"),
        F.avg(F.when(promoted, F.col("demand_lift_x"))).alias("avg_lift"),
        F.avg(F.when(promoted, F.col("revenue_delta_pct"))).alias("avg_revenue_delta_pct"),
        F.avg(F.when(promoted, F.col("recommended_discount_pct"))).alias("avg_discount_pct"),
    )


def discount_distribution(recommendations: DataFrame) -> DataFrame:
    """Promoted segments per recommended discount level."""
    return (
        recommendations.where("promote")
        .groupBy("recommended_discount_pct")
        .agg(F.count("*").alias("segments"))
        .orderBy("recommended_discount_pct")
    )


def elasticity_vs_uplift(recommendations: DataFrame) -> DataFrame:
    """Elasticity and projected revenue change of each promoted segment."""
    return recommendations.where("promote").select(*SEGMENT, "elasticity", "revenue_delta_pct")


def promotion_backtest(daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """Discounts chosen from the days up to ``cutoff``, and what they would have earned at the later promotion response.

    ``daily`` is the daily segment demand. One row per segment eligible on the earlier days;
    later_elasticity and later_revenue_delta_pct are null if it is not eligible on the later ones.
    """
    chosen = recommend_discount(segment_elasticity(daily.where(F.col("date") <= F.lit(cutoff))))
    later = segment_elasticity(daily.where(F.col("date") > F.lit(cutoff)))
    joined = chosen.join(later.select(*SEGMENT, F.col("elasticity").alias("later_elasticity")), SEGMENT, "left")
    earned = scenario_columns(F.col("later_elasticity"), F.col("recommended_discount_pct") / F.lit(100.0))["revenue_delta_pct"]
    return joined.select(
        *SEGMENT,
        "elasticity",
        "promote",
        "recommended_discount_pct",
        "revenue_delta_pct",
        "later_elasticity",
        F.when(F.col("later_elasticity").isNull() | F.col("promote"), earned).otherwise(F.lit(0.0)).alias("later_revenue_delta_pct"),
    )
