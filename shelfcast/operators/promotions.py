"""Promotion response per segment (family, cluster) and what-if revenue projections.

Daily demand per segment is a grouped aggregate that Spark combines inside each map task, so a
segment holding a large share of the rows sends one partial row per task and day to the
shuffle. The per-segment regression is a second aggregate over that daily table, which has one
row per day and segment whatever the volume of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas

SEGMENT = schemas.SEGMENT_KEY

# Defaults of the pricing what-if model.
PROMO_CHANGE = 0.5
DISCOUNT_CANDIDATES = [0.05, 0.10, 0.15, 0.20, 0.25, 0.30]
BASE_PRICE = 100.0
BASE_DEMAND = 1000.0
MIN_DAYS = 30
MIN_PROMO_DAYS = 5


def daily_promo(enriched: DataFrame) -> DataFrame:
    """Per (date, family, cluster): total_demand (sum of non-null sales), promo_rate, log_demand.

    Rows without a family or cluster are left out; family is used exactly as stored. Groups
    whose total is not positive are absent.
    """
    grouped = (
        enriched.where(F.col("family").isNotNull() & F.col("cluster").isNotNull())
        .groupBy("date", *SEGMENT)
        .agg(
            F.sum("unit_sales").alias("total_demand"),
            F.avg(F.col("onpromotion").cast("double")).alias("promo_rate"),
        )
    )
    return grouped.where(F.col("total_demand") > 0).select(
        "date", *SEGMENT, "total_demand", "promo_rate", F.log(F.col("total_demand")).alias("log_demand")
    )


def segment_statistics(
    daily: DataFrame, min_days: int = MIN_DAYS, min_promo_days: int = MIN_PROMO_DAYS, by: list[str] = SEGMENT
) -> DataFrame:
    """Eligibility and the least-squares fit of log_demand on promo_rate, in one aggregate per segment."""
    x, y = F.col("promo_rate"), F.col("log_demand")
    stats = daily.groupBy(*by).agg(
        F.count("*").alias("days"),
        F.count_if(x > 0).alias("promo_days"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
        F.min(y).alias("y_min"),
        F.max(y).alias("y_max"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
    )
    return stats.withColumn(
        "eligible", (F.col("days") >= min_days) & (F.col("promo_days") >= min_promo_days)
    )


def segment_eligibility(daily: DataFrame, min_days: int = MIN_DAYS, min_promo_days: int = MIN_PROMO_DAYS) -> DataFrame:
    """Per segment: days, promo_days (promo_rate > 0) and whether both reach their minimum."""
    return segment_statistics(daily, min_days, min_promo_days).select(*SEGMENT, "days", "promo_days", "eligible")


def segment_elasticity(
    daily: DataFrame, min_days: int = MIN_DAYS, min_promo_days: int = MIN_PROMO_DAYS, by: list[str] = SEGMENT
) -> DataFrame:
    """Slope (elasticity) and R² of log demand on promotion rate per eligible segment, to 4 places.

    ``by`` may divide segments further, by columns of ``daily``.
    A constant promotion rate gives 0 and 0; otherwise constant demand gives 0 and 1.
    """
    stats = segment_statistics(daily, min_days, min_promo_days, by).where("eligible")
    flat_x = F.col("x_min") == F.col("x_max")
    flat_y = F.col("y_min") == F.col("y_max")
    slope = F.when(flat_x | flat_y, F.lit(0.0)).otherwise(F.round(F.col("slope"), 4))
    r2 = F.when(flat_x, F.lit(0.0)).when(flat_y, F.lit(1.0)).otherwise(F.round(F.col("r2"), 4))
    return stats.select(*by, slope.alias("elasticity"), F.col("days").alias("n_obs"), r2.alias("r_squared"))


def lift(elasticity: Column, promo_change: float = PROMO_CHANGE) -> Column:
    """Demand multiplier e^(elasticity × promo_change) of the log-linear response."""
    return F.exp(elasticity * F.lit(float(promo_change)))


def demand_lift(elasticities: DataFrame, promo_change: float = PROMO_CHANGE) -> DataFrame:
    """Per segment: elasticity and the unrounded demand multiplier."""
    return elasticities.select(*SEGMENT, "elasticity", lift(F.col("elasticity"), promo_change).alias("demand_lift"))


def scenario_columns(
    elasticity: Column,
    discount: Column,
    promo_change: float = PROMO_CHANGE,
    base_price: float = BASE_PRICE,
    base_demand: float = BASE_DEMAND,
) -> dict[str, Column]:
    """Revenue projection of one discount: base and promoted revenue, lift, change and profitability."""
    m = lift(elasticity, promo_change)
    base = F.lit(float(base_price)) * F.lit(float(base_demand))
    promo = (F.lit(float(base_price)) * (F.lit(1.0) - discount)) * (F.lit(float(base_demand)) * m)
    return {
        "base_revenue": F.round(base, 2),
        "promo_revenue": F.round(promo, 2),
        "demand_lift_x": F.round(m, 4),
        "revenue_delta_pct": F.round((promo - base) / base * F.lit(100.0), 2),
        "is_profitable": promo >= base,
    }


def discount_scenarios(
    elasticities: DataFrame,
    candidates: list[float] = DISCOUNT_CANDIDATES,
    promo_change: float = PROMO_CHANGE,
    base_price: float = BASE_PRICE,
    base_demand: float = BASE_DEMAND,
) -> DataFrame:
    """One row per segment and candidate discount with its projected revenue."""
    grid = elasticities.select(
        *SEGMENT, "elasticity", F.explode(F.array(*[F.lit(float(d)) for d in candidates])).alias("discount_pct")
    )
    cols = scenario_columns(F.col("elasticity"), F.col("discount_pct"), promo_change, base_price, base_demand)
    return grid.select(*SEGMENT, "elasticity", "discount_pct", *[c.alias(n) for n, c in cols.items()])


def revenue_impact(
    elasticities: DataFrame,
    discount_pct: float = 0.2,
    promo_change: float = PROMO_CHANGE,
    base_price: float = BASE_PRICE,
    base_demand: float = BASE_DEMAND,
) -> DataFrame:
    """Per segment, the revenue projection at one discount."""
    cols = scenario_columns(F.col("elasticity"), F.lit(float(discount_pct)), promo_change, base_price, base_demand)
    return elasticities.select(*SEGMENT, "elasticity", *[c.alias(n) for n, c in cols.items()])
