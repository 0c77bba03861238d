"""Promotion response per segment without the assumption of one straight line for all rates and seasons."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.promotions import segment_elasticity, segment_eligibility

SEGMENT = schemas.SEGMENT_KEY


def rising_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never falling sequence with the smallest weighted squared distance: neighbours that fall are merged into their mean."""
    blocks: list[list[float]] = []  # mean, weight, number of values
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, own, n = blocks.pop()
            before = blocks[-1]
            blocks[-1] = [(before[0] * before[1] + mean * own) / (before[1] + own), before[1] + own, before[2] + n]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def monotone_response(daily: DataFrame) -> DataFrame:
    """Per eligible segment and promotion rate: days, expected log demand that never falls with the rate, and the lift.

    A segment has one row a day, so its distinct rates always fit one task.
    """
    eligible = segment_eligibility(daily).where("eligible").select(*SEGMENT)
    rates = daily.join(eligible, SEGMENT, "left_semi").groupBy(*SEGMENT, "promo_rate").agg(F.count("*").alias("days"), F.avg("log_demand").alias("mean"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("promo_rate")
        expected = rising_fit(rows["mean"].to_numpy(), rows["days"].to_numpy())
        return rows.drop(columns="mean").assign(expected_log_demand=expected, demand_lift_x=np.exp(expected - expected[0]))

    schema = "family string, cluster int, promo_rate double, days bigint, expected_log_demand double, demand_lift_x double"
    return rates.groupBy(*SEGMENT).applyInPandas(fit, schema)


def seasonal_elasticity(daily: DataFrame, months: int = 3) -> DataFrame:
    """segment_elasticity of every segment and month, from that month and the ``months`` - 1 before it.

    Each day joins the windows that hold it, and one aggregate fits all of them.
    """
    last = daily.agg(F.max(F.trunc("date", "month"))).first()[0]
    window = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months(F.trunc("date", "month"), k)))
    rows = daily.withColumn("month", window).where(F.col("month") <= F.lit(last))
    return segment_elasticity(rows, by=[*SEGMENT, "month"])
