"""How sure a segment's promotion decision is, from its weeks drawn anew many times."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.pricing import recommend_discount
from shelfcast.operators.promotions import segment_elasticity

SEGMENT = schemas.SEGMENT_KEY

#: Redraws a segment. They place a 5 % quantile within 3 and 7 % in all but one of over 100 million cases.
REDRAWS = 4_000


def redrawn_slopes(weeks: pd.DataFrame, redraws: int, seed: int) -> np.ndarray:
    """Slopes of the least-squares lines through as many weeks as there are, drawn with repetition, to 4 places.

    ``weeks`` has one row a week: n, sums (x, y, xx, xy) and the least and largest x and y. A redraw in
    which x or y never varies has slope 0.
    """
    count = len(weeks)
    picks = np.random.default_rng(seed).integers(0, count, (redraws, count)) + count * np.arange(redraws)[:, None]
    drawn = np.bincount(picks.ravel(), minlength=redraws * count).reshape(redraws, count).astype(float)
    n, x, y, xx, xy = (drawn @ weeks[["n", "x", "y", "xx", "xy"]].to_numpy(float)).T

    def flat(name: str) -> np.ndarray:
        least, most = weeks[f"{name}_min"].to_numpy(), weeks[f"{name}_max"].to_numpy()
        still = drawn @ (least < most) == 0  # only level weeks were drawn, so one value each
        part = drawn[still] > 0
        still[still] = np.where(part, least, np.inf).min(axis=1) == np.where(part, least, -np.inf).max(axis=1)
        return still

    still = flat("x") | flat("y")
    return np.where(still, 0.0, np.round((n * xy - x * y) / np.where(still, 1.0, n * xx - x * x), 4))


def plan_confidence(daily: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Per eligible segment: elasticity, its 5 % and 95 % quantiles over redraws, and the share of redraws that promote.

    Days reach Python as sums per week, taken around the segment's means so that they stay exact.
    """
    means = daily.groupBy(*SEGMENT).agg(F.avg("promo_rate").alias("x_mean"), F.avg("log_demand").alias("y_mean"))
    own = segment_elasticity(daily).select(*SEGMENT, "elasticity")
    x, y = F.col("promo_rate") - F.col("x_mean"), F.col("log_demand") - F.col("y_mean")
    weeks = (
        daily.join(own.join(means, SEGMENT), SEGMENT)
        .groupBy(*SEGMENT, "elasticity", F.date_trunc("week", "date").alias("week"))
        .agg(
            F.count("*").alias("n"),
            *(F.sum(v).alias(name) for name, v in (("x", x), ("y", y), ("xx", x * x), ("xy", x * y))),
            *(f(c).alias(f"{name}_{f.__name__}") for name, c in (("x", "promo_rate"), ("y", "log_demand")) for f in (F.min, F.max)),
        )
    )

    def redraw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week")
        family, cluster, own = rows.loc[rows.index[0], [*SEGMENT, "elasticity"]]
        slopes, times = np.unique(redrawn_slopes(rows, redraws, zlib.crc32(f"{family}/{cluster}".encode())), return_counts=True)
        return pd.DataFrame({"family": family, "cluster": cluster, "own": own, "elasticity": slopes, "times": times})

    tasks = daily.sparkSession.sparkContext.defaultParallelism  # the table is small, but the redraws are work
    drawn = weeks.repartition(tasks, *SEGMENT).groupBy(*SEGMENT).applyInPandas(redraw, "family string, cluster int, own double, elasticity double, times bigint")
    decided = recommend_discount(drawn, keep=["own", "times"])
    return decided.groupBy(*SEGMENT).agg(
        F.first("own").alias("elasticity"),
        F.percentile("elasticity", 0.05, F.col("times")).alias("elasticity_low"),
        F.percentile("elasticity", 0.95, F.col("times")).alias("elasticity_high"),
        (F.sum(F.when(F.col("promote"), F.col("times")).otherwise(0)) / F.sum("times")).alias("pays_share"),
    )
