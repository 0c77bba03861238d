"""Lasting shifts in what a store sells of an item, as the best division of each series into level stretches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas

#: Rows that a stretch has at least.
LEAST_ROWS = 28


#: Sales that are searched together, so that arrays stay small whatever the number of series.
TOGETHER = 32_768


def stretch_starts(sales: np.ndarray, least: int = LEAST_ROWS) -> list[int]:
    """First rows of the best stretches of one series; see all_stretch_starts."""
    return all_stretch_starts([sales], least)[0]


def all_stretch_starts(series: list[np.ndarray], least: int = LEAST_ROWS) -> list[list[int]]:
    """Per series: first rows of the stretches whose squared errors plus penalty for each break are smallest.

    The penalty is 3 v ln(n), v being half the mean squared step of log sales. Of equally good divisions
    the one with fewest stretches counts, then the one with the earliest breaks. Series of similar length
    are searched together, which takes far fewer steps than one by one.
    """
    found = [[0] for _ in series]
    searched = []
    for at, sales in enumerate(series):
        if len(sales) >= 2 * least:
            y = np.log1p(sales)
            penalty = 1.5 * np.mean(np.diff(y) ** 2) * np.log(len(y))
            if 0 < penalty < np.inf:
                searched.append((len(y), at, y - y.mean(), penalty))
    searched.sort(key=lambda s: s[:2])
    while searched:
        group = searched[-max(1, TOGETHER // searched[-1][0]) :]
        del searched[-len(group) :]
        for (_, at, _, _), starts in zip(group, _search([y for _, _, y, _ in group], np.array([p for *_, p in group]), least)):
            found[at] = starts
    return found


def _search(series: list[np.ndarray], penalty: np.ndarray, least: int) -> list[list[int]]:
    """Starts of the best stretches of centred series.

    ``best[:, i]`` is the cost of the rows from i on, so the search runs backwards. The series end together:
    the zeros before shorter ones are never part of what lies behind them.
    """
    n = max(map(len, series))
    y = np.stack([np.append(np.zeros(n - len(s)), s) for s in series])
    total, square = (np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0))) for v in (y, y * y))
    best, rank = np.full((len(y), n + 1), np.inf), np.zeros((len(y), n + 1), int)
    breaks, following = np.zeros_like(rank), np.zeros_like(rank)
    best[:, n] = -penalty
    rank[:, n] = n
    lines = np.arange(len(y))
    for i in range(n - least, -1, -1):
        # Ends between n - least and n would leave too short a stretch: their cost is infinite.
        ends = slice(i + least, n + 1)
        gap = total[:, ends] - total[:, i, None]
        cost = square[:, ends] - square[:, i, None] - gap**2 / np.arange(least, n + 1 - i) + penalty[:, None] + best[:, ends]
        least_cost = cost.min(axis=1)
        close = np.where(cost <= least_cost[:, None] + 1e-9, rank[:, ends], np.iinfo(int).max)
        end = i + least + close.argmin(axis=1)
        best[:, i], following[:, i] = least_cost, end
        breaks[:, i] = breaks[lines, end] + (end < n)
        rank[:, i] = (breaks[:, i] + 1) * (n + 1) + i  # fewest breaks first, then the earliest
    found = []
    for line, own in enumerate(series):
        first, starts = n - len(own), []
        at = first
        while at < n:
            starts.append(at - first)
            at = int(following[line, at])
        found.append(starts)
    return found


def demand_breaks(clean: DataFrame) -> DataFrame:
    """One row per stretch of each series: its number, first and last day, rows and mean sales.

    Series have at most one row a day, so the longest fits one value; each is divided on its own.
    """

    @F.pandas_udf("array<int>")
    def starts(series: pd.Series) -> pd.Series:
        return pd.Series(all_stretch_starts([np.asarray(s, float) for s in series]))

    rows = F.sort_array(F.collect_list(F.struct("date", "unit_sales")))
    series = clean.where("unit_sales IS NOT NULL").groupBy(*schemas.SERIES_KEY).agg(rows.alias("rows"))
    divided = series.withColumn("starts", starts(F.col("rows.unit_sales")))
    parts = divided.select("*", F.posexplode("starts").alias("at", "start"))
    end = F.coalesce(F.get("starts", F.col("at") + 1), F.size("rows"))
    parts = parts.select(*schemas.SERIES_KEY, "at", F.slice("rows", F.col("start") + 1, end - F.col("start")).alias("own"))
    total = F.aggregate("own", F.lit(0.0), lambda done, r: done + r["unit_sales"])
    return parts.select(
        *schemas.SERIES_KEY,
        (F.col("at") + 1).alias("stretch"),
        F.col("own")[0]["date"].alias("first_day"),
        F.element_at("own", -1)["date"].alias("last_day"),
        F.size("own").cast("bigint").alias("rows"),
        (total / F.size("own")).alias("mean_sales"),
    )
