"""Join helpers for lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_join(fact: DataFrame, per_date: DataFrame, how: str = "left") -> DataFrame:
    """Join a lookup with at most one row per calendar date on ``date``, broadcasting it.

    Such a lookup is bounded by the number of days covered (under 40,000 for a century), not by
    the data volume. Other lookups are joined without a hint: Spark broadcasts them by their
    measured size and splits skewed keys otherwise.
    """
    return fact.join(F.broadcast(per_date), on=["date"], how=how)
