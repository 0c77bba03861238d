"""Calendar fields of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date: Column) -> list[Column]:
    """day_of_week (Monday 0), month, year, ISO week_of_year, is_weekend, day_of_month, quarter."""
    dow = F.weekday(date)
    return [
        dow.cast("int").alias("day_of_week"),
        F.month(date).alias("month"),
        F.year(date).alias("year"),
        F.weekofyear(date).alias("week_of_year"),
        F.when(dow >= 5, 1).otherwise(0).alias("is_weekend"),
        F.dayofmonth(date).alias("day_of_month"),
        F.quarter(date).alias("quarter"),
    ]


CALENDAR_FIELDS = ["day_of_week", "month", "year", "week_of_year", "is_weekend", "day_of_month", "quarter"]
