"""Column expressions shared by the jobs."""

from shelfcast.functions.calendar import CALENDAR_FIELDS, calendar_columns
from shelfcast.functions.flags import promo_flag, promo_missing, promo_unreadable
from shelfcast.functions.histogram import equal_width_histogram
from shelfcast.functions.numbers import one_decimal_from_hundredths, safe_ratio

__all__ = [
    "CALENDAR_FIELDS",
    "calendar_columns",
    "equal_width_histogram",
    "one_decimal_from_hundredths",
    "promo_flag",
    "promo_missing",
    "promo_unreadable",
    "safe_ratio",
]
