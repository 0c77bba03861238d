"""Number rounding and formatting used by the pricing report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal_from_hundredths(value: Column, scale: int) -> Column:
    """Format ``value`` with exactly one decimal, rounding half away from zero.

    ``value * scale`` must be a whole number of hundredths (for instance a 2-place percentage
    with ``scale`` 100). Working on whole hundredths avoids the binary representation of
    halves such as 0.35, so the text is the decimal rounding of the stored value. A negative
    value keeps its minus sign, even when it rounds to zero.
    """
    hundredths = F.round(value * F.lit(scale)).cast("bigint")
    tenths = F.floor((F.abs(hundredths) + F.lit(5)) / F.lit(10)).cast("bigint")
    sign = F.when(hundredths < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.floor(tenths / 10).cast("bigint").cast("string"), F.lit("."), (tenths % 10).cast("string"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))
