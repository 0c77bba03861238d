"""Parsing of the feed's promotion flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of the promotion flag, after trimming white space and lower-casing.
PROMO_TRUE = ["true", "1", "1.0"]
PROMO_FALSE = ["false", "0", "0.0"]

# Characters trimmed from both ends of the flag: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\v"


def normalized_flag(raw: Column) -> Column:
    """The flag text with surrounding white space removed and letters lower-cased."""
    return F.lower(F.btrim(raw, F.lit(WHITE_SPACE)))


def promo_flag(raw: Column) -> Column:
    """1 for a true spelling, 0 for a false one, an empty string or null; NULL when unreadable."""
    text = normalized_flag(raw)
    return (
        # The usual spellings are told without trimming and lower-casing each row's text.
        F.when(raw.isNull() | raw.isin("False", *PROMO_FALSE), F.lit(0))
        .when(raw.isin("True", *PROMO_TRUE), F.lit(1))
        .when(text == "", F.lit(0))
        .when(text.isin(PROMO_TRUE), F.lit(1))
        .when(text.isin(PROMO_FALSE), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def promo_unreadable(raw: Column) -> Column:
    """True when the flag is present and not empty but is none of the known spellings."""
    text = normalized_flag(raw)
    return raw.isNotNull() & (text != "") & ~text.isin(PROMO_TRUE + PROMO_FALSE)


def promo_missing(raw: Column) -> Column:
    """True when the flag was not recorded: null or only white space."""
    return raw.isNull() | (normalized_flag(raw) == "")
