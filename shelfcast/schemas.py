"""Declared schemas of the raw tables and the column lists of the main derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw sales feed; onpromotion stays text because the feed spells the flag many ways.
SALES_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("item_nbr", T.LongType()),
        T.StructField("unit_sales", T.DoubleType()),
        T.StructField("onpromotion", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_nbr", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("item_nbr", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("class", T.IntegerType()),
        T.StructField("perishable", T.IntegerType()),
    ]
)

STORE_TRAFFIC = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("transactions", T.LongType()),
    ]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("locale_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("transferred", T.BooleanType()),
    ]
)

OIL_PRICES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("dcoilwtico", T.DoubleType()),
    ]
)

# Columns every sales feed must carry (after renaming 'sales' to 'unit_sales').
REQUIRED_SALES_COLUMNS = ["date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]

CLEAN_SALES_COLUMNS = ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]

SERIES_KEY = ["store_nbr", "item_nbr"]
ROW_KEY = ["date", "store_nbr", "item_nbr"]
SEGMENT_KEY = ["family", "cluster"]

HOLIDAY_FLAGS = ["is_national_holiday", "is_local_holiday", "is_transferred", "is_bridge"]

ENRICHED_COLUMNS = [
    "date",
    "store_nbr",
    "item_nbr",
    "unit_sales",
    "onpromotion",
    "city",
    "state",
    "type",
    "cluster",
    "family",
    "perishable",
    *HOLIDAY_FLAGS,
    "transactions",
    "oil_price",
]

# Text columns that receive integer codes, and the code column each one gets.
CATEGORICAL_COLUMNS = ["family", "city", "state", "type"]

# Model features in order; the optional ones are used when the feature table has them.
CORE_FEATURES = [
    "day_of_week",
    "month",
    "year",
    "week_of_year",
    "is_weekend",
    "day_of_month",
    "quarter",
    "lag_1",
    "lag_7",
    "lag_14",
    "lag_28",
    "rolling_mean_7",
    "rolling_mean_28",
    "rolling_std_7",
    "onpromotion",
    "promo_lag_7",
    "is_national_holiday",
    "is_local_holiday",
    "store_nbr",
    "cluster",
    "family_code",
]
OPTIONAL_FEATURES = ["transactions", "oil_price", "perishable"]
TARGET = "unit_sales"
