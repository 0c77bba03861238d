"""Time-series and categorical features of the enriched sales table.

A series is one (store_nbr, item_nbr) ordered by date. Lags and rolling statistics count
*rows*, not days: days without a sale have no row and are not filled. All window columns share
one window specification, so the plan has a single exchange on the series key and a single
sort; a series has at most one row per day, so no partition grows with the data volume.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.calendar import calendar_columns
from shelfcast.session import work_root

KEY = schemas.ROW_KEY
LAGS = (1, 7, 14, 28)
WEEK = range(7, 0, -1)  # how many rows back, the earliest first
SERIES_FEATURES = [*(f"lag_{k}" for k in LAGS), "rolling_mean_7", "rolling_mean_28", "rolling_std_7", "promo_lag_7"]


def series_window() -> Window:
    return Window.partitionBy(*schemas.SERIES_KEY).orderBy("date")


def calendar_features(enriched: DataFrame) -> DataFrame:
    """Key plus day_of_week (Monday 0), month, year, ISO week, is_weekend, day_of_month, quarter."""
    return enriched.select(*KEY, *calendar_columns(F.col("date")))


def lag_columns(sales: str = "unit_sales") -> list[Column]:
    w = series_window()
    return [F.coalesce(F.lag(sales, k).over(w), F.lit(0.0)).alias(f"lag_{k}") for k in LAGS]


def recent_promo_column(flag: str = "onpromotion") -> Column:
    w = series_window()
    return F.coalesce(F.greatest(*[F.lag(flag, k).over(w) for k in WEEK]), F.lit(0)).cast("int").alias("promo_lag_7")


def _total(values: Iterable[Column]) -> Column:
    return reduce(add, [F.coalesce(v, F.lit(0.0)) for v in values])


def with_rolling_features(sales: DataFrame) -> DataFrame:
    """Add rolling_mean_7, rolling_mean_28 and rolling_std_7 of the sales in the rows before each row (0 if too few).

    Spark adds up every sliding frame anew for every row. So only the longest mean has one; for the others each row
    looks up the seven rows before it once.
    """
    w = series_window()
    names = [f"_sales_{k}" for k in WEEK]
    week = [F.col(c) for c in names]
    month = F.coalesce(F.avg("unit_sales").over(w.rowsBetween(-28, -1)), F.lit(0.0))
    rows = sales.select("*", month.alias("rolling_mean_28"), *[F.lag("unit_sales", k).over(w).alias(c) for k, c in zip(WEEK, names)])
    # Differences from one of the values keep their digits, and are exactly 0 if sales never vary.
    gaps = [v - F.coalesce(*week) for v in week]
    rows = rows.select(
        *sales.columns,
        "rolling_mean_28",
        _total(week).alias("_total"),
        _total(F.when(v.isNotNull(), 1.0) for v in week).alias("_known"),
        _total(gaps).alias("_gaps"),
        _total(g * g for g in gaps).alias("_squares"),
    )
    variance = (F.col("_squares") - F.col("_gaps") * F.col("_gaps") / F.col("_known")) / (F.col("_known") - 1)
    return rows.select(
        *sales.columns,
        F.coalesce(F.try_divide("_total", "_known"), F.lit(0.0)).alias("rolling_mean_7"),
        "rolling_mean_28",
        F.when(F.col("_known") > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).otherwise(0.0).alias("rolling_std_7"),
    )


def lag_features(enriched: DataFrame) -> DataFrame:
    """Key plus unit_sales of the 1st, 7th, 14th and 28th earlier row of the series (0 if none or null)."""
    return enriched.select(*KEY, *lag_columns())


def rolling_means(enriched: DataFrame) -> DataFrame:
    """Key plus the mean of non-null sales over the previous 7 and 28 rows of the series (0 if none)."""
    return with_rolling_features(enriched.select(*KEY, "unit_sales")).select(*KEY, "rolling_mean_7", "rolling_mean_28")


def rolling_std(enriched: DataFrame) -> DataFrame:
    """Key plus the sample deviation of sales over the previous 7 rows (0 below two values)."""
    return with_rolling_features(enriched.select(*KEY, "unit_sales")).select(*KEY, "rolling_std_7")


def recent_promo(enriched: DataFrame) -> DataFrame:
    """Key plus 1 when any of the previous 7 rows of the series was promoted."""
    return enriched.select(*KEY, recent_promo_column())


def category_codes(enriched: DataFrame, columns: list[str] = schemas.CATEGORICAL_COLUMNS) -> DataFrame:
    """Dictionary (column, value, code): distinct non-null values numbered from 0 in code-point order.

    One pass collects the distinct values of all columns; the dictionary is as large as the
    number of distinct labels, not the number of rows.
    """
    labels = enriched.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("e")
    ).select("e.column", "e.value")
    distinct = labels.where(F.col("value").isNotNull()).distinct()
    numbering = Window.partitionBy("column").orderBy("value")
    return distinct.select("column", "value", (F.row_number().over(numbering) - 1).cast("int").alias("code"))


def fit_category_codes(enriched: DataFrame) -> DataFrame:
    """Build the code dictionary once and write it to the checkpoint folder.

    Fitting once means training and scoring rows share the same codes; the written copy cuts
    the lineage back to the fact table, so the joins below read a small table.
    """
    work_root(enriched.sparkSession)
    return category_codes(enriched).checkpoint(eager=True)


def attach_codes(
    df: DataFrame, codes: DataFrame, columns: list[str] = schemas.CATEGORICAL_COLUMNS
) -> DataFrame:
    """Add ``<column>_code`` for each column from a fitted dictionary; null or unseen values get -1."""
    out = df
    for c in columns:
        lookup = codes.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        out = out.join(lookup, on=[c], how="left")
    return out.select(
        *df.columns, *[F.coalesce(F.col(f"{c}_code"), F.lit(-1)).cast("int").alias(f"{c}_code") for c in columns]
    )


def encode_categoricals(enriched: DataFrame) -> DataFrame:
    """Key, the four labels as stored and their codes (family_code, city_code, state_code, type_code)."""
    cols = schemas.CATEGORICAL_COLUMNS
    return attach_codes(enriched.select(*KEY, *cols), fit_category_codes(enriched))


def with_series_features(sales: DataFrame) -> DataFrame:
    """Add the lag, rolling and recent-promotion columns, which only need the sales themselves.

    All rows move to the task of their series here, so this is best done before lookups widen them.
    """
    return with_rolling_features(sales.select("*", *lag_columns(), recent_promo_column())).select(*sales.columns, *SERIES_FEATURES)


def build_feature_table(
    enriched: DataFrame, codes: DataFrame | None = None, labels: list[str] = schemas.CATEGORICAL_COLUMNS
) -> DataFrame:
    """Every enriched row with calendar, lag, rolling, recent-promotion and code columns.

    ``codes`` is a fitted dictionary (:func:`fit_category_codes`); by default it is fitted on
    ``enriched`` itself. Columns that :func:`with_series_features` has added before are kept.
    ``labels`` are the text columns that get codes.
    """
    rows = enriched if set(SERIES_FEATURES) <= set(enriched.columns) else with_series_features(enriched)
    own = [c for c in enriched.columns if c not in SERIES_FEATURES]
    table = rows.select(*own, *calendar_columns(F.col("date")), *SERIES_FEATURES)
    return attach_codes(table, codes if codes is not None else fit_category_codes(enriched), labels)


def model_columns(feature_table: DataFrame) -> DataFrame:
    """What the forecasters read of a feature table: key, target, model features and the split if present."""
    names = [*KEY, schemas.TARGET, *select_features(feature_table.columns), *(c for c in feature_table.columns if c == "split")]
    return feature_table.select(*dict.fromkeys(names))


def select_features(columns: list[str]) -> list[str]:
    """Model features in order: the core list, then transactions, oil_price and perishable when present."""
    return list(schemas.CORE_FEATURES) + [c for c in schemas.OPTIONAL_FEATURES if c in columns]


def feature_list(feature_table: DataFrame) -> DataFrame:
    """The feature list of a feature table as (position, feature), positions from 1."""
    names = select_features(feature_table.columns)
    spark = feature_table.sparkSession
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, feature string")


def feature_array(features: list[str], fill_nulls: bool) -> Column:
    values = [F.col(f).cast("double") for f in features]
    if fill_nulls:
        values = [F.coalesce(v, F.lit(0.0)) for v in values]
    return F.array(*values)


def feature_matrix(feature_table: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Rows whose listed features and target are all present: key, features (doubles in order), label."""
    features = features or select_features(feature_table.columns)
    complete = feature_table.na.drop(subset=[*features, schemas.TARGET])
    return complete.select(*KEY, feature_array(features, fill_nulls=False).alias("features"), F.col(schemas.TARGET).alias("label"))
