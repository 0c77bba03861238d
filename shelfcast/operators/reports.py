"""Report tables: the data behind the exploration charts and the model, elasticity and pricing reports.

Each report is one aggregate over the enriched or result table. The exact sales median narrows
a value band before ranking (see :mod:`shelfcast.operators.quantiles`); quartiles of the
segment table, which has one row per segment, use Spark's exact percentile. The ``*_approx``
variants use ``approx_count_distinct`` and ``percentile_approx``, whose memory per group is
fixed, for very large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_columns
from shelfcast.functions.histogram import equal_width_histogram
from shelfcast.functions.numbers import safe_ratio
from shelfcast.operators.quantiles import exact_median

SALES_CLIP = (0.0, 100.0)
SALES_BINS = 60
ELASTICITY_BINS = 40

PROMO_LABELS = {0: "No promotion", 1: "On promotion"}
HOLIDAY_LABELS = {0: "Regular day", 1: "National holiday"}


def _profile(enriched: DataFrame, stores, items) -> DataFrame:
    return enriched.agg(
        F.count("*").alias("rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        stores.alias("stores"),
        items.alias("items"),
        F.avg(F.col("onpromotion").cast("double")).alias("promo_rate"),
        safe_ratio(F.count_if(F.col("unit_sales") == 0).cast("double"), F.count("*")).alias("zero_sales_share"),
    )


def dataset_profile(enriched: DataFrame) -> DataFrame:
    """Rows, date range, exact distinct stores and items, promotion rate, share of zero-sale rows."""
    return _profile(enriched, F.count_distinct("store_nbr"), F.count_distinct("item_nbr"))


def dataset_profile_approx(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`dataset_profile` with HyperLogLog++ distinct counts (relative error ``rsd``)."""
    return _profile(
        enriched,
        F.greatest(F.approx_count_distinct("store_nbr", rsd), F.lit(1)).cast("bigint"),
        F.greatest(F.approx_count_distinct("item_nbr", rsd), F.lit(1)).cast("bigint"),
    )


def sales_histogram(enriched: DataFrame, bins: int = SALES_BINS, clip: tuple[float, float] = SALES_CLIP) -> DataFrame:
    """Unit sales clipped to [0, 100] in equal bins over the observed clipped range."""
    lo, hi = clip
    sales = F.col("unit_sales")
    # greatest/least skip nulls, so a null sale would otherwise be clipped to the lower bound.
    clipped = enriched.select(F.when(sales.isNotNull(), F.least(F.greatest(sales, F.lit(lo)), F.lit(hi))).alias("v"))
    return equal_width_histogram(clipped, "v", bins, "rows")


def log_sales_histogram(enriched: DataFrame, bins: int = SALES_BINS) -> DataFrame:
    """ln(1 + unit sales) in equal bins over its observed range."""
    return equal_width_histogram(enriched.select(F.log1p("unit_sales").alias("v")), "v", bins, "rows")


def sales_skewness(enriched: DataFrame) -> DataFrame:
    """n and the bias-corrected sample skewness of unit sales (null below 3 values or with no spread)."""
    v = F.col("unit_sales")
    stats = enriched.where(v.isNotNull()).agg(
        F.count("*").alias("n"), F.var_pop(v).alias("m2"), F.skewness(v).alias("g1")
    )
    n = F.col("n").cast("double")
    corrected = F.sqrt(n * (n - 1)) / (n - 2) * F.col("g1")
    return stats.select(
        "n", F.when((F.col("n") < 3) | (F.col("m2") == 0) | F.col("m2").isNull(), None).otherwise(corrected).alias("skewness")
    )


def daily_trend(enriched: DataFrame) -> DataFrame:
    """Per date: total sales (0 when all are null), promotion rate and row count."""
    return (
        enriched.groupBy("date")
        .agg(
            F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("total_sales"),
            F.avg(F.col("onpromotion").cast("double")).alias("promo_rate"),
            F.count("*").alias("rows"),
        )
        .orderBy("date")
    )


def _mean_by(enriched: DataFrame, key) -> DataFrame:
    """Mean and count of the non-null unit sales per group of all rows."""
    return enriched.groupBy(key).agg(F.avg("unit_sales").alias("mean_sales"), F.count("unit_sales").alias("rows"))


def weekday_seasonality(enriched: DataFrame) -> DataFrame:
    """Mean non-null unit sales per day of week (Monday 0)."""
    day = calendar_columns(F.col("date"))[0]
    return _mean_by(enriched, day).orderBy("day_of_week")


def month_seasonality(enriched: DataFrame) -> DataFrame:
    """Mean non-null unit sales per month of the year."""
    return _mean_by(enriched, F.month("date").alias("month")).orderBy("month")


def _label(col: str, labels: dict[int, str]):
    expr = None
    for value, text in labels.items():
        expr = (F.when(F.col(col) == value, F.lit(text))) if expr is None else expr.when(F.col(col) == value, F.lit(text))
    return expr


def promo_effect(enriched: DataFrame) -> DataFrame:
    """Per promotion flag: mean, exact median and count of non-null unit sales.

    The median is found by :func:`shelfcast.operators.quantiles.exact_median`, which never holds
    a whole group in one task.
    """
    sales = enriched.where(F.col("unit_sales").isNotNull()).select("onpromotion", "unit_sales")
    stats = sales.groupBy("onpromotion").agg(F.avg("unit_sales").alias("mean_sales"), F.count("*").alias("rows"))
    medians = exact_median(sales, "onpromotion", "unit_sales").withColumnRenamed("median", "median_sales")
    return _labelled(stats.join(F.broadcast(medians), "onpromotion", "left"))


def promo_effect_approx(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`promo_effect` with an approximate median (rank error at most rows/accuracy)."""
    stats = (
        enriched.where(F.col("unit_sales").isNotNull())
        .groupBy("onpromotion")
        .agg(
            F.avg("unit_sales").alias("mean_sales"),
            F.percentile_approx("unit_sales", 0.5, accuracy).cast("double").alias("median_sales"),
            F.count("*").alias("rows"),
        )
    )
    return _labelled(stats)


def _labelled(stats: DataFrame) -> DataFrame:
    return stats.select("onpromotion", _label("onpromotion", PROMO_LABELS).alias("label"), "mean_sales", "median_sales", "rows")


def promo_lift(effect: DataFrame) -> DataFrame:
    """(mean on promotion / mean without - 1) x 100; null when a group is absent or the base is 0."""
    row = effect.agg(
        F.max(F.when(F.col("onpromotion") == 1, F.col("mean_sales"))).alias("on"),
        F.max(F.when(F.col("onpromotion") == 0, F.col("mean_sales"))).alias("off"),
    )
    return row.select((safe_ratio(F.col("on"), F.col("off")) - F.lit(1.0)).alias("r")).select(
        (F.col("r") * F.lit(100.0)).alias("promo_lift_pct")
    )


def holiday_effect(enriched: DataFrame) -> DataFrame:
    """Mean non-null unit sales on national holidays and on other days."""
    stats = _mean_by(enriched.where(F.col("unit_sales").isNotNull()), "is_national_holiday")
    return stats.select(
        "is_national_holiday", _label("is_national_holiday", HOLIDAY_LABELS).alias("label"), "mean_sales", "rows"
    )


def elasticity_summary(elasticities: DataFrame) -> DataFrame:
    """Count, positive and negative counts, mean, sample deviation, min, quartiles and max."""
    e = F.col("elasticity")
    return elasticities.agg(
        F.count("*").alias("segments"),
        F.count_if(e > 0).alias("positive"),
        F.count_if(e < 0).alias("negative"),
        F.avg(e).alias("mean"),
        F.stddev_samp(e).alias("std"),
        F.min(e).alias("min"),
        F.percentile(e, 0.25).alias("q25"),
        F.percentile(e, 0.5).alias("median"),
        F.percentile(e, 0.75).alias("q75"),
        F.max(e).alias("max"),
    )


def elasticity_histogram(elasticities: DataFrame, bins: int = ELASTICITY_BINS) -> DataFrame:
    """Segment elasticities in equal bins over their observed range."""
    return equal_width_histogram(elasticities, "elasticity", bins, "segments")


def elasticity_by_family(elasticities: DataFrame) -> DataFrame:
    """Unweighted mean elasticity per family (exact text), ranked most responsive first."""
    means = elasticities.groupBy("family").agg(F.avg("elasticity").alias("mean_elasticity"), F.count("*").alias("segments"))
    order = Window.orderBy(F.col("mean_elasticity").desc(), F.col("family").asc())
    return means.select(F.row_number().over(order).cast("int").alias("rank"), "family", "mean_elasticity", "segments")


def _ranked_segments(elasticities: DataFrame, k: int, lowest: bool) -> DataFrame:
    if lowest:
        pick = Window.orderBy(F.col("elasticity").asc(), F.col("family").desc(), F.col("cluster").desc())
    else:
        pick = Window.orderBy(F.col("elasticity").desc(), F.col("family").asc(), F.col("cluster").asc())
    chosen = elasticities.withColumn("_pick", F.row_number().over(pick)).where(F.col("_pick") <= k)
    show = Window.orderBy(F.col("elasticity").desc(), F.col("family").asc(), F.col("cluster").asc())
    return chosen.select(
        F.row_number().over(show).cast("int").alias("rank"), "family", "cluster", "elasticity", "r_squared", "n_obs"
    )


def most_elastic_segments(elasticities: DataFrame, k: int = 10) -> DataFrame:
    """The k segments with the highest elasticity (ties by family, cluster), ranked from 1."""
    return _ranked_segments(elasticities, k, lowest=False)


def least_elastic_segments(elasticities: DataFrame, k: int = 5) -> DataFrame:
    """The k segments with the lowest elasticity, ranked from the highest among them."""
    return _ranked_segments(elasticities, k, lowest=True)


def promo_calendar(daily: DataFrame) -> DataFrame:
    """Per family and calendar month: days with a segment row, share of them with any promotion,
    and the mean promotion rate, to see whether promotions cluster in one season."""
    return (
        daily.groupBy("family", F.month("date").alias("month"))
        .agg(
            F.count("*").alias("segment_days"),
            safe_ratio(F.count_if(F.col("promo_rate") > 0).cast("double"), F.count("*")).alias("promo_day_share"),
            F.avg("promo_rate").alias("mean_promo_rate"),
        )
        .orderBy("family", "month")
    )


def promo_overlap(daily: DataFrame) -> DataFrame:
    """Per date and family: clusters with a segment row, and how many of them promote.

    Where many clusters promote at once, their estimated responses rest on the same days.
    """
    return daily.groupBy("date", "family").agg(
        F.count("*").alias("clusters"), F.count_if(F.col("promo_rate") > 0).alias("promo_clusters")
    )


def series_profile(enriched: DataFrame) -> DataFrame:
    """Per store-item series: rows, first and last date, mean non-null sales and promoted share.

    Series are sparse and of very different lengths; this shows which series carry enough rows
    for lag and rolling features.
    """
    return enriched.groupBy("store_nbr", "item_nbr").agg(
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("unit_sales").alias("mean_sales"),
        F.avg(F.col("onpromotion").cast("double")).alias("promo_share"),
    )


def store_opening_effect(enriched: DataFrame, first_days: int = 28) -> DataFrame:
    """Per store: first sales date, whether it falls after the first date of the whole table
    (the store opened during the period), and the mean daily sales over its first
    ``first_days`` days against the mean daily sales afterwards.

    Daily store totals are aggregated first (one row per store and day), so the comparison runs
    on a calendar-sized table.
    """
    daily = enriched.groupBy("store_nbr", "date").agg(F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("sales"))
    first = daily.groupBy("store_nbr").agg(F.min("date").alias("first_date"))
    start = enriched.agg(F.min("date")).first()[0]
    dated = daily.join(F.broadcast(first), "store_nbr")
    early = F.datediff(F.col("date"), F.col("first_date")) < first_days
    stats = dated.groupBy("store_nbr", "first_date").agg(
        F.avg(F.when(early, F.col("sales"))).alias("opening_daily_sales"),
        F.avg(F.when(~early, F.col("sales"))).alias("later_daily_sales"),
        F.count_if(early).alias("opening_days"),
        F.count_if(~early).alias("later_days"),
    )
    return stats.select(
        "store_nbr",
        "first_date",
        (F.col("first_date") > F.lit(start)).alias("opened_in_period"),
        "opening_days",
        "opening_daily_sales",
        "later_days",
        "later_daily_sales",
        safe_ratio(F.col("opening_daily_sales"), F.col("later_daily_sales")).alias("opening_ratio"),
    )
