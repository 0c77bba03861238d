"""Ranges around demand forecasts, taken from the errors that the same model made on earlier weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.forecasting import VAL_WEEKS, prepare_model_input, ridge_forecast, split_cutoff

#: Past errors that a band of forecasts needs to have quantiles of its own.
LEAST_ERRORS = 20
_BANDS = 64


def band(prediction: Column) -> Column:
    """Forecasts of similar size share a band: k from 2^k - 1 on, below 2^(k+1) - 1."""
    return F.length(F.bin(F.floor(prediction + 1))) - 1


def earlier_errors(feature_table: DataFrame, val_weeks: int = VAL_WEEKS) -> DataFrame:
    """(prediction, error) of the ridge model on the period before the validation weeks, fitted on what came before it."""
    start, end = split_cutoff(feature_table, 2 * val_weeks), split_cutoff(feature_table, val_weeks)
    rows = feature_table.where(F.col("date") <= F.lit(end)).withColumn("split", F.when(F.col("date") <= F.lit(start), "train").otherwise("validation"))
    if rows.where("split = 'train' AND unit_sales IS NOT NULL").isEmpty():
        return feature_table.sparkSession.createDataFrame([], "prediction double, error double")
    past = ridge_forecast(prepare_model_input(rows))
    return past.where("actual IS NOT NULL").select("prediction", (F.col("actual") - F.col("prediction")).alias("error"))


def with_intervals(forecasts: DataFrame, errors: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Add lower and upper: the forecast plus these quantiles of its band's past errors, not below 0.

    Quantiles come from mergeable sketches, so no error is sorted or moved. Bands with fewer than
    LEAST_ERRORS errors use the nearest lower band that has them, failing that all errors; without any
    error the range is null.
    """
    sketch = F.percentile_approx("error", [low, high], 10_000).alias("limits")
    by_band = errors.groupBy(band(F.col("prediction")).alias("band")).agg(F.count("*").alias("n"), sketch)
    own = {r["band"]: r["limits"] for r in by_band.where(F.col("n") >= LEAST_ERRORS).collect()}  # one row a band
    limits, current = [], errors.agg(sketch).first()["limits"] or [None, None]
    for k in range(_BANDS):
        current = own.get(k, current)
        limits.append(F.array(*(F.lit(x).cast("double") for x in current)))
    add = lambda side: F.col("prediction") + F.get(F.get(F.array(*limits), band(F.col("prediction"))), F.lit(side))
    clipped = lambda value: F.when(value.isNotNull(), F.greatest(value, F.lit(0.0)))
    return forecasts.select(*schemas.ROW_KEY, "actual", "prediction", clipped(add(0)).alias("lower"), clipped(add(1)).alias("upper"))
