"""Equal-width histograms over the observed range of a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_index(v: Column, lo: float, width: float, bins: int) -> Column:
    """Bin of ``v`` such that ``lo + i*width <= v < lo + (i+1)*width``, the top edge in the last bin.

    The quotient ``(v - lo) / width`` can land one bin off at an edge because of rounding, so
    the candidate is checked against the same edge expressions that label the bins.
    """
    lo_c, w_c = F.lit(lo), F.lit(width)
    guess = F.floor((v - lo_c) / w_c)
    exact = (
        F.when(v < lo_c + guess * w_c, guess - 1)
        .when(v >= lo_c + (guess + 1) * w_c, guess + 1)
        .otherwise(guess)
    )
    return F.least(F.greatest(exact, F.lit(0)), F.lit(bins - 1)).cast("int")


def equal_width_histogram(values: DataFrame, column: str, bins: int, count_name: str) -> DataFrame:
    """Count ``values[column]`` (nulls ignored) in ``bins`` equal bins over its observed range.

    A zero-width range is widened by 0.5 on each side. Empty bins are kept. With no values there
    is no range and the result has no rows. Only the two range ends reach the driver.
    """
    present = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    lo, hi = present.agg(F.min("v"), F.max("v")).first()
    spark = values.sparkSession
    if lo is None:
        return spark.createDataFrame([], f"bin int, lower double, upper double, {count_name} bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = present.groupBy(bin_index(F.col("v"), lo, width, bins).alias("bin")).agg(F.count("*").alias("n"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("lower"),
            (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(width)).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias(count_name),
        )
        .orderBy("bin")
    )
