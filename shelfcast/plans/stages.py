"""The staged jobs: load and enrich, features, models, elasticity, pricing, and the reports.

Stages hand over through saved Parquet tables, as separate runs would. Reading a saved table
back also cuts the lineage, so a lost executor only recomputes work since the last save.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import clean_sales, quarantine_bad_sales, readable_sales
from shelfcast.operators.enrichment import enrich_sales
from shelfcast.operators.features import build_feature_table, fit_category_codes, model_columns
from shelfcast.operators.forecasting import compare_models, model_vs_baseline, top_features, with_split
from shelfcast.operators.pricing import pricing_recommendations, pricing_summary, top_revenue_segments
from shelfcast.operators.promotions import daily_promo, segment_elasticity
from shelfcast.operators.reports import elasticity_summary, least_elastic_segments, most_elastic_segments
from shelfcast.session import run_folder
from shelfcast.sources.readers import TABLE_FILES, RawTables, read_tables, table_path
from shelfcast.sources.storage import input_fingerprint, is_complete, read_table, write_complete_table, write_table

# Names of the saved tables inside a run's output folder.
ENRICHED = "enriched"
QUARANTINE = "quarantine"
MODEL_RESULTS = "model_results"
FEATURE_IMPORTANCES = "feature_importances"
ELASTICITY = "elasticity"
RECOMMENDATIONS = "recommendations"


def _out(folder: str, name: str) -> str:
    return os.path.join(folder, name)


def load_and_enrich(t: RawTables, enriched_path: str, quarantine_path: str, fingerprint: str = "") -> DataFrame:
    """Stage one: clean the feed, set unreadable rows aside, enrich, save; returns the saved rows.

    Reading the tables has already validated the required sales columns, so a bad feed fails
    before anything is written. The enriched table replaces any previous one.
    """
    enriched = enrich_sales(
        clean_sales(t.sales),
        t.stores,
        t.products,
        t.holidays,
        t.traffic,
        t.oil,
        sales_dates=readable_sales(t.sales).select("date"),
    )
    write_table(quarantine_bad_sales(t.sales), quarantine_path)
    write_complete_table(enriched, enriched_path, fingerprint)
    return t.sales.sparkSession.read.parquet(enriched_path)


def input_paths(folder: str, fmt: str = "parquet") -> list[str]:
    return [table_path(folder, name, fmt) for name in TABLE_FILES]


def cached_enriched(
    spark: SparkSession,
    input_folder: str,
    saved_path: str,
    refresh: bool = False,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """The enriched table, reused from ``saved_path`` when complete and built from the same inputs.

    A table left partial by a stopped run, built from other inputs or options, or a ``refresh``
    request causes a rebuild that replaces it.
    """
    fingerprint = input_fingerprint(spark, input_paths(input_folder, fmt), {"format": fmt, **(options or {})})
    if not refresh and is_complete(spark, saved_path, fingerprint):
        return spark.read.parquet(saved_path)
    t = read_tables(spark, input_folder, fmt)
    return load_and_enrich(t, saved_path, saved_path.rstrip("/") + "_" + QUARANTINE, fingerprint)


def feature_stage(enriched: DataFrame, val_weeks: int = 8) -> DataFrame:
    """Stage two and three: the feature table of a saved enriched table, with its split column.

    Only the columns that the model stage reads are built. The table is written to the work folder
    once, since that stage reads it several times.
    """
    codes = fit_category_codes(enriched)
    split = model_columns(with_split(build_feature_table(enriched.drop("city", "state", "type"), codes, ["family"]), val_weeks, enriched))
    path = run_folder(enriched.sparkSession, "model_input")
    write_table(split, path)
    return enriched.sparkSession.read.parquet(path)


def model_stage(split_table: DataFrame, out_folder: str, cap: int = 500_000, seed: int = 42) -> DataFrame:
    """Stage four: fit and score the three models; save metrics and importances; return the metrics."""
    comparison = compare_models(split_table, cap=cap, seed=seed)
    spark = split_table.sparkSession
    write_table(comparison.results, _out(out_folder, MODEL_RESULTS))
    write_table(comparison.importances, _out(out_folder, FEATURE_IMPORTANCES))
    return spark.read.parquet(_out(out_folder, MODEL_RESULTS))


def elasticity_job(enriched: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Stage five: daily segment demand over the whole period, elasticity per eligible segment.

    Saves the elasticity table (ordered by elasticity, then family and cluster) and its summary
    row (at ``out_path`` + ``_summary``), and returns both.
    """
    spark = enriched.sparkSession
    table = segment_elasticity(daily_promo(enriched))
    ordered = table.orderBy(F.col("elasticity").desc(), F.col("family").asc(), F.col("cluster").asc())
    write_table(ordered, out_path)
    saved = spark.read.parquet(out_path)
    summary_path = out_path.rstrip("/") + "_summary"
    write_table(elasticity_summary(saved), summary_path)
    return _ordered_elasticity(saved), spark.read.parquet(summary_path)


def _ordered_elasticity(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("elasticity").desc(), F.col("family").asc(), F.col("cluster").asc())


@dataclass
class PricingOutput:
    recommendations: DataFrame
    summary: DataFrame
    top_segments: DataFrame


def pricing_job(spark: SparkSession, elasticity_path: str, out_path: str) -> PricingOutput:
    """Stage six: recommendations from a saved elasticity table, saved with their summary
    (``_summary``) and the ten promoted segments with the largest gain (``_top``)."""
    recs = pricing_recommendations(spark.read.parquet(elasticity_path))
    write_table(recs.orderBy("rank"), out_path)
    saved = spark.read.parquet(out_path).orderBy("rank")
    base = out_path.rstrip("/")
    write_table(pricing_summary(saved), base + "_summary")
    write_table(top_revenue_segments(saved, 10), base + "_top")
    return PricingOutput(saved, spark.read.parquet(base + "_summary"), spark.read.parquet(base + "_top").orderBy("rank"))


def full_run(spark: SparkSession, input_folder: str, out_folder: str, fmt: str = "parquet") -> DataFrame:
    """All six stages end to end; returns one row per saved result table with its row count."""
    enriched = cached_enriched(spark, input_folder, _out(out_folder, ENRICHED), fmt=fmt)
    model_stage(feature_stage(enriched), out_folder)
    elasticity_job(enriched, _out(out_folder, ELASTICITY))
    pricing_job(spark, _out(out_folder, ELASTICITY), _out(out_folder, RECOMMENDATIONS))
    return saved_tables(spark, out_folder)


def saved_tables(spark: SparkSession, out_folder: str) -> DataFrame:
    """Row count of each result table present in a run folder."""
    parts = []
    for name in (ENRICHED, MODEL_RESULTS, FEATURE_IMPORTANCES, ELASTICITY, RECOMMENDATIONS):
        df = read_table(spark, _out(out_folder, name))
        if df is not None:
            parts.append(df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows"))
    if not parts:
        return spark.createDataFrame([], "table string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_report(name: str, df: DataFrame, order: str | None = None) -> DataFrame:
    cols = [c for c in df.columns]
    line = F.col(order).cast("int") if order else F.lit(1)
    return df.select(
        F.lit(name).alias("report"), line.alias("line"), F.to_json(F.struct(*[F.col(c) for c in cols])).alias("values")
    )


def full_report(spark: SparkSession, out_folder: str, k: int = 10) -> DataFrame:
    """The model, elasticity and pricing reports of a run folder as (report, line, values) rows.

    Reports whose table is absent are skipped. ``values`` holds each report row as JSON.
    """
    parts: list[DataFrame] = []
    results = read_table(spark, _out(out_folder, MODEL_RESULTS))
    if results is not None:
        parts.append(_as_report("model_vs_baseline", model_vs_baseline(results)))
    importances = read_table(spark, _out(out_folder, FEATURE_IMPORTANCES))
    if importances is not None:
        parts.append(_as_report("top_features", top_features(importances, k), "rank"))
    elasticity = read_table(spark, _out(out_folder, ELASTICITY))
    if elasticity is not None:
        parts.append(_as_report("elasticity_summary", elasticity_summary(elasticity)))
        parts.append(_as_report("most_elastic_segments", most_elastic_segments(elasticity, k), "rank"))
        parts.append(_as_report("least_elastic_segments", least_elastic_segments(elasticity, 5), "rank"))
    recs = read_table(spark, _out(out_folder, RECOMMENDATIONS))
    if recs is not None:
        parts.append(_as_report("pricing_summary", pricing_summary(recs)))
        parts.append(_as_report("top_revenue_segments", top_revenue_segments(recs, k), "rank"))
    if not parts:
        return spark.createDataFrame([], "report string, line int, values string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
