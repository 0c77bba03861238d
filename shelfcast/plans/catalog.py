"""Every job and report as a function of (spark, input folder) returning a DataFrame.

The input folder holds the raw tables as ``daily_sales``, ``stores``, ``products``,
``holiday_events``, ``store_traffic`` and ``oil_prices`` Parquet files. Jobs that save tables
write under a new folder of the session's work root (``spark.checkpoint.dir``) and return the
saved rows.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import (
    campaigns,
    cleaning,
    coherent,
    cold_start,
    confidence,
    demand_levels,
    drift,
    enrichment,
    event_windows,
    features,
    forecasting,
    intervals,
    outlook,
    pooled_models,
    pricing,
    promotions,
    reports,
    response_curves,
    sampling,
    stockouts,
    store_models,
)
from shelfcast.plans import inputs, stages, upsert
from shelfcast.session import run_folder
from shelfcast.sources import readers
from shelfcast.sources.storage import write_table

KEY = schemas.ROW_KEY


# --------------------------------------------------------------------------- reading


def read_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed bound by name, every delivered row kept."""
    return readers.read_sales_feed(spark, readers.table_path(folder, "sales"))


def read_stores(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_stores(spark, readers.table_path(folder, "stores"))


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_products(spark, readers.table_path(folder, "products"))


def read_store_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_store_traffic(spark, readers.table_path(folder, "traffic"))


def read_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_holidays(spark, readers.table_path(folder, "holidays"))


def read_oil_prices(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_oil_prices(spark, readers.table_path(folder, "oil"))


# --------------------------------------------------------------------------- cleaning


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(read_sales_feed(spark, folder))


def quarantine_bad_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quarantine_bad_sales(read_sales_feed(spark, folder))


def sales_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sales_quality_report(read_sales_feed(spark, folder), read_products(spark, folder), read_stores(spark, folder))


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.late_arrival_audit(read_sales_feed(spark, folder))


def sample_sales(spark: SparkSession, folder: str, n: int = 2_000_000, seed: int = 42) -> DataFrame:
    return sampling.sample_sales(cleaning.readable_sales(read_sales_feed(spark, folder)), n, seed)


# --------------------------------------------------------------------------- enrichment


def join_stores(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.join_stores(clean_sales(spark, folder), read_stores(spark, folder))


def join_products(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.join_products(clean_sales(spark, folder), read_products(spark, folder))


def holiday_flags(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.holiday_flags(read_holidays(spark, folder))


def join_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.join_holidays(clean_sales(spark, folder), read_holidays(spark, folder))


def join_store_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.join_store_traffic(clean_sales(spark, folder), read_store_traffic(spark, folder))


def interpolate_oil(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.interpolate_oil(read_oil_prices(spark, folder))


def join_oil_asof(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_sales_feed(spark, folder)
    clean = cleaning.clean_sales(feed)
    per_date = enrichment.sales_date_oil(cleaning.readable_sales(feed), enrichment.interpolate_oil(read_oil_prices(spark, folder)))
    return clean.join(F.broadcast(per_date), "date", "left").select(*schemas.CLEAN_SALES_COLUMNS, "oil_price")


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.enriched(spark, folder)


# --------------------------------------------------------------------------- staged jobs


def load_and_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one into a new run folder; returns the saved enriched rows."""
    out = run_folder(spark, "load_and_enrich")
    t = readers.read_tables(spark, folder)
    return stages.load_and_enrich(t, os.path.join(out, stages.ENRICHED), os.path.join(out, stages.QUARANTINE))


def load_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one for a folder of CSV files, one per table; returns the saved enriched rows."""
    out = run_folder(spark, "load_csv_folder")
    t = readers.read_tables(spark, folder, "csv")
    return stages.load_and_enrich(t, os.path.join(out, stages.ENRICHED), os.path.join(out, stages.QUARANTINE))


def cached_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the saved enriched table, then serves the same rows again from the saved copy."""
    saved = os.path.join(run_folder(spark, "cached_enriched"), stages.ENRICHED)
    stages.cached_enriched(spark, folder, saved)
    return stages.cached_enriched(spark, folder, saved)


def enriched_upsert(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Merges the feed into a new enriched table in ``batches`` arrival windows, late rows included."""
    t = readers.read_tables(spark, folder)
    table = os.path.join(run_folder(spark, "enriched_upsert"), "enriched")
    for cut in [*upsert.arrival_cuts(t.sales, batches), None]:
        upsert.merge_arrivals(spark, table, t.sales, t.stores, t.products, t.holidays, t.traffic, until=cut)
    return upsert.read_enriched_upsert(spark, table)


def elasticity_job(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "elasticity_job")
    table, _summary = stages.elasticity_job(inputs.segment_rows(spark, folder), os.path.join(out, stages.ELASTICITY))
    return table


def pricing_job(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "pricing_job")
    elasticity_path = os.path.join(out, stages.ELASTICITY)
    stages.elasticity_job(inputs.segment_rows(spark, folder), elasticity_path)
    return stages.pricing_job(spark, elasticity_path, os.path.join(out, stages.RECOMMENDATIONS)).recommendations


def segment_promotion_plan(spark: SparkSession, folder: str) -> DataFrame:
    """From the raw feed, stores and products straight to the ranked recommendations."""
    return inputs.recommendations(spark, folder)


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    return stages.full_run(spark, folder, run_folder(spark, "full_run"))


def full_report(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "full_report")
    stages.full_run(spark, folder, out)
    return stages.full_report(spark, out)


# --------------------------------------------------------------------------- features


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_features(inputs.clean(spark, folder))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.lag_features(inputs.clean(spark, folder))


def rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    return features.rolling_means(inputs.clean(spark, folder))


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    return features.rolling_std(inputs.clean(spark, folder))


def recent_promo(spark: SparkSession, folder: str) -> DataFrame:
    return features.recent_promo(inputs.clean(spark, folder))


def encode_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    t = readers.read_tables(spark, folder)
    enriched = inputs.enriched_from(t)
    return features.attach_codes(enriched.select(*KEY, *schemas.CATEGORICAL_COLUMNS), inputs.label_codes(t))


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.feature_table(spark, folder)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    t = readers.read_tables(spark, folder)
    return features.feature_list(inputs.feature_table_from(replace(t, sales=t.sales.limit(0))))  # its columns are enough


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    # Of the labels' codes, the matrix only reads the family's.
    return features.feature_matrix(inputs.feature_table_from(inputs.tables(spark, folder), ["family"]))


# --------------------------------------------------------------------------- forecasting


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.clean_split(spark, folder).select(*KEY, "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.split_summary(inputs.clean_split(spark, folder).select("date", "split"))


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def _validation(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "validation")


def baseline_fit(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.baseline_fit(_train(inputs.clean_split(spark, folder)).select(*KEY, "unit_sales"))


def baseline_predict(spark: SparkSession, folder: str) -> DataFrame:
    split = inputs.clean_split(spark, folder).select(*KEY, "unit_sales", "split")
    return forecasting.baseline_predict(_validation(split), forecasting.baseline_fit(_train(split)))


def cold_start_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected sales of every item in the stores that never sold it."""
    return cold_start.cold_start_forecast(baseline_fit(spark, folder))


def prepare_model_input(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.prepare_model_input(inputs.model_columns_split(spark, folder))


def _model_input(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    split = inputs.model_split_table(spark, folder)
    names = features.select_features(split.columns)
    return forecasting.prepare_model_input(split, names), names


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    model_input, names = _model_input(spark, folder)
    return forecasting.standardize_features(model_input, len(names))


def ridge_forecast(spark: SparkSession, folder: str) -> DataFrame:
    model_input, _ = _model_input(spark, folder)
    return forecasting.ridge_forecast(model_input)


def forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    model_input, _ = _model_input(spark, folder)
    return forecasting.forest_forecast(model_input)


def boosted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    model_input, _ = _model_input(spark, folder)
    return forecasting.boosted_forecast(model_input)


def store_demand_models(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows forecast by a model of their own store."""
    model_input, names = _model_input(spark, folder)
    return store_models.store_demand_models(model_input, len(names))


def pooled_store_models(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows forecast by store models that lean on the chain's."""
    model_input, names = _model_input(spark, folder)
    return pooled_models.pooled_store_models(model_input, len(names))


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge forecasts of the validation rows with ranges that hold nine in ten sales."""
    table = inputs.model_split_table(spark, folder)
    forecasts = forecasting.ridge_forecast(forecasting.prepare_model_input(table))
    return intervals.with_intervals(forecasts, intervals.earlier_errors(table))


def coherent_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the validation dates for items, families, stores and the chain, which add up."""
    split = enrichment.join_products(inputs.clean_split(spark, folder), read_products(spark, folder))
    needed = split.select(*KEY, "family", schemas.TARGET, "split")
    return coherent.coherent_forecasts(inputs.materialized(needed, "coherent_forecasts"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model feature has moved between the training and the validation weeks."""
    split = inputs.split_table(spark, folder)
    return drift.feature_drift(forecasting.prepare_model_input(split), features.select_features(split.columns))


def stockout_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return stockouts.stockout_gaps(inputs.clean(spark, folder), read_store_traffic(spark, folder))


def demand_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return demand_levels.demand_breaks(inputs.clean(spark, folder))


def holiday_window_effect(spark: SparkSession, folder: str) -> DataFrame:
    return event_windows.holiday_window_effect(inputs.clean(spark, folder), read_stores(spark, folder), read_holidays(spark, folder))


def _daily_promo(spark: SparkSession, folder: str) -> DataFrame:
    """One row a day and segment, saved because the response curves read it more than once."""
    return inputs.materialized(promotions.daily_promo(inputs.segment_rows(spark, folder)), "daily_promo")


def monotone_response(spark: SparkSession, folder: str) -> DataFrame:
    return response_curves.monotone_response(_daily_promo(spark, folder))


def seasonal_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    return response_curves.seasonal_elasticity(_daily_promo(spark, folder))


def plan_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return confidence.plan_confidence(_daily_promo(spark, folder))


def campaign_review(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_sales_feed(spark, folder)
    return campaigns.campaign_review(cleaning.clean_sales(feed), cleaning.readable_sales(feed))


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of every store and item for the day after the latest sales, saved in a new run folder."""
    forecast = outlook.forecast_by_promotion(inputs.next_day_table(spark, folder))
    return inputs.materialized(forecast, "next_day_forecast")


def walk_forward_validation(spark: SparkSession, folder: str, folds: int = 4, val_weeks: int = 8) -> DataFrame:
    """Scores of the three forecasters on several successive periods."""
    table = inputs.feature_table(spark, folder)
    needed = dict.fromkeys([*KEY, schemas.TARGET, *features.select_features(table.columns)])
    return outlook.walk_forward(inputs.materialized(table.select(*needed)), folds, val_weeks)


def cap_training_rows(spark: SparkSession, folder: str, cap: int = 500_000, seed: int = 42) -> DataFrame:
    train = _train(inputs.clean_split(spark, folder)).select(*KEY, "unit_sales")
    return sampling.cap_training_rows(train, cap, seed)


def predict_demand(spark: SparkSession, folder: str, model_name: str = "ridge") -> DataFrame:
    forecasting.check_model_name(model_name)
    return forecasting.predict_demand(inputs.model_split_table(spark, folder), model_name)


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    split = inputs.model_split_table(spark, folder)
    base = forecasting.predict_demand(split, "MeanBaseline")
    ridge = forecasting.predict_demand(split, "ridge")
    return forecasting.forecast_metrics(base.unionByName(ridge))


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    model_input, names = _model_input(spark, folder)
    return forecasting.feature_importances(spark, forecasting.fit_forest(model_input), names)


def top_features(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return forecasting.top_features(feature_importances(spark, folder), k)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "model_comparison")
    return stages.model_stage(inputs.model_split_table(spark, folder), out)


def model_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.model_vs_baseline(model_comparison(spark, folder))


# --------------------------------------------------------------------------- promotions and pricing


def daily_promo(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.daily_promo(inputs.segment_rows(spark, folder))


def segment_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.segment_eligibility(daily_promo(spark, folder))


def segment_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """The elasticity table, saved in a new run folder; returns the saved rows."""
    path = os.path.join(run_folder(spark, "segment_elasticity"), stages.ELASTICITY)
    write_table(inputs.elasticities(spark, folder), path)
    return spark.read.parquet(path)


def demand_lift(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.demand_lift(inputs.elasticities(spark, folder))


def discount_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.discount_scenarios(inputs.elasticities(spark, folder))


def revenue_impact(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.revenue_impact(inputs.elasticities(spark, folder))


def recommend_discount(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.recommend_discount(inputs.elasticities(spark, folder))


def recommendation_text(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.recommendation_text(recommend_discount(spark, folder))


def pricing_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The recommendation table, saved in a new run folder; returns the saved rows by rank."""
    path = os.path.join(run_folder(spark, "pricing_recommendations"), stages.RECOMMENDATIONS)
    write_table(inputs.recommendations(spark, folder), path)
    return spark.read.parquet(path).orderBy("rank")


def promotion_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts chosen without the last eight weeks, judged by the promotion response in those weeks."""
    cutoff = forecasting.split_cutoff(cleaning.readable_sales(read_sales_feed(spark, folder)))
    return pricing.promotion_backtest(inputs.materialized(daily_promo(spark, folder), "daily_promo"), cutoff)


def top_revenue_segments(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return pricing.top_revenue_segments(inputs.recommendations(spark, folder), k)


def pricing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.pricing_summary(inputs.recommendations(spark, folder))


def discount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.discount_distribution(inputs.recommendations(spark, folder))


def elasticity_vs_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.elasticity_vs_uplift(inputs.recommendations(spark, folder))


# --------------------------------------------------------------------------- reports


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dataset_profile(inputs.clean(spark, folder))


def dataset_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dataset_profile_approx(inputs.clean(spark, folder))


def sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_histogram(inputs.clean(spark, folder))


def log_sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.log_sales_histogram(inputs.clean(spark, folder))


def sales_skewness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_skewness(inputs.clean(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_trend(inputs.clean(spark, folder))


def weekday_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_seasonality(inputs.clean(spark, folder))


def month_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_seasonality(inputs.clean(spark, folder))


def promo_effect(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promo_effect(inputs.clean(spark, folder))


def promo_effect_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promo_effect_approx(inputs.clean(spark, folder))


def promo_lift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promo_lift(reports.promo_effect_approx(inputs.clean(spark, folder)))


def holiday_effect(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holiday_effect(join_holidays(spark, folder))


def elasticity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.elasticity_summary(inputs.elasticities(spark, folder))


def elasticity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.elasticity_histogram(inputs.elasticities(spark, folder))


def elasticity_by_family(spark: SparkSession, folder: str) -> DataFrame:
    return reports.elasticity_by_family(inputs.elasticities(spark, folder))


def most_elastic_segments(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.most_elastic_segments(inputs.elasticities(spark, folder), k)


def least_elastic_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return reports.least_elastic_segments(inputs.elasticities(spark, folder), k)


# --------------------------------------------------------------------------- further reports


def promo_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promo_calendar(daily_promo(spark, folder))


def promo_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promo_overlap(daily_promo(spark, folder))


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_profile(inputs.clean(spark, folder))


def forecast_error_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and ridge errors per family on the validation weeks."""
    split = inputs.model_split_table(spark, folder)
    preds = forecasting.predict_demand(split, "MeanBaseline").unionByName(forecasting.predict_demand(split, "ridge"))
    return forecasting.forecast_error_by_family(preds, read_products(spark, folder))


def forecast_error_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of all three models per store on the validation weeks, from one model comparison."""
    comparison = forecasting.compare_models(inputs.model_split_table(spark, folder))
    return forecasting.forecast_error_by_store(comparison.predictions)


def store_opening_effect(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_opening_effect(inputs.clean(spark, folder))
