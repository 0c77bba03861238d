"""Shared intermediate tables of the jobs, built from a folder of raw tables.

Each builder returns a lazy DataFrame; Spark plans the whole chain at once, so filters and
column pruning reach the Parquet scans. Summaries that ignore how often a row was delivered
(the sales dates for the oil lookup, the label dictionary) are taken from the readable feed
rows, which avoids running the dedup shuffle a second time for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.cleaning import clean_sales, clean_series_sales, readable_sales
from shelfcast.operators.enrichment import enrich_for_segments, enrich_sales
from shelfcast.operators.features import build_feature_table, fit_category_codes, model_columns, with_series_features
from shelfcast.operators.forecasting import VAL_WEEKS, with_split
from shelfcast.operators.outlook import add_next_day, split_off_last_day
from shelfcast.operators.pricing import pricing_recommendations
from shelfcast.operators.promotions import daily_promo, segment_elasticity
from shelfcast.session import run_folder
from shelfcast.sources.readers import RawTables, read_products, read_sales_feed, read_stores, read_tables, table_path


def tables(spark: SparkSession, folder: str) -> RawTables:
    return read_tables(spark, folder)


def enriched_from(t: RawTables, clean: DataFrame | None = None) -> DataFrame:
    """The enriched sales table of a set of raw tables; ``clean`` may hold its clean sales with further columns."""
    return enrich_sales(
        clean_sales(t.sales) if clean is None else clean,
        t.stores,
        t.products,
        t.holidays,
        t.traffic,
        t.oil,
        sales_dates=readable_sales(t.sales).select("date"),
    )


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales alone: all that jobs need which use no lookup."""
    return clean_sales(read_sales_feed(spark, table_path(folder, "sales")))


def clean_split(spark: SparkSession, folder: str, val_weeks: int = VAL_WEEKS) -> DataFrame:
    """Clean sales with their side of the time split."""
    feed = read_sales_feed(spark, table_path(folder, "sales"))
    return with_split(clean_sales(feed), val_weeks, dates=readable_sales(feed).select("date"))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_from(tables(spark, folder))


def segment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales with family and cluster only: all the promotion jobs need."""
    stores = read_stores(spark, table_path(folder, "stores"))
    return enrich_for_segments(clean(spark, folder), stores, read_products(spark, table_path(folder, "products")))


def label_codes(t: RawTables) -> DataFrame:
    """The label dictionary of the enriched table, fitted from the stores and items that sold.

    The enriched labels are those of the stores and items present in the clean feed, so the
    feed is reduced to its distinct keys (combined in each map task) before the lookups join.
    """
    keys = readable_sales(t.sales).select(
        F.explode(F.array(F.struct(F.lit("s").alias("k"), F.col("store_nbr").alias("v")), F.struct(F.lit("i").alias("k"), F.col("item_nbr").alias("v")))).alias("e")
    ).select("e.k", "e.v").distinct()
    stores_sold = keys.where(F.col("k") == "s").select(F.col("v").alias("store_nbr"))
    items_sold = keys.where(F.col("k") == "i").select(F.col("v").alias("item_nbr"))
    store_labels = t.stores.join(stores_sold, "store_nbr", "left_semi").select("city", "state", "type", F.lit(None).cast("string").alias("family"))
    item_labels = t.products.join(items_sold, "item_nbr", "left_semi").select(
        *[F.lit(None).cast("string").alias(c) for c in ("city", "state", "type")], "family"
    )
    return fit_category_codes(store_labels.unionByName(item_labels))


def feature_table_from(t: RawTables, labels: list[str] = schemas.CATEGORICAL_COLUMNS) -> DataFrame:
    sales = with_series_features(clean_series_sales(t.sales))
    return build_feature_table(enriched_from(t, sales), codes=label_codes(t), labels=labels)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return feature_table_from(tables(spark, folder))


def split_table_from(t: RawTables, val_weeks: int = VAL_WEEKS) -> DataFrame:
    return with_split(feature_table_from(t), val_weeks, dates=readable_sales(t.sales).select("date"))


def split_table(spark: SparkSession, folder: str, val_weeks: int = VAL_WEEKS) -> DataFrame:
    return split_table_from(tables(spark, folder), val_weeks)


def next_day_table(spark: SparkSession, folder: str) -> DataFrame:
    """Features of all past sales (split 'train') and of the day after them ('validation'), saved.

    Traffic and oil prices of a coming day are not known, so the table has neither.
    """
    t = read_tables(spark, folder)
    sold = readable_sales(t.sales).select("date", *schemas.SERIES_KEY)
    days = with_series_features(add_next_day(clean_sales(t.sales), sold).drop("id"))
    enriched_days = enrich_sales(days, t.stores, t.products, t.holidays)
    return materialized(split_off_last_day(build_feature_table(enriched_days, label_codes(t)), sold))


def materialized(df: DataFrame, name: str = "model_input") -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Model fitting reads its input several times (statistics, fit, scoring). A written copy gives each
    pass only the columns it needs, avoids computing the feature windows again and cuts the lineage,
    so a lost executor only re-reads files.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def model_columns_split(spark: SparkSession, folder: str, val_weeks: int = VAL_WEEKS) -> DataFrame:
    """The columns of the split feature table that the forecasters read; only the family's code is one of them."""
    t = tables(spark, folder)
    split = with_split(feature_table_from(t, ["family"]), val_weeks, dates=readable_sales(t.sales).select("date"))
    return model_columns(split)


def model_split_table(spark: SparkSession, folder: str, val_weeks: int = VAL_WEEKS) -> DataFrame:
    """The same columns, materialised for jobs that read them several times."""
    return materialized(model_columns_split(spark, folder, val_weeks))


def elasticities(spark: SparkSession, folder: str) -> DataFrame:
    return segment_elasticity(daily_promo(segment_rows(spark, folder)))


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return pricing_recommendations(elasticities(spark, folder))
