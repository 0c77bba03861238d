"""Readers for the six raw tables.

Every reader binds columns by *name* and casts them to the declared type, so files with extra
or reordered columns read correctly (an explicit CSV schema in Spark binds by position). Text
is copied as stored: no trimming or case changes happen here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; the message names each one."""


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether quoted text in a CSV table goes on in the next line: its first line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _load(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """The table at ``path``. CSV files with line breaks in their text are read whole, as Spark cannot split them."""
    if fmt == "parquet":
        try:
            return spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND" or not path.endswith(".parquet"):
                raise
            try:  # the same table as CSV
                return _load(spark, path.removesuffix(".parquet") + ".csv", "csv")
            except AnalysisException as other:
                if other.getCondition() != "PATH_NOT_FOUND":
                    raise
                raise error from None
    if fmt == "csv":
        # Every column is read as text and cast by name below; empty text is null, quoted or not.
        text = spark.read.csv(path, header=True, inferSchema=False, quote='"', escape='"', multiLine=has_line_breaks(spark, path))
        return text.replace("", None)
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def bind_by_name(df: DataFrame, schema: T.StructType, optional: tuple[str, ...] = ()) -> DataFrame:
    """Select the schema's columns by name with their declared types.

    Columns listed in ``optional`` become typed nulls when absent; any other absent column
    raises :class:`MissingColumnsError`.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_sales_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the daily sales feed.

    A feed that calls its sales column ``sales`` (and has no ``unit_sales``) is renamed. The
    job fails, naming every missing column, when any of date, store_nbr, item_nbr, unit_sales or
    onpromotion is absent. Rows, repeats, negative and null sales, and the raw promotion text
    are all kept as delivered.
    """
    return normalize_sales_feed(_load(spark, path, fmt))


def normalize_sales_feed(raw: DataFrame) -> DataFrame:
    """Apply the feed's naming rule and declared types to an already loaded frame."""
    if "unit_sales" not in raw.columns and "sales" in raw.columns:
        raw = raw.withColumnRenamed("sales", "unit_sales")
    missing = [c for c in schemas.REQUIRED_SALES_COLUMNS if c not in raw.columns]
    if missing:
        raise MissingColumnsError(f"sales feed is missing required columns: {', '.join(missing)}")
    if "id" not in raw.columns:
        raw = raw.withColumn("id", row_id())
    return bind_by_name(raw, schemas.SALES_FEED, optional=("ingested_at",))


def row_id() -> Column:
    """An id for feeds without one: sales day, store and item, which identify a row, in 16, 15 and 32 bits.

    Larger numbers don't fit; their rows get a negative id, a hash of all three.
    """
    day = F.unix_date(F.col("date").cast("date")).cast("bigint")
    store, item = (F.col(c).cast("bigint") for c in ("store_nbr", "item_nbr"))
    packed = F.shiftleft(day, 47).bitwiseOR(F.shiftleft(store, 32)).bitwiseOR(item)
    fits = day.between(0, 2**16 - 1) & store.between(0, 2**15 - 1) & item.between(0, 2**32 - 1)
    return F.when(fits, packed).otherwise(F.xxhash64(day, store, item).bitwiseOR(F.lit(-(2**63))))


def read_stores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the store lookup: store_nbr, city, state, type, cluster."""
    return bind_by_name(_load(spark, path, fmt), schemas.STORES)


def read_products(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the item catalogue; family keeps nulls and variant spellings."""
    return bind_by_name(_load(spark, path, fmt), schemas.PRODUCTS)


def read_store_traffic(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read daily checkout transactions per store; missing store days stay missing."""
    return bind_by_name(_load(spark, path, fmt), schemas.STORE_TRAFFIC)


def read_holidays(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the event calendar with ``transferred`` as a boolean; dates may repeat."""
    return bind_by_name(_load(spark, path, fmt), schemas.HOLIDAYS, optional=("locale_name", "description"))


def read_oil_prices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the oil price series as (date, oil_price); null prices stay null."""
    oil = bind_by_name(_load(spark, path, fmt), schemas.OIL_PRICES)
    return oil.withColumnRenamed("dcoilwtico", "oil_price")


# File names of the raw tables inside an input folder.
TABLE_FILES = {
    "sales": "daily_sales",
    "stores": "stores",
    "products": "products",
    "holidays": "holiday_events",
    "traffic": "store_traffic",
    "oil": "oil_prices",
}


@dataclass
class RawTables:
    """The six raw inputs, read with their declared schemas. traffic and oil are optional."""

    sales: DataFrame
    stores: DataFrame
    products: DataFrame
    holidays: DataFrame
    traffic: DataFrame | None = None
    oil: DataFrame | None = None


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{TABLE_FILES[name]}.{fmt}"


def read_tables(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    with_traffic: bool = True,
    with_oil: bool = True,
) -> RawTables:
    """Read all raw tables of one input folder; absent optional tables become ``None``."""

    def optional(name, reader):
        try:
            return reader(spark, table_path(folder, name, fmt), fmt)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # a broken table is no absent one
                raise
            return None

    return RawTables(
        sales=read_sales_feed(spark, table_path(folder, "sales", fmt), fmt),
        stores=read_stores(spark, table_path(folder, "stores", fmt), fmt),
        products=read_products(spark, table_path(folder, "products", fmt), fmt),
        holidays=read_holidays(spark, table_path(folder, "holidays", fmt), fmt),
        traffic=optional("traffic", read_store_traffic) if with_traffic else None,
        oil=optional("oil", read_oil_prices) if with_oil else None,
    )
