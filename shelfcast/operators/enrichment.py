"""Enrichment of clean sales with store, product, holiday, traffic and oil attributes.

Stores, products and traffic are joined without hints, so Spark broadcasts them while their measured
size allows and shuffles otherwise. The holiday and oil lookups are calendar-sized (one row per date) whatever the
volume of sales, so their windows run on a few thousand rows, never on the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.joins import calendar_join

CLEAN = schemas.CLEAN_SALES_COLUMNS


def join_stores(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join store city, state, type and cluster on store_nbr; unknown stores give nulls."""
    joined = clean.join(stores.select("store_nbr", "city", "state", "type", "cluster"), ["store_nbr"], "left")
    return joined.select(*clean.columns, "city", "state", "type", "cluster")


def join_products(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Left join family and perishable on item_nbr; family is copied exactly as stored."""
    joined = clean.join(products.select("item_nbr", "family", "perishable"), ["item_nbr"], "left")
    return joined.select(*clean.columns, "family", "perishable")


def holiday_flags(holidays: DataFrame) -> DataFrame:
    """One row per date with any flag set: national, local (or regional), transferred, bridge.

    Flags depend on the date alone: a local event flags every store, and every event type
    counts by its locale except that 'Bridge' also sets is_bridge.
    """
    not_moved = ~F.col("transferred")

    def any_of(cond):
        return F.max(F.when(cond, 1).otherwise(0))

    flags = holidays.groupBy("date").agg(
        any_of((F.col("locale") == "National") & not_moved).alias("is_national_holiday"),
        any_of(F.col("locale").isin("Local", "Regional") & not_moved).alias("is_local_holiday"),
        any_of(F.col("transferred")).alias("is_transferred"),
        any_of(F.col("type") == "Bridge").alias("is_bridge"),
    )
    return flags.where(F.greatest(*[F.col(c) for c in schemas.HOLIDAY_FLAGS]) == 1)


def attach_holiday_flags(fact: DataFrame, flags: DataFrame) -> DataFrame:
    """Left join the flags of each row's date; dates without a flag row get 0."""
    joined = calendar_join(fact, flags)
    return joined.select(
        *[c for c in fact.columns],
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in schemas.HOLIDAY_FLAGS],
    )


def join_holidays(clean: DataFrame, holidays: DataFrame) -> DataFrame:
    """Clean sales rows with the four holiday flags of their date (0 when none)."""
    return attach_holiday_flags(clean, holiday_flags(holidays))


def join_store_traffic(clean: DataFrame, traffic: DataFrame) -> DataFrame:
    """Left join the store's transactions for the day; 0 when the store day is missing."""
    joined = clean.join(traffic.select("date", "store_nbr", "transactions"), ["date", "store_nbr"], "left")
    return joined.select(*clean.columns, F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"))


def interpolate_oil(oil: DataFrame) -> DataFrame:
    """Fill null prices on a straight line between the neighbouring known prices, by row position.

    Rows are numbered in date order, so weekend gaps do not weigh. Leading nulls take the first
    known price, trailing nulls the last. No dates are added. The windows are global, over one
    row per oil date.
    """
    order = Window.orderBy("date")
    numbered = oil.select("date", "oil_price", F.row_number().over(order).alias("pos"))
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known_pos = F.when(F.col("oil_price").isNotNull(), F.col("pos"))
    bounds = numbered.select(
        "date",
        "pos",
        "oil_price",
        F.last(known_pos, ignorenulls=True).over(before).alias("a"),
        F.last("oil_price", ignorenulls=True).over(before).alias("pa"),
        F.first(known_pos, ignorenulls=True).over(after).alias("b"),
        F.first("oil_price", ignorenulls=True).over(after).alias("pb"),
    )
    line = F.col("pa") + (F.col("pb") - F.col("pa")) * (F.col("pos") - F.col("a")) / (F.col("b") - F.col("a"))
    filled = (
        F.when(F.col("oil_price").isNotNull(), F.col("oil_price"))
        .when(F.col("a").isNull(), F.col("pb"))
        .when(F.col("b").isNull(), F.col("pa"))
        .otherwise(line)
    )
    return bounds.select("date", filled.alias("oil_price"))


def sales_date_oil(sales_dates: DataFrame, interpolated: DataFrame) -> DataFrame:
    """Oil price per sales date: its own interpolated price, else the latest earlier sales date's,
    else the next later one's. Oil dates without sales are never carried forward."""
    own = calendar_join(sales_dates.select("date").distinct(), interpolated)
    order = Window.orderBy("date")
    carried = F.coalesce(
        F.last("oil_price", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        F.first("oil_price", ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    )
    return own.select("date", carried.alias("oil_price"))


def join_oil_asof(clean: DataFrame, oil: DataFrame) -> DataFrame:
    """Clean sales rows with the as-of oil price of their date (see :func:`sales_date_oil`)."""
    per_date = sales_date_oil(clean, interpolate_oil(oil))
    return calendar_join(clean, per_date)


def enrich_sales(
    clean: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    holidays: DataFrame,
    traffic: DataFrame | None = None,
    oil: DataFrame | None = None,
    sales_dates: DataFrame | None = None,
) -> DataFrame:
    """Every clean sales row with store, product, holiday, traffic and oil attributes.

    Row count equals the clean table's: the store and product keys are unique, the holiday and
    oil lookups have one row per date and traffic one per store day. traffic and oil are
    optional; without them their columns are left out. ``sales_dates`` may supply the sales
    dates from rows that still hold repeated deliveries (same set of dates, no dedup shuffle);
    by default they are taken from ``clean``. Columns that ``clean`` has beyond its usual ones are
    kept at the end.
    """
    fact = clean
    fact = join_stores(fact, stores)
    fact = join_products(fact, products)
    fact = join_holidays(fact, holidays)
    columns = [c for c in schemas.ENRICHED_COLUMNS]
    if traffic is not None:
        fact = join_store_traffic(fact, traffic)
    else:
        columns.remove("transactions")
    if oil is not None:
        dates = sales_dates if sales_dates is not None else clean
        fact = calendar_join(fact, sales_date_oil(dates, interpolate_oil(oil)))
    else:
        columns.remove("oil_price")
    return fact.select(*columns, *[c for c in clean.columns if c not in CLEAN])


def enrich_for_segments(clean: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """The part of enrichment the promotion jobs need: store cluster and product family."""
    return join_products(join_stores(clean, stores), products)
