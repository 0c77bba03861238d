"""Small hand-made tables with the shapes of the raw inputs. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas

D = dt.date


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Feed rows (id, date, store, item, unit_sales, onpromotion text[, ingested_at])."""
    full = []
    for r in rows:
        if len(r) == 6:
            landed = dt.datetime.combine(r[1] + dt.timedelta(days=1), dt.time(6, 0))
            r = (*r, landed)
        full.append(r)
    return spark.createDataFrame(full, schemas.SALES_FEED)


def enriched(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Enriched-like rows (date, store, item, unit_sales, onpromotion, family, cluster) with fixed labels."""
    return spark.createDataFrame(
        rows,
        "date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion int, family string, cluster int",
    ).selectExpr(
        "*", "'Quito' AS city", "'Pichincha' AS state", "'A' AS type", "0 AS is_national_holiday", "0 AS is_local_holiday"
    )


def daily(start: dt.date, n: int):
    return [start + dt.timedelta(days=i) for i in range(n)]
