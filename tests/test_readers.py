import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from shelfcast.operators.cleaning import clean_sales
from shelfcast.plans import inputs
from shelfcast.sources import readers


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_csv_inputs_read_like_parquet(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="csv-inputs-")
    for name in readers.TABLE_FILES.values():
        raw = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        # Reorder the columns so that binding by name, not position, is what makes the read right.
        raw.select(*reversed(raw.columns)).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(os.path.join(folder, f"{name}.csv"))
    from_csv = readers.read_tables(spark, folder, fmt="csv")
    from_parquet = readers.read_tables(spark, sf0001)
    assert _rows(from_csv.stores) == _rows(from_parquet.stores)
    assert _rows(from_csv.products) == _rows(from_parquet.products)
    assert _rows(from_csv.holidays) == _rows(from_parquet.holidays)
    assert _rows(from_csv.oil) == _rows(from_parquet.oil)
    assert _rows(from_csv.traffic) == _rows(from_parquet.traffic)
    assert _rows(clean_sales(from_csv.sales)) == _rows(clean_sales(from_parquet.sales))
    assert _rows(inputs.enriched_from(from_csv)) == _rows(inputs.enriched_from(from_parquet))


def test_optional_tables_may_be_absent(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="no-optional-")
    for name in ("daily_sales", "stores", "products", "holiday_events"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    t = readers.read_tables(spark, folder)
    assert t.traffic is None and t.oil is None
    enriched = inputs.enriched_from(t)
    assert "transactions" not in enriched.columns and "oil_price" not in enriched.columns
    assert enriched.count() == inputs.enriched(spark, sf0001).count()


def test_feed_without_ids_keeps_every_sale(spark, sf0001):
    from shelfcast.operators.cleaning import clean_sales

    feed = spark.read.parquet(f"{sf0001}/daily_sales.parquet")
    with_id = clean_sales(readers.normalize_sales_feed(feed)).count()
    assert clean_sales(readers.normalize_sales_feed(feed.drop("id"))).count() == with_id


def test_broken_optional_table_is_an_error(spark, sf0001, tmp_path):
    for name in readers.TABLE_FILES.values():
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    (tmp_path / "store_traffic.parquet").unlink()
    assert readers.read_tables(spark, str(tmp_path)).traffic is None
    (tmp_path / "store_traffic.parquet").mkdir()
    with pytest.raises(AnalysisException):
        readers.read_tables(spark, str(tmp_path))


def test_csv_text_keeps_quotes_line_breaks_and_spaces(spark, tmp_path):
    (tmp_path / "holiday_events.csv").write_text(
        'extra,type,date,locale,transferred,description,locale_name\n'
        'x,Event,2016-04-16,National,False,"a ""quoted"", long\nline ",""\n'
    )
    row = readers.read_holidays(spark, str(tmp_path / "holiday_events.csv"), "csv").first()
    assert row["description"] == 'a "quoted", long\nline ' and row["locale_name"] is None and row["transferred"] is False
