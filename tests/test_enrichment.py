import datetime as dt

from builders import D, feed
from shelfcast.operators import cleaning, enrichment


def test_holiday_flags_depend_on_date_only(spark):
    holidays = spark.createDataFrame(
        [
            (D(2017, 1, 2), "Bridge", "National", "Ecuador", "x", False),
            (D(2017, 1, 2), "Holiday", "Local", "Quito", "y", True),
            (D(2017, 1, 3), "Work Day", "National", "Ecuador", "z", False),
            (D(2017, 1, 4), "Holiday", "Regional", "Pichincha", "w", False),
            (D(2017, 1, 5), "Holiday", "local", "Quito", "case differs", False),
        ],
        "date date, type string, locale string, locale_name string, description string, transferred boolean",
    )
    flags = {r.date: tuple(r)[1:] for r in enrichment.holiday_flags(holidays).collect()}
    assert flags == {D(2017, 1, 2): (1, 0, 1, 1), D(2017, 1, 3): (1, 0, 0, 0), D(2017, 1, 4): (0, 1, 0, 0)}


def test_interpolation_by_position(spark):
    oil = spark.createDataFrame(
        [(D(2017, 1, 2), None), (D(2017, 1, 3), 10.0), (D(2017, 1, 6), None), (D(2017, 1, 9), None), (D(2017, 1, 10), 16.0), (D(2017, 1, 20), None)],
        "date date, oil_price double",
    )
    got = [r.oil_price for r in enrichment.interpolate_oil(oil).orderBy("date").collect()]
    assert got == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0]


def test_interpolation_without_known_prices(spark):
    oil = spark.createDataFrame([(D(2017, 1, 2), None), (D(2017, 1, 3), None)], "date date, oil_price double")
    assert [r.oil_price for r in enrichment.interpolate_oil(oil).collect()] == [None, None]


def test_asof_oil_ignores_oil_dates_without_sales(spark):
    wed, thu, fri, sat = D(2017, 1, 4), D(2017, 1, 5), D(2017, 1, 6), D(2017, 1, 7)
    oil = spark.createDataFrame([(thu, 10.0), (fri, 12.0)], "date date, oil_price double")
    clean = cleaning.clean_sales(feed(spark, [(1, wed, 1, 1, 1.0, "0"), (2, thu, 1, 1, 1.0, "0"), (3, sat, 1, 1, 1.0, "0")]))
    got = {r.id: r.oil_price for r in enrichment.join_oil_asof(clean, oil).collect()}
    assert got == {1: 10.0, 2: 10.0, 3: 10.0}


def test_enrich_keeps_every_row_and_fills_defaults(spark):
    clean = cleaning.clean_sales(
        feed(spark, [(1, D(2017, 1, 1), 1, 1, 1.0, "1"), (2, D(2017, 1, 2), 9, 1, 2.0, "0"), (3, D(2017, 1, 2), 1, 99, None, "0")])
    )
    stores = spark.createDataFrame([(1, "Quito", "Pichincha", "A", 3)], "store_nbr bigint, city string, state string, type string, cluster int")
    products = spark.createDataFrame([(1, "GROCERY ", 1, 1)], "item_nbr bigint, family string, class int, perishable int")
    holidays = spark.createDataFrame(
        [(D(2017, 1, 1), "Holiday", "National", "Ecuador", "New year", False)],
        "date date, type string, locale string, locale_name string, description string, transferred boolean",
    )
    traffic = spark.createDataFrame([(D(2017, 1, 1), 1, 500)], "date date, store_nbr bigint, transactions bigint")
    oil = spark.createDataFrame([(D(2017, 1, 2), 50.0)], "date date, oil_price double")
    rows = {(r.store_nbr, r.item_nbr): r for r in enrichment.enrich_sales(clean, stores, products, holidays, traffic, oil).collect()}
    assert len(rows) == 3
    a, b, c = rows[(1, 1)], rows[(9, 1)], rows[(1, 99)]
    assert (a.city, a.cluster, a.family, a.perishable, a.is_national_holiday, a.transactions, a.oil_price) == (
        "Quito", 3, "GROCERY ", 1, 1, 500, 50.0)
    assert (b.city, b.cluster, b.family, b.is_national_holiday, b.transactions, b.oil_price) == (None, None, "GROCERY ", 0, 0, 50.0)
    assert (c.family, c.perishable, c.unit_sales) == (None, None, None)
    assert dt.date(2017, 1, 1) == a.date
