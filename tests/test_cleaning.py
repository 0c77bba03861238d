import datetime as dt

from builders import D, feed
from shelfcast.operators import cleaning
from shelfcast.sources.readers import MissingColumnsError, normalize_sales_feed


def test_promotion_spellings_and_returns(spark):
    rows = [
        (1, D(2017, 1, 1), 1, 1, -3.0, "True"),
        (2, D(2017, 1, 1), 1, 2, None, " true "),
        (3, D(2017, 1, 1), 1, 3, 2.0, "1.0"),
        (4, D(2017, 1, 1), 1, 4, 2.5, "FALSE"),
        (5, D(2017, 1, 1), 1, 5, 1.0, "0"),
        (6, D(2017, 1, 1), 1, 6, 1.0, ""),
        (7, D(2017, 1, 1), 1, 7, 1.0, None),
        (8, D(2017, 1, 1), 1, 8, 1.0, "?"),
        (9, D(2017, 1, 1), 1, 9, 1.0, "2"),
        (10, D(2017, 1, 1), 1, 10, 1.0, "False "),
    ]
    clean = {r.id: r for r in cleaning.clean_sales(feed(spark, rows)).collect()}
    assert sorted(clean) == [1, 2, 3, 4, 5, 6, 7, 10]
    assert [clean[i].onpromotion for i in (1, 2, 3, 4, 5, 6, 7, 10)] == [1, 1, 1, 0, 0, 0, 0, 0]
    assert clean[1].unit_sales == 0.0
    assert clean[2].unit_sales is None
    assert clean[3].unit_sales == 2.0
    bad = cleaning.quarantine_bad_sales(feed(spark, rows)).collect()
    assert sorted((r.id, r.onpromotion, r.reason) for r in bad) == [
        (8, "?", "unreadable onpromotion"),
        (9, "2", "unreadable onpromotion"),
    ]


def test_repeated_deliveries_count_once(spark):
    row = (1, D(2017, 1, 1), 1, 1, 4.0, "0")
    clean = cleaning.clean_sales(feed(spark, [row, row, row, (2, D(2017, 1, 2), 1, 1, 5.0, "1")]))
    assert clean.count() == 2
    bad = (3, D(2017, 1, 3), 1, 1, 1.0, "x")
    assert cleaning.quarantine_bad_sales(feed(spark, [bad, bad])).count() == 1


def test_quality_report_counts(spark):
    landed_late = dt.datetime(2017, 1, 4, 0, 0)
    rows = [
        (1, D(2017, 1, 1), 1, 1, -1.0, "0", landed_late),
        (1, D(2017, 1, 1), 1, 1, -1.0, "0", landed_late),
        (2, D(2017, 1, 1), 99, 1, None, None, dt.datetime(2017, 1, 3, 23, 59)),
        (3, D(2017, 1, 2), 1, 77, 3.0, "?", dt.datetime(2017, 1, 3)),
    ]
    products = spark.createDataFrame([(1, "A", 1, 0)], "item_nbr bigint, family string, class int, perishable int")
    stores = spark.createDataFrame([(1, "c", "s", "A", 1)], "store_nbr bigint, city string, state string, type string, cluster int")
    r = cleaning.sales_quality_report(feed(spark, rows), products, stores).first()
    assert (r.rows, r.distinct_ids, r.repeated_rows) == (4, 3, 1)
    assert (r.negative_sales, r.null_sales, r.missing_promo, r.unreadable_promo) == (1, 1, 1, 1)
    assert (r.unknown_items, r.unknown_stores, r.late_rows) == (1, 1, 1)
    assert (r.min_date, r.max_date) == (D(2017, 1, 1), D(2017, 1, 2))


def test_late_arrival_audit(spark):
    rows = [
        (1, D(2017, 1, 1), 1, 1, 1.0, "0", dt.datetime(2017, 1, 2, 5)),
        (2, D(2017, 1, 1), 1, 2, 1.0, "0", dt.datetime(2017, 1, 4, 0)),
        (3, D(2017, 1, 1), 1, 3, 1.0, "0", dt.datetime(2017, 3, 1, 12)),
        (3, D(2017, 1, 1), 1, 3, 1.0, "0", dt.datetime(2017, 3, 1, 12)),
    ]
    r = cleaning.late_arrival_audit(feed(spark, rows)).first()
    assert (r.rows, r.late_rows, r.max_delay_days) == (3, 2, 59)
    assert abs(r.late_share - 2 / 3) < 1e-12


def test_feed_binding_by_name(spark):
    raw = spark.createDataFrame(
        [("x", 5.0, 3, "2017-01-01", 2, "True")], "extra string, sales double, item_nbr int, date string, store_nbr int, onpromotion string"
    )
    df = normalize_sales_feed(raw)
    assert df.columns == ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion", "ingested_at"]
    r = df.first()
    assert (r.date, r.store_nbr, r.item_nbr, r.unit_sales, r.onpromotion) == (D(2017, 1, 1), 2, 3, 5.0, "True")
    missing = spark.createDataFrame([(1, 2)], "date int, store_nbr int")
    try:
        normalize_sales_feed(missing)
    except MissingColumnsError as err:
        assert "item_nbr" in str(err) and "unit_sales" in str(err) and "onpromotion" in str(err)
    else:
        raise AssertionError("missing columns were accepted")


def test_copies_are_dropped_inside_their_series(spark):
    """The same rows as with one per id, also for the first day of a series and for null sales."""
    sold = [(1, D(2017, 1, 1), 1, 1, 2.0, "1"), (2, D(2017, 1, 2), 1, 1, None, ""), (3, D(2017, 1, 2), 2, 1, -1.0, "0")]
    table = feed(spark, [*sold, sold[1], sold[0], sold[0], (4, D(2017, 1, 3), 1, 1, 1.0, "?")]).repartition(3)
    wanted = sorted(map(str, cleaning.clean_sales(table).drop("id").collect()))
    assert len(wanted) == 3 and sorted(map(str, cleaning.clean_series_sales(table).collect())) == wanted
