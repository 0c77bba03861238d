import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import stages, upsert
from shelfcast.sources import readers, storage
from shelfcast.sources.readers import MissingColumnsError
from builders import feed


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cached_enriched_reuse_and_invalidation(spark, sf0001):
    saved = os.path.join(tempfile.mkdtemp(prefix="cache-test-"), "enriched")
    first = stages.cached_enriched(spark, sf0001, saved)
    expected = _rows(first)
    assert storage.is_complete(spark, saved)
    stamp = spark.read.json(os.path.join(saved, storage.FINGERPRINT_FILE)).first()[0]
    again = stages.cached_enriched(spark, sf0001, saved)
    assert _rows(again) == expected
    # Other options give another fingerprint, so the table is rebuilt and re-stamped.
    stages.cached_enriched(spark, sf0001, saved, options={"sample": "none"})
    assert spark.read.json(os.path.join(saved, storage.FINGERPRINT_FILE)).first()[0] != stamp
    # A partial write (data without its completion marker) is never reused.
    partial = os.path.join(tempfile.mkdtemp(prefix="cache-test-"), "enriched")
    spark.read.parquet(saved).limit(10).write.parquet(partial)
    assert not storage.is_complete(spark, partial)
    assert _rows(stages.cached_enriched(spark, sf0001, partial)) == expected
    assert _rows(stages.cached_enriched(spark, sf0001, partial, refresh=True)) == expected


def test_missing_sales_column_fails_before_writing(spark):
    folder = tempfile.mkdtemp(prefix="bad-feed-")
    spark.createDataFrame([(1, "2017-01-01", 1)], "id bigint, date string, store_nbr bigint").write.parquet(
        os.path.join(folder, "daily_sales.parquet")
    )
    with pytest.raises(MissingColumnsError, match="item_nbr, unit_sales, onpromotion"):
        readers.read_sales_feed(spark, os.path.join(folder, "daily_sales.parquet"))


def test_upsert_in_batches_equals_batch_enrichment(spark, sf0001):
    t = readers.read_tables(spark, sf0001)
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "enriched")
    cuts = upsert.arrival_cuts(t.sales, 3)
    upsert.merge_arrivals(spark, table, t.sales, t.stores, t.products, t.holidays, t.traffic, until=cuts[0])
    # Running the same merge again changes nothing: its rows are already recorded.
    upsert.merge_arrivals(spark, table, t.sales, t.stores, t.products, t.holidays, t.traffic, until=cuts[0])
    for cut in [*cuts[1:], None]:
        upsert.merge_arrivals(spark, table, t.sales, t.stores, t.products, t.holidays, t.traffic, until=cut)
    got = upsert.read_enriched_upsert(spark, table)
    from shelfcast.plans import inputs

    expected = inputs.enriched_from(t).drop("oil_price")
    assert _rows(got) == _rows(expected)


def test_upsert_rerun_after_stop_gives_same_table(spark, sf0001):
    t = readers.read_tables(spark, sf0001)
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "enriched")
    cut = upsert.arrival_cuts(t.sales, 2)[0]
    upsert.merge_arrivals(spark, table, t.sales, t.stores, t.products, t.holidays, t.traffic, until=cut)
    # A stop after the months were swapped in but before the arrival time was recorded:
    # the table holds the next batch's rows while the state still points at the first cut.
    late = t.sales.where(F.col("ingested_at") > F.lit(cut))
    from shelfcast.operators.cleaning import clean_sales
    from shelfcast.operators.enrichment import enrich_sales

    ahead = enrich_sales(clean_sales(late), t.stores, t.products, t.holidays, t.traffic).withColumn(
        upsert.PARTITION, F.date_format("date", "yyyy-MM")
    )
    staging = table + "_manual"
    ahead.write.parquet(staging)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    saved = spark.read.parquet(table)
    months = [r[0] for r in ahead.select(upsert.PARTITION).distinct().collect()]
    kept = saved.where(F.col(upsert.PARTITION).isin(months)).join(ahead.select("date", "store_nbr", "item_nbr"), ["date", "store_nbr", "item_nbr"], "left_anti")
    kept.select(*upsert.UPSERT_COLUMNS, upsert.PARTITION).unionByName(spark.read.parquet(staging).select(*upsert.UPSERT_COLUMNS, upsert.PARTITION)).write.parquet(staging + "2")
    spark.read.parquet(staging + "2").write.mode("overwrite").partitionBy(upsert.PARTITION).parquet(table)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    upsert.merge_arrivals(spark, table, t.sales, t.stores, t.products, t.holidays, t.traffic)
    from shelfcast.plans import inputs

    assert _rows(upsert.read_enriched_upsert(spark, table)) == _rows(inputs.enriched_from(t).drop("oil_price"))


def test_full_report_skips_absent_tables(spark):
    out = tempfile.mkdtemp(prefix="report-test-")
    assert stages.full_report(spark, out).count() == 0
    el = spark.createDataFrame([("A", 1, 0.5, 40, 0.3), ("B", 2, 0.1, 35, 0.2)], "family string, cluster int, elasticity double, n_obs bigint, r_squared double")
    el.write.parquet(os.path.join(out, stages.ELASTICITY))
    reports = {r.report for r in stages.full_report(spark, out).collect()}
    assert reports == {"elasticity_summary", "most_elastic_segments", "least_elastic_segments"}


def test_elasticity_and_pricing_jobs_save_their_tables(spark, sf0001):
    from shelfcast.plans import inputs

    out = tempfile.mkdtemp(prefix="jobs-test-")
    el_path = os.path.join(out, stages.ELASTICITY)
    table, summary = stages.elasticity_job(inputs.enriched(spark, sf0001), el_path)
    rows = table.collect()
    assert rows == sorted(rows, key=lambda r: (-r.elasticity, r.family, r.cluster))
    assert summary.first().segments == len(rows) == spark.read.parquet(el_path).count()
    priced = stages.pricing_job(spark, el_path, os.path.join(out, stages.RECOMMENDATIONS))
    assert [r.rank for r in priced.recommendations.collect()] == list(range(1, len(rows) + 1))
    assert priced.summary.first().segments == len(rows)
    assert priced.top_segments.count() <= 10
    assert os.path.isdir(os.path.join(out, stages.RECOMMENDATIONS + "_summary"))


def test_cached_enriched_rebuilds_when_an_input_changes(spark, sf0001):
    inputs_dir = tempfile.mkdtemp(prefix="cache-inputs-")
    for name in readers.TABLE_FILES.values():
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(inputs_dir, f"{name}.parquet"))
    saved = os.path.join(tempfile.mkdtemp(prefix="cache-test-"), "enriched")
    stages.cached_enriched(spark, inputs_dir, saved)
    # Made-up change to the store lookup: every store moves to cluster 1.
    stores_path = os.path.join(inputs_dir, "stores.parquet")
    changed = spark.read.parquet(stores_path).withColumn("cluster", F.lit(1)).collect()
    spark.createDataFrame(changed, spark.read.parquet(stores_path).schema).write.mode("overwrite").parquet(stores_path)
    rebuilt = stages.cached_enriched(spark, inputs_dir, saved)
    assert {r.cluster for r in rebuilt.where("cluster IS NOT NULL").select("cluster").distinct().collect()} == {1}


def test_upsert_stopped_within_its_swap_is_completed(spark, sf0001):
    t = readers.read_tables(spark, sf0001)
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "enriched")
    cut = upsert.arrival_cuts(t.sales, 2)[0]
    upsert.merge_arrivals(spark, table, t.sales, t.stores, t.products, t.holidays, None, until=cut)
    upsert.merge_arrivals(spark, table, t.sales, t.stores, t.products, t.holidays, None)
    expected = _rows(upsert.read_enriched_upsert(spark, table))
    # What a stop between removing a month and putting the new one in place leaves behind.
    shutil.rmtree(os.path.join(table, f"{upsert.PARTITION}=2017-03"))
    state = spark.createDataFrame([(cut,)], "merged_until timestamp").collect()
    spark.createDataFrame(state, "merged_until timestamp").write.mode("overwrite").parquet(table + "_state")
    upsert.merge_arrivals(spark, table, t.sales, t.stores, t.products, t.holidays, None)
    assert _rows(upsert.read_enriched_upsert(spark, table)) == expected


def test_a_merge_enriches_its_new_rows_once(spark, sf0001, tmp_path):
    t = readers.read_tables(spark, sf0001)
    seen = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(item):
        seen.add(1)
        return item

    days = [dt.date(2017, 1, 1), dt.date(2017, 1, 2)]
    sales = feed(spark, [(i, day, 1, i, 1.0, "False") for day in days for i in range(5 * day.day, 5 * day.day + 5)])
    sales = sales.withColumn("item_nbr", counted("item_nbr"))
    for day in days:
        seen.value = 0
        until = dt.datetime.combine(day, dt.time(12)) + dt.timedelta(days=1)
        upsert.merge_arrivals(spark, str(tmp_path / "table"), sales, t.stores, t.products, t.holidays, t.traffic, until)
        assert seen.value == 5
    assert upsert.read_enriched_upsert(spark, str(tmp_path / "table")).count() == 10
