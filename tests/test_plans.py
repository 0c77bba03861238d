"""Checks on the physical plans: no Python in the hot path, one shuffle for all window features,
lookups broadcast, filters and column pruning reaching the scans."""

import contextlib
import io
import re

from shelfcast import schemas
from shelfcast.plans import catalog, inputs, stages


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_feature_table_has_one_series_exchange(spark, sf0001):
    ft = inputs.feature_table(spark, sf0001)
    plan = _formatted(ft)
    series = re.findall(r"hashpartitioning\(store_nbr#\d+L, item_nbr#\d+L", plan)
    assert len(series) == 1, plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 6


def test_rows_move_to_their_series_before_lookups_widen_them(spark, sf0001):
    plan = _formatted(inputs.feature_table(spark, sf0001))
    moved = re.findall(r"Input \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning\(store_nbr#\d+L, item_nbr", plan)
    assert [{c.split("#")[0].strip() for c in cols.split(",")} for cols in moved] == [{*schemas.ROW_KEY, "unit_sales", "onpromotion"}]


def test_feature_rows_are_shuffled_once(spark, sf0001):
    """Copies are dropped where the series features are computed, without a shuffle and hash table of all ids."""
    plan = _formatted(inputs.feature_table(spark, sf0001))
    assert "hashpartitioning(id#" not in plan, plan


def test_only_the_longest_mean_slides_over_its_rows(spark, sf0001):
    """Other series features look earlier rows up, as Spark adds a sliding frame up anew for every row."""
    frames = re.findall(r"RowFrame, (-\d+), (-\d+)", _formatted(inputs.feature_table(spark, sf0001)))
    assert {f for f in frames if f[0] != f[1]} == {("-28", "-1")}, frames


def test_saved_model_tables_hold_only_what_models_read(spark, sf0001):
    wanted = {*schemas.ROW_KEY, "unit_sales", "split", *schemas.CORE_FEATURES, *schemas.OPTIONAL_FEATURES}
    assert set(inputs.model_split_table(spark, sf0001).columns) == wanted
    assert set(stages.feature_stage(inputs.enriched(spark, sf0001)).columns) == wanted
    assert "model_input" not in _formatted(catalog.prepare_model_input(spark, sf0001))  # read once, so not saved first


def test_segment_plan_prunes_columns_and_broadcasts(spark, sf0001):
    df = inputs.recommendations(spark, sf0001)
    plan = _formatted(df)
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*daily_sales.parquet\]\nReadSchema: (struct<[^>]*>)", plan)
    assert scans and all("ingested_at" not in s for s in scans), scans
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan


def test_split_filter_stays_above_windows(spark, sf0001):
    split = inputs.split_table(spark, sf0001)
    validation = split.where("split = 'validation'")
    plan = _formatted(validation)
    window_at = plan.find("Window")
    assert window_at >= 0
    scan_filters = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert all("date" not in f or "IsNotNull" in f for f in scan_filters), scan_filters


def test_single_partition_steps_never_carry_fact_rows(spark, sf0001):
    """Global windows and ranks run only on calendar- or segment-sized tables."""
    for df in (inputs.feature_table(spark, sf0001), inputs.recommendations(spark, sf0001)):
        plan = _formatted(df)
        singles = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: SinglePartition", plan)
        assert singles, plan
        assert all("item_nbr" not in cols and "store_nbr" not in cols for cols in singles), singles


def test_jobs_on_clean_sales_join_no_lookup(spark, sf0001):
    for job in (catalog.month_seasonality, catalog.lag_features, catalog.baseline_fit):
        plan = _formatted(job(spark, sf0001))
        assert "products.parquet" not in plan and "stores.parquet" not in plan and "Join" not in plan


def test_quality_report_sorts_nothing_and_samples_filter_before_removing_copies(spark, sf0001):
    assert "SortAggregate" not in _formatted(catalog.sales_quality_report(spark, sf0001))
    plan = _formatted(catalog.sample_sales(spark, sf0001, n=500))
    threshold = re.search(r"xxhash64\(42, id#\d+L, 42\) < ", plan)
    assert threshold and threshold.start() < plan.index(") HashAggregate\nInput"), plan  # steps are listed from the scan up
