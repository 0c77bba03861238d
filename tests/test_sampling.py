from builders import D
from shelfcast.operators import sampling


def _clean(spark, n):
    rows = [(i, D(2017, 1, 1 + i % 28), i % 5, i % 11, float(i % 7), i % 2) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion int")


def test_exact_size_and_repeatable_across_partitionings(spark):
    df = _clean(spark, 5000)
    a = sampling.sample_sales(df, 700, seed=7)
    b = sampling.sample_sales(df.repartition(13), 700, seed=7)
    ids_a = [r.id for r in a.collect()]
    ids_b = [r.id for r in b.collect()]
    assert len(ids_a) == 700 and len(set(ids_a)) == 700
    assert sorted(ids_a) == sorted(ids_b)
    assert set(ids_a) <= set(range(5000))
    other = {r.id for r in sampling.sample_sales(df, 700, seed=8).collect()}
    assert other != set(ids_a)


def test_small_input_returned_whole(spark):
    df = _clean(spark, 50)
    assert sampling.sample_sales(df, 100).count() == 50
    assert sampling.sample_sales(df, 0).count() == 0


def test_roughly_uniform(spark):
    df = _clean(spark, 4000)
    hits = [0] * 4
    for seed in range(8):
        for r in sampling.sample_sales(df, 1000, seed=seed).collect():
            hits[r.id // 1000] += 1
    assert all(1700 < h < 2300 for h in hits)


def test_cap_training_rows(spark):
    df = _clean(spark, 3000).select("date", "store_nbr", "item_nbr", "unit_sales").dropDuplicates(["date", "store_nbr", "item_nbr"])
    n = df.count()
    capped = sampling.cap_training_rows(df, cap=n // 2, seed=42)
    keys = [(r.date, r.store_nbr, r.item_nbr) for r in capped.collect()]
    assert len(keys) == n // 2 == len(set(keys))


def test_repeated_deliveries_count_once(spark):
    df = _clean(spark, 900)
    sample = sampling.sample_sales(df.unionByName(df).unionByName(df.where("id < 300")), 400, seed=3)
    assert sorted(r.id for r in sample.collect()) == sorted(r.id for r in sampling.sample_sales(df, 400, seed=3).collect())


def test_copies_need_no_regrouping_of_all_rows(spark, monkeypatch):
    """Most rows are copies, so the first threshold keeps too few keys; the sample is that of the keys alone."""
    rows = _clean(spark, 3000)
    copies = rows.unionByName(rows.where("id < 2500")).unionByName(rows).unionByName(rows)
    wanted = {r.id for r in sampling.sample_sales(rows, 900).collect()}
    monkeypatch.setattr(type(rows), "distinct", lambda _: 1 / 0)
    found = [r.id for r in sampling.sample_sales(copies, 900).collect()]
    assert len(found) == 900 and set(found) == wanted
    assert sampling.sample_sales(copies, 3500).count() == 3000
