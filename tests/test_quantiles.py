import statistics

from shelfcast.operators.quantiles import exact_median


def test_ties_beyond_the_band_limit_keep_the_true_median(spark):
    """More rows share the middle value than a band may hold."""
    groups = {0: [1.0] * 30 + [2.0] * 400 + [5.0] * 40, 1: [0.0] * 200 + [3.0] * 200, 2: [float(i) for i in range(501)], 3: [7.0]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v double")
    got = {r["g"]: r["median"] for r in exact_median(rows, "g", "v", band_rows=50, accuracy=100).collect()}
    assert got == {g: statistics.median(values) for g, values in groups.items()}
