"""Exact medians of very large groups without holding a group in one task.

Spark's exact ``median`` keeps every distinct value of a group in one reducer. Here the two
middle order statistics are found by narrowing instead:

1. one pass counts each group and takes approximate quantiles just below and above the
   middle; ``percentile_approx`` has a rank error of at most ``n / accuracy``, so the middle
   values lie between those two quantiles;
2. one pass counts, per group, the rows below that band and inside it, which confirms that the
   middle ranks fall inside; a band still larger than ``band_rows`` is narrowed again the same
   way;
3. the band's rows are counted per distinct value, and running totals over those values find
   the middle. Narrowing ends at a single value, so rows that tie at the middle never matter.

The (group, value) projection is written to the checkpoint folder first, so the passes scan
two columns instead of recomputing the input. Only one row of bounds per group reaches the
driver, so this suits groupings with few groups (a promotion flag, a holiday flag).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import work_root

BAND_ROWS = 2_000_000
ACCURACY = 10_000


def _middle_ranks(n: int) -> tuple[int, int]:
    return (n - 1) // 2, n // 2


def _is(g) -> F.Column:
    return F.col("g").isNull() if g is None else (F.col("g") == F.lit(g))


def _inside(lo, hi) -> F.Column:
    c = F.lit(True)
    if lo is not None:
        c = c & (F.col("v") >= F.lit(lo))
    if hi is not None:
        c = c & (F.col("v") <= F.lit(hi))
    return c


def _band(vals: DataFrame, state: dict) -> DataFrame:
    """Rows of each group inside its current bounds."""
    cond = None
    for g, (lo, hi, _) in state.items():
        c = _is(g) & _inside(lo, hi)
        cond = c if cond is None else (cond | c)
    return vals.where(cond) if cond is not None else vals.limit(0)


def exact_median(df: DataFrame, key: str, value: str, band_rows: int = BAND_ROWS, accuracy: int = ACCURACY) -> DataFrame:
    """(key, median) per group: the middle non-null value, or the mean of the two middle values.

    Rows with a null key or value are left out.
    """
    spark = df.sparkSession
    work_root(spark)
    vals = (
        df.where(F.col(value).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("g"), F.col(value).cast("double").alias("v"))
        .checkpoint(eager=True)
    )
    margin = 2.0 / accuracy
    first = vals.groupBy("g").agg(
        F.count("*").alias("n"), F.percentile_approx("v", [max(0.0, 0.5 - 2 * margin), min(1.0, 0.5 + 2 * margin)], accuracy).alias("q")
    )
    groups, state, sizes = {}, {}, {}
    for r in first.collect():
        groups[r.g] = r.n
        state[r.g] = [r.q[0], r.q[1], None]
    for _ in range(12):
        # Confirm new bounds: the middle ranks must fall inside them, else use the whole group.
        pending = [g for g, s in state.items() if s[2] is None]
        if pending:
            counts = vals.agg(
                *[F.count_if(_is(g) & (F.col("v") < F.lit(state[g][0]))).alias(f"u{i}") for i, g in enumerate(pending)],
                *[F.count_if(_is(g) & _inside(state[g][0], state[g][1])).alias(f"m{i}") for i, g in enumerate(pending)],
            ).first()
            for i, g in enumerate(pending):
                under, inside = counts[f"u{i}"], counts[f"m{i}"]
                k1, k2 = _middle_ranks(groups[g])
                if under <= k1 and under + inside >= k2 + 1:
                    state[g][2], sizes[g] = under, inside
                else:
                    state[g], sizes[g] = [None, None, 0], groups[g]
        large = [g for g in groups if sizes[g] > band_rows and (state[g][0] is None or state[g][0] < state[g][1])]
        if not large:
            break
        # Narrow bands that are still too large around the middle ranks' positions inside them.
        for g in large:
            lo, hi, below = state[g]
            k1, k2 = _middle_ranks(groups[g])
            m = sizes[g]
            p1 = max(0.0, (k1 - below) / max(m - 1, 1) - 2 * margin)
            p2 = min(1.0, (k2 - below) / max(m - 1, 1) + 2 * margin)
            q = vals.where(_is(g) & _inside(lo, hi)).agg(F.percentile_approx("v", [p1, p2], accuracy)).first()[0]
            state[g] = [q[0], q[1], None]
    for g, s in state.items():
        if s[2] is None:  # bounds that no pass has confirmed are not used
            state[g] = [None, None, 0]
    meta = spark.createDataFrame(
        [(g, s[2], *_middle_ranks(groups[g])) for g, s in state.items()],
        vals.select("g").schema.add("below", "long").add("k1", "long").add("k2", "long"),
    )
    # Tied rows are counted before the shuffle, so only distinct values are put in order.
    counts = _band(vals, state).groupBy("g", "v").agg(F.count("*").alias("c")).join(F.broadcast(meta), "g")
    upto = F.col("below") + F.sum("c").over(Window.partitionBy("g").orderBy("v"))
    reached = lambda k: F.min(F.when(F.col("upto") > F.col(k), F.col("v")))
    return (
        counts.withColumn("upto", upto).groupBy("g").agg((reached("k1") + reached("k2")) / F.lit(2.0)).toDF(key, "median")
    )
