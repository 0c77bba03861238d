"""Demand forecasting: time split, mean baseline, ridge and random-forest models, metrics.

Models are fitted with Spark: the baseline is a grouped mean, ridge solves the normal equations
(one pass sums the products of features, so only features × features matrices
reach the driver) and the forest is MLlib's distributed tree learner. Only fitted
parameters and scalar statistics come back to the driver, never rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.matrices import row_matrix
from shelfcast.operators.boosting import BoostedTrees, fit_boosted_trees
from shelfcast.operators.features import feature_array, select_features
from shelfcast.operators.sampling import cap_training_rows
from shelfcast.session import work_root

KEY = schemas.ROW_KEY
MODEL_NAMES = ("MeanBaseline", "ridge", "random_forest")
VAL_WEEKS = 8


# --------------------------------------------------------------------------- split


def split_cutoff(feature_table: DataFrame, val_weeks: int = VAL_WEEKS) -> dt.date | None:
    """Latest date minus ``7 * val_weeks`` days; rows on or before it are training rows."""
    latest = feature_table.agg(F.max("date")).first()[0]
    return None if latest is None else latest - dt.timedelta(days=7 * val_weeks)


def with_split(feature_table: DataFrame, val_weeks: int = VAL_WEEKS, dates: DataFrame | None = None) -> DataFrame:
    """Add ``split``: 'train' up to the cutoff date, 'validation' after it.

    ``dates`` may be any frame with the same set of dates (for instance feed rows before
    repeated deliveries are removed), so finding the latest date does not recompute the table.
    """
    cutoff = split_cutoff(dates if dates is not None else feature_table, val_weeks)
    if cutoff is None:
        return feature_table.withColumn("split", F.lit("train"))
    side = F.when(F.col("date") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("validation"))
    return feature_table.withColumn("split", side)


def temporal_split(feature_table: DataFrame, val_weeks: int = VAL_WEEKS) -> DataFrame:
    """Key and split of every feature row."""
    return with_split(feature_table, val_weeks).select(*KEY, "split")


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Per side: first and last date and row count."""
    return split_rows.groupBy("split").agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date"), F.count("*").alias("rows")
    )


# --------------------------------------------------------------------------- baseline


def baseline_fit(train: DataFrame) -> DataFrame:
    """Mean training sales per (store, item), plus a row with null keys holding the global mean.

    The global mean is over rows, not over pair means; it is combined from the per-pair sums, so
    the training rows are aggregated once.
    """
    rows = train.where(F.col("unit_sales").isNotNull())
    pairs = rows.groupBy(*schemas.SERIES_KEY).agg(F.sum("unit_sales").alias("s"), F.count("*").alias("rows"))
    overall = pairs.agg(F.sum("s").alias("s"), F.sum("rows").alias("rows")).where(F.col("rows") > 0)
    pair_rows = pairs.select(*schemas.SERIES_KEY, (F.col("s") / F.col("rows")).alias("mean_sales"), "rows")
    global_row = overall.select(
        F.lit(None).cast("bigint").alias("store_nbr"),
        F.lit(None).cast("bigint").alias("item_nbr"),
        (F.col("s") / F.col("rows")).alias("mean_sales"),
        F.col("rows").cast("bigint").alias("rows"),
    )
    return pair_rows.unionByName(global_row)


def baseline_predict(validation: DataFrame, fit: DataFrame) -> DataFrame:
    """Each validation row's pair mean, or the global mean for pairs without training rows."""
    global_mean = fit.where(F.col("store_nbr").isNull() & F.col("item_nbr").isNull()).select("mean_sales").first()
    fallback = F.lit(None if global_mean is None else global_mean[0]).cast("double")
    pairs = fit.where(F.col("store_nbr").isNotNull() & F.col("item_nbr").isNotNull()).select(
        *schemas.SERIES_KEY, F.col("mean_sales").alias("pair_mean")
    )
    scored = validation.select(*KEY, F.col("unit_sales").alias("actual")).join(pairs, schemas.SERIES_KEY, "left")
    return scored.select(*KEY, "actual", F.coalesce(F.col("pair_mean"), fallback).alias("prediction"))


# --------------------------------------------------------------------------- model input


def prepare_model_input(split_table: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Key, split, the listed features as doubles with nulls as 0, and the label (unit_sales)."""
    features = features or select_features(split_table.columns)
    return split_table.select(
        *KEY, "split", feature_array(features, fill_nulls=True).alias("features"), F.col(schemas.TARGET).alias("label")
    )


def _training(model_input: DataFrame) -> DataFrame:
    return model_input.where((F.col("split") == "train") & F.col("label").isNotNull())


def _validation(model_input: DataFrame) -> DataFrame:
    return model_input.where(F.col("split") == "validation")


@dataclass
class Standardizer:
    """Training means and population deviations per feature position."""

    means: list[float]
    stds: list[float]

    def z_column(self, features: Column) -> Column:
        means = F.array(*[F.lit(float(m)) for m in self.means])
        stds = F.array(*[F.lit(float(s)) for s in self.stds])

        def scale(x, i):
            sd = F.element_at(stds, i + 1)
            return F.when(sd == 0, F.lit(0.0)).otherwise((x - F.element_at(means, i + 1)) / sd)

        return F.transform(features, scale)


def fit_standardizer(model_input: DataFrame, width: int) -> Standardizer:
    train = _training(model_input)
    aggs = []
    for i in range(width):
        v = F.col("features")[i]
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    means = [row[f"m{i}"] or 0.0 for i in range(width)]
    stds = [row[f"s{i}"] or 0.0 for i in range(width)]
    return Standardizer(means, stds)


def standardize_features(model_input: DataFrame, width: int) -> DataFrame:
    """Key, split and z: each feature minus its training mean over its population deviation (0 if flat)."""
    scaler = fit_standardizer(model_input, width)
    return model_input.select(*KEY, "split", scaler.z_column(F.col("features")).alias("z"))


# --------------------------------------------------------------------------- models


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector("features"))


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature."""

    intercept: float
    coefficients: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the forecast as ``raw``."""
        effects = [F.col("features")[i] * F.lit(float(w)) for i, w in enumerate(self.coefficients)]
        return df.withColumn("raw", sum(effects, F.lit(self.intercept)))


def centred_products(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Of the arrays in ``row``: their number, mean, and summed products of each two values less their means.

    Every task sums its own rows up, so one small matrix a task reaches the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, first, total, products = 0, None, 0.0, 0.0
        for batch in batches:
            if batch.num_rows:
                values = row_matrix(batch, "row")
                first = values[0].copy() if first is None else first
                values = values - first  # small numbers keep their digits, and what never varies is exactly 0
                n, total, products = n + len(values), total + values.sum(axis=0), products + values.T @ values
        if n:
            found = [n], [first + total / n], [(products - np.outer(total, total) / n).ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["n", "mean", "products"])

    n, mean, products = 0, 0.0, 0.0
    for part in rows.select("row").mapInArrow(sums, "n long, mean array<double>, products array<double>").collect():
        own = np.asarray(part["mean"])
        gap, both = own - mean, n + part["n"]
        products = products + np.reshape(part["products"], (len(own), -1)) + np.outer(gap, gap) * (n * part["n"] / both)
        n, mean = both, mean + gap * (part["n"] / both)
    return n, mean, products


def fit_ridge(model_input: DataFrame, alpha: float = 1.0) -> LinearModel:
    """Ridge regression on standardised features with an unpenalised intercept.

    Minimises sum((label - b - w.z)^2) + alpha * |w|^2, z being the features standardised by
    the training mean and population deviation; features that never vary get weight 0.
    """
    n, mean, products = centred_products(_training(model_input).select(F.concat("features", F.array("label")).alias("row")))
    if not n:
        raise ValueError("no training rows with a label")
    deviation = np.sqrt(np.diag(products)[:-1].clip(0) / n)
    scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    system = products[:-1, :-1] * np.outer(scale, scale) + alpha * np.eye(len(scale))
    weights = np.linalg.lstsq(system, products[:-1, -1] * scale, rcond=None)[0] * scale
    return LinearModel(float(mean[-1] - weights @ mean[:-1]), weights)


def forest_estimator(seed: int = 42, num_trees: int = 100, max_depth: int = 12, min_rows_per_leaf: int = 20):
    """100 regression trees on bootstrap samples, depth 12, 20 rows per leaf, all features per split."""
    return RandomForestRegressor(
        featuresCol="vec",
        labelCol="label",
        predictionCol="raw",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_rows_per_leaf,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        bootstrap=True,
        seed=seed,
        maxMemoryInMB=1024,
        cacheNodeIds=True,
        # The cached node ids gain one lineage step per tree level, so depth bounds the lineage
        # and no checkpoint is needed.
        checkpointInterval=-1,
    )


# Rows per partition of the forest's training set. Every partition sends the split statistics
# of every open node to the reducers, so partitions beyond what the rows need only add shuffle;
# the 500,000-row cap gives at most 50 partitions however large the cluster.
FOREST_ROWS_PER_PARTITION = 10_000

# The forest is grown as this many equal parts at once, each on its own share of the cores.
FOREST_PARTS = 4


class Forest:
    """A random forest grown as several smaller forests of the same kind, each with its own seed.

    Its prediction is the mean over all trees, which is the tree-count-weighted mean of the
    parts' predictions, and its importances are the tree-weighted mean of the parts'
    importances: the same quantities as for one forest of all the trees. Growing the parts in
    parallel ships fewer split statistics, because each part reads fewer partitions.
    """

    def __init__(self, parts: list):
        self.parts = parts
        self.trees = [p.getNumTrees for p in parts]

    @property
    def featureImportances(self):
        from pyspark.ml.linalg import DenseVector

        total = None
        for part, n in zip(self.parts, self.trees):
            v = part.featureImportances.toArray() * n
            total = v if total is None else total + v
        norm = total.sum()
        return DenseVector(total / norm if norm > 0 else total)

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for i, part in enumerate(self.parts):
            out = part.copy().setPredictionCol(f"_raw{i}").transform(out)
        weighted = sum(F.col(f"_raw{i}") * F.lit(float(n)) for i, n in enumerate(self.trees))
        return out.withColumn("raw", weighted / F.lit(float(sum(self.trees)))).drop(*[f"_raw{i}" for i in range(len(self.parts))])


def _tree_counts(num_trees: int, parts: int) -> list[int]:
    parts = max(1, min(parts, num_trees))
    return [num_trees // parts + (1 if i < num_trees % parts else 0) for i in range(parts)]


def fit_forest(
    model_input: DataFrame,
    cap: int = 500_000,
    seed: int = 42,
    num_trees: int = 100,
    max_depth: int = 12,
    min_rows_per_leaf: int = 20,
    parts: int = FOREST_PARTS,
) -> Forest:
    """Fit the forest on at most ``cap`` training rows drawn by :func:`cap_training_rows`.

    The capped rows are laid out in a fixed number of partitions (at least 10,000 rows each, at
    most each part's share of the cluster's parallelism) by hashing their key, so the
    bootstrap, which draws per partition, is the same for the same rows and seed. The trees are
    grown as ``parts`` forests in parallel, with seeds ``seed``, ``seed + 1``, ...
    """
    spark = model_input.sparkSession
    work_root(spark)
    # The cap draws from all training rows; rows without a label are dropped afterwards.
    train_rows = model_input.where(F.col("split") == "train")
    train = cap_training_rows(train_rows, cap=cap, seed=seed).where(F.col("label").isNotNull())
    n = train.count()
    counts = _tree_counts(num_trees, parts)
    share = max(1, spark.sparkContext.defaultParallelism // len(counts))
    layout = max(1, min(share, -(-n // FOREST_ROWS_PER_PARTITION)))
    laid_out = train.repartition(layout, *KEY).sortWithinPartitions(*KEY)
    rows = _vectors(laid_out).select("vec", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.count()

        def grow(i: int):
            est = forest_estimator(seed=seed + i, num_trees=counts[i], max_depth=max_depth, min_rows_per_leaf=min_rows_per_leaf)
            return est.fit(rows)

        with ThreadPoolExecutor(max_workers=len(counts)) as pool:
            return Forest(list(pool.map(grow, range(len(counts)))))
    finally:
        rows.unpersist()


def score(model, rows: DataFrame) -> DataFrame:
    """Key, actual and the model's prediction clipped at 0."""
    out = model.transform(_vectors(rows))
    return out.select(*KEY, F.col("label").alias("actual"), F.greatest(F.col("raw"), F.lit(0.0)).alias("prediction"))


def ridge_forecast(model_input: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Validation rows scored by ridge, clipped at 0."""
    return score(fit_ridge(model_input, alpha), _validation(model_input))


def forest_forecast(model_input: DataFrame, cap: int = 500_000, seed: int = 42) -> DataFrame:
    """Validation rows scored by the random forest, clipped at 0."""
    return score(fit_forest(model_input, cap, seed), _validation(model_input))


def without_bulk(training: DataFrame, share: float = 0.995) -> DataFrame:
    """Labels above this quantile count as that quantile, so that rare bulk orders don't shift whole models."""
    most = training.agg(F.percentile_approx("label", share, 10_000)).first()[0]
    return training.withColumn("label", F.least("label", F.lit(most)))


def fit_boosted(model_input: DataFrame, seed: int = 42, num_trees: int = 40, max_depth: int = 5, step: float = 0.2) -> BoostedTrees:
    """Boosted regression trees on all training rows with a label, each tree fitted to the errors left so far.

    Bulk orders are toned down (without_bulk): else one would shift every forecast of its leaf.
    """
    training = without_bulk(_training(model_input).select("features", "label"))
    return fit_boosted_trees(training, num_trees, max_depth, step, min_rows=20, seed=seed)


def boosted_forecast(model_input: DataFrame, **options: float) -> DataFrame:
    """Validation rows scored by boosted trees, clipped at 0; see fit_boosted for the options."""
    return score(fit_boosted(model_input, **options), _validation(model_input))


def check_model_name(name: str) -> str:
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; choose one of {', '.join(MODEL_NAMES)}")
    return name


def predict_demand(split_table: DataFrame, model_name: str, features: list[str] | None = None) -> DataFrame:
    """Validation rows scored by the named model: 'MeanBaseline', 'ridge' or 'random_forest'.

    An unknown name fails before any work is done.
    """
    check_model_name(model_name)
    if model_name == "MeanBaseline":
        fit = baseline_fit(split_table.where(F.col("split") == "train"))
        preds = baseline_predict(split_table.where(F.col("split") == "validation"), fit)
    else:
        model_input = prepare_model_input(split_table, features)
        preds = ridge_forecast(model_input) if model_name == "ridge" else forest_forecast(model_input)
    return preds.select(*KEY, F.lit(model_name).alias("model"), "actual", "prediction")


# --------------------------------------------------------------------------- metrics


def forecast_metrics(predictions: DataFrame) -> DataFrame:
    """Per model over rows with an actual value: MAE and RMSE to 4 places."""
    err = F.col("actual") - F.col("prediction")
    return (
        predictions.where(F.col("actual").isNotNull())
        .groupBy("model")
        .agg(F.round(F.avg(F.abs(err)), 4).alias("MAE"), F.round(F.sqrt(F.avg(err * err)), 4).alias("RMSE"))
    )


def feature_importances(spark: SparkSession, forest_model, features: list[str]) -> DataFrame:
    """Impurity importance of each feature (normalised to sum to 1), largest first.

    The importances are part of the fitted model, one number per feature.
    """
    values = forest_model.featureImportances.toArray().tolist()
    rows = [(name, float(values[i]) if i < len(values) else 0.0) for i, name in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(
        F.col("importance").desc(), F.col("feature").asc()
    )


def top_features(importances: DataFrame, k: int = 10) -> DataFrame:
    """The k most important features, ranked from 1 (ties by name)."""
    ranked = importances.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int")
    )
    return ranked.where(F.col("rank") <= k).select("rank", "feature", "importance")


@dataclass
class Comparison:
    """Metrics of the three models and the forest's importances."""

    results: DataFrame
    importances: DataFrame
    predictions: DataFrame


def compare_models(split_table: DataFrame, features: list[str] | None = None, cap: int = 500_000, seed: int = 42) -> Comparison:
    """Fit baseline, ridge and forest on training rows and score all three on validation rows.

    The fits read the split table several times, so pass a materialised one (written or
    checkpointed) rather than a plan that recomputes the feature windows on every read.
    """
    features = features or select_features(split_table.columns)
    model_input = prepare_model_input(split_table, features)
    train_rows = split_table.where(F.col("split") == "train").select(*KEY, "unit_sales")
    val_rows = split_table.where(F.col("split") == "validation").select(*KEY, "unit_sales")
    base = baseline_predict(val_rows, baseline_fit(train_rows)).withColumn("model", F.lit("MeanBaseline"))
    ridge = score(fit_ridge(model_input), _validation(model_input)).withColumn("model", F.lit("ridge"))
    forest_model = fit_forest(model_input, cap=cap, seed=seed)
    forest = score(forest_model, _validation(model_input)).withColumn("model", F.lit("random_forest"))
    predictions = base.unionByName(ridge).unionByName(forest)
    return Comparison(
        results=forecast_metrics(predictions),
        importances=feature_importances(split_table.sparkSession, forest_model, features),
        predictions=predictions,
    )


def model_vs_baseline(results: DataFrame) -> DataFrame:
    """Each model's MAE as a percentage change from the baseline's (null without a usable baseline)."""
    base = results.where(F.col("model") == "MeanBaseline").select(F.col("MAE").alias("base_mae"))
    base_mae = base.first()
    b = F.lit(None if base_mae is None else base_mae[0]).cast("double")
    change = F.when(b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise((F.col("MAE") / b - F.lit(1.0)) * F.lit(100.0))
    return results.select("model", "MAE", change.alias("mae_change_pct"))


def forecast_error_by_family(predictions: DataFrame, families: DataFrame) -> DataFrame:
    """MAE and RMSE (4 places) of each model per product family over rows with an actual value.

    ``families`` maps item_nbr to family; items without a family form the null group.
    """
    labelled = predictions.where(F.col("actual").isNotNull()).join(families.select("item_nbr", "family"), "item_nbr", "left")
    err = F.col("actual") - F.col("prediction")
    return labelled.groupBy("model", "family").agg(
        F.count("*").alias("rows"),
        F.round(F.avg(F.abs(err)), 4).alias("MAE"),
        F.round(F.sqrt(F.avg(err * err)), 4).alias("RMSE"),
    )


def forecast_error_by_store(predictions: DataFrame) -> DataFrame:
    """MAE and RMSE (4 places) of each model per store over rows with an actual value."""
    err = F.col("actual") - F.col("prediction")
    return (
        predictions.where(F.col("actual").isNotNull())
        .groupBy("model", "store_nbr")
        .agg(F.count("*").alias("rows"), F.round(F.avg(F.abs(err)), 4).alias("MAE"), F.round(F.sqrt(F.avg(err * err)), 4).alias("RMSE"))
    )
