"""Text quality by a sparse ensemble of rules over statistics of the text.

Shallow trees are grown on labelled texts, every path in them becomes a rule (a conjunction of
comparisons), a lasso logistic regression keeps the few rules that matter, and these are compiled
into one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from operator import eq

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import settled, whole_text, with_workers

#: Labelled texts that a model is fitted on at most; more of them change the rules little.
TRAINING_ROWS = 20_000


STATISTICS = (
    "log_words",
    "word_length",
    "symbols",
    "lone_symbols",
    "capitals",
    "digits",
    "lines",
    "repeated_words",
    "doubled_words",
)

_ALL = bytes(range(256))
_others = lambda kept: bytes(b for b in _ALL if not (b < 128 and kept(chr(b))))
_NOT_SYMBOL = _others(lambda c: not c.isalnum() and c.isprintable() and c != " ")
_NOT_CAPITAL, _NOT_DIGIT = _others(str.isupper), _others(str.isdigit)


def text_statistics(text: str) -> tuple[float, ...]:
    """The named statistics of a whole text, most of them as counts per word; without words all are 0."""
    words, data = text.split(), text.encode("utf-8", "surrogatepass")
    if not words:
        return (0.0,) * len(STATISTICS)
    n, distinct = len(words), set(words)
    return (
        math.log1p(n),
        len(text) / n,
        len(data.translate(None, _NOT_SYMBOL)) / n,
        sum(words.count(w) for w in distinct if len(w) == 1 and not w.isalnum()) / n,
        len(data.translate(None, _NOT_CAPITAL)) / n,
        len(data.translate(None, _NOT_DIGIT)) / n,
        text.count("\n") / n,
        1 - len(distinct) / n,
        sum(map(eq, words, words[1:])) / n,
    )


@dataclass(frozen=True)
class RuleModel:
    """score = 1 / (1 + exp(-(intercept + sum of the weights of the rules that hold)))."""

    intercept: float
    rules: tuple[tuple[str, float], ...]

    def score(self) -> Column:
        """The score as an expression over the struct of with_statistics."""
        total = F.lit(self.intercept)
        for condition, weight in self.rules:
            total = total + F.when(F.expr(condition), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> set[str]:
    """Every path of printed decision trees, from the root to each inner and end node, as an SQL condition."""
    rules, path = set(), []
    for line in description.splitlines():
        if test := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(test[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"{names[int(test[3])]} {test[4]} {float(test[5])!r}D")]
            rules.add(" AND ".join(sorted({p[1] for p in path})))
    return rules


def labelled_sample(labels: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled keys, picked by hash: the same ones whenever the labels are the same."""
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label")).dropna().dropDuplicates(["_key"])
    return known.orderBy(F.xxhash64("_key"), "_key").limit(rows)


def with_statistics(docs: DataFrame, text: str) -> DataFrame:
    """Add the struct ``_stat`` of text_statistics.

    A generator of one row makes it, since Spark would copy a plain expression into every comparison
    of a filter and compute it again in each.
    """

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype="float64")

    return with_workers(docs).select("*", F.explode(F.array(statistics(whole_text(text)))).alias("_stat"))


def fit_rules(rows: DataFrame, trees: int = 10, depth: int = 3, lasso: float = 0.002) -> RuleModel:
    """Fit on rows with ``_stat`` and ``label`` 0 or 1.

    With labels of one class only the score is that class for every text, and with none it is 0.5.
    """
    names = [f"_stat.{n}" for n in STATISTICS]
    rows = settled(rows.select("label", "_stat").coalesce(4))  # bounded by the sample
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(7.0 * (2 * next(iter(counts)) - 1) if counts else 0.0, ())
    grown = rows.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.7, seed=7).fit(grown)
    conditions = sorted(tree_rules(forest.toDebugString, names))
    held = F.array(*(F.expr(c).cast("double") for c in conditions))
    fitted = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=40, tol=1e-4).fit(
        settled(rows.select("label", array_to_vector(held).alias("features")))
    )
    weights = zip(conditions, fitted.coefficients.toArray().tolist())
    return RuleModel(float(fitted.intercept), tuple((c, w) for c, w in weights if w))


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str = "quality", training_rows: int = TRAINING_ROWS
) -> RuleModel:
    """Fit on the texts of at most ``training_rows`` labelled documents."""
    sample = labelled_sample(labels, key, label, training_rows)
    known = docs.select(F.col(key).alias("_key"), F.col(text)).join(F.broadcast(sample), "_key")
    return fit_rules(with_statistics(known, text))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """One row per document: key and score, the chance that its label is 1.

    The model is fitted on at most ``training_rows`` of ``labels`` (key, label). Null texts count as
    empty and get the score of an empty text. Rows are scored one by one, repeated ones included.
    """
    model = fit_quality(docs, labels, key, text, label, training_rows)
    return with_statistics(docs.select(key, text), text).select(key, model.score().alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose score is ``least`` or more, with their own columns."""
    model = fit_quality(docs, labels, key, text)
    return with_statistics(docs, text).where(model.score() >= least).drop("_stat")
