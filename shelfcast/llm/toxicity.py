"""Toxicity by a factorization machine over hashed terms.

Every term of the training texts has a weight. It starts from the evidence that the term's counts give,
trusted as far as such evidence holds for texts that had no part in the counts, so rare telling words
weigh in and chance does not. On top of that the machine learns corrections, and a short vector for each
common term. The products of these vectors weigh pairs of terms, so an insult that comes with the mention
of a group counts for more than both alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.quality import labelled_sample
from shelfcast.llm.runtime import settled, whole_text, with_workers

#: Labelled texts that a model is fitted on at most.
TRAINING_ROWS = 20_000
#: Training texts that a term needs for a vector of its own: pairs of rarer terms hardly ever meet.
PAIRED_TEXTS = 20

_WORD = re.compile(r"[^\W\d_]+")
_FOLDS = 5
_STRENGTHS = np.array([1.5, 3, 4.5, 7, 12, 20, 40])


def term_hashes(text: str) -> np.ndarray:
    """Distinct 32-bit hashes of a text's words and of their first 4 and 5 letters, which inflected forms share."""
    words = set(_WORD.findall(text.lower()))
    terms = words | {w[:4] + "*" for w in words if len(w) > 3} | {w[:5] + "*" for w in words if len(w) > 4}
    return np.unique(np.fromiter(map(xxhash.xxh32_intdigest, terms), np.int64, len(terms)))


def packed_terms(text: str) -> bytes:
    """The term hashes in 4 bytes each, highest byte first, so that packed texts sort like their hashes."""
    return term_hashes(text).astype(">u4").tobytes()


def _places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes among the known ones (both sorted); unknown hashes have none."""
    at = np.searchsorted(known, hashes)
    at = at[at < len(known)]
    return at[known[at] == hashes[: len(at)]]


@dataclass(frozen=True)
class TermMachine:
    intercept: float
    terms: np.ndarray  # sorted hashes
    linear: np.ndarray
    paired: np.ndarray  # sorted hashes of the terms that have vectors
    factors: np.ndarray  # one row a paired term

    def score(self, text: str) -> float:
        hashes = term_hashes(text)
        vectors = self.factors[_places(self.paired, hashes)]
        pairs = ((vectors.sum(axis=0) ** 2) - (vectors**2).sum(axis=0)).sum() / 2
        total = self.intercept + self.linear[_places(self.terms, hashes)].sum() + pairs
        return float(_chance(np.float64(total)))

    def score_column(self, text: Column) -> Column:
        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(t) for t in texts], dtype="float64")

        return toxicity(text)


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -60, 60)))


def _loss(logit: np.ndarray, label: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(label > 0, -logit, logit)).sum(dtype=np.float64))


def minimise(function: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int) -> np.ndarray:
    """A minimum of a function that returns value and gradient, by L-BFGS."""
    at, (value, slope), past = start, function(start), []
    for _ in range(steps):
        way, shares = slope.copy(), []
        for s, y in reversed(past):
            shares.append(s @ way / (y @ s))
            way -= shares[-1] * y
        way *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(np.linalg.norm(slope), 1.0)
        for (s, y), share in zip(past, reversed(shares)):
            way += (share - y @ way / (y @ s)) * s
        size = 1.0
        while True:
            there = at - size * way
            reached, new = function(there)
            if reached <= value - 1e-4 * size * (slope @ way) or size < 1e-4:
                break
            size /= 3
        if (there - at) @ (new - slope) > 1e-10:
            past = [*past[-7:], (there - at, new - slope)]
        settled_down = abs(value - reached) < 1e-4 * abs(value)
        at, value, slope = there, reached, new
        if settled_down:
            break
    return at


def _evidence(toxic: np.ndarray, texts: np.ndarray, base: float) -> tuple[np.ndarray, np.ndarray]:
    """Of terms in so many texts: by how much each shifts the log odds, and how strongly chance speaks against that."""
    odds = np.log((toxic + 2 * base) / (texts - toxic + 2 * (1 - base)) * (1 - base) / base)
    share = np.clip(toxic / np.maximum(texts, 1), 1e-9, 1 - 1e-9)
    strength = texts * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    return odds, np.searchsorted(_STRENGTHS, strength, "right")


def fit_terms(texts: list[np.ndarray], label: np.ndarray, factors: int = 4) -> TermMachine:
    """Fit on the term hashes of each text and labels 0 and 1, both of which must occur.

    Of near copies (texts of one label that share their eight smallest hashes) one counts, since
    the rare words of a text that is copied often would look telling.
    """
    own = sorted({(y, *t[:8].tolist()): i for i, (t, y) in reversed([*enumerate(zip(texts, label))])}.values())
    texts, label = [texts[i] for i in own], label[own].astype(np.float32)
    rows, base = len(texts), float(np.clip(label.mean(), 1e-3, 1 - 1e-3))
    text = np.repeat(np.arange(rows, dtype=np.int32), [len(t) for t in texts])
    terms, term = np.unique(np.concatenate(texts), return_inverse=True)

    # Each fold's texts are judged by the counts of the others.
    fold, kinds = text % _FOLDS, len(_STRENGTHS) + 1
    texts_with = np.stack([np.bincount(term[fold == f], minlength=len(terms)) for f in range(_FOLDS)])
    toxic_with = np.stack([np.bincount(term[fold == f], label[text[fold == f]], len(terms)) for f in range(_FOLDS)])
    evidence = np.zeros(rows * kinds)
    for f in range(_FOLDS):
        mine = fold == f
        odds, kind = _evidence(toxic_with.sum(0) - toxic_with[f], texts_with.sum(0) - texts_with[f], base)
        evidence += np.bincount(text[mine] * kinds + kind[term[mine]], odds[term[mine]], rows * kinds)
    evidence = evidence.reshape(rows, kinds)
    spread = (evidence.std(axis=0) + 0.1) ** 2

    def trusted(p: np.ndarray) -> tuple[float, np.ndarray]:
        logit = p[0] + evidence @ p[1:]
        error = _chance(logit) - label
        return _loss(logit, label) + 0.15 * (spread * p[1:] ** 2).sum(), np.append(error.sum(), evidence.T @ error + 0.3 * spread * p[1:])

    trust = minimise(trusted, np.append(np.log(base / (1 - base)), np.zeros(kinds)), 200)
    known = (trust[0] + evidence @ trust[1:]).astype(np.float32)
    seen = (_FOLDS - 1) / _FOLDS
    odds, _ = _evidence(toxic_with.sum(0), texts_with.sum(0), base)
    _, kind = _evidence(toxic_with.sum(0) * seen, texts_with.sum(0) * seen, base)
    linear = np.maximum(trust[1:], 0)[kind] * odds

    common = texts_with.sum(0) >= PAIRED_TEXTS
    width = int(common.sum())
    vectors = np.zeros((factors, width), np.float32)
    if width:
        kept = common[term]
        text, term = text[kept], (np.cumsum(common) - 1)[term[kept]].astype(np.int32)
        held, first = np.unique(text, return_index=True)
        by_term = text[np.argsort(term, kind="stable")]
        start = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=width))[:-1]])
        in_texts = lambda values: np.bincount(held, np.add.reduceat(values[term], first), rows).astype(np.float32)
        in_terms = lambda values: np.add.reduceat(values[by_term], start)

        def machine(p: np.ndarray) -> tuple[float, np.ndarray]:
            weight, vector = p[:width], p[width:].reshape(factors, width)
            sums = [in_texts(v) for v in vector]
            logit = known + in_texts(weight) + (sum(s * s for s in sums) - in_texts((vector**2).sum(axis=0))) / 2
            error = _chance(logit) - label
            own = in_terms(error)
            slopes = [in_terms(error * s) - v * own for s, v in zip(sums, vector)]
            return _loss(logit, label) + 10 * float(p @ p), np.concatenate([own, *slopes]).astype(np.float32) + 20 * p

        start_at = np.random.default_rng(7).standard_normal(width * (factors + 1)).astype(np.float32) * 0.01
        start_at[:width] = 0
        fitted = minimise(machine, start_at, 25)
        linear[common] += fitted[:width]
        vectors = fitted[width:].reshape(factors, width)
    return TermMachine(float(trust[0]), terms, linear.astype(np.float32), terms[common], np.ascontiguousarray(vectors.T))


def fit_machine(texts: DataFrame) -> TermMachine:
    """Fit on rows of ``text`` and ``label`` (0 or 1), as many as one task can hold.

    With fewer than two classes the score is constant.
    """

    @F.pandas_udf("binary")
    def hashed(column: pd.Series) -> pd.Series:
        return pd.Series([packed_terms(t) for t in column], dtype=object)

    rows = settled(with_workers(texts).select(F.col("label").cast("int").alias("label"), hashed("text").alias("terms")))
    classes = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(classes) < 2:
        none = np.zeros(0, np.int64)
        return TermMachine(7.0 * (2 * classes[0] - 1) if classes else 0.0, none, none, none, none.reshape(0, 1))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(batches)
        if len(sample):
            model = fit_terms([np.frombuffer(t, ">u4").astype(np.int64) for t in sample["terms"]], sample["label"].to_numpy())
            names = ("terms", "linear", "paired", "factors")
            yield pd.DataFrame({"intercept": [model.intercept], **{n: [getattr(model, n).tobytes()] for n in names}})

    one = rows.repartition(1).sortWithinPartitions("terms", "label")
    found = one.mapInPandas(fit, "intercept double, terms binary, linear binary, paired binary, factors binary").first()
    terms, paired = (np.frombuffer(found[n], np.int64) for n in ("terms", "paired"))
    linear, factors = (np.frombuffer(found[n], np.float32) for n in ("linear", "factors"))
    return TermMachine(found["intercept"], terms, linear, paired, factors.reshape(len(paired), -1) if len(paired) else factors.reshape(0, 1))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str = "toxic", training_rows: int = TRAINING_ROWS
) -> TermMachine:
    """Fit on the texts of at most ``training_rows`` labelled documents."""
    sample = labelled_sample(labels, key, label, training_rows)
    known = docs.select(F.col(key).alias("_key"), whole_text(text).alias("text")).join(F.broadcast(sample), "_key")
    return fit_machine(known.select("text", "label"))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """One row per document: key and score, the chance that it is toxic.

    The machine is fitted on at most ``training_rows`` of ``labels`` (key, label). Null texts count
    as empty; a text without any known term gets the score that the intercept gives.
    """
    model = fit_toxicity(docs, labels, key, text, label, training_rows)
    return with_workers(docs).select(F.col(key), model.score_column(whole_text(text)).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, most: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose score is below ``most``, with their own columns."""
    model = fit_toxicity(docs, labels, key, text)
    return with_workers(docs).where(model.score_column(whole_text(text)) < most)
