"""Filter audit, benchmark passages and vector clusters against plain versions, on small rows made up for the tests."""

import re
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import centroids, decontamination, filter_audit, queries

WORDS = "river stone apple garden Window summer LETTER candle bridge silver été 漢字".split()
PASSAGE = "the quick brown fox jumps over the lazy dog and then it sleeps all day"


def _text(n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice([*WORDS, *map(str, range(400))], n))


@pytest.fixture(scope="module")
def texts():
    """Nulls, empty texts, copies (most rows hold one text), benchmark passages, repetition and odd signs."""
    own = [None, "", " ", _text(250, 1), _text(250, 2) + " #", "word " * 300, _text(300, 3).upper(), _text(190, 4)]
    own += [_text(250, 1)] * 30 + [None, "", _text(20_000, 5)]
    own += [f"{_text(40, 6)}. {PASSAGE.title()}! {_text(40, 7)}", PASSAGE, " ".join(PASSAGE.split()[:9]), f"x {PASSAGE} {PASSAGE}", "Short one, two. SHORT item short item"]
    return dict(enumerate(own))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    rows = [(i, t, ("en", "de", None)[i % 3], "x", 1, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, hash string, id int, words string").repartition(5)


def test_every_order_of_the_filters(spark, docs, texts):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in texts if i % 7}
    frame = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(3, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")

    def fails(i):
        text = texts[i] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        tests = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
        return {k for k, t in zip("ABCDE", (*tests, bool(re.search("[#$%&*|]", text)), any((texts[j] or "") == text for j in range(i)))) if t}

    expected = {}
    for part, of in (("en", 0), ("de", 1), ("", 2)):
        own = [(fails(i), labels.get(i, (0, 0))) for i in texts if i % 3 == of]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone, left = [x for x in left if letter in x[0]], [x for x in left if letter not in x[0]]
                failing, alone = sum(letter in f for f, _ in own), sum(f == {letter} for f, _ in own)
                expected[part, order, step] = [len(left), len(gone), failing - len(gone), alone, sum(g for _, (g, _) in gone), sum(t for _, (_, t) in gone)]
    shapley = {(p, k): sum(x[1] for (q, o, s), x in expected.items() if q == p and o[s - 1] == k) for p in ("en", "de", "") for k in "ABCDE"}
    rows = filter_audit.audit_filters(docs, frame.where("doc_id <> 3 or toxic is not null")).collect()
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    assert {(r["part"], r["filter_order"], r["step"]): [r[n] for n in names] for r in rows} == expected and len(rows) == 1800
    assert {(r["part"], r["filter"]): r["shapley"] for r in rows} == shapley
    assert filter_audit.audit_filters(docs.limit(0), frame).count() == 0


def test_repeated_rows_all_count(spark):
    frame = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (2, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filter_audit.audit_filters(frame, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row["kept"], row["removed"]) == (3, 1)


def _plain_hits(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), []
    for name, item in items:
        parts = words(item)
        windows = [parts[k : k + 10] for k in range(max(len(parts) - 9, 1))] if parts else []
        places = [range(k, k + len(w)) for w in windows for k in range(len(own) - len(w) + 1) if own[k : k + len(w)] == w]
        hit.update(*places)
        found += [str(name)] * bool(places)
    return len(own), len(hit), ",".join(sorted(set(found)))


ITEMS = [(1, PASSAGE), (2, "so " + PASSAGE), (10, "short item"), (11, None), (12, "?!"), (13, "short item"), (20, _text(30, 99)), (21, "Short")]


@pytest.mark.parametrize("limit", [0, 1_000])
def test_benchmark_passages_are_found(spark, docs, texts, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", limit)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = decontamination.contamination(docs, items).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], ",".join(r["items"])) for r in rows}
    assert len(rows) == len(texts) and got == {i: _plain_hits(t, ITEMS) for i, t in texts.items()}
    assert all(r["n_hit"] == sum(s["last"] - s["first"] + 1 for s in r["spans"]) for r in rows)
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    assert {r["n_hit"] for r in decontamination.contamination(docs, items.limit(0)).collect()} == {0}


def test_passages_are_cut_out(spark, docs, texts):
    items = spark.createDataFrame(ITEMS[:2], "item_id long, text string")
    kept = decontamination.decontaminated(docs, items)
    rows = {r["doc_id"]: r["text"] for r in kept.collect()}
    whole = {i for i, t in texts.items() if t and t.lower().count(PASSAGE) and len(t) < 400}
    passage = next(i for i, t in texts.items() if t and PASSAGE.title() in t)
    assert kept.columns == docs.columns and set(rows) == set(texts) - (whole - {passage})
    assert rows[passage] == f"{_text(40, 6)}. {_text(40, 7)}"
    assert all(rows[i] == t for i, t in texts.items() if i in rows and i != passage)


def test_clusters_equal_plain_k_means(spark):
    draw = np.random.default_rng(4)
    vectors = {i: (draw.standard_normal(64) / 8).astype(np.float32).tolist() for i in range(500)} | {500: [0.0] * 64, 501: [0.0] * 64}
    odd = [(600, None), (601, [0.0] * 63), (602, [float("nan")] * 64), (603, [None] * 64), (604, [float("inf")] * 64), (605, [1e30] * 64)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").repartition(4)
    points = {i: np.floor(1024 * np.array(v, np.float64)).astype(int) for i, v in vectors.items()}
    centres = [points[i] for i in sorted(points, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:8]]
    for last in [False] * 10 + [True]:
        distance = {i: [int(((p - c) ** 2).sum()) for c in centres] for i, p in points.items()}
        at = {i: d.index(min(d)) for i, d in distance.items()}
        if not last:
            own = [[points[i] for i in points if at[i] == k] for k in range(8)]
            centres = [np.array([int(s) // len(o) for s in np.sum(o, axis=0)]) if o else c for o, c in zip(own, centres)]
    inertia = [sum(distance[i][k] for i in points if at[i] == k) for k in range(8)]
    digest = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    rows = centroids.cluster_vectors(frame).collect()
    assert {tuple(r) for r in rows} == {(i, at[i], distance[i][at[i]], inertia[at[i]], sum(inertia), digest[at[i]]) for i in points}
    assert len(rows) == len(points)
    assert centroids.cluster_vectors(frame.where("vec_id >= 600")).count() == 0
    assert {r["distance"] for r in centroids.cluster_vectors(frame.where("vec_id < 3")).collect()} == {0}


def test_queries_return_digests(spark, tmp_path, docs, texts):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = queries.benchmark_passages(spark, str(tmp_path)).collect()
    for r in rows:
        words, hit, names = _plain_hits(texts[r["doc_id"]], ITEMS)
        digest = sha256(names.encode()).hexdigest()
        assert tuple(r)[1:] == (words, hit, len(names.split(",")) if names else 0, digest, hit > 0)
    audit = queries.filter_interactions(spark, str(tmp_path))
    assert audit.count() == 1800 and audit.where(F.col("kept") + F.col("removed") > F.lit(len(texts))).count() == 0
