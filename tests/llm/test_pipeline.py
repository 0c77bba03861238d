"""The corpus pipeline on small tables made up for the test: every stage takes effect and the sequences can be trained on."""

import os

import numpy as np
import pytest

import corpus_pipeline
from shelfcast.llm import packing

WORDS = [a + b + c for a in ("ri", "sto", "ap", "gar", "win", "sum", "let") for b in ("ver", "ne", "ple", "den") for c in ("", "s", "ing", "ly")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw, docs, labels = np.random.default_rng(8), [], []
    for i in range(400):
        poor, toxic = (draw.random(2) < 0.25).tolist()
        words = [*draw.choice(WORDS, 80), *["dullard", "oafish"] * toxic]
        text = " ".join(draw.permutation(words))
        text = text.upper() + " !! ## !!" * 9 if poor else text
        docs.append((i, text, "en", "src", len(text)))
        labels.append((i, int(not poor), int(toxic)))
    clean = next(d for d, (_, good, bad) in zip(docs, labels) if good and not bad)
    # The key is made up.
    docs += [(1000, clean[1], "en", "src", 1), (1001, " ".join(draw.choice(WORDS, 80)) + " token=abcdefghijklmnop", "en", "src", 1)]
    docs += [(1002, " ".join(draw.choice(WORDS, 5000)), None, None, None)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), {d[0]: d[1] for d in docs}, {i: good and not bad for i, good, bad in labels}, clean[0]


def test_sequences_hold_the_ids_of_what_is_kept(spark, folder):
    from tokenizers import Tokenizer

    path, texts, wanted, original = folder
    rows = corpus_pipeline.run(spark, path).collect()
    kept = {r["doc_id"] for r in rows}
    assert {1001, 1002, original} <= kept and 1000 not in kept
    assert np.mean([(i in kept) == bool(w) for i, w in wanted.items()]) > 0.97
    texts[1001] = texts[1001].replace("token=abcdefghijklmnop", "[SECRET]")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences, documents = {}, {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        before = sequences.setdefault(r["sequence_id"], [])
        assert len(before) == r["offset"] and len(ids) == r["length"]
        before += ids
        documents.setdefault(r["doc_id"], {})[r["piece"]] = ids
    assert max(map(len, sequences.values())) <= 2048
    for i, pieces in documents.items():
        assert sum((pieces[k] for k in sorted(pieces)), []) == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 0]


def test_repeated_keys_keep_their_own_ids(spark):
    frame = spark.createDataFrame([(1, "river"), (1, "stone"), (None, "apple"), (None, None)], "doc_id long, text string")
    rows = packing.pack_documents(frame, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True).collect()
    assert len(rows) == 4 and len({r["ids"] for r in rows}) == 4 and all(len(r["ids"]) == 4 * r["length"] for r in rows)
