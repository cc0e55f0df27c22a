"""Language prediction on held-out texts, and nearest vectors against a full search."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import language, neighbours

WORDS = {"en": "the and of to in that with which bread water house street morning".split(),
         "de": "der und die das nicht mit auf Wasser Straße Haus schön für Brücke".split(),
         "fr": "le la les des est une dans avec eau maison été où garçon rue".split()}


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(5, 300))), lang)
            for i in range(600) for lang in [rng.choice(list(WORDS))]]
    odd = [(1000, None, "en"), (1001, "", None), (1002, "12 + 3 = 15 !", "de"), (1003, "½ ① ²", "fr"), (None, "der und die", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    network = language.train(docs.where(~language.held_out()))
    got = {r["doc_id"]: r for r in language.name_languages(docs, network).collect()}
    tested = [r["doc_id"] for r in docs.where(language.held_out() & (F.col("doc_id") < 1000)).collect()]
    right = np.mean([got[i]["lang_pred"] == rows[i][2] for i in tested])
    assert len(tested) > 100 and right > 0.97
    assert all(got[i]["lang_pred"] == "und" for i in range(1000, 1004)) and got[None]["lang_pred"] == "de"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language.train(docs.limit(0))
    assert language.name_languages(docs.limit(1), nothing).first()["lang_pred"] == "und"


def full_search(ids, data, k):
    out = {}
    for i in range(0, len(ids), 20):
        scores = data @ data[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def search(spark, ids, data, k):
    rows = [(int(i), [float(x) for x in v], "x") for i, v in zip(ids, data)]
    rows += [(10_000_000, None, None), (10_000_020, [0.0] * data.shape[1], "x"), (10_000_040, [float("nan")] * data.shape[1], "x"),
             (10_000_060, [None, *[1.0] * (data.shape[1] - 1)], "x")]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    out: dict = {}
    for r in sorted(neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k).collect(), key=lambda r: r["rank"]):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(12, 32))[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 32))).astype(np.float32)
    data[100:160] = data[7]
    ids = np.arange(3000)
    got, want = search(spark, ids, data, 20), full_search(ids, data.astype(float), 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9


def test_few_vectors_are_all_found(spark):
    data = np.random.default_rng(3).normal(size=(12, 5)).astype(np.float32)
    got, want = search(spark, np.arange(12), data, 20), full_search(np.arange(12), data.astype(float), 20)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert np.allclose([s for v in got.values() for _, s in v], [s for v in want.values() for _, s in v])


def test_lone_vector_still_finds_neighbours():
    data = np.ones((50, 16))
    data[0] = -1
    model = np.zeros(16), np.eye(16)
    index, code = neighbours.Index(np.arange(50), data, model), neighbours.encode(data, model)[0]
    assert list(index.within(code, 2)) == [0]
    assert len(index.at_least(21, code, 2)) == len(index.at_least(90, code, 2)) == 50
