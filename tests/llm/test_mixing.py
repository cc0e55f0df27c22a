"""Budgets against a plain water-filling, and the documents that are read for them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tidemark.llm import mixing


def fill(budget, children):
    """Raises all children by weight until the budget is used; ``children``: name -> (weight, capacity)."""
    given, open_ones = {}, dict(children)
    while open_ones:
        level = (budget - sum(given.values())) / sum(w for w, _ in open_ones.values())
        full = {n: c for n, (w, c) in open_ones.items() if c <= w * level}
        if not full:
            return given | {n: w * level for n, (w, _) in open_ones.items()}
        given |= full
        open_ones = {n: x for n, x in open_ones.items() if n not in full}
    return given


def test_budgets_match_plain_filling(spark):
    rng = random.Random(4)
    sizes = {(f, g, s): rng.choice([3, 50, 900, 4000]) for f in ("note", "article", "book")
             for g in ("en", "de", "") for s in ("a", "b", "c") if rng.random() < 0.8}
    frame = spark.createDataFrame([(*k, v) for k, v in sizes.items()], "form string, language string, origin string, tokens bigint")
    found = {tuple(r)[:3]: r["budget"] for r in mixing.leaf_budgets(frame, 0.9, 2).collect()}

    def down(path, budget):
        if len(path) == 3:
            assert found[path] == pytest.approx(budget)
            return
        below = defaultdict(int)
        for leaf, n in sizes.items():
            if leaf[:len(path)] == path:
                below[leaf[len(path)]] += 2 * n
        weights = mixing.WEIGHTS[len(path)]
        for name, given in fill(budget, {n: (weights.get(n, 1.0), c) for n, c in below.items()}).items():
            down((*path, name), given)

    down((), 0.9 * sum(sizes.values()))


def test_documents_fill_their_budgets(spark):
    rng = random.Random(6)
    rows = [(i, "word " * rng.randint(1, 40), rng.choice(["en", "en", "en", "de", None]),
             "big" if rng.random() < .6 else rng.choice(["x", "y", None]), "clash") for i in range(1500)]
    rows += [(5000, None, None, None, None), (5001, "", "en", "big", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, epoch string")
    read = mixing.mix(docs, 0.7, 2).collect()
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    place = {r[0]: ("note", r[2] or "", r[3] or "") for r in rows}
    total, got = Counter(), Counter()
    for r in rows:
        total[place[r[0]]] += size[r[0]]
    for r in read:
        got[place[r["doc_id"]]] += size[r["doc_id"]]
    sizes = spark.createDataFrame([(*k, v) for k, v in total.items()], "form string, language string, origin string, tokens bigint")
    for r in mixing.leaf_budgets(sizes, 0.7, 2).collect():
        assert r["budget"] - 40 < got[tuple(r)[:3]] <= r["budget"] + 1e-6
    times = Counter(r["doc_id"] for r in read)
    assert max(times.values()) <= 2 and {r["epoch"] for r in read} <= {1, 2}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_copies_of_one_text_fill_a_budget(spark):
    rows = [(1, "one two three", "en", "s", 1, 2, 3)] * 600 + [(k, "a b c", "en", "s", 1, 2, 3) for k in range(2, 402)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, row int, epochs int, last int")
    for share, seed in ((0.5, 1), (0.5, 2), (0.3, 3), (1.7, 4)):
        read = mixing.mix(docs, share, 2, seed=seed)
        assert read.columns == [*docs.columns, *mixing.LEVELS, "epoch"]
        assert read.count() == round(share * 1000)
