"""The audit of sources against a plain recount of small corpora."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import divergence
from tidemark.llm.common import ascii_words, word_lists

COLUMNS = "doc_id bigint, text string, lang string, source string, term string, rank int"


def recount(rows: list[tuple], top: int = 200) -> set[tuple]:
    """The audit by its definition, over all words of all pairs of sources."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= 3]
        groups = {s: c for (other, s), c in uses.items() if other == lang}

        def parts(counts: Counter) -> dict:
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // (total + len(kept)) for w in kept}

        own, all_of = {s: parts(c) for s, c in groups.items()}, parts(sum(groups.values(), Counter()))
        for s, p in own.items():
            found = {"pair": [(sum((p[w] - q[w])**2 // q[w] for w in kept), t) for t, q in own.items() if t != s],
                     "term": [((p[w] - all_of[w])**2 // all_of[w], w) for w in kept
                              if groups[s][w] and p[w] > all_of[w]]}
            for part, values in found.items():
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(values, 1)
                        if part == "pair" or rank <= top}
    return out


def audit(spark, rows: list[tuple], **how) -> set[tuple]:
    found = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, COLUMNS), **how).collect()]
    assert len(found) == len(set(found))
    return set(found)


def corpus(sources: int, seed: int = 5) -> list[tuple]:
    """Made-up documents whose sources prefer different words."""
    pick = random.Random(seed)
    words = [f"w{'abcdefghij'[k % 10]}{'ÄßéЖ中'[k % 5]}{chr(97 + k // 10)}" for k in range(90)]
    rows = []
    for k in range(sources * 6):
        source = k % sources
        text = " ".join(pick.choice(words[source % 40:source % 40 + 50]).upper() + pick.choice(" ,.1\n")
                        for _ in range(pick.randrange(40)))
        rows.append((k, text, ["en", "de"][k % 7 == 0], f"s{source}", "clash", 1))
    return rows


def test_equals_recount_with_odd_rows(spark):
    rows = corpus(7) + [(900, None, "en", "s1", None, None), (901, "", None, None, None, None),
                        (None, "Alpha alpha", None, None, None, None), (902, "alpha", "", "x", None, None),
                        (902, "alpha", "", "x", None, None), (903, "123 ... --", "xx", None, None, None),
                        (904, "only here", "yy", "a", None, None), (905, "other", "yy", "b", None, None),
                        (906, "long " * 300_000, "en", "s2", None, None)]
    assert audit(spark, rows) == recount(rows)
    assert audit(spark, rows, top=3) == recount(rows, top=3)


def test_small_letters_belong_to_words(spark):
    texts = ["Plain words, mostly small", "plain Words and MORE words", "more plain words: naïve Ones", "ones mostly plain"]
    rows = [(k, text, "en", "ab"[k % 2], None, None) for k, text in enumerate(texts * 3)]
    found = audit(spark, rows)
    assert found == recount(rows)
    assert {"mostly", "naïve"} <= {item for _, _, part, item, *_ in found if part == "term"}


@pytest.mark.parametrize("letters", ["AB", "ab", "aB"])
def test_letters_are_kept_in_either_case(letters):
    assert list(word_lists("AbBa cab é1Ab".encode(), ascii_words(letters))) == [
        [b"abba", b"ab", "é".encode(), b"ab"]]


def test_blocks_and_bands_change_nothing(spark):
    rows = corpus(23)
    assert audit(spark, rows, block=13, band=5) == recount(rows)


def test_no_documents(spark):
    assert audit(spark, []) == set()


def test_shares_are_exact_beyond_doubles():
    counts = np.array([0, 1, 10**15, 3 * 10**15 + 1])
    total = np.array([8 * 10**15])
    assert divergence.shares(counts, total, 7).tolist() == [
        1 + 10**9 * (c + 1) // (8 * 10**15 + 7) for c in counts.tolist()]


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 5, 40), (9, 2, 17)])
def test_quadtrees_find_every_used_place(shape):
    a, b, width = shape
    pick = np.random.default_rng(3)
    one, other = (pick.integers(0, 9, (n, width)) * (pick.random((n, width)) < 0.1) for n in (a, b))
    found = {tuple(map(int, place)) for places in divergence.occupied(one, other) for place in zip(*places)}
    assert found == {(i, j, c) for i in range(a) for j in range(b) for c in range(width) if one[i, c] or other[j, c]}
