"""Licence notices against a plain search through every text."""

from __future__ import annotations

import random
import re

from tidemark.llm import licenses

COLUMNS = "doc_id bigint, text string, n_words string, labels int"
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(words: list[str], phrase: str) -> list[int]:
    own = phrase.split()
    return [k for k in range(len(words)) if words[k:k + len(own)] == own]


def base(text: str | None) -> tuple:
    """The counted phrases of a text by trying every place."""
    words = words_of(text)
    found = {label: places(words, phrase) for phrase, label in PHRASES.items()}
    starts = [k for own in found.values() for k in own]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(label for label, own in found.items() if own)))


def expected_labels(text: str | None) -> str:
    words = words_of(text)
    return ",".join(sorted({label for phrase, label in PHRASES.items() if places(words, phrase)}
                           | {label for label, _, key in licenses.NOTICES if places(words, key)}))


def scan(spark, texts: list[str | None]) -> list[tuple]:
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)]
    return [tuple(r)[1:] for r in licenses.scan(spark.createDataFrame(rows, COLUMNS)).orderBy("doc_id").collect()]


def test_equals_plain_search(spark):
    pick = random.Random(4)
    pieces = [*PHRASES, *(n[1] for n in licenses.NOTICES), "the license", "MIT", "under the", "cc", "by NC", "ßtraße", "é"]
    texts = [None, "", "...", "CC BY-NC 4.0, Apache License,\nVersion 2.0", "cc by\x7fnc", "cc by né", "cc by nc cc by nc",
             "under the mitlicense", "Ünder the MIT License under the MIT License"]
    for _ in range(300):
        words = " ".join(pick.choice(pieces) for _ in range(pick.randrange(9))).split()
        # Some words are missing or doubled, so that phrases often nearly stand there.
        texts.append(pick.choice(" -/\n").join(w.title() for w in words for _ in range(pick.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2]))))
    found = scan(spark, texts + texts[:5])
    for text, row in zip(texts + texts[:5], found):
        assert row[:5] == base(text) and row[5] == expected_labels(text), text
        assert (0 < row[6] <= 1) if row[5] else row[6] == 0


def test_notices_in_a_very_long_text(spark):
    """Notices are found wherever a long text is cut into pieces."""
    filler = "some words here " * 5
    text = (filler + "cc by nc ") * 40_000 + "under the mit license"
    [row] = scan(spark, [text])
    assert row[:5] == (40_000 * 18 + 4, 40_001, 15, 40_000 * 18, "cc-by-nc,mit")


def test_score_tells_whole_notices_from_key_phrases(spark):
    label, text, key = next(n for n in licenses.NOTICES if n[0] == "bsd")
    whole, part = scan(spark, [text, f"about {key} we know little"])
    assert whole[5] == part[5] == label
    assert part[6] < whole[6] == 1


def test_no_documents(spark):
    assert scan(spark, []) == []
