"""Quality rules against plain Python counts, and perplexity on prose and noise."""

from __future__ import annotations

import random
import re

import numpy as np

from tidemark.llm import quality

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def plain_counts(text):
    """The repetition counts, written as plainly as possible."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered))


def test_counts_match_plain_python():
    rng = random.Random(1)
    words = ["a", "ß", "né", "x|y", " ", "\x1c", "b&", "日本"]
    texts = [None, "", " \n\t", "one"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", "\n", "  ", "\r\n"])
                      for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts.append("a b c d e f g h i j " * 5)
    for text in texts:
        assert quality.repetition(text) == plain_counts(text), repr(text)


def test_model_probabilities_sum_to_one():
    codes, counts = np.unique(quality.grams("the cat sat on the mat, the rat sat too. " * 9),
                              return_counts=True)
    model = quality.KneserNey(codes, counts)
    size = len(quality.SYMBOLS)
    for context in (int(codes[3]) // size, 5 * size * size + 7):
        total = model.probability(np.arange(size, dtype=np.int64) + context * size).sum()
        assert abs(total - 1) < 1e-9


def prose(rng, n):
    return " ".join(rng.choice("the river runs under old stone bridges while people walk home "
                               "from work and talk about weather and bread".split()) for _ in range(n))


def test_bands_reject_noise_and_keep_prose(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(30, 200)), "en", "s", 1, "x") for i in range(300)]
    noise = "".join(rng.choice("qzxjvk wq#$%&|") for _ in range(600))
    rows += [(1000, noise, "en", "s", 1, None), (1001, None, None, None, None, None),
             (1002, "", "en", "s", 0, "x"), (1003, "too short", "xx", "s", 9, "x"),
             (1004, "again and " * 80, "en", "s", 9, "x"), rows[0], rows[0],
             (None, prose(rng, 90), "en", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs).collect()}
    assert all(kept[i] for i in range(300)) and kept[None]
    assert not any(kept[i] for i in range(1000, 1005))
    good = quality.keep_good(docs)
    assert good.columns == docs.columns
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in good.collect()) == [-1, 0, 0, *range(300)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.judge(docs).count() == 0 and quality.keep_good(docs).count() == 0


def test_clean_texts_of_all_scripts_are_kept(spark):
    """Few Korean and Russian texts among Latin ones; their words in scrambled spelling are noise."""
    rng = random.Random(5)
    words = {"ko": "강은 오래된 돌다리 아래로 흐르고 사람들은 일터에서 집으로 걸어가며 날씨와 빵에 대해 이야기한다",
             "ru": "река течёт под старыми каменными мостами пока люди идут домой с работы и говорят о погоде и хлебе"}
    rows = [(i, prose(rng, rng.randint(30, 200)), "it", "s", 1, "x") for i in range(200)]
    for at, (lang, text) in zip((1000, 2000), words.items()):
        rows += [(at + i, " ".join(rng.choices(text.split(), k=rng.randint(25, 400))), lang, "s", 1, "x") for i in range(60)]
        letters = text.replace(" ", "")
        rows.append((at + 900, " ".join("".join(rng.choices(letters, k=5)) for _ in range(120)), lang, "s", 1, "x"))
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, good in kept.items() if not good} == {1900, 2900}
