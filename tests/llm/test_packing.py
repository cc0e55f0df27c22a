"""Packing: every id lies in one piece, limits hold, and sequences need no padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import packing


def examples(rng):
    words = ["stone", " bridge", "  two", "\n", "\t\n\n", "é", "日本", " 12", "!!\x1c", "\xa0x", "it's", "<|endoftext|>"]
    rows = [(i, "".join(rng.choice(words) for _ in range(rng.choice([1, 5, 90, 700, 3000]))), None) for i in range(60)]
    return [*rows, (60, None, "x"), (61, "", "x"), (None, "no number", None), rows[0]]


def test_round_trip(spark):
    rows = examples(random.Random(5))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(2)
    found = packing.pack(docs, packing.default_tokenizer()).collect()
    plain = Tokenizer.from_file(packing.default_tokenizer())
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"] > 0
        texts[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text, _ in rows[1:-1]:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for _, own, _ in sorted(texts[doc]) for x in own] == ids
        assert all(n == len(ids) for *_, n in texts[doc])
    assert sum(len(own) for _, own, _ in texts[0]) == 2 * texts[0][0][2]
    for pieces in sequences.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= 1024 and end & (end - 1) == 0


def test_limits_on_segments_and_loss(spark):
    rows = [(i, "an answer " * (i % 9 + 1), "a question " * (i % 40)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ask string")
    found = packing.pack(docs, packing.default_tokenizer(), 128, segments=4, loss=40, prompt="ask").collect()
    plain = Tokenizer.from_file(packing.default_tokenizer())
    asked = {i: len(plain.encode(ask).ids) for i, _, ask in rows}
    loss, segments = defaultdict(int), defaultdict(int)
    for r in found:
        segments[r["sequence_id"]] += 1
        loss[r["sequence_id"]] += max(0, r["start"] + r["length"] - max(r["start"], asked[r["doc_id"]]))
    assert max(segments.values()) <= 4 and max(loss.values()) <= 40


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, text string"), packing.default_tokenizer()).count() == 0
