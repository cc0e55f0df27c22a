"""Shards are even, complete and numbered without gaps, also with one dominant text."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from tidemark.llm import sharding


def test_even_shards(spark):
    rng = random.Random(8)
    rows = [(i, "hot text " * 9 if rng.random() < .35 else f"{i} " * rng.randint(1, 90), "x") for i in range(6000)]
    rows += [(7000, None, None), (7001, "", None), (7002, "é" * 500, "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    found = sharding.shard(docs, 6).collect()
    text = {r[0]: (r[1] or "").encode() for r in rows}
    raw = {r[0]: r[1] for r in rows}
    sizes, counts, slots, places = Counter(), Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        assert r["size"] == len(text[r["doc_id"]]) + 8 and r["text_crc32"] == zlib.crc32(text[r["doc_id"]])
        sizes[r["shard"]] += r["size"]
        counts[r["shard"]] += 1
        slots[r["shard"]].append(r["slot"])
        places[raw[r["doc_id"]]].add(r["shard"])
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    assert len(sizes) == 6 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert max(counts.values()) < 1.1 * min(counts.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(p) > 1 for p in places.values()) == 1


def test_empty_table(spark):
    assert sharding.shard(spark.createDataFrame([], "doc_id bigint, text string"), 6).count() == 0


def test_groups_that_fit_in_a_shard_stay_whole(spark):
    rows = [(i, f"single {i} " * 9) for i in range(4000)]
    rows += [(10_000 + 100 * k + j, f"group {k} " * 9) for k in range(60) for j in range(2 + k % 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    text, places, counts = dict(rows), defaultdict(set), Counter()
    for r in sharding.shard(docs, 24).collect():
        places[text[r["doc_id"]]].add(r["shard"])
        counts[r["shard"]] += 1
    assert all(len(p) == 1 for p in places.values())
    assert len(counts) == 24 and max(counts.values()) < 1.1 * min(counts.values())
