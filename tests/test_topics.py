"""Topic jobs against brute-force Python over the landed topic table."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests import model
from tidemark.sources.topics import TopicStore
from tidemark.streaming import topic_jobs

FOLDERS = ["sf0.001", "odd"]


def root_of(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def messages(root):
    return model.read(root, "topic_messages")


def utf8(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_topic_messages(spark, folder):
    root = root_of(folder)
    want = {}
    for m in messages(root):
        v = m["value"]
        state = "tombstone" if v is None else ("ok" if utf8(v) is not None else "invalid_utf8")
        want[(m["topic"], m["partition"], m["offset"])] = (state, utf8(v), utf8(m["key"]))
    got = {(r.topic, r.partition, r.offset): (r.state, r.value_text, r.key_text)
           for r in topic_jobs.decode_topic_messages(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_head(spark, folder):
    root = root_of(folder)
    msgs = sorted((m["partition"], m["offset"], utf8(m["value"])) for m in messages(root)
                  if m["topic"] == "orders-feed")[:10]
    want = [(i + 1,) + t for i, t in enumerate(msgs)]
    got = [tuple(r) for r in topic_jobs.topic_head(spark, root).orderBy("rank").collect()]
    assert got == want


@pytest.fixture(scope="module")
def arriving(spark, tmp_path_factory):
    """Runs a job twice over a topic table of which half the messages arrive between the runs."""
    def run(job, root):
        folder = tmp_path_factory.mktemp("topic")
        table = f"{folder}/landed/topic_messages.parquet"
        msgs = spark.read.parquet(f"{root}/topic_messages.parquet")
        for late in (False, True):
            msgs.filter((F.col("offset") % 2 == 1) == late).write.mode("append").parquet(table)
            out = job(spark, f"{folder}/landed", state=f"{folder}/state")
        return out.collect()
    return run


def test_dedupe_topic_values(spark, odd, arriving):
    firsts = {}
    for m in messages(odd):
        if m["topic"] != "orders-feed" or m["value"] is None:
            continue
        order = (m["timestamp"], m["partition"], m["offset"])
        v = bytes(m["value"])
        n = firsts.get(v, (None, 0))
        firsts[v] = (min(order, n[0]) if n[0] else order, n[1] + 1)
    want = {(o[1], o[2]): (model.utc_naive(o[0]), c) for v, (o, c) in firsts.items()}
    for rows in (topic_jobs.dedupe_topic_values(spark, odd).collect(), arriving(topic_jobs.dedupe_topic_values, odd)):
        assert {(r.partition, r.offset): (r.timestamp, r.copies) for r in rows} == want


def test_load_orders_from_topic(spark, odd, arriving):
    valid = []
    for m in messages(odd):
        if m["topic"] != "orders-feed":
            continue
        o = model.parse_obj(utf8(m["value"])) if utf8(m["value"]) is not None else None
        if o is None or o.get("order_id") is None:
            continue
        valid.append(((m["timestamp"], m["partition"], m["offset"]), o))
    table = {}
    for (ts, _, _), o in sorted(valid, key=lambda x: x[0]):
        key, row, _ = model.row_for("orders", o, model.utc_naive(ts))
        prev = table.get(key)
        if prev is not None:
            row = dict(row, product_id=prev["product_id"], customer_id=prev["customer_id"])
        table[key] = row
    for rows in (topic_jobs.load_orders_from_topic(spark, odd).collect(),
                 arriving(topic_jobs.load_orders_from_topic, odd)):
        assert {(r.order_id,): r.asDict() for r in rows} == table


def test_consume_topic_from_checkpoint(spark, sf001, arriving):
    def plain(m):
        return m["topic"], m["partition"], m["offset"], None if m["value"] is None else bytes(m["value"])
    want = sorted(map(plain, messages(sf001)))
    assert sorted(map(plain, topic_jobs.consume_topic_from_checkpoint(spark, sf001).collect())) == want
    assert sorted(map(plain, arriving(topic_jobs.consume_topic_from_checkpoint, sf001))) == want


def test_topic_roundtrip_check(spark, sf001):
    health = sorted((m["partition"], m["offset"], utf8(m["value"])) for m in messages(sf001)
                    if m["topic"] == "staging-healthcheck")
    rows = topic_jobs.topic_roundtrip_check(spark, sf001).collect()
    assert len(rows) == 1
    expected = health[0] if health else (0, 0, "staging check")
    assert (rows[0].partition, rows[0].offset, rows[0].value_text) == expected


def test_publish_records_to_topic(spark, sf001):
    rows = topic_jobs.publish_records_to_topic(spark, sf001).collect()
    want = {}
    for (order_id,), row in model.replay(sf001, "orders").items():
        date = row["order_date"] and row["order_date"].strftime("%Y-%m-%d %H:%M:%S")
        want[order_id] = {**{c: row[c] for c in ("order_id", "product_id", "customer_id", "quantity")},
                          "order_date": date}
    assert len(rows) == len(want)
    assert {r.order_id: json.loads(r.value_text) for r in rows} == want


def test_failed_publish_leaves_no_messages_and_no_gap(spark, tmp_path):
    """One task fails after others have written; the retry takes the offsets that they would have had."""
    store = TopicStore(spark, str(tmp_path))
    good = spark.range(0, 40, 1, 4).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))
    store.append("t", good)
    bad = spark.range(0, 40, 1, 4).select(F.encode(F.when(F.col("id") == 39, F.raise_error(F.lit("lost"))).otherwise(
        F.col("id").cast("string")), "UTF-8").alias("value"))
    with pytest.raises(Exception, match="lost"):
        store.append("t", bad)
    assert store.read("t").count() == 40
    store.append("t", good)
    offsets = {}
    for r in store.read("t").collect():
        offsets.setdefault(r["partition"], []).append(r["offset"])
    assert len(offsets) == 4 and all(sorted(own) == list(range(20)) for own in offsets.values())
