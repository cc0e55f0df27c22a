"""The payments hash filter when different keys produce the same hash.

The landed tables below are made up for the test: order "o" with sequence 1
and 12 instalments hashes like sequence 11 with 2 instalments (no separator,
null payment type), so a record of one key can be skipped because of the
other key's stored row.
"""

from __future__ import annotations

import datetime as dt
import json

from tests import model
from tidemark.plans.loads import build_table, run_load
from tidemark.plans.specs import SPECS
from tidemark.sources.landed import LandedFeeds

UTC = dt.timezone.utc


def _land(spark, root, fetches):
    pages, rows = [], []
    rid = 0
    for (load_no, attempt), records in fetches:
        pages.append((rid, "payments", load_no, attempt, 200,
                      dt.datetime(2024, 1, load_no, 2, 0, tzinfo=UTC), None))
        for pos, rec in enumerate(records):
            rows.append((rid, pos, json.dumps(rec)))
        rid += 1
    spark.createDataFrame(pages, "response_id long, endpoint string, load_no int, attempt int, "
                                 "status int, fetched_at timestamp, error_body string") \
        .write.parquet(f"{root}/api_responses.parquet")
    spark.createDataFrame(rows, "response_id long, pos int, payload string") \
        .write.parquet(f"{root}/payment_feed.parquet")


def _rec(seq, inst, value=10.0, order="o"):
    return {"order_id": order, "payment_sequential": seq, "payment_type": None,
            "payment_installments": inst, "payment_value": value}


def _as_dict(df):
    return {(r.order_id, r.payment_sequential): r.asDict() for r in df.collect()}


def test_shared_hash_across_keys(spark, tmp_path):
    root = str(tmp_path / "landed")
    _land(spark, root, [
        ((1, 1), [_rec(1, 12), _rec(5, 1, order="p")]),
        ((2, 1), [_rec(11, 2), _rec(5, 2, order="p")]),      # (o, 11) is skipped
        ((3, 1), [_rec(1, 3), _rec(11, 2), _rec(1, 12)]),    # A changes, then both again
        ((4, 1), [_rec(11, 2)]),
    ])
    want = model.replay(root, "payments")
    got = _as_dict(build_table(LandedFeeds(spark, root), SPECS["payments"]))
    assert got == want
    # The same outcome when the loads run one scheduled load at a time.
    target = str(tmp_path / "table")
    for load_no in (1, 2, 3, 4):
        table = run_load(LandedFeeds(spark, root), SPECS["payments"], target,
                         max_load_no=load_no)
        assert _as_dict(table) == model.replay(root, "payments", max_load_no=load_no)
