"""Rare inputs of the loads: trailing text, look-alike numbers, long fractions, quiet fetches.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.test_change_filter import _land, _rec
from tidemark.functions import dates
from tidemark.functions.jsontext import member, payload_fields
from tidemark.operators.records import PreparedFeed
from tidemark.plans.change_reports import (
    changed_keys_per_load, load_change_summary, order_payment_reconciliation, unchanged_payment_records,
)
from tidemark.plans.loads import run_load
from tidemark.plans.specs import SPECS
from tidemark.sinks.publish import VersionedTable
from tidemark.sources.landed import LandedFeeds


def one(spark, text, make):
    return spark.createDataFrame([(text,)], "t string").select(make(F.col("t"))).first()[0]


@pytest.mark.parametrize("payload", ['{"order_id":"x"} {"order_id":"y"}', '{"order_id":"x"} junk}',
                                     '{"order_id":"x"},{"order_id":"y"}', "", "[]", "null", None])
def test_only_one_whole_object_counts(spark, payload):
    assert one(spark, payload, payload_fields) is None


def test_numbers_are_told_from_equal_texts(spark):
    payload = '{"q":1.5E7, "other" : "1.5E7"}'
    assert one(spark, payload, lambda p: member(payload_fields(p), "q", p)) == "15000000.0"
    assert one(spark, payload, lambda p: member(payload_fields(p), "other", p)) == "1.5E7"


def test_dates_are_whole_texts_and_fractions_carry(spark):
    for rule, text in ((dates.parse_lenient, "2024-03-05 07:08:09\n"), (dates.parse_lenient, "3/5/2024\n"),
                       (dates.parse_strict, "3/5/2024 7:08\n"), (dates.parse_db_timestamp, "2024-03-05\n"),
                       (dates.parse_db_timestamp, "2024-03-05 10:00:60.1")):
        assert one(spark, text, rule) is None
    assert one(spark, "2024-03-05 10:00:59.9999999", dates.parse_db_timestamp) == dt.datetime(2024, 3, 5, 10, 1)


def test_quiet_fetch_writes_no_version_and_is_not_read_again(spark, tmp_path):
    root, target = str(tmp_path / "landed"), str(tmp_path / "table")
    _land(spark, root, [((1, 1), [_rec(1, 12), _rec(5, 1, order="p")]), ((2, 1), [_rec(1, 12)]), ((3, 1), [_rec(2, 1)])])
    landed, spec = LandedFeeds(spark, root), SPECS["payments"]
    table = VersionedTable(spark, target)
    run_load(landed, spec, target, max_load_no=1)
    run_load(landed, spec, target, max_load_no=2)
    assert len(table.versions()) == 1 and table.latest().watermark == (2, 1)
    feed = PreparedFeed(landed, spec, after=table.latest().watermark)
    assert feed.applied_fetches() == [(3, 1)] and feed.records.count() == 1
    plan = feed.records._jdf.queryExecution().optimizedPlan().toString()
    assert "response_id" in plan and ">= 2" in plan
    feed.close()
    assert run_load(landed, spec, target).count() == 3 and len(table.versions()) == 2


def test_shared_hashes_in_reports(spark, tmp_path):
    # (o, 11) hashes like the stored (o, 1) and is dropped: it must not show as delivered.
    root = str(tmp_path / "landed")
    _land(spark, root, [((1, 1), [_rec(1, 12)]), ((2, 1), [_rec(11, 2), _rec(1, 12)])])
    for name in ("order_feed", "order_item_feed", "product_feed", "seller_feed", "user_feed", "feedback_feed"):
        spark.createDataFrame([], "response_id long, pos int, payload string").write.parquet(f"{root}/{name}.parquet")
    changes = [(r["load_no"], r["action"]) for r in changed_keys_per_load(spark, root).collect()]
    assert changes == [(1, "insert")]
    summary = {r["load_no"]: (r["inserted"], r["skipped"]) for r in load_change_summary(spark, root).collect()}
    assert summary == {1: (1, 0), 2: (0, 2)}
    assert unchanged_payment_records(spark, root).count() == 2


def test_versions_past_a_million_are_seen(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    rows = spark.range(3)
    rows.write.parquet(str(tmp_path / "v999999_l1_a1"))
    assert table.publish(rows, (2, 1)).number == 1_000_000
    assert table.latest().number == 1_000_000 and table.publish(rows, (3, 1)).number == 1_000_001


def test_jobs_run_in_a_stock_session(sf001):
    code = ("import sys; from pyspark.sql import SparkSession; from tidemark.plans.loads import load_sellers; "
            "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate(); "
            "print('rows', load_sellers(spark, sys.argv[1]).count())")
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK", "SPARK"))}
    done = subprocess.run([sys.executable, "-c", code, sf001], env=env, capture_output=True, text=True, timeout=300,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert "rows" in done.stdout, done.stderr[-2000:]


def test_number_text_follows_the_type_of_the_value(spark):
    """A nested member of the same name, or text that looks like a member, decides nothing."""
    for payload, text in (('{"q":1.5E7,"n":{"q":"x"}}', "15000000.0"), ('{"n":{"q":1},"q":"1.5E7"}', "1.5E7"),
                          ('{"q":"1.5E7","q":1.5E7}', "15000000.0"), ('{"q":1.5E7,"s":"\\"q\\":\\"}"}', "15000000.0")):
        assert one(spark, payload, lambda p: member(payload_fields(p), "q", p)) == text


def test_objects_with_braces_inside(spark):
    assert one(spark, '{"a":"}"} ', payload_fields) == {"a": "}"}
    assert one(spark, '{"a":{"b":1}}', payload_fields) == {"a": '{"b":1}'}
    assert one(spark, '{"a":{"b":1}} {}', payload_fields) is None


@pytest.mark.parametrize("text,valid", [
    ("3/5/2024 7:8", False), ("3/5/2024 7:08", True), ("2024-03-05 7:8:09", False), ("2024-03-05 7:08:9", False),
    ("2024-03-05 07:08:09 +02:00", True), ("2024-03-05T07:08:09+2", True), ("2024-03-05 07:08 -0330", True),
    ("2024-03-05 07:08:09 +", False)])
def test_sign_up_times_have_whole_minutes_and_any_offset(spark, text, valid):
    parsed = one(spark, text, dates.parse_db_timestamp)
    assert (parsed is not None) == valid and (not valid or parsed.replace(second=0) == dt.datetime(2024, 3, 5, 7, 8))


def test_reconciliation_of_large_amounts(spark, tmp_path):
    times = "response_id long, endpoint string, load_no int, attempt int, status int, fetched_at timestamp, error_body string"
    at = dt.datetime(2024, 1, 8)
    spark.createDataFrame([(1, "order_items", 1, 1, 200, at, None), (2, "payments", 1, 1, 200, at, None)], times
                          ).write.parquet(f"{tmp_path}/api_responses.parquet")
    feeds = {"order_item": [(1, 0, '{"order_id":"o","order_item_id":1,"price":3e10,"freight_value":"0.000000000000000001"}'),
                            (1, 1, '{"order_id":"p","order_item_id":1}')],
             "payment": [(2, 0, '{"order_id":"o","payment_sequential":1,"payment_type":"x","payment_value":1.5}'),
                         (2, 1, '{"order_id":"r","payment_sequential":1,"payment_type":"x","payment_value":2}')]}
    for name, rows in feeds.items():
        spark.createDataFrame(rows, "response_id long, pos int, payload string").write.parquet(f"{tmp_path}/{name}_feed.parquet")
    got = {r["order_id"]: tuple(r)[1:] for r in order_payment_reconciliation(spark, str(tmp_path)).collect()}
    large, tiny = Decimal("3e10"), Decimal("1e-18")
    with localcontext(prec=38):
        assert got == {"o": (1, 1, large + tiny, Decimal("1.5"), Decimal("1.5") - large - tiny),
                       "p": (1, 0, 0, 0, 0), "r": (0, 1, 0, 2, 2)}
