"""Physical plan shapes that the jobs rely on to scale."""

from __future__ import annotations

import pytest

from tidemark.operators.records import PreparedFeed, keep_where, prepare, record_verdict
from tidemark.plans import change_reports, fetch_reports, record_queries
from tidemark.plans.loads import build_table
from tidemark.plans.specs import SPECS
from tidemark.sources.landed import LandedFeeds
from tidemark.streaming import topic_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [record_queries.hash_order_records, record_queries.parse_order_dates,
             fetch_reports.load_attempt_outcomes, fetch_reports.duplicate_keys_per_fetch,
             fetch_reports.top_repeated_keys, fetch_reports.payload_field_profile,
             change_reports.fold_order_versions, change_reports.hash_collisions,
             topic_jobs.topic_offset_gaps, topic_jobs.topic_head]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_pairwise_joins(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_fold_combines_before_the_shuffle(spark, sf001):
    landed = LandedFeeds(spark, sf001)
    feed = PreparedFeed(landed, SPECS["orders"])
    df = build_table(landed, SPECS["orders"], feed)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    feed.close()
    # A partial aggregate runs below the exchange on the key.
    assert text.count("SortAggregate") + text.count("HashAggregate") >= 2
    assert "Exchange" in text


def test_payments_top_two_is_limited_per_task(spark, sf001):
    landed = LandedFeeds(spark, sf001)
    feed = PreparedFeed(landed, SPECS["payments"])
    df = build_table(landed, SPECS["payments"], feed)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    feed.close()
    assert text.count("WindowGroupLimit") >= 2


def test_feed_scan_reads_only_needed_columns(spark, sf001):
    df = fetch_reports.duplicate_landed_pages(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "payload" not in text


def test_checks_do_not_parse_payloads_again(spark):
    rows = spark.createDataFrame([(1, 0, '{"order_id": "a"}'), (1, 1, "no object")],
                                 "response_id long, pos int, payload string")
    bad = keep_where(prepare(rows, SPECS["payments"], typed=False), record_verdict().isNotNull())
    filters = [line for line in bad._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert not any("from_json" in line for line in filters)
    assert [r["pos"] for r in bad.collect()] == [1]


def test_key_history_shuffles_no_row_twice(spark, sf001):
    assert "Expand" not in plan_text(fetch_reports.key_delivery_history(spark, sf001))


def test_records_are_not_shuffled_to_their_pages(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_text(LandedFeeds(spark, sf001).records("orders"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
