"""Jobs with a plain SQL statement of their result, checked against DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tidemark.plans import fetch_reports
from tidemark.reference_sql import reference_sql
from tidemark.streaming import topic_jobs

TABLES = ["api_responses", "order_feed", "order_item_feed", "payment_feed", "product_feed",
          "seller_feed", "user_feed", "feedback_feed", "topic_messages"]
JOBS = {"duplicate_landed_pages": fetch_reports.duplicate_landed_pages,
        "topic_offset_gaps": topic_jobs.topic_offset_gaps,
        "decode_topic_messages": topic_jobs.decode_topic_messages,
        "topic_head": topic_jobs.topic_head}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, folder, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    want = sorted(tuple(r) for r in con.execute(reference_sql()[name]).fetchall())
    got = sorted(tuple(r) for r in JOBS[name](spark, root).collect())
    assert got == want
