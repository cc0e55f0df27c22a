"""Product versions, sellers' sales and the API against the topic, from replayed tables in Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tests import model
from tidemark.plans import business_reports
from tidemark.plans.loads import load_orders
from tidemark.streaming import topic_jobs


def test_product_history(spark, sf001):
    want, current = defaultdict(list), {}
    for load_no in range(1, 13):
        table = model.replay(sf001, "products", max_load_no=load_no)
        for key, row in table.items():
            if current.get(key) != row:
                want[key[0]].append(row)
        current = table
    got = defaultdict(list)
    for r in business_reports.product_history(spark, sf001).orderBy("product_id", "version").collect():
        got[r["product_id"]].append(r.asDict())
    for versions in got.values():
        assert [v.pop("version") for v in versions] == list(range(1, len(versions) + 1))
        starts, ends = [v.pop("valid_from") for v in versions], [v.pop("valid_to") for v in versions]
        assert ends == starts[1:] + [None] and starts == sorted(starts)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_seller_monthly_sales(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    orders, ratings, groups = model.replay(root, "orders"), defaultdict(list), defaultdict(list)
    for row in model.replay(root, "feedback").values():
        if row["rating"] is not None:
            ratings[row["order_id"]].append(row["rating"])
    for item in model.replay(root, "order_items").values():
        date = orders.get((item["order_id"],), {}).get("order_date")
        groups[item["seller_id"], date and date.date().replace(day=1)].append(item)
    want = {}
    for group, items in groups.items():
        ids = {i["order_id"] for i in items}
        stars = [s for i in ids for s in ratings[i]]
        want[group] = (len(ids), len(items), sum(i["price"] or 0 for i in items),
                       sum(i["freight_value"] or 0 for i in items), len(stars),
                       sum(stars) / len(stars) if stars else None)
    got = {(r[0], r[1]): tuple(r)[2:] for r in business_reports.seller_monthly_sales(spark, root).collect()}
    assert got == want


def test_api_topic_order_differences(spark, odd):
    compared = ["product_id", "customer_id", "quantity", "order_date"]
    api, topic = ({r["order_id"]: r for r in job(spark, odd).collect()}
                  for job in (load_orders, topic_jobs.load_orders_from_topic))
    want = {}
    for key in api.keys() | topic.keys():
        if key in api and key in topic:
            differing = [c for c in compared if api[key][c] != topic[key][c]]
            if differing:
                want[key] = ("both", differing)
        else:
            want[key] = ("api" if key in api else "topic", [])
    assert {r[0]: (r[1], r[2]) for r in topic_jobs.api_topic_order_differences(spark, odd).collect()} == want
