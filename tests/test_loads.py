"""The seven staging loads against a record-by-record Python replay."""

from __future__ import annotations

import os

import pytest

from tests import model
from tidemark.plans.loads import build_table, run_load
from tidemark.plans.specs import SPECS
from tidemark.sources.landed import LandedFeeds

ENDPOINTS = ["orders", "order_items", "payments", "products", "sellers", "users", "feedback"]


def as_table(df, spec):
    out = {}
    for r in df.collect():
        d = r.asDict()
        key = tuple(d[k] for k in spec.key)
        assert key not in out, f"duplicate key {key}"
        out[key] = d
    return out


def assert_same(actual, expected):
    assert set(actual) == set(expected)
    bad = [k for k in expected if actual[k] != expected[k]]
    assert not bad, f"{len(bad)} rows differ, e.g. {actual[bad[0]]} != {expected[bad[0]]}"


@pytest.mark.parametrize("endpoint", ENDPOINTS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_matches_replay(spark, endpoint, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    spec = SPECS[endpoint]
    actual = as_table(build_table(LandedFeeds(spark, root), spec), spec)
    assert_same(actual, model.replay(root, endpoint))


@pytest.mark.parametrize("endpoint", ["orders", "payments", "feedback"])
def test_resume_from_published_version(spark, sf001, tmp_path, endpoint):
    spec = SPECS[endpoint]
    landed = LandedFeeds(spark, sf001)
    target = str(tmp_path / endpoint)
    first = as_table(run_load(landed, spec, target, max_load_no=5), spec)
    assert_same(first, model.replay(sf001, endpoint, max_load_no=5))
    final = as_table(run_load(landed, spec, target), spec)
    assert_same(final, model.replay(sf001, endpoint))
    # Nothing new: the published table is returned unchanged.
    again = as_table(run_load(landed, spec, target), spec)
    assert_same(again, final)
