"""Bitmaps of stored hashes, and resumed payment loads that look up only possible hits."""

from __future__ import annotations

import hashlib

from tests import model
from tests.test_change_filter import _land, _rec
from tests.test_loads import as_table, assert_same
from tidemark.operators import hash_bitmaps
from tidemark.plans.loads import build_table, run_load
from tidemark.plans.specs import SPECS
from tidemark.sinks.publish import VersionedTable
from tidemark.sources.landed import LandedFeeds


def hashes(spark, numbers):
    return spark.createDataFrame([(hashlib.md5(str(k).encode()).hexdigest(),) for k in numbers], "md5_hash string")


def test_no_stored_hash_is_missed_and_few_others_are_looked_up(spark):
    stored = hashes(spark, range(6000))
    known = hash_bitmaps.table_bitmaps(stored)
    assert hash_bitmaps.possibly_stored(stored, known).count() == 6000
    assert hash_bitmaps.possibly_stored(hashes(spark, range(6000, 10_000)), known).count() < 400
    more = hash_bitmaps.with_hashes(known, stored, hashes(spark, range(6000, 7000)))
    assert hash_bitmaps.possibly_stored(hashes(spark, range(7000)), more).count() == 7000
    assert hash_bitmaps.possibly_stored(stored, hash_bitmaps.table_bitmaps(stored.limit(0))).count() == 0


def test_payments_resumed_after_every_load(spark, sf001, tmp_path):
    spec, landed, target = SPECS["payments"], LandedFeeds(spark, sf001), str(tmp_path / "table")
    for load_no in (2, 5, 7, 12):
        table = run_load(landed, spec, target, max_load_no=load_no, buckets=8)
        assert_same(as_table(table, spec), model.replay(sf001, "payments", max_load_no=load_no))


def test_only_rows_in_play_are_compared(spark, tmp_path):
    """Key (o, 11) has the hash of the stored (o, 1), whose key no new record has."""
    root, target, spec = str(tmp_path / "landed"), str(tmp_path / "table"), SPECS["payments"]
    _land(spark, root, [((1, 1), [_rec(1, 12), *(_rec(k, 1, order=f"p{k}") for k in range(50))]),
                        ((2, 1), [_rec(11, 2), _rec(3, 9, order="p3"), _rec(1, 1, order="new")])])
    landed = LandedFeeds(spark, root)
    run_load(landed, spec, target, max_load_no=1)
    table = VersionedTable(spark, target, spec.key)
    new = build_table(landed, spec).where("order_id in ('new', 'p3')").unionByName(
        table.read().where("order_id = 'o'").selectExpr("order_id", "11 payment_sequential", *table.read().columns[2:]))
    found, any_new = hash_bitmaps.rows_in_play(table.read(), new, spec, hash_bitmaps.table_bitmaps(table.read()))
    assert {("o", 1), ("p3", 3)} <= {(r[0], r[1]) for r in found.collect()} and found.count() < 10 and any_new
    rows = as_table(run_load(landed, spec, target), spec)
    assert len(rows) == 52 and ("o", 11) not in rows and rows["p3", 3]["payment_installments"] == 9
