"""Fetch, record and change reports against brute-force Python computations."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import model
from tidemark.plans import change_reports, fetch_reports, loads, record_queries
from tidemark.sources.landed import LandedFeeds

FOLDERS = ["sf0.001", "odd"]
ENDPOINTS = list(model.ENDPOINT_FEEDS)


def root_of(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def key_text(endpoint, key):
    return "|".join(str(k) for k in key)


def verdicts(root):
    landed = model.Landed(root)
    out = {}
    for ep in ENDPOINTS:
        recs = landed.records(ep)
        for fetch, pages in landed.fetches(ep).items():
            v, rows = model.fetch_verdict(ep, pages, recs.get(fetch, []))
            v["records"] = len(recs.get(fetch, []))
            v["pages"] = len(pages)
            out[(ep,) + fetch] = v
    return out


def events(root, endpoint):
    ev = []
    model.replay(root, endpoint, events=ev)
    return ev


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_attempt_outcomes(spark, folder):
    root = root_of(folder)
    got = {(r.endpoint, r.load_no, r.attempt): r.asDict()
           for r in fetch_reports.load_attempt_outcomes(spark, root).collect()}
    want = verdicts(root)
    assert set(got) == set(want)
    for k, v in want.items():
        for col in ("pages", "records", "status_ok", "json_ok", "keys_ok", "values_ok",
                    "applied"):
            assert got[k][col] == v[col], (k, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_records_per_fetch(spark, folder):
    root = root_of(folder)
    want = {k: (v["records"], 0 if not v["applied"] else v["records"])
            for k, v in verdicts(root).items()}
    for e in events(root, "payments"):
        k = ("payments",) + e["fetch"]
        want[k] = (want[k][0], want[k][1] - len(e["dropped"]))
    got = {(r.endpoint, r.load_no, r.attempt): (r.records_received, r.records_written)
           for r in fetch_reports.records_per_fetch(spark, root).collect()}
    assert got == want


def _changes(root):
    """(endpoint, load_no, attempt, entity_key) -> (action, hash after) from the replay."""
    out = {}
    for ep in ENDPOINTS:
        for e in events(root, ep):
            keys = {w[2] for w in e["written"]}
            for key in keys:
                before, after = e["before"].get(key), e["after"][key]
                strip = {c: v for c, v in after.items() if c != "dv_load_timestamp"}
                if before is None:
                    action = "insert"
                elif {c: v for c, v in before.items() if c != "dv_load_timestamp"} != strip:
                    action = "update"
                else:
                    action = "unchanged"
                out[(ep,) + e["fetch"] + (key_text(ep, key),)] = (action, after["md5_hash"])
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_changed_keys_per_load(spark, folder):
    root = root_of(folder)
    got = {(r.endpoint, r.load_no, r.attempt, r.entity_key): (r.action, r.md5_hash)
           for r in change_reports.changed_keys_per_load(spark, root).collect()}
    assert got == _changes(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_change_summary(spark, folder):
    root = root_of(folder)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for ep in ENDPOINTS:
        for e in events(root, ep):
            want[(ep,) + e["fetch"]][3] = len(e["dropped"])
    for (ep, ln, at, _), (action, _) in _changes(root).items():
        want[(ep, ln, at)][["insert", "update", "unchanged"].index(action)] += 1
    got = {(r.endpoint, r.load_no, r.attempt): [r.inserted, r.changed, r.unchanged, r.skipped]
           for r in change_reports.load_change_summary(spark, root).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_null_overwrites(spark, folder):
    root = root_of(folder)
    want = set()
    for ep in ENDPOINTS:
        spec_cols = {"orders": ["quantity", "order_date"],
                     "feedback": ["rating", "comments", "feedback_date"]}
        for e in events(root, ep):
            for rid, pos, key, row, prev in e["written"]:
                if prev is None:
                    continue
                cols = spec_cols.get(ep) or [c for c in row if c not in (
                    "md5_hash", "dv_load_timestamp") and c not in model.KEY_COLUMNS[ep]]
                for c in cols:
                    if prev[c] is not None and row[c] is None:
                        want.add((ep, rid, pos, key_text(ep, key), c))
    got = {(r.endpoint, r.response_id, r.pos, r.entity_key, r.column_name)
           for r in change_reports.null_overwrites(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_unchanged_payment_records(spark, folder):
    root = root_of(folder)
    want = {}
    cols = ["order_id", "payment_sequential", "payment_type", "payment_installments",
            "payment_value"]
    for e in events(root, "payments"):
        by_hash = {r["md5_hash"]: r for r in e["before"].values()}
        for rid, pos, key, row in e["dropped"]:
            stored = by_hash[row["md5_hash"]]
            want[(rid, pos)] = (e["fetch"], key, row["md5_hash"],
                                all(stored[c] == row[c] for c in cols))
    got = {(r.response_id, r.pos): ((r.load_no, r.attempt), (r.order_id, r.payment_sequential),
                                    r.md5_hash, r.same_values)
           for r in change_reports.unchanged_payment_records(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_ignored_order_changes(spark, folder):
    root = root_of(folder)
    want = set()
    for ep in ("orders", "feedback"):
        for e in events(root, ep):
            for rid, pos, key, row, prev in e["written"]:
                if prev is None:
                    continue
                raw = dict(e["rows"][[r[:2] for r in e["rows"]].index((rid, pos))][3])
                for c in model.KEPT[ep]:
                    if raw[c] != prev[c]:
                        want.add((ep, rid, pos, key[0], c, prev[c], raw[c]))
    got = {(r.endpoint, r.response_id, r.pos, r.entity_key, r.column_name, r.stored_value,
            r.sent_value) for r in change_reports.ignored_order_changes(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_last_fetch_check(spark, folder):
    root = root_of(folder)
    want = {}
    for ep in ENDPOINTS:
        ev = events(root, ep)
        if not ev:
            want[ep] = (0, 0)
            continue
        table = dict(ev[-1]["after"])
        stored = {r["md5_hash"] for r in table.values()}
        new = dict(table)
        for rid, pos, key, row in ev[-1]["rows"]:
            if ep == "payments" and row["md5_hash"] in stored:
                continue
            row = dict(row)
            if key in new and ep in model.KEPT:
                for c in model.KEPT[ep]:
                    row[c] = new[key][c]
            new[key] = row

        def strip(r):
            return {c: v for c, v in r.items() if c != "dv_load_timestamp"}
        changed = sum(1 for k in table if strip(table[k]) != strip(new[k]))
        want[ep] = (changed, len(set(new) - set(table)))
    got = {r.endpoint: (r.rows_changed, r.rows_added)
           for r in change_reports.replay_last_fetch_check(spark, root).collect()}
    assert got == want


def test_orders_as_of_load(spark, sf001):
    got = {r.order_id: r.asDict() for r in change_reports.orders_as_of_load(spark, sf001).collect()}
    want = {k[0]: v for k, v in model.replay(sf001, "orders", max_load_no=6).items()}
    assert got == want


def test_stored_payment_hashes(spark, sf001):
    got = {r.md5_hash for r in change_reports.stored_payment_hashes(spark, sf001).collect()}
    assert got == {r["md5_hash"] for r in model.replay(sf001, "payments").values()}


def _objects(root, endpoint):
    seen = {}
    for r in model.read(root, model.ENDPOINT_FEEDS[endpoint]):
        seen[(r["response_id"], r["pos"])] = r["payload"]
    return {k: (p, model.parse_obj(p)) for k, p in seen.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_hashes(spark, folder):
    root = root_of(folder)
    got = {(r.response_id, r.pos): r.md5_hash
           for r in record_queries.hash_order_records(spark, root).collect()}
    want = {}
    for k, (p, o) in _objects(root, "orders").items():
        if o is not None:
            want[k] = model.row_for("orders", o, None)[1]["md5_hash"]
    assert got == want
    got = {(r.response_id, r.pos): r.md5_hash
           for r in record_queries.hash_order_item_records(spark, root).collect()}
    want = {k: model.row_for("order_items", o, None)[1]["md5_hash"]
            for k, (p, o) in _objects(root, "order_items").items() if o is not None}
    assert got == want
    got = {(r.response_id, r.pos): r.md5_hash
           for r in record_queries.hash_payment_records(spark, root).collect()}
    want = {}
    for k, (p, o) in _objects(root, "payments").items():
        if o is not None:
            _, row, ok = model.row_for("payments", o, None)
            if ok:
                want[k] = row["md5_hash"]
    assert got == want
    got = {(r.endpoint, r.response_id, r.pos): r.md5_hash
           for r in record_queries.hash_plain_records(spark, root).collect()}
    want = {}
    for ep in ("products", "sellers", "users"):
        for k, (p, o) in _objects(root, ep).items():
            if o is not None:
                want[(ep,) + k] = model.row_for(ep, o, None)[1]["md5_hash"]
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_date_parsers(spark, folder):
    root = root_of(folder)
    got = {(r.endpoint, r.response_id, r.pos): (r.raw_text, r.parsed)
           for r in record_queries.parse_order_dates(spark, root).collect()}
    want = {}
    for ep, name in (("orders", "order_date"), ("order_items", "shipping_limit_date")):
        for k, (p, o) in _objects(root, ep).items():
            if o is not None:
                want[(ep,) + k] = (model.py_text(o.get(name)), model.lenient(o.get(name)))
    assert got == want
    got = {(r.response_id, r.pos): (r.raw_text, r.parsed, r.valid)
           for r in record_queries.parse_feedback_dates(spark, root).collect()}
    want = {}
    for k, (p, o) in _objects(root, "feedback").items():
        if o is not None:
            t = o.get("feedback_date")
            parsed = model.strict(t)
            want[k] = (model.py_text(t), parsed, t is None or t == "" or parsed is not None)
    assert got == want
    got = {(r.response_id, r.pos): (r.raw_text, r.parsed, r.valid)
           for r in record_queries.parse_signup_dates(spark, root).collect()}
    want = {}
    for k, (p, o) in _objects(root, "users").items():
        if o is not None:
            t = o.get("signup_date")
            parsed = model.db_cast(t)
            want[k] = (model.py_text(t), parsed, t is None or parsed is not None)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_reports(spark, folder):
    root = root_of(folder)
    landed = model.Landed(root)
    per_fetch, per_key = Counter(), defaultdict(list)
    for ep in ENDPOINTS:
        for fetch, recs in landed.records(ep).items():
            for rid, pos, payload in recs:
                o = model.parse_obj(payload)
                if o is None or any(o.get(k) is None for k in model.KEY_MEMBERS[ep]):
                    continue
                kt = model.entity_key(ep, o)
                per_fetch[(ep,) + fetch + (kt,)] += 1
                per_key[(ep, kt)].append((fetch, payload))
    got = {(r.endpoint, r.load_no, r.attempt, r.entity_key): r.copies
           for r in fetch_reports.duplicate_keys_per_fetch(spark, root).collect()}
    assert got == {k: v for k, v in per_fetch.items() if v >= 2}
    got = {(r.endpoint, r.entity_key): (r.deliveries, r.fetches, r.first_load_no,
                                        r.last_load_no, r.variants)
           for r in fetch_reports.key_delivery_history(spark, root).collect()}
    want = {k: (len(v), len({f for f, _ in v}), min(f[0] for f, _ in v),
                max(f[0] for f, _ in v), len({p for _, p in v})) for k, v in per_key.items()}
    assert got == want


def test_case_conflicting_user_names(spark, odd):
    names = {o["user_name"] for _, (p, o) in _objects(odd, "users").items()
             if o is not None and o.get("user_name") is not None}
    groups = defaultdict(set)
    for n in names:
        groups[n.lower()].add(n)
    want = {(n, n.lower(), len(groups[n.lower()])) for n in names if len(groups[n.lower()]) > 1}
    got = {(r.user_name, r.folded, r.group_size)
           for r in fetch_reports.case_conflicting_user_names(spark, odd).collect()}
    assert got == want


def test_orphan_references(spark, odd):
    tables = {ep: model.replay(odd, ep) for ep in
              ("orders", "order_items", "payments", "products", "sellers", "feedback")}
    parents = {"orders": {k[0] for k in tables["orders"]},
               "products": {k[0] for k in tables["products"]},
               "sellers": {k[0] for k in tables["sellers"]}}
    checks = [("order_items", "order_id", "orders"), ("payments", "order_id", "orders"),
              ("feedback", "order_id", "orders"), ("order_items", "product_id", "products"),
              ("order_items", "seller_id", "sellers")]
    want = set()
    for child, col, parent in checks:
        for key, row in tables[child].items():
            if row[col] is not None and row[col] not in parents[parent]:
                want.add((child, key_text(child, key), f"{child}.{col}", row[col]))
    got = {tuple(r) for r in change_reports.orphan_references(spark, odd).collect()}
    assert got == want


def test_order_payment_reconciliation(spark, odd):
    from decimal import Decimal
    items, pays = model.replay(odd, "order_items"), model.replay(odd, "payments")
    acc = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for row in items.values():
        a = acc[row["order_id"]]
        a[0] += 1
        a[2] += (row["price"] or 0) + (row["freight_value"] or 0)
    for row in pays.values():
        a = acc[row["order_id"]]
        a[1] += 1
        a[3] += row["payment_value"] or 0
    want = {k: (a[0], a[1], a[2], a[3], a[3] - a[2]) for k, a in acc.items()}
    got = {r.order_id: (r.item_rows, r.payment_rows, r.billed, r.paid, r.difference)
           for r in change_reports.order_payment_reconciliation(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("endpoint,date_col", [("orders", "order_date"),
                                               ("feedback", "feedback_date")])
def test_late_first_deliveries(spark, odd, endpoint, date_col):
    import datetime as dt
    ev = events(odd, endpoint)
    landed = model.Landed(odd)
    firsts = {f: min(model.utc_naive(p["fetched_at"]) for p in pages)
              for f, pages in landed.fetches(endpoint).items()}
    first_fetch = ev[0]["fetch"]
    seen, want = set(), {}
    for e in ev:
        last = {}
        for rid, pos, key, row in e["rows"]:
            last[key] = row
        for key, row in last.items():
            if key in seen:
                continue
            seen.add(key)
            start = firsts[e["fetch"]]
            if (e["fetch"] != first_fetch and row[date_col] is not None
                    and row[date_col] < start - dt.timedelta(days=28)):
                lag = int((start - row[date_col]).total_seconds() // 3600)
                want[key[0]] = (e["fetch"][0], e["fetch"][1], row[date_col], lag)
    job = {"orders": change_reports.late_order_records,
           "feedback": change_reports.late_feedback_records}[endpoint]
    got = {r[0]: (r.load_no, r.attempt, r[3], r.lag_hours) for r in job(spark, odd).collect()}
    assert got == want


def test_retry_and_freshness(spark, odd):
    v = verdicts(odd)
    per_load = defaultdict(dict)
    for (ep, ln, at), x in v.items():
        per_load[(ep, ln)][at] = x["applied"]
    want = {}
    for (ep, ln), atts in per_load.items():
        applied = sorted(a for a, ok in atts.items() if ok)
        want[(ep, ln)] = (len(atts), len(applied), applied[0] if applied else None,
                          "applied" if applied else "lost",
                          atts.get(1) is False and bool(applied) and applied[0] > 1)
    got = {(r.endpoint, r.load_no): (r.attempts, r.applied_attempts, r.first_applied_attempt,
                                     r.outcome, r.retried_ok)
           for r in fetch_reports.load_retry_summary(spark, odd).collect()}
    assert got == want
    landed = model.Landed(odd)
    want = {}
    for ep in ENDPOINTS:
        fetches = sorted(k[1:] for k in v if k[0] == ep)
        applied = [f for f in fetches if v[(ep,) + f]["applied"]]
        last = max(applied) if applied else None
        at = (max(model.utc_naive(p["fetched_at"]) for p in landed.fetches(ep)[last])
              if last else None)
        failed = sum(1 for f in fetches if not v[(ep,) + f]["applied"]
                     and (last is None or f > last))
        lost = sum(1 for (e, ln) in per_load if e == ep and not any(per_load[(e, ln)].values()))
        want[ep] = (last[0] if last else None, last[1] if last else None, at, failed, lost)
    got = {r.endpoint: (r.last_applied_load, r.last_applied_attempt, r.last_applied_at,
                        r.failed_since, r.lost_loads)
           for r in fetch_reports.staging_freshness(spark, odd).collect()}
    assert got == want


def _py_member_text(v):
    if isinstance(v, float):
        return repr(v)
    return model.py_text(v)


def test_payload_field_profile(spark, odd):
    from tidemark.plans.specs import SPECS
    want = {}
    for ep in ENDPOINTS:
        objs = [o for _, (p, o) in _objects(odd, ep).items() if o is not None]
        names = set(SPECS[ep].expected_members) | {k for o in objs for k in o}
        for n in names:
            vals = [o[n] for o in objs if n in o]
            kinds = Counter("null" if v is None else "string" if isinstance(v, str) else
                            "number" if isinstance(v, (int, float)) and not isinstance(v, bool)
                            else "other" for v in vals)
            want[(ep, n)] = (n in SPECS[ep].expected_members, len(vals), len(objs) - len(vals),
                             kinds["null"], kinds["string"], kinds["number"], kinds["other"])
    got = {(r.endpoint, r.member): (r.expected, r.present, r.absent, r.nulls, r.strings,
                                    r.numbers, r.others)
           for r in fetch_reports.payload_field_profile(spark, odd).collect()}
    assert got == want


def test_top_repeated_keys(spark, odd):
    landed = model.Landed(odd)
    counts = defaultdict(Counter)
    for ep in ENDPOINTS:
        for fetch, recs in landed.records(ep).items():
            for rid, pos, payload in recs:
                o = model.parse_obj(payload)
                if o is None or any(o.get(k) is None for k in model.KEY_MEMBERS[ep]):
                    continue
                counts[ep][model.entity_key(ep, o)] += 1
    want = set()
    for ep, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        want |= {(ep, i + 1, k, n) for i, (k, n) in enumerate(ranked)}
    got = {tuple(r) for r in fetch_reports.top_repeated_keys(spark, odd).collect()}
    assert got == want


def test_explode_and_quarantine(spark, odd):
    landed = model.Landed(odd)
    want_fields, want_bad = {}, {}
    for ep in ENDPOINTS:
        for fetch, recs in landed.records(ep).items():
            for rid, pos, payload in recs:
                o = model.parse_obj(payload)
                want_fields[(rid, pos)] = (ep, fetch, None if o is None else
                                           {k: _py_member_text(v) for k, v in o.items()})
                if o is None:
                    reason = "not_json_object"
                elif any(o.get(k) is None for k in model.KEY_MEMBERS[ep]):
                    reason = "null_key"
                elif not model.row_for(ep, o, None)[2]:
                    reason = "bad_value"
                else:
                    continue
                want_bad[(rid, pos)] = (ep, fetch, reason, payload)
    got = {(r.response_id, r.pos): (r.endpoint, (r.load_no, r.attempt), r.fields)
           for r in record_queries.explode_feed_records(spark, odd).collect()}
    assert got == want_fields
    got = {(r.response_id, r.pos): (r.endpoint, (r.load_no, r.attempt), r.reason, r.payload)
           for r in fetch_reports.quarantine_bad_records(spark, odd).collect()}
    assert got == want_bad


def test_fold_order_versions(spark, odd):
    landed = model.Landed(odd)
    want = {}
    for fetch, recs in landed.records("orders").items():
        groups = defaultdict(list)
        for rid, pos, payload in recs:
            o = model.parse_obj(payload)
            if o is not None and o.get("order_id") is not None:
                groups[model.py_text(o["order_id"])].append(model.row_for("orders", o, None)[1])
        for k, rows in groups.items():
            want[fetch + (k,)] = (len(rows), rows[0]["product_id"], rows[0]["customer_id"],
                                  rows[-1]["quantity"], rows[-1]["order_date"],
                                  rows[-1]["md5_hash"])
    got = {(r.load_no, r.attempt, r.order_id): (r.versions, r.product_id, r.customer_id,
                                                r.quantity, r.order_date, r.md5_hash)
           for r in change_reports.fold_order_versions(spark, odd).collect()}
    assert got == want


def test_approx_estimates_within_bounds(spark, sf01):
    keyed = fetch_reports.all_keyed_records(LandedFeeds(spark, sf01))
    exact = {tuple(r)[:3]: r["keys"] for r in keyed.groupBy("endpoint", "load_no", "attempt")
             .agg(F.count_distinct("entity_key").alias("keys")).collect()}
    for r in fetch_reports.approx_distinct_keys_per_fetch(spark, sf01).collect():
        keys = exact.get(tuple(r)[:3], 0)
        assert abs(r.approx_keys - keys) <= 0.05 * keys
    got = {(r.endpoint, r.member): r.approx_values
           for r in fetch_reports.approx_distinct_values_per_member(spark, sf01).collect()}
    for ep in ENDPOINTS:
        key = model.KEY_MEMBERS[ep][0]
        if ep in ("products", "sellers", "users", "feedback", "orders"):
            distinct = len({_py_member_text(o[key]) for _, (p, o) in _objects(sf01, ep).items()
                            if o is not None and o.get(key) is not None})
            assert abs(got[(ep, key)] - distinct) <= 0.05 * distinct


def test_refresh_all_staging(spark, sf001):
    v = verdicts(sf001)
    want = {}
    for ep in ENDPOINTS:
        applied = sum(1 for k, x in v.items() if k[0] == ep and x["applied"])
        failed = sum(1 for k, x in v.items() if k[0] == ep and not x["applied"])
        want[ep] = (len(model.replay(sf001, ep)), applied, failed)
    got = {r.table_name: (r.row_count, r.fetches_applied, r.fetches_failed)
           for r in loads.refresh_all_staging(spark, sf001).collect()}
    assert got == want


def test_hash_collisions(spark, odd):
    got = {(r.endpoint, r.md5_hash): (r.variants, r.records)
           for r in change_reports.hash_collisions(spark, odd).collect()}
    by_hash = defaultdict(lambda: (set(), 0))
    for ep in ("payments", "order_items", "products", "sellers", "users", "feedback"):
        for _, (p, o) in _objects(odd, ep).items():
            if o is None:
                continue
            key, row, ok = model.row_for(ep, o, None)
            if not ok:
                continue
            if ep == "payments":
                vals = (row["order_id"], str(row["payment_sequential"]), row["payment_type"],
                        str(row["payment_installments"]),
                        repr(float(model.py_text(o.get("payment_value", 0.0)))))
            elif ep == "feedback":
                vals = tuple(_py_member_text(o.get(n)) for n in (
                    "feedback_id", "order_id", "customer_id", "feedback_score", "comments")) + (
                    row["feedback_date"].strftime("%Y-%m-%d %H:%M:%S")
                    if row["feedback_date"] else None,)
            else:
                from tidemark.plans.specs import SPECS
                vals = tuple(_py_member_text(o.get(n)) for n in SPECS[ep].expected_members)
            s, n = by_hash[(ep, row["md5_hash"])]
            s.add(vals)
            by_hash[(ep, row["md5_hash"])] = (s, n + 1)
    want = {k: (len(s), n) for k, (s, n) in by_hash.items() if len(s) >= 2}
    assert got == want
