"""A plain-Python, record-by-record model of the staging loads, used as a test oracle.

It replays every fetch in order, one record at a time, exactly as the load
rules read: parse with ``json.loads``, convert with Python, hash with
``hashlib``, upsert into a dict.  It is slow and single-threaded on purpose;
it only runs on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

ENDPOINT_FEEDS = {"orders": "order_feed", "order_items": "order_item_feed",
                  "payments": "payment_feed", "products": "product_feed",
                  "sellers": "seller_feed", "users": "user_feed", "feedback": "feedback_feed"}
KEY_MEMBERS = {"orders": ["order_id"], "order_items": ["order_id", "order_item_id"],
               "payments": ["order_id"], "products": ["product_id"], "sellers": ["seller_id"],
               "users": ["user_name"], "feedback": ["feedback_id"]}
NOT_ERROR_ENDPOINTS = {"sellers", "users"}
Q = Decimal(10) ** -18


def read(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def py_text(v):
    """A JSON value as Python prints it; None for null."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return str(v)


def parse_obj(payload):
    try:
        o = json.loads(payload)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


NUM = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def to_dec(v):
    t = py_text(v)
    if t is None or not NUM.match(t):
        return None
    try:
        d = Decimal(t.strip())
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 20:
        return None
    return d.quantize(Q, rounding=ROUND_HALF_UP)


def to_int_round(v):
    d = to_dec(v)
    if d is None:
        return None
    i = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return i if -2**31 <= i < 2**31 else None


def to_int_trunc(v):
    d = to_dec(v)
    if d is None:
        return None
    i = int(d)
    return i if -2**31 <= i < 2**31 else None


def _mk(y, mo, d, h=0, mi=0, s=0, us=0):
    try:
        return dt.datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None


LEN_YMD = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) +([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")
LEN_MDY_HM = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) +([0-9]{1,2}):([0-9]{1,2})$")
LEN_MDY = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")


def lenient(v):
    if not isinstance(v, str):
        return None
    m = LEN_YMD.match(v)
    if m:
        y, mo, d, h, mi, s = map(int, m.groups())
        return _mk(y, mo, d, h, mi, s)
    m = LEN_MDY_HM.match(v)
    if m:
        mo, d, y, h, mi = map(int, m.groups())
        return _mk(y, mo, d, h, mi)
    m = LEN_MDY.match(v)
    if m:
        mo, d, y = map(int, m.groups())
        return _mk(y, mo, d)
    return None


def strict(v):
    if not isinstance(v, str):
        return None
    m = LEN_MDY_HM.match(v)
    if not m:
        return None
    mo, d, y, h, mi = map(int, m.groups())
    return _mk(y, mo, d, h, mi)


DB_ISO = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:(?:T| +)([0-9]{1,2}):([0-9]{1,2})"
                    r"(?::([0-9]{1,2})(?:\.([0-9]+))?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$")
DB_MDY = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: +([0-9]{1,2}):([0-9]{1,2})"
                    r"(?::([0-9]{1,2}))?)?$")


def db_cast(v):
    if not isinstance(v, str):
        return None
    m = DB_ISO.match(v)
    if m:
        y, mo, d, h, mi, s, frac = m.groups()
        sec = Decimal(f"{s or 0}.{frac or 0}").quantize(Decimal("0.000001"), ROUND_HALF_UP)
        if sec >= 60:
            return None
        return _mk(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec),
                   int((sec - int(sec)) * 1000000))
    m = DB_MDY.match(v)
    if m:
        mo, d, y, h, mi, s = m.groups()
        return _mk(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    return None


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def plain_hash(values):
    return md5("".join("" if v is None else v for v in values))


def payment_coerce(o):
    """Coerced (seq, type, inst, value) or None when the record is rejected."""
    out = {}
    for k in ("payment_sequential", "payment_installments"):
        if k not in o:
            out[k] = 0
        else:
            v = o[k]
            if v is None or to_dec(v) is None:
                return None
            out[k] = to_int_trunc(v)
            if out[k] is None:
                return None
    if "payment_value" not in o:
        out["payment_value"] = 0.0
    else:
        v = o["payment_value"]
        if v is None or to_dec(v) is None:
            return None
        out["payment_value"] = float(py_text(v).strip())
    return out


def row_for(endpoint, o, stamp):
    """(key, row dict, ok) for one object record."""
    t = {k: py_text(v) for k, v in o.items()}
    g = t.get
    if endpoint == "orders":
        row = {"order_id": g("order_id"), "product_id": g("product_id"),
               "customer_id": g("customer_id"), "quantity": to_int_round(o.get("quantity")),
               "order_date": lenient(o.get("order_date")),
               "md5_hash": md5("|".join("None" if g(k) is None else g(k) for k in
                                        ("order_id", "product_id", "customer_id", "quantity",
                                         "order_date"))),
               "dv_load_timestamp": stamp}
        return (row["order_id"],), row, True
    if endpoint == "order_items":
        names = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                 "price", "freight_value")
        h = md5("".join("" if k not in o else ("None" if o[k] is None else g(k)) for k in names))
        row = {"order_id": g("order_id"), "order_item_id": to_int_round(o.get("order_item_id")),
               "product_id": g("product_id"), "seller_id": g("seller_id"),
               "shipping_limit_date": lenient(o.get("shipping_limit_date")),
               "price": to_dec(o.get("price")), "freight_value": to_dec(o.get("freight_value")),
               "md5_hash": h, "dv_load_timestamp": stamp}
        return (row["order_id"], row["order_item_id"]), row, True
    if endpoint == "payments":
        c = payment_coerce(o)
        if c is None:
            return None, None, False
        h = plain_hash([g("order_id"), str(c["payment_sequential"]), g("payment_type"),
                        str(c["payment_installments"]), repr(c["payment_value"])])
        row = {"order_id": g("order_id"), "payment_sequential": c["payment_sequential"],
               "payment_type": g("payment_type"),
               "payment_installments": c["payment_installments"],
               "payment_value": Decimal(repr(c["payment_value"])).quantize(Q),
               "md5_hash": h}
        return (row["order_id"], row["payment_sequential"]), row, True
    if endpoint == "products":
        ints = ("product_name_length", "product_description_length", "product_photos_qty")
        decs = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
        row = {"product_id": g("product_id"), "product_category_name": g("product_category_name")}
        ok = True
        for k in ints:
            row[k] = to_int_round(o.get(k))
            ok = ok and (o.get(k) is None or row[k] is not None)
        for k in decs:
            row[k] = to_dec(o.get(k))
            ok = ok and (o.get(k) is None or row[k] is not None)
        row["md5_hash"] = plain_hash([g(k) for k in ("product_id", "product_category_name")
                                      + ints + decs])
        return (row["product_id"],), row, ok
    if endpoint == "sellers":
        names = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
        row = {k: g(k) for k in names}
        row["md5_hash"] = plain_hash([g(k) for k in names])
        return (row["seller_id"],), row, True
    if endpoint == "users":
        names = ("user_name", "email", "first_name", "last_name", "signup_date")
        row = {k: g(k) for k in names[:-1]}
        sd = o.get("signup_date")
        row["signup_date"] = db_cast(sd)
        ok = sd is None or row["signup_date"] is not None
        row["md5_hash"] = plain_hash([g(k) for k in names])
        return (row["user_name"],), row, ok
    if endpoint == "feedback":
        fd = o.get("feedback_date")
        parsed = strict(fd)
        ok = fd is None or fd == "" or parsed is not None
        row = {"feedback_id": g("feedback_id"), "order_id": g("order_id"),
               "customer_id": g("customer_id"), "rating": to_int_round(o.get("feedback_score")),
               "comments": g("comments"), "feedback_date": parsed}
        row["md5_hash"] = plain_hash([g("feedback_id"), g("order_id"), g("customer_id"),
                                      g("feedback_score"), g("comments"),
                                      parsed.strftime("%Y-%m-%d %H:%M:%S") if parsed else None])
        row["dv_load_timestamp"] = stamp
        return (row["feedback_id"],), row, ok
    raise ValueError(endpoint)


KEPT = {"orders": ("product_id", "customer_id"), "feedback": ("order_id", "customer_id")}


class Landed:
    def __init__(self, root):
        self.root = root
        self.pages = read(root, "api_responses")
        self.page_of = {p["response_id"]: p for p in self.pages}

    def fetches(self, endpoint):
        out = defaultdict(list)
        for p in self.pages:
            if p["endpoint"] == endpoint:
                out[(p["load_no"], p["attempt"])].append(p)
        return dict(sorted(out.items()))

    def records(self, endpoint):
        """{fetch: [(response_id, pos, payload)]} in arrival order, copies removed."""
        seen = {}
        for r in read(self.root, ENDPOINT_FEEDS[endpoint]):
            seen[(r["response_id"], r["pos"])] = r["payload"]
        out = defaultdict(list)
        for (rid, pos), payload in seen.items():
            p = self.page_of.get(rid)
            if p is None or p["endpoint"] != endpoint:
                continue
            out[(p["load_no"], p["attempt"])].append((rid, pos, payload))
        for v in out.values():
            v.sort()
        return out


def utc_naive(ts):
    """A landed instant as naive UTC; naive values (INT96 columns) already are UTC."""
    if hasattr(ts, "to_pydatetime"):
        ts = ts.to_pydatetime()
    if ts.tzinfo is None:
        return ts
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def fetch_verdict(endpoint, pages, recs):
    if endpoint in NOT_ERROR_ENDPOINTS:
        status_ok = all(not (400 <= p["status"] <= 599) for p in pages)
    else:
        status_ok = all(p["status"] == 200 for p in pages)
    json_ok = keys_ok = values_ok = True
    rows = []
    stamp = max(utc_naive(p["fetched_at"]) for p in pages)
    for rid, pos, payload in recs:
        o = parse_obj(payload)
        if o is None:
            json_ok = False
            continue
        if any(o.get(k) is None for k in KEY_MEMBERS[endpoint]):
            keys_ok = False
            continue
        key, row, ok = row_for(endpoint, o, stamp)
        if not ok:
            values_ok = False
            continue
        rows.append((rid, pos, key, row))
    return dict(status_ok=status_ok, json_ok=json_ok, keys_ok=keys_ok, values_ok=values_ok,
                applied=status_ok and json_ok and keys_ok and values_ok), rows


def replay(root, endpoint, max_load_no=None, events=None):
    """Final table {key: row} after replaying all fetches; optional event log.

    ``events`` (a list) receives one dict per applied fetch with the table
    before/after and the written/dropped records.
    """
    landed = Landed(root)
    recs = landed.records(endpoint)
    table = {}
    for fetch, pages in landed.fetches(endpoint).items():
        if max_load_no is not None and fetch[0] > max_load_no:
            continue
        verdict, rows = fetch_verdict(endpoint, pages, recs.get(fetch, []))
        if not verdict["applied"]:
            continue
        before = dict(table)
        stored_hashes = {r["md5_hash"] for r in table.values()}
        written, dropped = [], []
        for rid, pos, key, row in rows:
            if endpoint == "payments" and row["md5_hash"] in stored_hashes:
                dropped.append((rid, pos, key, row))
                continue
            prev = table.get(key)
            if prev is not None and endpoint in KEPT:
                row = dict(row)
                for k in KEPT[endpoint]:
                    row[k] = prev[k]
            written.append((rid, pos, key, row, prev))
            table[key] = row
        if events is not None:
            events.append(dict(fetch=fetch, before=before, after=dict(table),
                               written=written, dropped=dropped, rows=rows))
    return table


KEY_COLUMNS = {"orders": ["order_id"], "order_items": ["order_id", "order_item_id"],
               "payments": ["order_id", "payment_sequential"], "products": ["product_id"],
               "sellers": ["seller_id"], "users": ["user_name"], "feedback": ["feedback_id"]}


def entity_key(endpoint, o):
    """The key text of an object record whose key members are present."""
    if endpoint == "order_items":
        return f"{py_text(o['order_id'])}|{to_int_round(o['order_item_id'])}"
    if endpoint == "payments":
        seq = 0 if "payment_sequential" not in o else to_int_trunc(o["payment_sequential"])
        return py_text(o["order_id"]) + ("" if seq is None else f"|{seq}")
    return py_text(o[KEY_MEMBERS[endpoint][0]])
