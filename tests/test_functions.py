"""Golden cases for the column functions: member text, dates, conversions, hashes.

The records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions import dates
from tidemark.functions.jsontext import member, payload_fields, python_float_text
from tidemark.operators.records import prepare
from tidemark.plans.specs import SPECS


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v"))).first()[0]


@pytest.mark.parametrize("number", [58.9, 10.0, 0.0001, 1e-05, 1e16, 12345678.5, 1e22,
                                    -2.5e-07, 100000.0, 0.001, 123456789012345.6])
def test_python_float_text(spark, number):
    assert one(spark, python_float_text, number, "double") == repr(number)


@pytest.mark.parametrize("payload", [
    '{"a": 58.90}', '{"a": 1e7}', '{"a": 2.0}', '{"a": 59}', '{"a": "1.0E7"}',
    '{"a": 1.5e-7}', '{"a": 12345678901234567890}', '{"a": "são"}', '{"a": null}'])
def test_member_text_matches_python(spark, payload):
    value = json.loads(payload)["a"]
    expected = None if value is None else (value if isinstance(value, str) else repr(value))
    got = one(spark, lambda p: member(payload_fields(p), "a", p), payload)
    assert got == expected


@pytest.mark.parametrize("payload,is_object", [
    ('{"a": 1}', True), ('  {"a": 1}\n', True), ('[1, 2]', False), ('"x"', False),
    ('{"a": 1} trailing', False), ('{"a": ', False), ("{'a': 1}", False), ('null', False)])
def test_object_detection(spark, payload, is_object):
    assert (one(spark, payload_fields, payload) is not None) == is_object


LENIENT = [
    ("2018-03-05 07:08:09", dt.datetime(2018, 3, 5, 7, 8, 9)),
    ("2018-3-5 7:8:9", dt.datetime(2018, 3, 5, 7, 8, 9)),
    ("03/05/2018 07:08", dt.datetime(2018, 3, 5, 7, 8)),
    ("3/5/2018 7:08", dt.datetime(2018, 3, 5, 7, 8)),
    ("3/5/2018  7:08", dt.datetime(2018, 3, 5, 7, 8)),
    ("3/11/2018 2:30", dt.datetime(2018, 3, 11, 2, 30)),
    ("3/5/2018", dt.datetime(2018, 3, 5)),
    ("2018-03-05", None), ("2018-03-05T07:08:09", None), ("2018-03-05 07:08:09.5", None),
    ("3/5/2018 7:08:09", None), ("3/5/18", None), ("2/30/2018", None), ("13/5/2018", None),
    ("3/5/2018 24:00", None), (" 3/5/2018", None), ("3/5/2018 ", None), ("", None),
    ("n/a", None), ("2018-03-05 07:08:60", None)]


@pytest.mark.parametrize("text,expected", LENIENT)
def test_lenient_dates(spark, text, expected):
    assert one(spark, dates.parse_lenient, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("3/5/2018 7:08", dt.datetime(2018, 3, 5, 7, 8)), ("03/05/2018  07:08", dt.datetime(2018, 3, 5, 7, 8)),
    ("3/5/2018", None), ("2018-03-05 07:08:09", None), ("3/5/2018 7:08:09", None)])
def test_strict_dates(spark, text, expected):
    assert one(spark, dates.parse_strict, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2018-03-05", dt.datetime(2018, 3, 5)),
    ("2018-03-05T07:08:09", dt.datetime(2018, 3, 5, 7, 8, 9)),
    ("2018-03-05 07:08:09.5", dt.datetime(2018, 3, 5, 7, 8, 9, 500000)),
    ("2018-03-05T07:08:09+02:00", dt.datetime(2018, 3, 5, 7, 8, 9)),
    ("3/5/2018", dt.datetime(2018, 3, 5)), ("3/5/2018 7:08", dt.datetime(2018, 3, 5, 7, 8)),
    ("3/5/2018 7:08:09", dt.datetime(2018, 3, 5, 7, 8, 9)), ("", None), ("junk", None)])
def test_database_cast_dates(spark, text, expected):
    assert one(spark, dates.parse_db_timestamp, text) == expected


# Golden hashes: record fields in hash order (absent fields omitted) and the MD5.
GOLDEN = [
    ("orders", {"order_id": "o1", "product_id": "p1", "customer_id": "c1", "quantity": 2,
                "order_date": "3/5/2018 7:08"}, "b112fd6a90f07550155aade8f94dc9a3"),
    ("orders", {"order_id": "o2", "product_id": None, "quantity": 1},
     "1d6e9802e3aa60534fd7922b752b7a54"),
    ("order_items", {"order_id": "o1", "order_item_id": 1, "product_id": "p1",
                     "seller_id": "s1", "shipping_limit_date": "3/5/2018", "price": 58.90,
                     "freight_value": 13.29}, "0f1da5dc3722919d64b4f2daafd10ea8"),
    ("order_items", {"order_id": "o1", "order_item_id": 2, "product_id": "p1",
                     "seller_id": "s1", "shipping_limit_date": None, "price": 10.0},
     "d8da0adb51ed70b450fde77e3c4c0516"),
    ("order_items", {"order_id": "o1", "order_item_id": 2, "product_id": "p1",
                     "seller_id": "s1", "price": 10.0}, "50b5dc4b7d3838595c0fdc6eb374ddfb"),
    ("payments", {"order_id": "o1", "payment_sequential": 1, "payment_type": "card",
                  "payment_installments": 1, "payment_value": 10.5},
     "3b86026db20605799686dbd4ecd7b73e"),
    ("payments", {"order_id": "o1", "payment_sequential": 1, "payment_type": "card",
                  "payment_installments": 11, "payment_value": 0.5},
     "3b86026db20605799686dbd4ecd7b73e"),
    ("payments", {"order_id": "o2", "payment_type": "voucher"},
     "765b6bbade650428bcea86ee4e3583f1"),
    ("payments", {"order_id": "o3", "payment_sequential": "1", "payment_type": "card",
                  "payment_installments": 2.7, "payment_value": 99},
     "2099a4728e961507c9b41fb7ad2aa00c"),
    ("products", {"product_id": "p1", "product_category_name": "toys",
                  "product_name_length": 40, "product_description_length": 287,
                  "product_photos_qty": 2, "product_weight_g": 225, "product_length_cm": 16,
                  "product_height_cm": 10, "product_width_cm": 14},
     "47b577691cc92cbd3355a93854e9384d"),
    ("products", {"product_id": "p2", "product_category_name": None},
     "1d665b9b1467944c128a5575119d1cfd"),
    ("sellers", {"seller_id": "s1", "seller_zip_code_prefix": "01037",
                 "seller_city": "são paulo", "seller_state": "SP"},
     "303123b7733930a5f2409c9116decfa8"),
    ("users", {"user_name": "ana", "email": "ana@example.com", "first_name": "Ana",
               "last_name": "Lima", "signup_date": "2018-03-05"},
     "5cd6d2e52ed35f19db705bcc7b76482b"),
    ("feedback", {"feedback_id": "f1", "order_id": "o1", "customer_id": "c1",
                  "feedback_score": 5, "comments": "ok", "feedback_date": "3/5/2018 7:08"},
     "f2630e1a9551b04dcc6770c58297b678"),
    ("feedback", {"feedback_id": "f2", "order_id": "o1", "customer_id": "c1", "comments": None,
                  "feedback_date": ""}, "0be1abbdefa1b6d1f3e4ddcea3b1faf8"),
]


@pytest.mark.parametrize("endpoint,record,digest", GOLDEN)
def test_golden_hashes(spark, endpoint, record, digest):
    df = spark.createDataFrame([(0, 0, 1, 1, json.dumps(record))],
                               "response_id long, pos int, load_no int, attempt int, "
                               "payload string")
    assert prepare(df, SPECS[endpoint]).first()["md5_hash"] == digest


def test_payment_coercion(spark):
    rec = {"order_id": "o3", "payment_sequential": "1", "payment_installments": 2.7,
           "payment_value": 99}
    df = spark.createDataFrame([(0, 0, 1, 1, json.dumps(rec))],
                               "response_id long, pos int, load_no int, attempt int, "
                               "payload string")
    row = prepare(df, SPECS["payments"]).first()
    assert (row.payment_sequential, row.payment_installments, float(row.payment_value)) == \
        (1, 2, 99.0)
    bad = spark.createDataFrame([(0, 0, 1, 1, '{"order_id": "o", "payment_value": null}')],
                                "response_id long, pos int, load_no int, attempt int, "
                                "payload string")
    assert prepare(bad, SPECS["payments"]).first()["value_ok"] is False
