"""Specifications of the seven staging loads.

A :class:`LoadSpec` states everything that differs between loads: the feed it
reads, the table's columns and key, how members convert to typed columns, which
hash recipe it stores, which columns keep their first inserted value, the page
status rule, the extra value rules that reject a fetch, whether rows carry a
load stamp, and whether records whose hash is already stored are skipped.
A user's own endpoint is one more spec.

Every conversion is a Spark column expression over :class:`Members`: the
record's member texts (Python's text form, NULL when null or absent) and
presence flags, each projected once as its own column before conversion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions import convert, dates, hashing
from tidemark.functions.jsontext import python_float_text

DEC = "decimal(38,18)"
TS = "timestamp_ntz"

# Page status rules.
STATUS_ONLY_200 = "only_200"          # every page must be exactly 200
STATUS_NOT_ERROR = "not_4xx_5xx"      # no page may be 400..599


class Members:
    """Column accessors for a record's members, projected by ``prepare``."""

    @staticmethod
    def text_col(name: str) -> str:
        return f"_t_{name}"

    @staticmethod
    def present_col(name: str) -> str:
        return f"_p_{name}"

    def text(self, name: str) -> Column:
        return F.col(self.text_col(name))

    def present(self, name: str) -> Column:
        return F.col(self.present_col(name))


Converter = Callable[[Members], dict[str, Column]]
HashFn = Callable[[Members], Column]
CheckFn = Callable[[Members], Column]


@dataclass(frozen=True)
class LoadSpec:
    endpoint: str
    feed: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    key_members: tuple[str, ...]
    convert: Converter
    row_hash: HashFn
    hashed_texts: Callable[[Members], list[Column]]
    expected_members: tuple[str, ...]
    kept: tuple[str, ...] = ()
    stamped: bool = False
    status_rule: str = STATUS_ONLY_200
    skip_stored_hashes: bool = False
    value_check: CheckFn | None = None

    @property
    def table(self) -> str:
        return self.endpoint

    @property
    def business_columns(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def table_columns(self) -> list[str]:
        cols = self.business_columns + ["md5_hash"]
        return cols + (["dv_load_timestamp"] if self.stamped else [])

    @property
    def updated(self) -> list[str]:
        """Columns an update overwrites (everything but key and kept columns)."""
        return [c for c in self.table_columns if c not in self.key and c not in self.kept]

    @property
    def compared(self) -> list[str]:
        """Columns that decide whether a row changed (the load stamp excluded)."""
        return [c for c in self.table_columns if c != "dv_load_timestamp"]

    def status_ok(self, status: Column) -> Column:
        if self.status_rule == STATUS_ONLY_200:
            return status == 200
        return ~status.between(400, 599)

    @property
    def members(self) -> tuple[str, ...]:
        """Every member a load reads: expected members and key members."""
        return tuple(dict.fromkeys(self.expected_members + self.key_members))

    def keys_present(self, m: Members) -> Column:
        """True when no key member is null, absent or lost in its conversion."""
        converted, cond = self.convert(m), F.lit(True)
        for name in self.key_members:
            cond = cond & m.text(name).isNotNull() & converted[name].isNotNull()
        return cond

    def values_ok(self, m: Members) -> Column:
        if self.value_check is None:
            return F.lit(True)
        return self.value_check(m)

    def entity_key(self, typed: dict[str, Column]) -> Column:
        """The key as one text; composite keys joined with ``|``."""
        if len(self.key) == 1:
            return typed[self.key[0]].cast("string")
        return F.concat_ws("|", *[typed[k].cast("string") for k in self.key])


def _text(m: Members, *names: str) -> list[Column]:
    return [m.text(n) for n in names]


# --- orders -----------------------------------------------------------------

def _orders_convert(m: Members) -> dict[str, Column]:
    return {
        "order_id": m.text("order_id"),
        "product_id": m.text("product_id"),
        "customer_id": m.text("customer_id"),
        "quantity": convert.as_int_rounded(m.text("quantity")),
        "order_date": dates.parse_lenient(m.text("order_date")),
    }


_ORDER_MEMBERS = ("order_id", "product_id", "customer_id", "quantity", "order_date")


ORDERS = LoadSpec(
    endpoint="orders", feed="order_feed",
    columns=(("order_id", "string"), ("product_id", "string"), ("customer_id", "string"),
             ("quantity", "int"), ("order_date", TS)),
    key=("order_id",), key_members=("order_id",),
    convert=_orders_convert,
    row_hash=lambda m: hashing.hash_delimited(_text(m, *_ORDER_MEMBERS)),
    hashed_texts=lambda m: _text(m, *_ORDER_MEMBERS), expected_members=_ORDER_MEMBERS,
    kept=("product_id", "customer_id"), stamped=True,
)


# --- order items -------------------------------------------------------------

_ITEM_MEMBERS = ("order_id", "order_item_id", "product_id", "seller_id",
                 "shipping_limit_date", "price", "freight_value")


def _items_convert(m: Members) -> dict[str, Column]:
    return {
        "order_id": m.text("order_id"),
        "order_item_id": convert.as_int_rounded(m.text("order_item_id")),
        "product_id": m.text("product_id"),
        "seller_id": m.text("seller_id"),
        "shipping_limit_date": dates.parse_lenient(m.text("shipping_limit_date")),
        "price": convert.as_decimal(m.text("price")),
        "freight_value": convert.as_decimal(m.text("freight_value")),
    }


def _items_hash(m: Members) -> Column:
    return hashing.hash_presence([(m.present(n), m.text(n)) for n in _ITEM_MEMBERS])


ORDER_ITEMS = LoadSpec(
    endpoint="order_items", feed="order_item_feed",
    columns=(("order_id", "string"), ("order_item_id", "int"), ("product_id", "string"),
             ("seller_id", "string"), ("shipping_limit_date", TS), ("price", DEC),
             ("freight_value", DEC)),
    key=("order_id", "order_item_id"), key_members=("order_id", "order_item_id"),
    convert=_items_convert, row_hash=_items_hash,
    hashed_texts=lambda m: _text(m, *_ITEM_MEMBERS), expected_members=_ITEM_MEMBERS,
    stamped=True,
)


# --- payments ----------------------------------------------------------------

def _coerced_int(m: Members, name: str) -> Column:
    """Absent gives 0; a number or numeric text truncates toward zero."""
    return F.when(~m.present(name), F.lit(0)).otherwise(
        convert.as_int_truncated(m.text(name)))


def _coerced_value(m: Members) -> Column:
    """Absent gives 0.0; a number or numeric text becomes a double."""
    return F.when(~m.present("payment_value"), F.lit(0.0)).otherwise(
        convert.as_double(m.text("payment_value")))


def payment_values(m: Members) -> dict[str, Column]:
    """Coerced payment values, ``payment_value`` as the intermediate double."""
    return {
        "order_id": m.text("order_id"),
        "payment_sequential": _coerced_int(m, "payment_sequential"),
        "payment_type": m.text("payment_type"),
        "payment_installments": _coerced_int(m, "payment_installments"),
        "payment_value": _coerced_value(m),
    }


def _payments_convert(m: Members) -> dict[str, Column]:
    values = payment_values(m)
    values["payment_value"] = values["payment_value"].cast(DEC)
    return values


def _payments_texts(m: Members) -> list[Column]:
    v = payment_values(m)
    return [v["order_id"], v["payment_sequential"].cast("string"), v["payment_type"],
            v["payment_installments"].cast("string"), python_float_text(v["payment_value"])]


def _payments_values_ok(m: Members) -> Column:
    v = payment_values(m)
    ok = F.lit(True)
    for name in ("payment_sequential", "payment_installments", "payment_value"):
        ok = ok & v[name].isNotNull()
    return ok


PAYMENTS = LoadSpec(
    endpoint="payments", feed="payment_feed",
    columns=(("order_id", "string"), ("payment_sequential", "int"), ("payment_type", "string"),
             ("payment_installments", "int"), ("payment_value", DEC)),
    key=("order_id", "payment_sequential"), key_members=("order_id",),
    convert=_payments_convert, row_hash=lambda m: hashing.hash_plain(_payments_texts(m)),
    hashed_texts=_payments_texts,
    expected_members=("order_id", "payment_sequential", "payment_type",
                      "payment_installments", "payment_value"),
    skip_stored_hashes=True, value_check=_payments_values_ok,
)


# --- products ----------------------------------------------------------------

_PRODUCT_INTS = ("product_name_length", "product_description_length", "product_photos_qty")
_PRODUCT_DECS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
_PRODUCT_MEMBERS = ("product_id", "product_category_name") + _PRODUCT_INTS + _PRODUCT_DECS


def product_conversions(m: Members) -> dict[str, Column]:
    out = {"product_id": m.text("product_id"),
           "product_category_name": m.text("product_category_name")}
    for name in _PRODUCT_INTS:
        out[name] = convert.as_int_rounded(m.text(name))
    for name in _PRODUCT_DECS:
        out[name] = convert.as_decimal(m.text(name))
    return out


def _products_values_ok(m: Members) -> Column:
    converted = product_conversions(m)
    ok = F.lit(True)
    for name in _PRODUCT_INTS + _PRODUCT_DECS:
        ok = ok & (m.text(name).isNull() | converted[name].isNotNull())
    return ok


PRODUCTS = LoadSpec(
    endpoint="products", feed="product_feed",
    columns=(("product_id", "string"), ("product_category_name", "string"),
             ("product_name_length", "int"), ("product_description_length", "int"),
             ("product_photos_qty", "int"), ("product_weight_g", DEC),
             ("product_length_cm", DEC), ("product_height_cm", DEC), ("product_width_cm", DEC)),
    key=("product_id",), key_members=("product_id",),
    convert=product_conversions,
    row_hash=lambda m: hashing.hash_plain(_text(m, *_PRODUCT_MEMBERS)),
    hashed_texts=lambda m: _text(m, *_PRODUCT_MEMBERS), expected_members=_PRODUCT_MEMBERS,
    value_check=_products_values_ok,
)


# --- sellers -----------------------------------------------------------------

_SELLER_MEMBERS = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")

SELLERS = LoadSpec(
    endpoint="sellers", feed="seller_feed",
    columns=tuple((n, "string") for n in _SELLER_MEMBERS),
    key=("seller_id",), key_members=("seller_id",),
    convert=lambda m: {n: m.text(n) for n in _SELLER_MEMBERS},
    row_hash=lambda m: hashing.hash_plain(_text(m, *_SELLER_MEMBERS)),
    hashed_texts=lambda m: _text(m, *_SELLER_MEMBERS),
    expected_members=_SELLER_MEMBERS, status_rule=STATUS_NOT_ERROR,
)


# --- users -------------------------------------------------------------------

_USER_MEMBERS = ("user_name", "email", "first_name", "last_name", "signup_date")


def _users_convert(m: Members) -> dict[str, Column]:
    out = {n: m.text(n) for n in _USER_MEMBERS[:-1]}
    out["signup_date"] = dates.parse_db_timestamp(m.text("signup_date"))
    return out


def _users_values_ok(m: Members) -> Column:
    text = m.text("signup_date")
    return text.isNull() | dates.parse_db_timestamp(text).isNotNull()


USERS = LoadSpec(
    endpoint="users", feed="user_feed",
    columns=(("user_name", "string"), ("email", "string"), ("first_name", "string"),
             ("last_name", "string"), ("signup_date", TS)),
    key=("user_name",), key_members=("user_name",),
    convert=_users_convert,
    row_hash=lambda m: hashing.hash_plain(_text(m, *_USER_MEMBERS)),
    hashed_texts=lambda m: _text(m, *_USER_MEMBERS),
    expected_members=_USER_MEMBERS, status_rule=STATUS_NOT_ERROR,
    value_check=_users_values_ok,
)


# --- feedback ----------------------------------------------------------------

def _feedback_convert(m: Members) -> dict[str, Column]:
    return {
        "feedback_id": m.text("feedback_id"),
        "order_id": m.text("order_id"),
        "customer_id": m.text("customer_id"),
        "rating": convert.as_int_rounded(m.text("feedback_score")),
        "comments": m.text("comments"),
        "feedback_date": dates.parse_strict(m.text("feedback_date")),
    }


def _feedback_texts(m: Members) -> list[Column]:
    parsed = dates.parse_strict(m.text("feedback_date"))
    return _text(m, "feedback_id", "order_id", "customer_id", "feedback_score",
                 "comments") + [dates.hash_time_text(parsed)]


FEEDBACK = LoadSpec(
    endpoint="feedback", feed="feedback_feed",
    columns=(("feedback_id", "string"), ("order_id", "string"), ("customer_id", "string"),
             ("rating", "int"), ("comments", "string"), ("feedback_date", TS)),
    key=("feedback_id",), key_members=("feedback_id",),
    convert=_feedback_convert, row_hash=lambda m: hashing.hash_plain(_feedback_texts(m)),
    hashed_texts=_feedback_texts,
    expected_members=("feedback_id", "order_id", "customer_id", "feedback_score",
                      "comments", "feedback_date"),
    kept=("order_id", "customer_id"), stamped=True,
    value_check=lambda m: dates.strict_ok(m.text("feedback_date")),
)


ALL_SPECS: tuple[LoadSpec, ...] = (ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS, SELLERS, USERS,
                                   FEEDBACK)
SPECS: dict[str, LoadSpec] = {s.endpoint: s for s in ALL_SPECS}
