"""Per-record jobs: hashes, parsed dates, conversions and the exploded record view.

Each job reads one or more feeds, keeps each landed record once, and computes
a column of the loads for every record, whatever its page status or fetch
outcome.  They are narrow map-side jobs apart from the removal of landing
copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import dates
from tidemark.functions.jsontext import member, payload_fields, value_text
from tidemark.operators.records import prepare
from tidemark.plans.specs import SPECS, Members, payment_values, product_conversions
from tidemark.session import configure
from tidemark.sources.landed import LandedFeeds, distinct_records


def _objects(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    """Distinct records of a feed that are JSON objects, typed by the endpoint's spec."""
    feed = distinct_records(LandedFeeds(spark, root).feed(endpoint)
                            .select("response_id", "pos", "payload"))
    return prepare(feed, SPECS[endpoint]).filter("is_object")


def _members(spark: SparkSession, root: str, endpoint: str, names: tuple[str, ...]) -> DataFrame:
    """Distinct object records with the given members projected as text columns."""
    feed = distinct_records(LandedFeeds(spark, root).feed(endpoint)
                            .select("response_id", "pos", "payload"))
    m = Members()
    f, p = F.col("fields"), F.col("payload")
    df = feed.withColumn("fields", payload_fields(p)).filter(f.isNotNull())
    cols = []
    for n in names:
        cols += [member(f, n, p).alias(m.text_col(n)),
                 F.map_contains_key(f, F.lit(n)).alias(m.present_col(n))]
    return df.select("response_id", "pos", "payload", "fields", *cols)


def hash_order_records(spark: SparkSession, root: str) -> DataFrame:
    """The orders change hash (pipe-joined raw values) of every landed order record."""
    configure(spark)
    return _objects(spark, root, "orders").select("response_id", "pos", "order_id", "md5_hash")


def hash_order_item_records(spark: SparkSession, root: str) -> DataFrame:
    """The presence-aware change hash of every landed order-item record."""
    configure(spark)
    m = Members()
    df = _members(spark, root, "order_items", SPECS["order_items"].members)
    return df.select("response_id", "pos", m.text("order_id").alias("order_id"),
                     m.text("order_item_id").alias("order_item_id"),
                     SPECS["order_items"].row_hash(m).alias("md5_hash"))


def hash_payment_records(spark: SparkSession, root: str) -> DataFrame:
    """The hash of coerced payment values; records the coercion rejects give no row."""
    configure(spark)
    return (_objects(spark, root, "payments").filter("value_ok")
            .select("response_id", "pos", "order_id", "payment_sequential", "md5_hash"))


def hash_feedback_records(spark: SparkSession, root: str) -> DataFrame:
    """The feedback hash over values and the strictly parsed date; bad dates give no row."""
    configure(spark)
    return (_objects(spark, root, "feedback").filter("value_ok")
            .select("response_id", "pos", "feedback_id", "md5_hash"))


def hash_plain_records(spark: SparkSession, root: str) -> DataFrame:
    """The separator-free raw-value hash of every product, seller and user record."""
    configure(spark)
    parts = []
    for endpoint in ("products", "sellers", "users"):
        spec = SPECS[endpoint]
        m = Members()
        df = _members(spark, root, endpoint, spec.members)
        parts.append(df.select(F.lit(endpoint).alias("endpoint"), "response_id", "pos",
                               m.text(spec.key_members[0]).alias("entity_key"),
                               spec.row_hash(m).alias("md5_hash")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Order dates and item shipping limits under the lenient three-layout rule."""
    configure(spark)
    m = Members()
    parts = []
    for endpoint, name in (("orders", "order_date"), ("order_items", "shipping_limit_date")):
        df = _members(spark, root, endpoint, (name,))
        parts.append(df.select(F.lit(endpoint).alias("endpoint"), "response_id", "pos",
                               m.text(name).alias("raw_text"),
                               dates.parse_lenient(m.text(name)).alias("parsed")))
    return parts[0].unionByName(parts[1])


def parse_feedback_dates(spark: SparkSession, root: str) -> DataFrame:
    """Feedback dates under the strict rule, with whether the load would accept the text."""
    configure(spark)
    m = Members()
    df = _members(spark, root, "feedback", ("feedback_date",))
    raw = m.text("feedback_date")
    return df.select("response_id", "pos", raw.alias("raw_text"),
                     dates.parse_strict(raw).alias("parsed"),
                     dates.strict_ok(raw).alias("valid"))


def parse_signup_dates(spark: SparkSession, root: str) -> DataFrame:
    """User sign-up texts read as the database cast reads them, with rejected texts flagged."""
    configure(spark)
    m = Members()
    df = _members(spark, root, "users", ("signup_date",))
    raw = m.text("signup_date")
    parsed = dates.parse_db_timestamp(raw)
    return df.select("response_id", "pos", raw.alias("raw_text"), parsed.alias("parsed"),
                     (raw.isNull() | parsed.isNotNull()).alias("valid"))


def coerce_payment_fields(spark: SparkSession, root: str) -> DataFrame:
    """Payment defaults and numeric conversions, with records the conversion rejects flagged."""
    configure(spark)
    m = Members()
    df = _members(spark, root, "payments", SPECS["payments"].members)
    v = payment_values(m)
    ok = (v["payment_sequential"].isNotNull() & v["payment_installments"].isNotNull()
          & v["payment_value"].isNotNull())
    df = df.select("response_id", "pos", v["order_id"].alias("order_id"),
                   v["payment_sequential"].alias("payment_sequential"),
                   v["payment_type"].alias("payment_type"),
                   v["payment_installments"].alias("payment_installments"),
                   v["payment_value"].alias("payment_value"), ok.alias("ok"))
    for c in ("payment_sequential", "payment_installments", "payment_value"):
        df = df.withColumn(c, F.when(F.col("ok"), F.col(c)))
    return df


def conform_product_types(spark: SparkSession, root: str) -> DataFrame:
    """Product records converted to the table's types, with unconvertible records flagged."""
    configure(spark)
    spec = SPECS["products"]
    m = Members()
    df = _members(spark, root, "products", spec.members)
    conv = product_conversions(m)
    ok = spec.values_ok(m)
    numeric = [n for n, t in spec.columns if t != "string"]
    cols = []
    for name, dtype in spec.columns:
        c = conv[name].cast(dtype)
        cols.append((F.when(ok, c) if name in numeric else c).alias(name))
    return df.select("response_id", "pos", *cols, ok.alias("ok"))


def explode_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record of the seven feeds as one row with its members as a text map."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    out = None
    for spec in SPECS.values():
        recs = landed.records(spec.endpoint, distinct=True)
        f, p = F.col("fields"), F.col("payload")
        df = recs.withColumn("fields", payload_fields(p))
        df = df.select("endpoint", "load_no", "attempt", "response_id", "pos",
                       F.transform_values(f, lambda k, v: value_text(v, p, k)).alias("fields"),
                       f.isNotNull().alias("is_object"))
        out = df if out is None else out.unionByName(df)
    return out
