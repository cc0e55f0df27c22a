"""Reports on how the loads change their tables, fetch by fetch.

All of them start from the per-key history of a load (the key's row before and
after each applied fetch, see :mod:`tidemark.operators.history`), which has at
most one row per key and fetch.  Per-record comparisons look back only within
one key's records of one fetch, and across fetches through that history.

Results are checkpointed into the shared checkpoint folder before the parsed
feeds are released, so the returned DataFrame no longer depends on them.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.jsontext import member, python_float_text
from tidemark.operators.change_filter import hash_filter_history, with_counts
from tidemark.operators.history import (
    FETCH_ORDER, fetch_history, page_order, row_struct, rows_differ,
)
from tidemark.operators.records import PreparedFeed, keep_where, prepare, prepared_feeds, run_concurrently
from tidemark.plans.loads import apply_records, build_table
from tidemark.plans.specs import ALL_SPECS, SPECS, LoadSpec
from tidemark.session import checkpoint_root, configure
from tidemark.sources.landed import LandedFeeds, distinct_records


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def finish(result: DataFrame, feeds: list[PreparedFeed]) -> DataFrame:
    """Checkpoint ``result`` (cutting its lineage) and release the parsed feeds."""
    checkpoint_root(result.sparkSession)
    out = result.checkpoint(eager=True)
    for feed in feeds:
        feed.close()
    return out


def entity_key(spec: LoadSpec, row: Column) -> Column:
    if len(spec.key) == 1:
        return row.getField(spec.key[0]).cast("string")
    return F.concat_ws("|", *[row.getField(k).cast("string") for k in spec.key])


class LoadTrace:
    """A load's applied records, per-key history and dropped records."""

    def __init__(self, landed: LandedFeeds, spec: LoadSpec, distinct: bool = True):
        # Landing copies only matter to per-record outputs and counts; a trace
        # that reports per key may keep them (``distinct=False``).
        self.spec = spec
        self.feed = PreparedFeed(landed, spec, distinct=distinct)
        shared = self.feed.check()
        self.records = self.feed.applied()
        if spec.skip_stored_hashes:
            history, self.dropped = hash_filter_history(self.records, spec, any_shared=shared, keep=True)
            self.history = with_counts(history, self.records, spec)
        else:
            self.history, self.dropped = fetch_history(self.records, spec), None

    def written(self) -> DataFrame:
        """Applied records that were written (payments: not dropped as unchanged)."""
        if self.dropped is None:
            return self.records
        return self.records.join(self.dropped.select("response_id", "pos"),
                                 ["response_id", "pos"], "left_anti")


def load_traces(landed: LandedFeeds, specs, distinct: bool = True) -> list[LoadTrace]:
    """Traces of several loads, prepared as concurrent Spark jobs."""
    return run_concurrently([lambda s=s: LoadTrace(landed, s, distinct) for s in specs])


def _delivered(trace: LoadTrace) -> DataFrame:
    """Per fetch and key actually written: the action and the stored hash after it."""
    spec = trace.spec
    hist = trace.history.filter(F.col("written") > 0)
    action = (F.when(F.col("before").isNull(), "insert")
              .when(rows_differ(F.col("before"), F.col("after"), spec.compared), "update")
              .otherwise("unchanged"))
    return hist.select(F.lit(spec.endpoint).alias("endpoint"), *FETCH_ORDER,
                       entity_key(spec, F.col("after")).alias("entity_key"),
                       action.alias("action"), F.col("after.md5_hash").alias("md5_hash"))


def changed_keys_per_load(spark: SparkSession, root: str) -> DataFrame:
    """Change feed: every key an applied fetch wrote, as inserted, updated or unchanged."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    traces = load_traces(landed, ALL_SPECS, distinct=False)
    return finish(_union([_delivered(t) for t in traces]), [t.feed for t in traces])


def load_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per applied fetch: keys inserted, changed and unchanged, and payments skipped."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    traces = load_traces(landed, ALL_SPECS)
    parts = []
    for t in traces:
        counts = (_delivered(t).groupBy("endpoint", *FETCH_ORDER)
                  .agg(*[F.sum((F.col("action") == a).cast("long")).alias(n)
                         for a, n in (("insert", "inserted"), ("update", "changed"),
                                      ("unchanged", "unchanged"))]))
        applied = t.feed.outcomes().filter("applied").select("endpoint", *FETCH_ORDER)
        out = applied.join(counts, ["endpoint", *FETCH_ORDER], "left")
        if t.dropped is not None:
            skipped = t.dropped.groupBy(*FETCH_ORDER).agg(F.count(F.lit(1)).alias("skipped"))
            out = out.join(skipped, FETCH_ORDER, "left")
        else:
            out = out.withColumn("skipped", F.lit(0))
        parts.append(out.select("endpoint", *FETCH_ORDER,
                                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("inserted", "changed", "unchanged", "skipped")]))
    return finish(_union(parts), [t.feed for t in traces])


def _null_overwrites(trace: LoadTrace) -> DataFrame:
    """Records whose update turned a stored non-NULL column into NULL.

    The row just before a written record is the previous written record of its
    key: looked up within the record's page (bounded by the API's page size),
    else in the key's previous page (one summary row per page).  No step gathers
    all records of a key.  Only whether a column is filled travels with a record.
    """
    spec = trace.spec
    keys = list(spec.key)
    cols = [c for c in spec.updated if c not in ("md5_hash", "dv_load_timestamp")]
    # One bit for each column.
    filled = reduce(add, [F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(cols)])
    written = trace.written().select(*keys, *FETCH_ORDER, "response_id", "pos", filled.alias("filled"))
    in_page = Window.partitionBy(*keys, "response_id").orderBy("pos")
    whole_page = in_page.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_page = Window.partitionBy(*keys).orderBy(*FETCH_ORDER, "response_id")
    written = written.select("*", F.lag("filled").over(in_page).alias("before"),
                             F.last("filled").over(whole_page).alias("last")).checkpoint()
    repeats = written.filter("before IS NOT NULL").drop("last", *FETCH_ORDER)
    firsts = written.filter("before IS NULL").select(
        *keys, "response_id", "pos", "filled", F.lag("last").over(by_page).alias("before"))
    lost = F.col("before").bitwiseAND(F.bitwise_not("filled"))
    blanked = F.array(*[F.when(lost.bitwiseAND(1 << i) != 0, F.lit(c)) for i, c in enumerate(cols)])
    return repeats.unionByName(firsts).filter("before IS NOT NULL").select(
        F.lit(spec.endpoint).alias("endpoint"), "response_id", "pos",
        entity_key(spec, F.struct(*keys)).alias("entity_key"),
        F.explode(F.array_compact(blanked)).alias("column_name"))


def null_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Upserts that replaced a stored non-NULL value with NULL, per record and column."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    traces = load_traces(landed, ALL_SPECS)
    checkpoint_root(spark)
    found = run_concurrently([lambda t=t: _null_overwrites(t) for t in traces])
    return finish(_union(found), [t.feed for t in traces])


def ignored_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Updates whose kept columns differ from the stored first-insert values."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    feeds, parts = [], []
    for spec in (SPECS["orders"], SPECS["feedback"]):
        feed = PreparedFeed(landed, spec, distinct=True)
        feeds.append(feed)
        recs = feed.applied()
        order = F.struct("load_no", "attempt", "response_id", "pos")
        first = (recs.groupBy(*spec.key)
                 .agg(F.min_by(F.struct(*spec.kept), order).alias("kept"),
                      F.min(order).alias("first_at")))
        joined = recs.join(first, list(spec.key)).filter(order != F.col("first_at"))
        for c in spec.kept:
            parts.append(joined.filter(~F.col(c).eqNullSafe(F.col(f"kept.{c}"))).select(
                F.lit(spec.endpoint).alias("endpoint"), "response_id", "pos",
                F.col(spec.key[0]).alias("entity_key"), F.lit(c).alias("column_name"),
                F.col(f"kept.{c}").alias("stored_value"), F.col(c).alias("sent_value")))
    return finish(_union(parts), feeds)


def replay_last_fetch_check(spark: SparkSession, root: str) -> DataFrame:
    """Re-apply each endpoint's last applied fetch to its final table and count changed rows.

    A replay can change only rows whose key the fetch holds, so only these are written again and
    compared.  Where payments of several keys share a hash, any stored row can decide.
    """
    configure(spark)
    checkpoint_root(spark)
    landed = LandedFeeds(spark, root)
    prepared = prepared_feeds(landed, ALL_SPECS, distinct=True)
    feeds, parts = list(prepared.values()), []
    for spec in ALL_SPECS:
        feed = prepared[spec.endpoint]
        final = build_table(landed, spec, feed).checkpoint()
        applied = feed.applied_fetches()
        if not applied:
            parts.append(spark.createDataFrame([(spec.endpoint, 0, 0)],
                                               "endpoint string, rows_changed bigint, "
                                               "rows_added bigint"))
            continue
        load_no, attempt = max(applied)
        last = feed.applied().filter((F.col("load_no") == load_no)
                                     & (F.col("attempt") == attempt))
        keys = list(spec.key)
        shared = feed.check()
        if not shared:
            final = final.join(last.select(*keys), keys, "left_semi").checkpoint()
        replayed = apply_records(final, last, spec, shared)
        cmp = (final.select(*keys, row_struct(spec).alias("a"))
               .join(replayed.select(*keys, row_struct(spec).alias("b")), keys, "full"))
        parts.append(cmp.agg(
            F.sum((F.col("a").isNotNull() & F.col("b").isNotNull()
                   & rows_differ(F.col("a"), F.col("b"), spec.compared)).cast("long"))
            .alias("rows_changed"),
            F.sum((F.col("a").isNull()).cast("long")).alias("rows_added"))
            .select(F.lit(spec.endpoint).alias("endpoint"),
                    F.coalesce("rows_changed", F.lit(0)).cast("bigint").alias("rows_changed"),
                    F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added")))
    return finish(_union(parts), feeds)


def orders_as_of_load(spark: SparkSession, root: str, load_no: int = 6) -> DataFrame:
    """The orders table as it stood after scheduled load ``load_no``."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    feed = PreparedFeed(landed, SPECS["orders"], max_load_no=load_no)
    return finish(build_table(landed, SPECS["orders"], feed), [feed])


def late_first_deliveries(spark: SparkSession, root: str, endpoint: str, date_column: str,
                          threshold_days: int = 28) -> DataFrame:
    """Keys first delivered more than ``threshold_days`` after their business date.

    Over applied fetches in order, a key's first delivery is the earliest
    applied fetch carrying it; keys first seen in the first applied fetch (the
    initial backfill) are left out.  The date is the last value that fetch
    gives the key; the lag runs to the fetch's earliest page time.
    """
    configure(spark)
    landed = LandedFeeds(spark, root)
    spec = SPECS[endpoint]
    key = spec.key[0]
    feed = PreparedFeed(landed, spec)
    rows = [r for r in feed.outcome_rows() if r["applied"]]
    if not rows:
        return finish(spark.createDataFrame([], f"{key} string, load_no int, attempt int, "
                                            f"{date_column} timestamp_ntz, lag_hours bigint"),
                      [feed])
    first_fetch = min((r["load_no"], r["attempt"]) for r in rows)
    starts = spark.createDataFrame([(r["load_no"], r["attempt"], r["first_at"]) for r in rows],
                                   "load_no int, attempt int, first_at timestamp_ntz")
    per_fetch = (feed.applied().groupBy(key, *FETCH_ORDER)
                 .agg(F.max_by(date_column, page_order()).alias("_date")))
    first = (per_fetch.groupBy(key)
             .agg(F.min_by(F.struct(*FETCH_ORDER, "_date"), F.struct(*FETCH_ORDER)).alias("f")))
    first = first.select(key, "f.*").join(F.broadcast(starts), FETCH_ORDER)
    late = first.filter(
        (F.struct(*FETCH_ORDER) != F.struct(F.lit(first_fetch[0]), F.lit(first_fetch[1])))
        & F.col("_date").isNotNull()
        & (F.col("_date") < F.col("first_at") - F.expr(f"INTERVAL {threshold_days} DAYS")))
    lag = F.floor((F.unix_micros(F.col("first_at").cast("timestamp"))
                   - F.unix_micros(F.col("_date").cast("timestamp"))) / 3600000000)
    return finish(late.select(key, "load_no", "attempt", F.col("_date").alias(date_column),
                              lag.cast("bigint").alias("lag_hours")), [feed])


def late_order_records(spark: SparkSession, root: str, threshold_days: int = 28) -> DataFrame:
    """Orders first delivered more than ``threshold_days`` after their order date."""
    return late_first_deliveries(spark, root, "orders", "order_date", threshold_days)


def late_feedback_records(spark: SparkSession, root: str, threshold_days: int = 28) -> DataFrame:
    """Feedback first delivered more than ``threshold_days`` after its feedback date."""
    return late_first_deliveries(spark, root, "feedback", "feedback_date", threshold_days)


def unchanged_payment_records(spark: SparkSession, root: str) -> DataFrame:
    """Payment records each applied fetch dropped because their hash was already stored."""
    configure(spark)
    trace = LoadTrace(LandedFeeds(spark, root), SPECS["payments"])
    cols = ["order_id", "payment_sequential", "payment_type", "payment_installments",
            "payment_value"]
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"stored.{c}"))
    out = trace.dropped.select("load_no", "attempt", "response_id", "pos", "order_id",
                               "payment_sequential", "md5_hash", same.alias("same_values"))
    return finish(out, [trace.feed])


def stored_payment_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct change hashes held by the final payments table."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    feed = PreparedFeed(landed, SPECS["payments"])
    table = build_table(landed, SPECS["payments"], feed)
    return finish(table.select("md5_hash").distinct(), [feed])


def fold_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Repeated order ids of each orders fetch folded to one row, whatever the fetch status."""
    configure(spark)
    spec = SPECS["orders"]
    recs = prepare(LandedFeeds(spark, root).records("orders", distinct=True), spec)
    recs = keep_where(recs, F.col("is_object") & F.col("key_ok"))
    return (recs.groupBy(*FETCH_ORDER, "order_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min_by(F.struct("product_id", "customer_id"), page_order()).alias("first"),
                 F.max_by(F.struct("quantity", "order_date", "md5_hash"), page_order())
                 .alias("last"))
            .select(*FETCH_ORDER, "order_id", "versions", "first.*", "last.*"))


def _hashed_values(spark: SparkSession, root: str, spec: LoadSpec) -> DataFrame:
    """Records as their hash and the hashed values in hash order (NULL for null/absent)."""
    feed = distinct_records(LandedFeeds(spark, root).feed(spec.endpoint)
                            .select("response_id", "pos", "payload"))
    recs = prepare(feed, spec, typed=True).filter("is_object")
    if spec.endpoint == "payments":
        recs = recs.filter("value_ok")
        values = [F.col("order_id"), F.col("payment_sequential").cast("string"),
                  F.col("payment_type"), F.col("payment_installments").cast("string"),
                  python_float_text(F.col("payment_value").cast("double"))]
        return recs.select("response_id", "pos", "md5_hash", F.array(*values).alias("vals"))
    if spec.endpoint == "feedback":
        recs = recs.filter("value_ok")
    names = {"feedback": ("feedback_id", "order_id", "customer_id", "feedback_score",
                          "comments")}.get(spec.endpoint, spec.expected_members)
    values = [member(F.col("fields"), n, F.col("payload")) for n in names]
    if spec.endpoint == "feedback":
        values.append(F.date_format("feedback_date", "yyyy-MM-dd HH:mm:ss"))
    return recs.select("response_id", "pos", "md5_hash", F.array(*values).alias("vals"))


def hash_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Separator-free hashes shared by records with different values."""
    configure(spark)
    parts = []
    for endpoint in ("payments", "order_items", "products", "sellers", "users", "feedback"):
        spec = SPECS[endpoint]
        vals = _hashed_values(spark, root, spec)
        parts.append(vals.groupBy("md5_hash")
                     .agg(F.count_distinct("vals").alias("variants"),
                          F.count(F.lit(1)).alias("records"))
                     .filter(F.col("variants") >= 2)
                     .select(F.lit(endpoint).alias("endpoint"), "md5_hash", "variants",
                             "records"))
    return _union(parts)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose order, product or seller reference matches no staged parent key."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    feeds = prepared_feeds(landed, tuple(SPECS[e] for e in (
        "orders", "order_items", "payments", "products", "sellers", "feedback")))
    tables = {e: build_table(landed, SPECS[e], f) for e, f in feeds.items()}
    checks = [("order_items", "order_id", "orders", "order_id"),
              ("payments", "order_id", "orders", "order_id"),
              ("feedback", "order_id", "orders", "order_id"),
              ("order_items", "product_id", "products", "product_id"),
              ("order_items", "seller_id", "sellers", "seller_id")]
    parts = []
    for child, col, parent, pcol in checks:
        spec = SPECS[child]
        parents = tables[parent].select(F.col(pcol).alias("_ref"))
        rows = tables[child].filter(F.col(col).isNotNull())
        orphans = rows.join(parents, rows[col] == parents["_ref"], "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("child_table"),
            entity_key(spec, F.struct(*spec.key)).alias("entity_key"),
            F.lit(f"{child}.{col}").alias("ref_column"), F.col(col).alias("ref_value")))
    return finish(_union(parts), list(feeds.values()))


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per order: staged item prices plus freight against staged payments."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    feeds = prepared_feeds(landed, (SPECS["order_items"], SPECS["payments"]))
    items = build_table(landed, SPECS["order_items"], feeds["order_items"])
    pays = build_table(landed, SPECS["payments"], feeds["payments"])
    # Amounts stand in one column: a single sum keeps all their places, a sum of two sums would not.
    amount = lambda column, side, rows: F.struct(
        F.col(column).alias("amount"), F.lit(side).alias("side"), F.lit(rows).alias("rows"))
    amounts = items.select("order_id", F.inline(F.array(amount("price", "billed", 1), amount("freight_value", "billed", 0))))
    amounts = amounts.unionByName(pays.select("order_id", F.inline(F.array(amount("payment_value", "paid", 1)))))
    billed = F.col("side") == "billed"
    total = lambda value: F.coalesce(F.sum(value), F.lit(0).cast("decimal(38,18)"))
    return finish(amounts.groupBy("order_id").agg(
        F.sum(F.when(billed, F.col("rows")).otherwise(0)).alias("item_rows"),
        F.sum(F.when(billed, 0).otherwise(F.col("rows"))).alias("payment_rows"),
        total(F.when(billed, F.col("amount"))).alias("billed"),
        total(F.when(~billed, F.col("amount"))).alias("paid"),
        total(F.when(billed, -F.col("amount")).otherwise(F.col("amount"))).alias("difference")),
        list(feeds.values()))
