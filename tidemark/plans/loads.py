"""The staging loads: landed fetches in, one keyed staging table out.

``build_table`` computes a load's table over every applied fetch in one pass:
fetch checks, then one keyed fold (or the hash-filter scan for payments).
``run_load`` is the production job: it reads the last published version of the
table, applies only fetches after it, and publishes a new version all at once.
Rejected fetches change nothing; a stopped run resumes from the last published
version.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.operators.change_filter import hash_filter_history
from tidemark.operators.hash_bitmaps import rows_in_play, table_bitmaps, with_hashes
from tidemark.operators.history import fold_latest, table_from_history
from tidemark.operators.records import PreparedFeed, fetch_outcomes, run_concurrently
from tidemark.plans.specs import ALL_SPECS, SPECS, LoadSpec
from tidemark.sinks.publish import VersionedTable
from tidemark.sources.landed import LandedFeeds


log = logging.getLogger(__name__)

#: Records for each bucket with which a table must start to be bucketed.
LEAST_IN_BUCKET = 1000


@dataclass(frozen=True)
class LoadCounts:
    """What a load did: records it received in applied fetches, rows it inserted and changed, rows of the table."""

    received: int
    inserted: int
    changed: int
    rows: int


def empty_table(spark, spec: LoadSpec) -> DataFrame:
    cols = ", ".join(f"`{n}` {t}" for n, t in spec.columns)
    cols += ", md5_hash string" + (", dv_load_timestamp timestamp_ntz" if spec.stamped else "")
    return spark.createDataFrame([], cols)


def _typed(table: DataFrame, spec: LoadSpec) -> DataFrame:
    types = dict(spec.columns)
    types.update({"md5_hash": "string", "dv_load_timestamp": "timestamp_ntz"})
    return table.select(*[F.col(c).cast(types[c]).alias(c) for c in spec.table_columns])


def build_table(landed: LandedFeeds, spec: LoadSpec, feed: PreparedFeed | None = None,
                max_load_no: int | None = None) -> DataFrame:
    """The staging table after applying every (or every ``<= max_load_no``) fetch.

    The result is lazy and reads ``feed`` (prepared here when not given), which
    stays persisted until the caller closes it.
    """
    feed = feed or PreparedFeed(landed, spec, max_load_no=max_load_no)
    shared = feed.check()
    records = feed.applied()
    if spec.skip_stored_hashes:
        history, _ = hash_filter_history(records, spec, any_shared=shared)
        return _typed(table_from_history(history, spec), spec)
    return _typed(fold_latest(records, spec), spec)


def apply_records(stored: DataFrame | None, records: DataFrame, spec: LoadSpec,
                  any_shared: bool | None = None, seen: Observation | None = None) -> DataFrame:
    """The table after upserting applied ``records`` (in arrival order) into ``stored``.

    ``any_shared=False`` states that no two keys of ``stored`` and ``records`` share a hash.
    ``seen`` counts rows as in :func:`overlay`.
    """
    if spec.skip_stored_hashes:
        history, _ = hash_filter_history(records, spec, stored, any_shared)
        new_rows = table_from_history(history, spec)
        return _typed(_counted(new_rows, seen) if stored is None else overlay(stored, new_rows, spec, seen=seen), spec)
    return upsert(stored, records, spec, seen)


def _counted(new: DataFrame, seen: Observation | None) -> DataFrame:
    """The first rows of a table, all of them inserted."""
    if seen is None:
        return new
    rows = F.count(F.lit(1))
    return new.observe(seen, rows.alias("inserted"), (rows * 0).alias("changed"), rows.alias("rows"))


def overlay(stored: DataFrame, new: DataFrame, spec: LoadSpec, kept: tuple[str, ...] = (),
            seen: Observation | None = None) -> DataFrame:
    """``stored`` with every row of ``new`` in place of that with its key, but for ``kept`` columns.

    Both meet in one join on the key, for which a bucketed table is not shuffled.  ``seen``
    counts inserted and changed rows while the result is written.
    """
    others = [c for c in spec.table_columns if c not in spec.key]
    old, new = (t.select(*spec.key, F.struct(*others).alias(side)) for t, side in ((stored, "_old"), (new, "_new")))
    # A kept column stays as first written, also where that was NULL.
    stays = {c: F.col("_old").isNotNull() if c in kept else F.col("_new").isNull() for c in others}
    both = old.join(new, list(spec.key), "full")
    if seen is not None:
        differ = [~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")) for c in others if c not in kept]
        replaced = F.col("_old").isNotNull() & F.col("_new").isNotNull()
        both = both.observe(seen, F.count_if(F.col("_old").isNull()).alias("inserted"),
                            F.count_if(replaced & reduce(or_, differ)).alias("changed"),
                            F.count(F.lit(1)).alias("rows"))
    return both.select(*[
        F.col(c) if c in spec.key else
        F.when(stays[c], F.col(f"_old.{c}")).otherwise(F.col(f"_new.{c}")).alias(c) for c in spec.table_columns])


def upsert(stored: DataFrame | None, records: DataFrame, spec: LoadSpec,
           seen: Observation | None = None) -> DataFrame:
    """``stored`` after writing every one of ``records`` in arrival order."""
    new = _typed(fold_latest(records, spec), spec)
    return _counted(new, seen) if stored is None else overlay(stored, new, spec, spec.kept, seen)


def bucket_count(spark, records: int) -> int:
    """Buckets of a new table: as many as Spark shuffles into, so that a load matches them.

    A table that starts with few records has none: it is cheap to shuffle and would fall into tiny files.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return partitions if records >= partitions * LEAST_IN_BUCKET else 0


def run_load(landed: LandedFeeds, spec: LoadSpec, target: str, max_load_no: int | None = None,
             leave_out_bad: bool = False, name: str | None = None, buckets: int | None = None,
             report: Callable[[LoadCounts], None] | None = None) -> DataFrame:
    """Apply the fetches not yet in ``target`` and publish the new table version.

    Only records of fetches after the last published one are read.  With
    ``leave_out_bad``, records that would reject their fetch are left out, so that
    the rest of it applies.  Returns the published table (or the current one when
    nothing new applies).

    ``name`` is the table's name in Spark's catalog.  The first load creates it, and it shows
    a version's rows only once that is complete.  ``buckets`` sets into how many buckets of the
    key new versions are cut (0: none); by default the table's last version or size decides.
    ``report`` gets the counts of a load that publishes a version, taken while it is written.
    """
    spark = landed.spark
    table = VersionedTable(spark, target, spec.key, name)
    current = table.latest()
    if name:
        table.show(empty_table(spark, spec).schema, current)
    stored = table.read(current) if current else None
    watermark = current.watermark if current else None
    feed = PreparedFeed(landed, spec, max_load_no=max_load_no, after=watermark,
                        leave_out_bad=leave_out_bad)
    try:
        shared = feed.check()
        pending = feed.applied_fetches()
        if not pending:
            return stored if stored is not None else empty_table(spark, spec)
        records = feed.applied()
        known, seen = None, Observation()
        if spec.skip_stored_hashes and stored is not None:
            known = table.beside(current, "hashes", lambda: table_bitmaps(stored))
            in_play, any_new = rows_in_play(stored, records, spec, known)
            if not any_new:
                table.advance(current, max(pending))
                return stored
            new_rows = overlay(stored, apply_records(in_play, records, spec), spec, seen=seen)
        else:
            new_rows = apply_records(stored, records, spec, shared, seen)
        if buckets is None:
            buckets = current.buckets if current else bucket_count(spark, feed.applied_records())
        version = table.publish(_typed(new_rows, spec), max(pending), buckets)
        counts = LoadCounts(feed.applied_records(), **seen.get)
        log.info("%s: %s", spec.table, counts)
        if report is not None:
            report(counts)
        if known is not None:
            table.beside(version, "hashes", lambda: with_hashes(known, table.read(version), records))
    finally:
        feed.close()
    return spark.read.parquet(version.path)


def run_all_loads(landed: LandedFeeds, target_root: str,
                  specs: tuple[LoadSpec, ...] = ALL_SPECS) -> dict[str, str | None]:
    """Run every load into ``<target_root>/<table>``; one failing load does not stop the rest.

    Returns, per table, ``None`` on success or the error text.
    """
    def one(spec: LoadSpec) -> str | None:
        try:
            run_load(landed, spec, f"{target_root.rstrip('/')}/{spec.table}")
            return None
        except Exception as exc:  # a broken load must not stop the others
            return f"{type(exc).__name__}: {exc}"

    results = run_concurrently([lambda s=s: one(s) for s in specs])
    return {spec.table: err for spec, err in zip(specs, results)}


def _publish_load(spark, root: str, endpoint: str, target: str | None = None) -> DataFrame:
    from tidemark.session import configure, fresh_path
    configure(spark)
    spec = SPECS[endpoint]
    target = target or fresh_path(spark, "staging", spec.table)
    return run_load(LandedFeeds(spark, root), spec, target)


def load_orders(spark, root: str, target: str | None = None) -> DataFrame:
    """Orders staging table: first-insert product and customer, pipe-joined hash, load stamp."""
    return _publish_load(spark, root, "orders", target)


def load_order_items(spark, root: str, target: str | None = None) -> DataFrame:
    """Order-items staging table keyed by order and item number, overwriting changed rows."""
    return _publish_load(spark, root, "order_items", target)


def load_payments(spark, root: str, target: str | None = None) -> DataFrame:
    """Payments staging table, skipping records whose hash the table already holds."""
    return _publish_load(spark, root, "payments", target)


def load_products(spark, root: str, target: str | None = None) -> DataFrame:
    """Products staging table with every member converted to its column type."""
    return _publish_load(spark, root, "products", target)


def load_sellers(spark, root: str, target: str | None = None) -> DataFrame:
    """Sellers staging table; pages below status 400 load."""
    return _publish_load(spark, root, "sellers", target)


def load_users(spark, root: str, target: str | None = None) -> DataFrame:
    """Users staging table keyed by case-sensitive user name, with parsed sign-up times."""
    return _publish_load(spark, root, "users", target)


def load_feedback(spark, root: str, target: str | None = None) -> DataFrame:
    """Feedback staging table: score renamed to rating, strict dates, first-insert order."""
    return _publish_load(spark, root, "feedback", target)


def refresh_all_staging(spark, root: str, target_root: str | None = None) -> DataFrame:
    """Run all seven loads and report each table's size and applied/failed fetch counts."""
    from tidemark.session import configure, fresh_path
    configure(spark)
    landed = LandedFeeds(spark, root)
    target_root = target_root or fresh_path(spark, "staging")
    errors = run_all_loads(landed, target_root)
    outcomes = fetch_outcomes(landed, ALL_SPECS)
    counts = (outcomes.groupBy("endpoint")
              .agg(F.sum(F.col("applied").cast("int")).cast("bigint").alias("fetches_applied"),
                   F.sum((~F.col("applied")).cast("int")).cast("bigint").alias("fetches_failed")))
    sizes = []
    for spec in ALL_SPECS:
        if errors.get(spec.table):
            log.error("The load of %s failed; its last published version stays: %s",
                      spec.table, errors[spec.table])
        table = VersionedTable(spark, f"{target_root.rstrip('/')}/{spec.table}").read()
        rows = table if table is not None else empty_table(spark, spec)
        sizes.append(rows.agg(F.count(F.lit(1)).alias("row_count"))
                     .withColumn("table_name", F.lit(spec.table)))
    size_df = sizes[0]
    for s in sizes[1:]:
        size_df = size_df.unionByName(s)
    return (size_df.join(counts, size_df["table_name"] == counts["endpoint"], "left")
            .select("table_name", F.col("row_count").cast("bigint"),
                    F.coalesce("fetches_applied", F.lit(0)).cast("bigint").alias("fetches_applied"),
                    F.coalesce("fetches_failed", F.lit(0)).cast("bigint").alias("fetches_failed")))
