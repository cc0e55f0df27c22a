"""Skipping records whose hash is already stored (the payments change filter).

Before each fetch is written, every record whose ``md5_hash`` is anywhere in
the table *as it stood before that fetch* is dropped; the rest are upserted in
arrival order.  The set is not refreshed within the fetch.

Scan per key
------------
When every hash in play belongs to a single key (the normal case, since the
hash covers the key), a record can only be dropped by its own key's stored
row.  Per key and fetch the outcome then depends on two records only: ``l1``,
the fetch's last record, and ``l2``, its last record whose hash differs from
``l1``'s.  With ``cur`` the stored row before the fetch::

    after = l2 or cur   if cur.md5_hash == l1.md5_hash
            l1          otherwise

The per-fetch pairs are computed with partial aggregations, gathered into a
per-key array (at most one element per fetch, bounded by the load schedule),
and folded with Spark's ``aggregate`` higher-order function.

Shared hashes
-------------
Separator-free hashes can coincide across keys.  Keys holding such a hash can
drop each other's records, so they are replayed exactly, fetch by fetch, with
the stored-hash set of that subset only; keys that share no hash cannot affect
them and vice versa.  The subset is normally empty and found by one
aggregation by hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.history import FETCH_ORDER, page_order, row_struct
from tidemark.plans.specs import LoadSpec
from tidemark.session import checkpoint_root

#: Keys that are sent to all tasks rather than shuffled with the records.
FEW = 100_000


def shared_hash_keys(records: DataFrame, spec: LoadSpec,
                     stored: DataFrame | None = None) -> DataFrame:
    """Keys that hold a hash also produced for another key."""
    keys = list(spec.key)
    pairs = records.select(*keys, "md5_hash")
    if stored is not None:
        pairs = pairs.unionByName(stored.select(*keys, "md5_hash"))
    pairs = pairs.distinct()
    shared = (pairs.groupBy("md5_hash").agg(F.count(F.lit(1)).alias("_keys"))
              .filter(F.col("_keys") > 1).select("md5_hash"))
    return pairs.join(shared, "md5_hash", "left_semi").select(*keys).distinct()


def _scan_history(records: DataFrame, spec: LoadSpec, stored: DataFrame | None) -> DataFrame:
    keys = list(spec.key)
    fetch_key = keys + FETCH_ORDER
    # Last record of each distinct hash per key and fetch (combines map-side).
    per_hash = (records.groupBy(*fetch_key, "md5_hash")
                .agg(F.max_by(F.struct(page_order().alias("at"), row_struct(spec).alias("row")),
                              page_order()).alias("h")))
    # The two hashes seen last: l1 is the fetch's last record, l2 the last record
    # with another hash.  The rank filter is applied per task before the shuffle.
    w = Window.partitionBy(*fetch_key).orderBy(F.col("h.at").desc())
    top2 = per_hash.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= 2)
    steps = (top2.groupBy(*keys)
             .agg(F.sort_array(F.collect_list(F.struct(
                 *[F.col(c) for c in FETCH_ORDER], F.col("_rank"), F.col("h.row").alias("row"))))
                 .alias("ranked")))
    row_type = per_hash.schema["h"].dataType["row"].dataType
    if stored is not None:
        init = stored.select(*keys, row_struct(spec).alias("_init"))
        steps = steps.join(init, keys, "left")
    else:
        steps = steps.withColumn("_init", F.lit(None).cast(row_type))
    out_type = T.ArrayType(T.StructType([
        T.StructField("load_no", T.IntegerType()), T.StructField("attempt", T.IntegerType()),
        T.StructField("before", row_type), T.StructField("after", row_type)]))
    # ``ranked`` is sorted by fetch, then rank: l1 (rank 1) precedes its l2.
    # The fold keeps the stored row in ``cur`` and the pending l1 in ``l1``.

    def step(acc, x):
        cur, l1, out = acc["cur"], acc["l1"], acc["out"]
        is_l1 = x["_rank"] == 1
        same_fetch = (l1.isNotNull() & (l1["load_no"] == x["load_no"])
                      & (l1["attempt"] == x["attempt"]))
        # Close the pending fetch (held in l1) when a new fetch starts.
        closing = is_l1 & l1.isNotNull()
        new_cur = F.when(closing, _apply(cur, l1["row"], F.lit(None).cast(row_type)))
        new_cur = new_cur.otherwise(cur)
        new_out = F.when(closing, F.concat(out, F.array(_entry(l1, cur, new_cur))))
        new_out = new_out.otherwise(out)
        # An l2 closes its own fetch immediately.
        with_l2 = ~is_l1 & same_fetch
        after_l2 = _apply(cur, l1["row"], x["row"])
        return F.struct(
            F.when(with_l2, after_l2).otherwise(new_cur).alias("cur"),
            F.when(is_l1, F.struct(x["load_no"].alias("load_no"),
                                   x["attempt"].alias("attempt"), x["row"].alias("row")))
            .otherwise(F.lit(None).cast(l1_type)).alias("l1"),
            F.when(with_l2, F.concat(out, F.array(_entry(l1, cur, after_l2))))
            .otherwise(new_out).alias("out"))

    def finish_fold(acc):
        cur, l1, out = acc["cur"], acc["l1"], acc["out"]
        last = _apply(cur, l1["row"], F.lit(None).cast(row_type))
        return F.when(l1.isNotNull(), F.concat(out, F.array(_entry(l1, cur, last)))) \
            .otherwise(out)

    l1_type = T.StructType([T.StructField("load_no", T.IntegerType()),
                            T.StructField("attempt", T.IntegerType()),
                            T.StructField("row", row_type)])
    init_acc = F.struct(F.col("_init").alias("cur"), F.lit(None).cast(l1_type).alias("l1"),
                        F.array().cast(out_type).alias("out"))
    scanned = steps.select(*keys, F.aggregate("ranked", init_acc, step, finish_fold)
                           .alias("out"))
    return scanned.select(*keys, F.inline("out"))


def _apply(cur, l1_row, l2_row):
    """The stored row after a fetch whose last record is l1 and last other-hash record l2."""
    return (F.when(cur.isNotNull() & (cur["md5_hash"] == l1_row["md5_hash"]),
                   F.coalesce(l2_row, cur))
            .otherwise(l1_row))


def _entry(l1, before, after):
    return F.struct(l1["load_no"].alias("load_no"), l1["attempt"].alias("attempt"),
                    before.alias("before"), after.alias("after"))


def with_counts(history: DataFrame, records: DataFrame, spec: LoadSpec) -> DataFrame:
    """Add per key and fetch ``records`` and ``written`` (records not dropped)."""
    keys = list(spec.key)
    fetch_key = keys + FETCH_ORDER
    if "written" in history.columns:
        return history
    counts = (records.join(history.select(*fetch_key, F.col("before.md5_hash").alias("_b")),
                           fetch_key)
              .groupBy(*fetch_key)
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum(F.when(F.col("md5_hash").eqNullSafe(F.col("_b")), 0).otherwise(1))
                   .alias("written")))
    return history.join(counts, fetch_key)


def _scan_dropped(records: DataFrame, history: DataFrame, spec: LoadSpec) -> DataFrame:
    keys = list(spec.key)
    fetch_key = keys + FETCH_ORDER
    return (records.join(history.select(*fetch_key, "before"), fetch_key)
            .filter(F.col("before").isNotNull()
                    & (F.col("md5_hash") == F.col("before.md5_hash")))
            .withColumnRenamed("before", "stored"))


def _replay_exact(records: DataFrame, spec: LoadSpec, stored: DataFrame | None):
    """Fetch-by-fetch replay for the (small) subset of keys that share hashes."""
    checkpoint_root(records.sparkSession)
    keys = list(spec.key)
    row_cols = spec.table_columns
    fetches = [(r["load_no"], r["attempt"]) for r in
               records.select(*FETCH_ORDER).distinct().orderBy(*FETCH_ORDER).collect()]
    if stored is not None:
        state = stored.select(*keys, *[c for c in row_cols if c not in keys])
    else:
        state = records.select(*keys, *[c for c in row_cols if c not in keys]).limit(0)
    hist_parts, dropped_parts = [], []
    for load_no, attempt in fetches:
        batch = records.filter((F.col("load_no") == load_no) & (F.col("attempt") == attempt))
        stored_rows = state.select(row_struct(spec).alias("stored"),
                                   F.col("md5_hash").alias("_sh"))
        own = state.select(*keys, F.col("md5_hash"), row_struct(spec).alias("_own"))
        stored_rows = stored_rows.groupBy("_sh").agg(F.min("stored").alias("stored"))
        # A record is compared with its own key's row where that has the hash.
        dropped = (batch.join(stored_rows, batch["md5_hash"] == stored_rows["_sh"])
                   .drop("_sh").join(own, [*keys, "md5_hash"], "left")
                   .withColumn("stored", F.coalesce("_own", "stored"))
                   .select(*batch.columns, "stored"))
        written = batch.join(stored_rows, batch["md5_hash"] == stored_rows["_sh"], "left_anti")
        last = written.groupBy(*keys).agg(F.max_by(row_struct(spec), page_order()).alias("row"),
                                          F.count(F.lit(1)).alias("written"))
        counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
        before = state.select(*keys, row_struct(spec).alias("before"))
        hist = (counts.join(before, keys, "left").join(last, keys, "left")
                .select(*keys, F.lit(load_no).alias("load_no"), F.lit(attempt).alias("attempt"),
                        "before", F.coalesce("row", "before").alias("after"), "records",
                        F.coalesce("written", F.lit(0)).cast("bigint").alias("written")))
        state = (state.join(last.select(*keys), keys, "left_anti")
                 .unionByName(last.select(*keys, *[F.col(f"row.{c}").alias(c)
                                                   for c in row_cols if c not in keys])))
        state = state.checkpoint()
        hist_parts.append(hist.checkpoint())
        dropped_parts.append(dropped.checkpoint())
    if not hist_parts:
        return None, None
    hist, dropped = hist_parts[0], dropped_parts[0]
    for h, d in zip(hist_parts[1:], dropped_parts[1:]):
        hist, dropped = hist.unionByName(h), dropped.unionByName(d)
    return hist, dropped


def hash_filter_history(records: DataFrame, spec: LoadSpec,
                        stored: DataFrame | None = None,
                        any_shared: bool | None = None,
                        keep: bool = False) -> tuple[DataFrame, DataFrame]:
    """History and dropped records of a load that skips stored hashes.

    Returns ``(history, dropped)``: ``history`` has one row per key and fetch
    with ``before``/``after`` rows, ``records`` and ``written`` counts;
    ``dropped`` holds every dropped record with the ``stored`` row whose hash
    it matched.  ``stored`` is the table before the first of ``records``'
    fetches (empty when omitted).  ``any_shared=False`` states that no hash is
    shared between keys (checked beforehand, possibly over more records),
    which skips that check here.  With ``keep``, the history is checkpointed, for
    callers that read it, or ``dropped``, more than once.
    """
    keys = list(spec.key)
    entangled = shared_hash_keys(records, spec, stored)
    if keep:
        checkpoint_root(records.sparkSession)
    if any_shared is False or entangled.isEmpty():
        history = _scan_history(records, spec, stored)
        history = history.checkpoint() if keep else history
        return history, _scan_dropped(records, history, spec)
    # Few keys share a hash; where that holds, they are sent to the records instead of shuffling both.
    checkpoint_root(records.sparkSession)
    entangled = entangled.checkpoint()
    entangled = F.broadcast(entangled) if entangled.count() <= FEW else entangled
    isolated = records.join(entangled, keys, "left_anti")
    tangled = records.join(entangled, keys, "left_semi")
    iso_stored = stored.join(entangled, keys, "left_anti") if stored is not None else None
    tan_stored = stored.join(entangled, keys, "left_semi") if stored is not None else None
    history = with_counts(_scan_history(isolated, spec, iso_stored), isolated, spec)
    history = history.checkpoint() if keep else history
    dropped = _scan_dropped(isolated, history, spec)
    t_hist, t_dropped = _replay_exact(tangled, spec, tan_stored)
    if t_hist is not None:
        history = history.unionByName(t_hist.select(*history.columns))
        dropped = dropped.unionByName(t_dropped.select(*dropped.columns))
    return history, dropped
