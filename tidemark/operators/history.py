"""Keyed upserts in arrival order, as aggregations instead of row-by-row replays.

Applying fetches one record at a time, in order, to a keyed table that never
deletes has a closed form per key:

* an *overwrite* load (every column updated) leaves the key's last record;
* a *first-insert* load keeps its kept columns from the key's first record
  and takes the other columns from its last record.

So the final table is one ``groupBy(key)`` with ``min_by``/``max_by`` over the
arrival order ``(load_no, attempt, response_id, pos)``.  Both aggregates
combine partially before the shuffle, so a key that fills a third of the
input still reaches the reducer as one partial row per map task.

Reports that need the table *between* fetches use :func:`fetch_history`: one
row per key and applied fetch with the key's row ``before`` and ``after`` that
fetch.  A key's history has at most one row per fetch, so its window is
bounded by the load schedule, not by the data.

The payments load skips records whose hash is already stored before the fetch,
which makes its table depend on the order of writes within and across fetches;
:mod:`tidemark.operators.change_filter` computes its history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.specs import LoadSpec

FETCH_ORDER = ["load_no", "attempt"]


def arrival_order() -> Column:
    return F.struct("load_no", "attempt", "response_id", "pos")


def page_order() -> Column:
    return F.struct("response_id", "pos")


def row_struct(spec: LoadSpec, prefix: str | None = None) -> Column:
    """The table row (all table columns, in order) as one struct."""
    cols = [F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in spec.table_columns]
    return F.struct(*cols)


def fold_latest(records: DataFrame, spec: LoadSpec, order: Column | None = None) -> DataFrame:
    """Fold records into one row per key, as sequential upserts would leave it.

    Kept columns come from the key's first record (even when NULL there), every
    other column from its last record.  ``order`` defaults to arrival order.
    """
    order = arrival_order() if order is None else order
    keys = list(spec.key)
    others = [c for c in spec.table_columns if c not in keys and c not in spec.kept]
    aggs = [F.max_by(F.struct(*others), order).alias("_last")]
    if spec.kept:
        aggs.append(F.min_by(F.struct(*spec.kept), order).alias("_first"))
    folded = records.groupBy(*keys).agg(*aggs)
    cols = []
    for c in spec.table_columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in spec.kept:
            cols.append(F.col(f"_first.{c}").alias(c))
        else:
            cols.append(F.col(f"_last.{c}").alias(c))
    return folded.select(*cols)


def fetch_summary(records: DataFrame, spec: LoadSpec) -> DataFrame:
    """Per key and fetch: record count, first record's kept values, last record's row."""
    keys = list(spec.key)
    aggs = [F.count(F.lit(1)).alias("records"),
            F.max_by(row_struct(spec), page_order()).alias("last")]
    if spec.kept:
        aggs.append(F.min_by(F.struct(*spec.kept), page_order()).alias("first_kept"))
    return records.groupBy(*keys, *FETCH_ORDER).agg(*aggs)


def fetch_history(records: DataFrame, spec: LoadSpec) -> DataFrame:
    """One row per key and applied fetch: ``before``/``after`` rows and counts.

    ``records`` are the typed records of applied fetches.  For overwrite and
    first-insert loads every record is written, so ``written == records``.
    """
    if spec.skip_stored_hashes:
        from tidemark.operators.change_filter import hash_filter_history, with_counts
        return with_counts(hash_filter_history(records, spec)[0], records, spec)
    keys = list(spec.key)
    summary = fetch_summary(records, spec)
    w = Window.partitionBy(*keys).orderBy(*FETCH_ORDER)
    if spec.kept:
        first_kept = F.first("first_kept").over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        summary = summary.withColumn("_kept", first_kept)
        after = F.struct(*[
            (F.col(f"_kept.{c}") if c in spec.kept else F.col(f"last.{c}")).alias(c)
            for c in spec.table_columns])
    else:
        after = F.col("last")
    summary = summary.withColumn("after", after)
    return summary.select(*keys, *FETCH_ORDER,
                          F.lag("after").over(w).alias("before"), "after",
                          "records", F.col("records").alias("written"))


def table_from_history(history: DataFrame, spec: LoadSpec) -> DataFrame:
    """The table after the last fetch in ``history``."""
    keys = list(spec.key)
    last = (history.filter(F.col("after").isNotNull())
            .groupBy(*keys).agg(F.max_by("after", F.struct(*FETCH_ORDER)).alias("_row")))
    return last.select(*[F.col(f"_row.{c}").alias(c) for c in spec.table_columns])


def rows_differ(left: Column, right: Column, columns: list[str]) -> Column:
    """True when two row structs differ in any of ``columns`` (NULL equals NULL)."""
    same = F.lit(True)
    for c in columns:
        same = same & left.getField(c).eqNullSafe(right.getField(c))
    return ~same
