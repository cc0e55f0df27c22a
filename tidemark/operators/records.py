"""Record preparation and fetch checks.

``prepare`` turns landed records into typed rows: it parses the payload once
into a text map, evaluates the spec's key and value rules, converts members to
column types and computes the stored hash.  ``fetch_outcomes`` then checks each
fetch all-or-nothing, as a load does: a fetch applies only when its pages pass
the status rule and every record is a JSON object with its key and valid
values.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.jsontext import member, member_present, payload_fields
from tidemark.plans.specs import LoadSpec, Members
from tidemark.sources.landed import FETCH_COLS, LandedFeeds

# Per-record verdicts, in the order they are reported.
REASON_NOT_OBJECT = "not_json_object"
REASON_NULL_KEY = "null_key"
REASON_BAD_VALUE = "bad_value"


def prepare(records: DataFrame, spec: LoadSpec, typed: bool = True,
            keys_only: bool = False) -> DataFrame:
    """Add ``fields``, ``is_object``, ``key_ok``, ``value_ok`` and, with ``typed``,
    the table's business columns, ``md5_hash`` and ``entity_key``.

    The payload is parsed once; each member's text and presence are projected
    once as columns, and every conversion reads those columns.
    """
    m = Members()
    f, p = F.col("fields"), F.col("payload")
    parsed = records.withColumn("fields", payload_fields(p))
    member_cols = []
    for name in spec.members:
        member_cols.append(member(f, name, p).alias(m.text_col(name)))
        member_cols.append(member_present(f, name).alias(m.present_col(name)))
    df = parsed.select("*", f.isNotNull().alias("is_object"), *member_cols)
    df = (df.withColumn("key_ok", F.coalesce(spec.keys_present(m), F.lit(False)))
            .withColumn("value_ok", F.coalesce(spec.values_ok(m), F.lit(False))))
    member_names = [c for c in df.columns if c.startswith(("_t_", "_p_"))]
    if not typed:
        return df.drop(*member_names)
    converted = spec.convert(m)
    if keys_only:
        types = dict(spec.columns)
        cols = [converted[k].cast(types[k]).alias(k) for k in spec.key]
        df = df.select(*records.columns, "fields", "is_object", "key_ok", "value_ok", *cols)
        return df.withColumn("entity_key",
                             spec.entity_key({c: F.col(c) for c in spec.key}))
    cols = [converted[name].cast(dtype).alias(name) for name, dtype in spec.columns]
    df = df.select(*records.columns, "fields", "is_object", "key_ok", "value_ok", *cols,
                   spec.row_hash(m).alias("md5_hash"))
    return df.withColumn("entity_key", spec.entity_key({c: F.col(c) for c in spec.key}))


def record_verdict() -> F.Column:
    """Why a prepared record alone would fail its load; NULL when it would not."""
    return (F.when(~F.col("is_object"), F.lit(REASON_NOT_OBJECT))
            .when(~F.col("key_ok"), F.lit(REASON_NULL_KEY))
            .when(~F.col("value_ok"), F.lit(REASON_BAD_VALUE)))


def keep_where(records: DataFrame, condition: F.Column) -> DataFrame:
    """``records.filter(condition)``, for a condition on values read from the payload.

    Spark moves a filter below the step that parses the payload, and then parses it anew for each
    value the condition names.  Rows dealt out by ``explode`` stay above that step.
    """
    return records.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(True))))).drop("_kept")


def _verdicts(landed: LandedFeeds, checked: DataFrame, specs: tuple[LoadSpec, ...],
              max_load_no: int | None = None, after: tuple[int, int] | None = None,
              distinct: bool = False) -> DataFrame:
    """Fetch verdicts from per-record checks (``is_object``, ``key_ok``, ``value_ok``).

    Two aggregation levels: per record (collapsing landing copies, unless the
    records are ``distinct``), then per fetch.  Both combine map-side.
    """
    checks = {"o": F.col("is_object"), "k": ~F.col("is_object") | F.col("key_ok"),
              "v": ~F.col("is_object") | F.col("value_ok")}
    if distinct:
        per_record = checked.select(*FETCH_COLS, *[c.alias(n) for n, c in checks.items()])
    else:
        per_record = (checked.groupBy(*FETCH_COLS, "response_id", "pos")
                      .agg(*[F.bool_and(c).alias(n) for n, c in checks.items()]))
    per_fetch = (per_record.groupBy(*FETCH_COLS)
                 .agg(F.count(F.lit(1)).alias("records"), F.bool_and("o").alias("json_ok"),
                      F.bool_and("k").alias("keys_ok"), F.bool_and("v").alias("values_ok")))
    fetches = landed.fetches(specs)
    if max_load_no is not None:
        fetches = fetches.filter(F.col("load_no") <= max_load_no)
    if after is not None:
        fetches = fetches.filter(later_than(after))
    out = fetches.join(per_fetch, FETCH_COLS, "left").select(
        *FETCH_COLS, "pages", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "status_ok", F.coalesce("json_ok", F.lit(True)).alias("json_ok"),
        F.coalesce("keys_ok", F.lit(True)).alias("keys_ok"),
        F.coalesce("values_ok", F.lit(True)).alias("values_ok"), "stamp", "first_at")
    return out.withColumn("applied", F.col("status_ok") & F.col("json_ok")
                          & F.col("keys_ok") & F.col("values_ok"))


def later_than(fetch: tuple[int, int]) -> F.Column:
    """Whether a row belongs to a fetch after ``(load_no, attempt)``."""
    load_no, attempt = fetch
    return (F.col("load_no") > load_no) | ((F.col("load_no") == load_no) & (F.col("attempt") > attempt))


class PreparedFeed:
    """One endpoint's landed records, parsed and typed once for a job.

    The prepared records are persisted (memory, spilling to disk) because every
    job reads them at least twice: once to check the fetches, once to apply
    them.  The fetch verdicts are collected to the driver; they hold one row
    per scheduled fetch, a number set by the load schedule and independent of
    the data volume.  Call :meth:`close` when the job's output is written.
    """

    def __init__(self, landed: LandedFeeds, spec: LoadSpec, distinct: bool = False,
                 max_load_no: int | None = None, after: tuple[int, int] | None = None,
                 leave_out_bad: bool = False):
        self.landed, self.spec = landed, spec
        self.max_load_no, self.after = max_load_no, after
        recs = landed.records(spec.endpoint, distinct=distinct)
        if after is not None:
            # Pages arrive with rising ids, so the new ones are a range that the scan can skip to.
            first, last = landed.pages(spec.endpoint).filter(later_than(after)).agg(
                F.min("response_id"), F.max("response_id")).first()
            recs = recs.filter(later_than(after) & F.col("response_id").between(first, last))
        if max_load_no is not None:
            recs = recs.filter(F.col("load_no") <= max_load_no)
        self.distinct = distinct
        # The payload text and its map are not needed once typed; keeping them out
        # of the cache keeps it close to the size of the typed columns.
        prepared = prepare(recs, spec).drop("fields", "payload")
        if leave_out_bad:
            prepared = keep_where(prepared, record_verdict().isNull())
        self.records = prepared.persist(StorageLevel.MEMORY_AND_DISK)
        self._outcomes: list | None = None
        self._shared: bool | None = None

    def outcome_rows(self) -> list:
        if self._outcomes is None:
            out = _verdicts(self.landed, self.records, (self.spec,), self.max_load_no, self.after, self.distinct)
            self._schema = out.schema
            self._outcomes = out.orderBy(*FETCH_COLS).collect()
        return self._outcomes

    def outcomes(self) -> DataFrame:
        rows = self.outcome_rows()
        return self.landed.spark.createDataFrame(rows, self._schema)

    def hashes_shared(self) -> bool:
        """Whether two keys share a hash among the well-formed records of any fetch.

        A superset of the applied records, so ``False`` holds for them too.
        """
        from tidemark.operators.change_filter import shared_hash_keys
        if self._shared is None:
            ok = self.records.filter(F.col("is_object") & F.col("key_ok") & F.col("value_ok"))
            self._shared = not shared_hash_keys(ok, self.spec).isEmpty()
        return self._shared

    def check(self) -> bool | None:
        """Collect the fetch verdicts and, for hash-filtered loads, the shared-hash check
        as concurrent jobs.  Returns the shared-hash answer (``None`` if not needed)."""
        if not self.spec.skip_stored_hashes:
            self.outcome_rows()
            return None
        _, shared = run_concurrently([self.outcome_rows, self.hashes_shared])
        return shared

    def applied_fetches(self) -> list[tuple[int, int]]:
        return [(r["load_no"], r["attempt"]) for r in self.outcome_rows() if r["applied"]]

    def applied_records(self) -> int:
        """Records that the applied fetches received."""
        return sum(r["records"] for r in self.outcome_rows() if r["applied"])

    def applied(self) -> DataFrame:
        """Typed records of the applied fetches, with the fetch ``stamp``.

        The applied-fetch table was collected, so its size is known; it is
        broadcast to the records, which are never shuffled for this step.
        """
        applied = F.broadcast(self.outcomes().filter("applied").select(*FETCH_COLS, "stamp"))
        out = self.records.join(applied, FETCH_COLS)
        if self.spec.stamped:
            out = out.withColumn("dv_load_timestamp", F.col("stamp"))
        return out

    def close(self) -> None:
        self.records.unpersist()


def prepared_feeds(landed: LandedFeeds, specs: tuple[LoadSpec, ...], distinct: bool = False,
                   max_load_no: int | None = None) -> dict[str, PreparedFeed]:
    """Prepare several endpoints' feeds, checking their fetches as concurrent Spark jobs."""
    feeds = {s.endpoint: PreparedFeed(landed, s, distinct=distinct, max_load_no=max_load_no)
             for s in specs}
    run_concurrently([f.outcome_rows for f in feeds.values()])
    return feeds


def run_concurrently(tasks, workers: int = 8) -> list:
    """Run independent driver-side job submissions in parallel threads.

    Each task submits its own Spark jobs; the scheduler runs them side by side,
    which keeps the cluster busy when each job alone is small.  Exceptions are
    re-raised in the caller.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def fetch_outcomes(landed: LandedFeeds, specs: tuple[LoadSpec, ...],
                   feeds: dict[str, PreparedFeed] | None = None) -> DataFrame:
    """One row per fetch of the given endpoints with every check and ``applied``.

    Endpoints without a prepared feed are checked without type conversion of
    the columns the checks do not need, all endpoints in one job.
    """
    feeds = feeds or {}
    frames = [feeds[s.endpoint].outcomes() for s in specs if s.endpoint in feeds]
    rest = tuple(s for s in specs if s.endpoint not in feeds)
    if rest:
        checked = None
        for spec in rest:
            part = (prepare(landed.records(spec.endpoint, distinct=False), spec, typed=False)
                    .select(*FETCH_COLS, "response_id", "pos", "is_object", "key_ok",
                            "value_ok"))
            checked = part if checked is None else checked.unionByName(part)
        frames.append(_verdicts(landed, checked, rest))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
