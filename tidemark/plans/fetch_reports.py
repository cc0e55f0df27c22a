"""Reports on landed fetches, records and keys, before any table state is involved.

They answer operational questions about the landing itself: which fetches a
load would apply, which records would break a load, which keys repeat or run
hot, which pages were landed twice, and what the payloads hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.jsontext import JSON_OPTIONS, payload_fields, value_text
from tidemark.operators.records import fetch_outcomes, keep_where, prepare, record_verdict
from tidemark.plans.specs import ALL_SPECS, SPECS, LoadSpec
from tidemark.session import configure, fresh_path
from tidemark.sources.landed import FETCH_COLS, LandedFeeds, distinct_records

OUTCOME_COLS = ["endpoint", "load_no", "attempt", "pages", "records", "status_ok", "json_ok",
                "keys_ok", "values_ok", "applied"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def keyed_records(landed: LandedFeeds, spec: LoadSpec) -> DataFrame:
    """Distinct records that are JSON objects with their key, and the key as text."""
    recs = prepare(landed.records(spec.endpoint, distinct=True), spec, keys_only=True)
    return (keep_where(recs, F.col("is_object") & F.col("key_ok"))
            .select("endpoint", "load_no", "attempt", "response_id", "pos", "payload",
                    "entity_key"))


def all_keyed_records(landed: LandedFeeds) -> DataFrame:
    return union_all([keyed_records(landed, s) for s in ALL_SPECS])


def load_attempt_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every landed fetch checked against its load's status, JSON, key and value rules."""
    configure(spark)
    return fetch_outcomes(LandedFeeds(spark, root), ALL_SPECS).select(*OUTCOME_COLS)


def quarantine_bad_records(spark: SparkSession, root: str,
                           target: str | None = None) -> DataFrame:
    """Records that alone would fail their load, written to their own table with the reason."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    parts = []
    for spec in ALL_SPECS:
        # Landing copies are identical, so only the (few) bad records need
        # de-duplication, after the filter.
        recs = prepare(landed.records(spec.endpoint, distinct=False), spec, typed=False)
        parts.append(keep_where(recs.withColumn("reason", record_verdict()), F.col("reason").isNotNull())
                     .select("endpoint", "load_no", "attempt", "response_id", "pos", "reason",
                             "payload")
                     .dropDuplicates(["response_id", "pos"]))
    target = target or fresh_path(spark, "quarantine")
    union_all(parts).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def skipped_payment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per applied payments fetch: records dropped because their hash was stored."""
    from tidemark.operators.change_filter import hash_filter_history
    from tidemark.operators.records import PreparedFeed
    from tidemark.plans.change_reports import finish
    feed = PreparedFeed(LandedFeeds(spark, root), SPECS["payments"], distinct=True)
    _, dropped = hash_filter_history(feed.applied(), SPECS["payments"])
    return finish(dropped.groupBy("load_no", "attempt").agg(F.count(F.lit(1)).alias("skipped")), [feed])


def records_per_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Records received and records written, per fetch, as the loads log them."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    outcomes = fetch_outcomes(landed, ALL_SPECS)
    skipped = skipped_payment_counts(spark, root).withColumn(
        "endpoint", F.lit("payments"))
    out = outcomes.join(skipped, FETCH_COLS, "left")
    written = F.when(~F.col("applied"), F.lit(0)).otherwise(
        F.col("records") - F.coalesce("skipped", F.lit(0)))
    return out.select(*FETCH_COLS, F.col("records").alias("records_received"),
                      written.cast("bigint").alias("records_written"))


def staging_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint: the last applied fetch, when it arrived, and failures since."""
    configure(spark)
    outcomes = fetch_outcomes(LandedFeeds(spark, root), ALL_SPECS)
    last = (outcomes.filter("applied").groupBy("endpoint")
            .agg(F.max_by(F.struct("load_no", "attempt", "stamp"),
                          F.struct("load_no", "attempt")).alias("last")))
    per_load = (outcomes.groupBy("endpoint", "load_no")
                .agg(F.bool_or("applied").alias("any_applied")))
    lost = (per_load.groupBy("endpoint")
            .agg(F.sum(F.when(~F.col("any_applied"), 1).otherwise(0)).alias("lost_loads")))
    joined = outcomes.join(last, "endpoint", "left")
    after_last = (F.col("last").isNull()
                  | (F.col("load_no") > F.col("last.load_no"))
                  | ((F.col("load_no") == F.col("last.load_no"))
                     & (F.col("attempt") > F.col("last.attempt"))))
    failed = (joined.groupBy("endpoint")
              .agg(F.sum(F.when(~F.col("applied") & after_last, 1).otherwise(0))
                   .alias("failed_since")))
    return (failed.join(last, "endpoint", "left").join(lost, "endpoint")
            .select("endpoint", F.col("last.load_no").alias("last_applied_load"),
                    F.col("last.attempt").alias("last_applied_attempt"),
                    F.col("last.stamp").alias("last_applied_at"),
                    F.col("failed_since").cast("bigint"), F.col("lost_loads").cast("bigint")))


def load_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and scheduled load: attempts, applied attempts and the final outcome."""
    configure(spark)
    outcomes = fetch_outcomes(LandedFeeds(spark, root), ALL_SPECS)
    g = (outcomes.groupBy("endpoint", "load_no")
         .agg(F.count_distinct("attempt").alias("attempts"),
              F.count_distinct(F.when(F.col("applied"), F.col("attempt"))).alias("applied_attempts"),
              F.min(F.when(F.col("applied"), F.col("attempt"))).alias("first_applied_attempt"),
              F.bool_or((F.col("attempt") == 1) & ~F.col("applied")).alias("_first_failed")))
    return g.select("endpoint", "load_no", "attempts", "applied_attempts",
                    "first_applied_attempt",
                    F.when(F.col("applied_attempts") > 0, "applied").otherwise("lost")
                    .alias("outcome"),
                    F.coalesce(F.col("_first_failed") & (F.col("first_applied_attempt") > 1),
                               F.lit(False)).alias("retried_ok"))


def duplicate_keys_per_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by two or more records of one fetch, with how many distinct payloads."""
    configure(spark)
    recs = all_keyed_records(LandedFeeds(spark, root))
    return (recs.groupBy("endpoint", "load_no", "attempt", "entity_key")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("payload").alias("variants"))
            .filter(F.col("copies") >= 2))


def key_delivery_history(spark: SparkSession, root: str) -> DataFrame:
    """Per key of every feed: first and last delivery, deliveries, fetches and versions.

    Payloads are told apart by their SHA-256, so that no text is shuffled; a key's set of
    fetches is bounded by the load schedule.
    """
    configure(spark)
    recs = all_keyed_records(LandedFeeds(spark, root)).withColumn("payload", F.unhex(F.sha2("payload", 256)))
    return (recs.groupBy("endpoint", "entity_key")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.size(F.collect_set(F.struct("load_no", "attempt"))).cast("bigint").alias("fetches"),
                 F.min("load_no").alias("first_load_no"),
                 F.max("load_no").alias("last_load_no"),
                 F.count_distinct("payload").alias("variants")))


def top_repeated_keys(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` most delivered keys per endpoint across all fetches.

    The rank filter lets Spark keep only a partial top-k per task before the
    shuffle, so no task sees all keys of an endpoint.
    """
    configure(spark)
    counts = (all_keyed_records(LandedFeeds(spark, root))
              .groupBy("endpoint", "entity_key").agg(F.count(F.lit(1)).alias("deliveries")))
    w = Window.partitionBy("endpoint").orderBy(F.col("deliveries").desc(),
                                               F.col("entity_key").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("endpoint", F.col("rank").cast("int"), "entity_key", "deliveries"))


def approx_distinct_keys_per_fetch(spark: SparkSession, root: str,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct keys per fetch; 0 for fetches without keyed records."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    est = (all_keyed_records(landed).groupBy(*FETCH_COLS)
           .agg(F.approx_count_distinct("entity_key", rsd).alias("approx_keys")))
    fetches = landed.fetches(ALL_SPECS).select(*FETCH_COLS)
    return (fetches.join(est, FETCH_COLS, "left")
            .select(*FETCH_COLS, F.coalesce(F.col("approx_keys"), F.lit(0))
                    .cast("double").alias("approx_keys")))


def duplicate_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Response pages whose records were landed more than once.

    Reads only the narrow ``(response_id, pos)`` columns of the feeds.
    """
    configure(spark)
    landed = LandedFeeds(spark, root)
    rows = union_all([landed.feed(s.endpoint).select("response_id", "pos") for s in ALL_SPECS])
    per_pos = rows.groupBy("response_id", "pos").agg(F.count(F.lit(1)).alias("n"))
    per_page = (per_pos.groupBy("response_id")
                .agg(F.sum("n").alias("rows_landed"), F.count(F.lit(1)).alias("records"),
                     F.max("n").alias("copies"))
                .filter(F.col("copies") >= 2))
    pages = landed.responses().select("response_id", "endpoint")
    return per_page.join(pages, "response_id", "left").select(
        "endpoint", "response_id", F.col("rows_landed").cast("bigint"),
        F.col("records").cast("bigint"), F.col("copies").cast("bigint"))


def _member_values(landed: LandedFeeds, spec: LoadSpec) -> DataFrame:
    """One row per (object record, member) with the member's text and JSON type."""
    feed = distinct_records(landed.feed(spec.endpoint).select("response_id", "pos", "payload"))
    p = F.col("payload")
    df = (feed.withColumn("fields", payload_fields(p)).filter(F.col("fields").isNotNull())
          .withColumn("typed", F.from_json(p, "map<string,variant>", JSON_OPTIONS)))
    exploded = df.select(F.explode("fields").alias("member", "raw"), "typed", "payload")
    kind = F.schema_of_variant(F.col("typed")[F.col("member")])
    json_type = (F.when(F.col("raw").isNull(), "null")
                 .when(kind == "STRING", "string")
                 .when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"),
                       "number")
                 .otherwise("other"))
    return exploded.select(F.lit(spec.endpoint).alias("endpoint"), "member",
                           value_text(F.col("raw"), F.col("payload"), F.col("member")).alias("text"),
                           json_type.alias("json_type"))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Presence and JSON type counts of every member of every feed, expected or not."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    parts, objects, expected = [], [], []
    for spec in ALL_SPECS:
        vals = _member_values(landed, spec)
        parts.append(vals.groupBy("endpoint", "member").agg(
            F.count(F.lit(1)).alias("present"),
            *[F.sum(F.when(F.col("json_type") == t, 1).otherwise(0)).alias(t + "s")
              for t in ("null", "string", "number", "other")]))
        feed = distinct_records(landed.feed(spec.endpoint).select("response_id", "pos",
                                                                  "payload"))
        objects.append(feed.filter(payload_fields(F.col("payload")).isNotNull())
                       .agg(F.count(F.lit(1)).alias("objects"))
                       .withColumn("endpoint", F.lit(spec.endpoint)))
        expected += [(spec.endpoint, m) for m in spec.expected_members]
    counts = union_all(parts)
    exp = spark.createDataFrame(expected, "endpoint string, member string").withColumn(
        "expected", F.lit(True))
    out = (counts.join(exp, ["endpoint", "member"], "full")
           .join(union_all(objects), "endpoint"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "endpoint", "member", F.coalesce("expected", F.lit(False)).alias("expected"),
        F.coalesce(F.col("present").cast("bigint"), zero).alias("present"),
        (F.col("objects") - F.coalesce(F.col("present"), zero)).cast("bigint").alias("absent"),
        *[F.coalesce(F.col(t + "s").cast("bigint"), zero).alias(t + "s")
          for t in ("null", "string", "number", "other")])


def approx_distinct_values_per_member(spark: SparkSession, root: str,
                                      rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per member of every feed."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    vals = union_all([_member_values(landed, s) for s in ALL_SPECS])
    return (vals.groupBy("endpoint", "member")
            .agg(F.approx_count_distinct("text", rsd).cast("double").alias("approx_values")))


def case_conflicting_user_names(spark: SparkSession, root: str) -> DataFrame:
    """User names that differ only in letter case from another user name."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    feed = distinct_records(landed.feed("users").select("response_id", "pos", "payload"))
    names = (keep_where(prepare(feed, SPECS["users"], typed=False), F.col("is_object") & F.col("key_ok"))
             .select(value_text(F.col("fields").getItem("user_name"), F.col("payload"), F.lit("user_name"))
                     .alias("user_name")).distinct()
             .withColumn("folded", F.lower("user_name")))
    groups = (names.groupBy("folded").agg(F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") > 1))
    return names.join(groups, "folded").select("user_name", "folded",
                                               F.col("group_size").cast("bigint"))
