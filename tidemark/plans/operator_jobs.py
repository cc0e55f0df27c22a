"""Single load steps run on their own over every landed fetch, for inspection.

Each shows one step of the loads in isolation: the page status gate, JSON array
bodies turned into ordered records, the projection onto a load's input fields,
the score rename of feedback, the key check and the load stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.jsontext import member
from tidemark.operators.records import prepare, prepared_feeds
from tidemark.plans.specs import ALL_SPECS, SPECS
from tidemark.session import configure, fresh_path
from tidemark.sources.files import FileLanding, land_pages
from tidemark.sources.landed import LandedFeeds


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_status_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch: its page statuses and whether the endpoint's status rule lets it load."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    statuses = (landed.pages().groupBy("endpoint", "load_no", "attempt")
                .agg(F.sort_array(F.collect_set("status")).alias("statuses")))
    return (landed.fetches(ALL_SPECS).join(statuses, ["endpoint", "load_no", "attempt"])
            .select("endpoint", "load_no", "attempt", "pages", "statuses", "status_ok"))


def source_json_array(spark: SparkSession, root: str) -> DataFrame:
    """Orders pages landed as JSON array files, read back as records in arrival order."""
    configure(spark)
    folder = fresh_path(spark, "json-array-pages")
    land_pages(LandedFeeds(spark, root), "orders", folder)
    files = FileLanding(spark, folder)
    recs = files.records("orders", distinct=False)
    return prepare(recs, SPECS["orders"], typed=False).select(
        "endpoint", "load_no", "attempt", "response_id", "pos", "payload", "is_object")


def project_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every object record projected onto its load's input fields; absent gives NULL.

    One row per record and input field, with the field's text and whether the
    member was present at all; members a load does not read are dropped.
    """
    configure(spark)
    landed = LandedFeeds(spark, root)
    parts = []
    for spec in ALL_SPECS:
        recs = prepare(landed.records(spec.endpoint, distinct=True), spec, typed=False)
        recs = recs.filter("is_object")
        f, p = F.col("fields"), F.col("payload")
        pairs = F.array(*[F.struct(F.lit(n).alias("field"), member(f, n, p).alias("value"),
                                   F.map_contains_key(f, F.lit(n)).alias("present"))
                          for n in spec.expected_members])
        parts.append(recs.select("endpoint", "response_id", "pos", F.inline(pairs)))
    return _union(parts)


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Feedback records with ``rating`` taken from ``feedback_score``; a ``rating`` member is ignored."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    recs = prepare(landed.records("feedback", distinct=True), SPECS["feedback"])
    f, p = F.col("fields"), F.col("payload")
    return recs.filter("is_object").select(
        "response_id", "pos", "feedback_id", member(f, "feedback_score", p).alias("feedback_score"),
        member(f, "rating", p).alias("ignored_rating"), "rating")


def check_key_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Object records whose key member is null or absent, which fail their load."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    parts = []
    for spec in ALL_SPECS:
        recs = prepare(landed.records(spec.endpoint, distinct=False), spec, typed=False)
        parts.append(recs.filter(F.col("is_object") & ~F.col("key_ok")).select(
            "endpoint", "load_no", "attempt", "response_id", "pos",
            F.lit(",".join(spec.key_members)).alias("key_members"))
            .dropDuplicates(["response_id", "pos"]))
    return _union(parts)


def stamp_load_time(spark: SparkSession, root: str) -> DataFrame:
    """Per applied fetch of the stamped loads: the load stamp its rows receive."""
    configure(spark)
    landed = LandedFeeds(spark, root)
    specs = tuple(s for s in ALL_SPECS if s.stamped)
    feeds = prepared_feeds(landed, specs)
    parts = []
    for feed in feeds.values():
        parts.append(feed.outcomes().filter("applied").select(
            "endpoint", "load_no", "attempt", F.col("stamp").alias("dv_load_timestamp"),
            "records"))
        feed.close()
    return _union(parts)
