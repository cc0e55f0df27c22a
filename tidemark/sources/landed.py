"""Landed API responses and feed records, as stored in Parquet tables.

A *fetch* is one ``(endpoint, load_no, attempt)``: the pages (rows of
``api_responses``) one scheduled load received in one attempt.  Its payload is
the records of all its pages in arrival order ``(response_id, pos)``.  Feed
tables hold one row per received array element; a page landed twice repeats
its rows exactly, so records are identified by ``(response_id, pos)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_wall_clock
from tidemark.plans.specs import ALL_SPECS, SPECS, LoadSpec

FETCH_COLS = ["endpoint", "load_no", "attempt"]
RECORD_ORDER = ["load_no", "attempt", "response_id", "pos"]
TOPIC_TABLE = "topic_messages"
RESPONSES_TABLE = "api_responses"


class LandedFeeds:
    """Access to the landed tables under one folder (``<root>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, f"{name}.parquet"))

    def responses(self) -> DataFrame:
        return self.table(RESPONSES_TABLE)

    def pages(self, endpoint: str | None = None) -> DataFrame:
        """One row per landed page with its fetch and status."""
        df = self.responses().select("response_id", "endpoint", "load_no", "attempt",
                                     "status", "fetched_at", "error_body")
        if endpoint is not None:
            df = df.filter(F.col("endpoint") == endpoint)
        return df

    def feed(self, endpoint: str) -> DataFrame:
        return self.table(SPECS[endpoint].feed)

    def records(self, endpoint: str, distinct: bool = True) -> DataFrame:
        """The endpoint's records with their fetch: one row per ``(response_id, pos)``.

        With ``distinct=False`` rows of a page landed twice stay repeated.  That
        is enough wherever repeats cannot change the result (folds by arrival
        order, all-or-nothing checks) and saves a shuffle of the payloads.
        """
        feed = self.feed(endpoint).select("response_id", "pos", "payload")
        if distinct:
            feed = distinct_records(feed)
        # A page holds hundreds of records, so the pages are sent to the records, not both shuffled.
        pages = self.pages(endpoint).select("response_id", "endpoint", "load_no", "attempt")
        return feed.join(F.broadcast(pages), "response_id").select(
            "endpoint", "load_no", "attempt", "response_id", "pos", "payload")

    def fetches(self, specs: tuple[LoadSpec, ...] = ALL_SPECS) -> DataFrame:
        """One row per fetch: page count, status verdict and fetch times.

        ``stamp`` is the latest and ``first_at`` the earliest page arrival, both
        as UTC wall-clock times.
        """
        status_ok = F.lit(None).cast("boolean")
        for spec in specs:
            status_ok = F.when(F.col("endpoint") == spec.endpoint,
                               spec.status_ok(F.col("status"))).otherwise(status_ok)
        endpoints = [s.endpoint for s in specs]
        return (self.pages().filter(F.col("endpoint").isin(endpoints))
                .groupBy(*FETCH_COLS)
                .agg(F.count(F.lit(1)).alias("pages"),
                     F.bool_and(status_ok).alias("status_ok"),
                     F.max(utc_wall_clock(F.col("fetched_at"))).alias("stamp"),
                     F.min(utc_wall_clock(F.col("fetched_at"))).alias("first_at")))

    def topic(self) -> DataFrame:
        return self.table(TOPIC_TABLE)


def distinct_records(feed: DataFrame) -> DataFrame:
    """Drop exact landing copies; rows equal in ``(response_id, pos)`` are copies.

    Only pages landed more than once need de-duplication.  They are found from
    the narrow ``(response_id, pos)`` columns; rows of all other pages pass
    through without shuffling their payloads.
    """
    repeated = F.broadcast(feed.groupBy("response_id", "pos").count().filter(F.col("count") > 1)
                           .select("response_id").distinct())
    once = feed.join(repeated, "response_id", "left_anti")
    twice = (feed.join(repeated, "response_id", "left_semi")
             .dropDuplicates(["response_id", "pos"]))
    return once.unionByName(twice)
