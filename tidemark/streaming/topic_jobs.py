"""Structured Streaming jobs over message topics, and batch reports on topics.

Streams read a topic from its earliest message and keep their position in a
checkpoint folder; each run processes what is available
(``trigger(availableNow=True)``) and ends, so a scheduler can start, stop and
restart them.  Sinks are idempotent per micro-batch: a batch replayed after a
failure is recognised by its id and not applied twice.

The jobs stream the landed topic table where it lies.  Each keeps its checkpoint
and its output in one ``state`` folder; a later run with the same folder takes up
the messages that arrived since.

Keyed state that must follow producer order rather than arrival order (the
orders upsert, the first copy of a value) is merged with ``min_by``/``max_by``
over ``(timestamp, partition, offset)``; those merges are associative and
commutative, so the result after any sequence of batches equals applying all
messages in producer order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_wall_clock
from tidemark.operators.records import prepare
from tidemark.plans.specs import ORDERS
from tidemark.session import configure, fresh_path
from tidemark.sinks.publish import VersionedTable
from tidemark.sources.landed import TOPIC_TABLE, LandedFeeds
from tidemark.sources.topics import TOPIC_COLUMNS, TOPIC_SCHEMA, TopicStore

ORDERS_TOPIC = "orders-feed"
HEALTH_TOPIC = "staging-healthcheck"
STAGED_TOPIC = "orders-staged"


def producer_order() -> Column:
    return F.struct("timestamp", "partition", "offset")


def utf8_text(col: Column) -> Column:
    """Bytes decoded as UTF-8; NULL when null or not valid UTF-8 (no replacement)."""
    as_text = col.cast("string")
    return F.when(col.isNotNull() & F.is_valid_utf8(as_text), as_text)


def message_state(value: Column) -> Column:
    return (F.when(value.isNull(), "tombstone")
            .when(~F.is_valid_utf8(value.cast("string")), "invalid_utf8")
            .otherwise("ok"))


# --- batch reports -------------------------------------------------------------

def decode_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message's value decoded as UTF-8 and classified, never failing on bad bytes."""
    configure(spark)
    msgs = LandedFeeds(spark, root).topic()
    return msgs.select("topic", "partition", "offset",
                       message_state(F.col("value")).alias("state"),
                       utf8_text(F.col("value")).alias("value_text"),
                       utf8_text(F.col("key")).alias("key_text"))


def topic_head(spark: SparkSession, root: str, topic: str = ORDERS_TOPIC,
               count: int = 10) -> DataFrame:
    """The first ``count`` messages of ``topic`` by partition then offset."""
    configure(spark)
    msgs = LandedFeeds(spark, root).topic().filter(F.col("topic") == topic)
    head = msgs.orderBy("partition", "offset").limit(count)
    w = Window.orderBy("partition", "offset")
    return head.select(F.row_number().over(w).cast("int").alias("rank"), "partition", "offset",
                       utf8_text(F.col("value")).alias("value_text"))


def topic_offset_gaps(spark: SparkSession, root: str, block: int = 1 << 16) -> DataFrame:
    """Per topic partition: message count, offset range, missing offsets, clock regressions.

    A message runs backwards when its timestamp is earlier than that of the
    message with the next smaller offset.  Offsets are cut into blocks of
    ``block``: neighbours are compared within a block, and each block's first
    message with the last message of the nearest earlier block, so no task
    holds a whole partition.
    """
    configure(spark)
    msgs = (LandedFeeds(spark, root).topic()
            .select("topic", "partition", "offset", "timestamp")
            .withColumn("_block", F.floor(F.col("offset") / block)))
    part = ["topic", "partition"]
    w_in = Window.partitionBy(*part, "_block").orderBy("offset")
    inner = msgs.withColumn("_prev_ts", F.lag("timestamp").over(w_in))
    blocks = (msgs.groupBy(*part, "_block")
              .agg(F.min_by("timestamp", "offset").alias("_first_ts"),
                   F.max_by("timestamp", "offset").alias("_last_ts")))
    w_blk = Window.partitionBy(*part).orderBy("_block")
    blocks = blocks.withColumn("_prev_block_ts", F.lag("_last_ts").over(w_blk))
    first_back = (blocks.groupBy(*part)
                  .agg(F.sum((F.col("_first_ts") < F.col("_prev_block_ts")).cast("long"))
                       .alias("_b1")))
    stats = (inner.groupBy(*part)
             .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                  F.max("offset").alias("last_offset"),
                  F.sum((F.col("timestamp") < F.col("_prev_ts")).cast("long")).alias("_b0"),
                  F.min("timestamp").alias("_first_ts"), F.max("timestamp").alias("_last_ts")))
    out = stats.join(first_back, part, "left")
    return out.select(
        "topic", "partition", "messages", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))
        .alias("missing_offsets"),
        (F.coalesce("_b0", F.lit(0)) + F.coalesce("_b1", F.lit(0))).cast("bigint")
        .alias("backwards"),
        utc_wall_clock(F.col("_first_ts")).alias("first_ts"),
        utc_wall_clock(F.col("_last_ts")).alias("last_ts"))


# --- streams -------------------------------------------------------------------

def _run_available(stream: DataFrame, checkpoint: str, sink) -> None:
    """Run a stream until it has caught up, then stop."""
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True))
    query = sink(query).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def landed_topics(spark: SparkSession, root: str, location: str = "") -> TopicStore:
    """The landed topic table as a store; new messages go to ``location``."""
    return TopicStore(spark, location, archive=f"{root.rstrip('/')}/{TOPIC_TABLE}.parquet")


def consume_topic_from_checkpoint(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Land every message of both topics once, across stops and restarts of the stream."""
    configure(spark)
    state = state or fresh_path(spark, "landing")
    _run_available(landed_topics(spark, root).stream(ORDERS_TOPIC, HEALTH_TOPIC), f"{state}/checkpoint",
                   lambda q: q.format("parquet").option("path", f"{state}/messages").outputMode("append"))
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{state}/messages").select(*TOPIC_COLUMNS)


def _holds_batch(table: VersionedTable, batch_id: int) -> bool:
    """Whether ``table`` already includes the batch, which a restart then replays."""
    current = table.latest()
    return current is not None and current.load_no >= batch_id


def dedupe_topic_values(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The first message (by producer order) of each distinct orders value, with copies.

    What is known of a value lies in the output table alone; the stream keeps no state.
    """
    configure(spark)
    state = state or fresh_path(spark, "dedupe")
    table = VersionedTable(spark, f"{state}/values")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _holds_batch(table, batch_id):
            return
        seen = batch.filter(F.col("value").isNotNull()).select(
            "value", producer_order().alias("first"), F.lit(1).cast("bigint").alias("copies"))
        stored = table.read()
        if stored is not None:
            seen = seen.unionByName(stored)
        table.publish(seen.groupBy("value").agg(F.min("first").alias("first"), F.sum("copies").alias("copies")),
                      (batch_id, 0))

    _run_available(landed_topics(spark, root).stream(ORDERS_TOPIC), f"{state}/checkpoint",
                   lambda q: q.foreachBatch(merge))
    out = table.read()
    if out is None:
        out = spark.createDataFrame([], "value binary, copies bigint, "
                                        "first struct<timestamp: timestamp, partition: int, offset: bigint>")
    return out.select(F.col("first.partition").alias("partition"),
                      F.col("first.offset").alias("offset"),
                      utc_wall_clock(F.col("first.timestamp")).alias("timestamp"),
                      "copies", "value")


_KEPT = list(ORDERS.kept)
_UPDATED = [c for c in ORDERS.table_columns if c not in ORDERS.key and c not in ORDERS.kept]


def _order_records(batch: DataFrame) -> DataFrame:
    """Messages as typed order records, with the ``reason`` why one can't be applied (else NULL)."""
    decoded = batch.select("topic", "partition", "offset", "timestamp",
                           message_state(F.col("value")).alias("state"),
                           utf8_text(F.col("value")).alias("payload"))
    typed = prepare(decoded, ORDERS)
    reason = (F.when(F.col("state") != "ok", F.col("state"))
              .when(~F.col("is_object"), "not_json_object")
              .when(~F.col("key_ok"), "null_key"))
    return (typed.drop("fields", "payload").withColumn("reason", reason)
            .withColumn("dv_load_timestamp", utc_wall_clock(F.col("timestamp"))))


def merge_orders(stored: DataFrame | None, good: DataFrame) -> DataFrame:
    """Merge a batch of order records into stored state, as producer-ordered upserts.

    The state keeps, per order, the producer position of its first and last
    applied message, so batches may arrive in any order.
    """
    order = producer_order()
    batch = (good.groupBy("order_id")
             .agg(F.min_by(F.struct(*_KEPT), order).alias("b_kept"), F.min(order).alias("b_first"),
                  F.max_by(F.struct(*_UPDATED), order).alias("b_upd"),
                  F.max(order).alias("b_last")))
    if stored is None:
        return batch.select("order_id", *[F.col(f"b_kept.{c}").alias(c) for c in _KEPT],
                            *[F.col(f"b_upd.{c}").alias(c) for c in _UPDATED],
                            F.col("b_first").alias("_first"), F.col("b_last").alias("_last"))
    s = stored.select("order_id", F.struct(*_KEPT).alias("s_kept"),
                      F.struct(*_UPDATED).alias("s_upd"), "_first", "_last")
    j = s.join(batch, "order_id", "full")
    take_batch_kept = F.col("_first").isNull() | (
        F.col("b_first").isNotNull() & (F.col("b_first") < F.col("_first")))
    take_batch_upd = F.col("_last").isNull() | (
        F.col("b_last").isNotNull() & (F.col("b_last") > F.col("_last")))
    kept = F.when(take_batch_kept, F.col("b_kept")).otherwise(F.col("s_kept"))
    upd = F.when(take_batch_upd, F.col("b_upd")).otherwise(F.col("s_upd"))
    return j.select("order_id", *[kept.getField(c).alias(c) for c in _KEPT],
                    *[upd.getField(c).alias(c) for c in _UPDATED],
                    F.when(take_batch_kept, F.col("b_first")).otherwise(F.col("_first"))
                    .alias("_first"),
                    F.when(take_batch_upd, F.col("b_last")).otherwise(F.col("_last"))
                    .alias("_last"))


def stream_orders_to_staging(store: TopicStore, table: VersionedTable, quarantine: str,
                             checkpoint: str, topic: str = ORDERS_TOPIC) -> None:
    """Apply every new orders message to the staging state, then stop."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _holds_batch(table, batch_id):
            return
        spark = batch.sparkSession
        records = _order_records(batch).persist()
        # A replayed batch whose quarantine was committed keeps it; otherwise it
        # writes into a folder of its own attempt.
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{quarantine.rstrip('/')}/batch={batch_id}")
        fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        committed = fs.exists(done) and any(
            fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
            for s in fs.listStatus(done))
        try:
            if not committed:
                bad = records.filter(F.col("reason").isNotNull())
                bad.select("topic", "partition", "offset", "reason").write.mode("errorifexists").parquet(
                    f"{quarantine.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex[:8]}")
            table.publish(merge_orders(table.read(), records.filter(F.col("reason").isNull())), (batch_id, 0))
        finally:
            records.unpersist()

    _run_available(store.stream(topic), checkpoint, lambda q: q.foreachBatch(apply))


def load_orders_from_topic(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The orders staging table built by streaming the orders topic."""
    configure(spark)
    state = state or fresh_path(spark, "orders-from-topic")
    table = VersionedTable(spark, f"{state}/orders")
    stream_orders_to_staging(landed_topics(spark, root), table, f"{state}/quarantine", f"{state}/checkpoint")
    orders = table.read()
    if orders is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in ORDERS.columns) + ", md5_hash string, "
            "dv_load_timestamp timestamp_ntz")
    return orders.select(*ORDERS.table_columns)


def api_topic_order_differences(spark: SparkSession, root: str) -> DataFrame:
    """Orders on which the table loaded from the API and the one streamed from the topic differ.

    Tells which of them holds the order and, for both, the differing columns; hashes and load
    times are not compared.
    """
    from tidemark.plans.loads import load_orders
    compared = ["product_id", "customer_id", "quantity", "order_date"]
    tables = [table.select("order_id", F.struct(*compared).alias(name)) for name, table in
              (("api", load_orders(spark, root)), ("topic", load_orders_from_topic(spark, root)))]
    both = tables[0].join(tables[1], "order_id", "full")
    found_in = (F.when(F.col("topic").isNull(), "api").when(F.col("api").isNull(), "topic").otherwise("both"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"api.{c}").eqNullSafe(F.col(f"topic.{c}")), F.lit(c)) for c in compared]))
    return (both.select("order_id", found_in.alias("found_in"),
                        F.when(found_in == "both", differing).otherwise(F.array().cast("array<string>"))
                        .alias("differing"))
            .filter((F.col("found_in") != "both") | (F.size("differing") > 0)))


def topic_roundtrip_check(spark: SparkSession, root: str,
                          text: str = "staging check") -> DataFrame:
    """Publish one text message to the health-check topic, then read the first message."""
    configure(spark)
    store = landed_topics(spark, root, fresh_path(spark, "topics"))
    store.append(HEALTH_TOPIC, spark.range(1).select(F.encode(F.lit(text), "UTF-8")
                                                     .alias("value")), partitions=1)
    first = store.read(HEALTH_TOPIC).orderBy("partition", "offset").limit(1)
    raw = F.col("value")
    text = (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(F.is_valid_utf8(raw.cast("string")), raw.cast("string"))
            .otherwise(F.raise_error(F.lit("message value is not valid UTF-8"))))
    return first.select("topic", "partition", "offset", text.alias("value_text"))


def publish_records_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish every orders staging row as a JSON message, then read the topic back."""
    from tidemark.plans.loads import load_orders
    configure(spark)
    orders = load_orders(spark, root)
    doc = F.to_json(F.struct(
        "order_id", "product_id", "customer_id", "quantity",
        F.date_format("order_date", "yyyy-MM-dd HH:mm:ss").alias("order_date")),
        {"ignoreNullFields": "false"})
    store = TopicStore(spark, fresh_path(spark, "topics"))
    store.append(STAGED_TOPIC, orders.select(F.encode(doc, "UTF-8").alias("value")))
    back = store.read(STAGED_TOPIC).select(F.col("value").cast("string").alias("value_text"))
    return back.select(F.get_json_object("value_text", "$.order_id").alias("order_id"),
                       "value_text")
