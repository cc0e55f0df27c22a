"""Shards of nearly equal bytes, tokens and rows.

Equal texts form a group, and groups are placed as in vector bin packing: each goes
to the shard where the dot product of its size and the shard's free capacity is
largest.  A corpus has far too many groups to place one by one, so small groups are
first bundled by a hash of their text.  The bundles, together with the groups that
are large enough to matter alone, are few whatever the size of the corpus.  A group
stays whole as long as it fits in a shard's equal share; only a larger one is placed in
pieces.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import materialize, row_key, table

#: Bundles for each shard.
FINE = 128


def byte_size() -> Column:
    """UTF-8 bytes of the text (null: none) and 8 for the number of the document."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint")


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item (rows of ``sizes``), the largest items first.

    Free capacity is what a shard lacks to an equal share, in each dimension; a shard
    without room is taken only when none has any.
    """
    scaled = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    free = np.ones((shards, sizes.shape[1]))
    out = np.empty(len(sizes), dtype=np.int64)
    for item in np.argsort(-scaled.max(axis=1), kind="stable"):
        match = free @ scaled[item]
        fits = (free >= scaled[item]).all(axis=1)
        best = np.where(fits, match, -np.inf) if fits.any() else (free - scaled[item]).min(axis=1)
        out[item] = best.argmax()
        free[out[item]] -= scaled[item]
    return out


def shard(documents: DataFrame, shards: int) -> DataFrame:
    """Every row's ``shard`` and ``slot``, its place there counted from 0.

    Adds ``size`` (see ``byte_size``).  Rows keep no other column than ``doc_id``,
    ``row`` (a key), ``size`` and ``text_crc32``.  Null texts are one group, empty ones
    another.  Repeated rows are rows of their own.
    """
    text = F.coalesce(F.xxhash64(F.lit(1), "text"), F.lit(0))
    rows = materialize(documents.select(
        "doc_id", row_key().alias("row"), text.alias("group"), byte_size().alias("size"), word_count().alias("words"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32")), "rows")
    bundles = shards * FINE
    total = rows.agg(F.sum("size"), F.count(F.lit(1)), F.sum("words")).first()
    if not total[1]:
        return rows.select("doc_id", "row", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    # At most 2 * bundles groups can exceed a bundle in bytes or in rows.
    large = (rows.groupBy("group").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n"), F.sum("words").alias("w"))
             .where((F.col("b") > total[0] / bundles) | (F.col("n") > total[1] / bundles))
             .withColumn("pieces", F.ceil(F.greatest(F.col("b") / total[0], F.col("n") / total[1]) * bundles))
             .withColumn("whole", (F.col("b") <= total[0] / shards) & (F.col("n") <= total[1] / shards)
                         & (F.col("w") <= total[2] / shards)))
    marked = rows.join(large.select("group", "pieces", "whole"), "group", "left")
    spread = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("pieces"))
    cell = F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(bundles))).otherwise(
        F.pmod(F.xxhash64("group", spread), F.lit(1 << 40)) + bundles)
    # The cells of a whole group are numbered apart, so that no task gets all its rows, but placed as one item.
    item = F.when(F.col("whole"), F.pmod("group", F.lit(1 << 40)) + bundles).otherwise(F.col("cell"))
    marked = materialize(marked.withColumn("cell", cell).withColumn("item", item), "cells")
    cells = marked.groupBy("cell").agg(F.sum("size").alias("size"), F.sum("words").alias("words"),
                                       F.count(F.lit(1)).alias("n"), F.min("item").alias("item")).orderBy("cell").toPandas()
    items = cells.groupby("item")[["size", "words", "n"]].sum()
    cells["shard"] = place(items.to_numpy(dtype=float), shards)[items.index.get_indexer(cells["item"])]
    cells["before"] = cells.groupby("shard")["n"].cumsum() - cells["n"]
    placed = documents.sparkSession.createDataFrame(cells[["cell", "shard", "before"]])
    slot = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "row")) - 1 + F.col("before")
    return marked.join(F.broadcast(placed), "cell").select(
        "doc_id", "row", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), slot.cast("bigint").alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 24 shards of nearly equal size."""
    return shard(table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
