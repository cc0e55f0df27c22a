"""Nearest vectors by inner product, through multi-index hashing.

Vectors become binary codes: their signs after a learned rotation.  A code is split
into substrings of eight bits.  By the pigeonhole principle, two codes within a
Hamming radius have at least one pair of substrings within that radius divided by the
number of substrings, so looking up those substrings finds every code in the radius.
For a vector far from the others the radius widens until it holds enough of them.
What is found is ranked by the inner product of the original vectors.

The rotation and the radius are learned on a bounded sample.  All rows are indexed, in
blocks of bounded size, and each block of queries visits each block of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import materialize, table

#: Rows for learning the rotation, and queries among them for learning the radius.
SAMPLE, PROBES = 20_000, 400
#: The share of true neighbours in the sample that the radius must cover.
COVER = 0.97
BLOCK, QUERIES = 32_768, 4_096


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, and every component a finite number."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def learn_rotation(sample: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The centre of the vectors and the rotation that brings them closest to their signs."""
    centre = sample.mean(axis=0)
    data = sample - centre
    values, axes = np.linalg.eigh(data.T @ data)
    bits = max(8, data.shape[1] // 8 * 8)
    axes = axes[:, np.argsort(-values)]
    axes = np.concatenate([axes, np.zeros((len(axes), max(0, bits - axes.shape[1])))], axis=1)[:, :bits]
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
    for _ in range(steps):
        signs = np.where(data @ axes @ turn >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(signs.T @ (data @ axes))
        turn = (left @ right).T
    return centre, axes @ turn


def encode(vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The codes of vectors, eight bits to a substring."""
    return np.packbits((vectors - model[0]) @ model[1] >= 0, axis=1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def learn_radius(sample: np.ndarray, model: tuple[np.ndarray, np.ndarray], k: int) -> int:
    """The Hamming radius that holds the share ``COVER`` of the sample's true neighbours."""
    codes, place = encode(sample, model), np.arange(len(sample))
    apart = []
    for q in range(0, len(sample), max(1, len(sample) // PROBES)):
        scores = sample @ sample[q]
        scores[q] = -np.inf
        near = best(scores, place, min(k, len(sample) - 1))
        apart.append(np.bitwise_count(codes[near] ^ codes[q]).sum(axis=1))
    return int(np.quantile(np.concatenate(apart), COVER)) if len(sample) > 1 else 0


class Index:
    """The codes of a block of vectors, with the rows of each substring value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray]):
        self.ids, self.vectors, self.codes = ids, vectors, encode(vectors, model)
        self.rows = [np.argsort(column, kind="stable") for column in self.codes.T]
        self.starts = [np.searchsorted(column[rows], np.arange(257)) for column, rows in zip(self.codes.T, self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        reach = radius // len(code)
        found = np.zeros(len(self.ids), dtype=bool)
        for value, rows, starts in zip(code, self.rows, self.starts):
            for near in np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ value) <= reach):
                found[rows[starts[near]:starts[near + 1]]] = True
        found = np.flatnonzero(found)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]

    def at_least(self, count: int, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows within ``radius``, or within the first wider one that holds ``count`` rows or all."""
        found = self.within(code, radius)
        while len(found) < min(count, len(self.ids)):
            radius += len(code)
            found = self.within(code, radius)
        return found


def _blocks(vectors: DataFrame, size: int, count: int, dimensions: int) -> DataFrame:
    """Packs vectors into rows of up to ``size`` ids and vectors: ``part``, ``ids``, ``data``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, data, number = [], [], 0
        for batch in batches:
            ids.append(batch.column("vec_id").to_numpy())
            data.append(batch.column("embedding").flatten().to_numpy().astype(np.float32))
        if ids:
            ids, data = np.concatenate(ids).astype(np.int64), np.concatenate(data).reshape(-1, dimensions)
            for at in range(0, len(ids), size):
                yield pa.RecordBatch.from_pydict({"ids": [ids[at:at + size].tobytes()], "data": [data[at:at + size].tobytes()]})

    parts = max(1, -(-count // size))
    packed = vectors.repartition(parts, F.xxhash64("vec_id")).mapInArrow(run, "ids binary, data binary")
    return materialize(packed, "blocks").withColumn("part", F.xxhash64("ids"))


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` that meets ``queries``.

    ``vectors`` has ``vec_id`` and ``embedding``; a row is no candidate of its own.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product
    in double precision.  Unusable vectors (see ``usable``), those without a ``vec_id``
    and those whose length isn't the most common one of the sample take no part; with k
    candidates or fewer in all, every query gets them all.
    """
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    sample = good.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["embedding"].tolist()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lengths = [len(v) for v in sample]
    dimensions = max(set(lengths), key=lengths.count)
    sample = np.array([v for v in sample if len(v) == dimensions], dtype=np.float64)
    model = learn_rotation(sample)
    radius = learn_radius(sample, model, k) if len(sample) > 50 * k else 8 * model[1].shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, asked = (np.frombuffer(row[c], dtype=np.float32).reshape(-1, dimensions).astype(np.float64)
                               for c in ("data", "asked"))
                index = Index(np.frombuffer(row["ids"], dtype=np.int64), data, model)
                out = []
                for query, vector, code in zip(np.frombuffer(row["query_ids"], dtype=np.int64), asked, encode(asked, model)):
                    found = index.at_least(k + 1, code, radius)  # the query itself may be among them
                    found = found[index.ids[found] != query]
                    scores = data[found] @ vector
                    top = best(scores, index.ids[found], k)
                    out.append((np.full(len(top), query), index.ids[found][top], scores[top]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 names=["query_id", "vec_id", "score"])

    good = good.where(F.size("embedding") == dimensions)
    count, n_queries = good.agg(F.count(F.lit(1)), F.count_if(queries)).first()
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = _blocks(good, BLOCK, count, dimensions)
    asked = _blocks(good.where(queries), QUERIES, n_queries, dimensions).select(
        F.col("ids").alias("query_ids"), F.col("data").alias("asked"))
    visits = asked.select("*", F.explode(F.array(*[F.lit(r["part"]) for r in rows.select("part").collect()])).alias("part"))
    found = visits.join(rows, "part").repartition("part", F.xxhash64("query_ids")).mapInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose ``vec_id`` is divisible by 20."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
