"""Near duplicates: a similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of hashed word
shingles reaches a threshold.  The join is exact and uses partition-enumeration
signatures.  Sets of similar size that reach the threshold differ in at most ``k``
shingles.  The range of hashes is cut into groups of ``GROUP`` partitions, and each
subset of a group that leaves out ``SPARE`` partitions gives a signature, the sum of
the shingles inside.  There are more signatures than ``k`` differences can spoil, so
linked sets share at least one.

Sets that share a signature are compared with the one that has most company in its
signatures, as an original has among its edited copies.  Where that leaves sets of one
signature in separate components, all of them are compared by small sketches first, so
that a large family of texts just below the threshold makes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations, groupby
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import discard, materialize, measure_texts, row_key, small_batches, table
from tidemark.llm.components import connected_components

GROUP, SPARE = 2, 1
#: Signatures that one differing shingle can spoil.
SPOILT = comb(GROUP - 1, GROUP - SPARE - 1)
#: Sizes in one band differ by at most this factor.
BAND = 1.5
#: Signatures gathered in a task before they are sorted and sent on.
FLUSH = 500_000
#: Sets that a task remembers having signed.
SIGNED = 200_000

#: Bits of a sketch, and sets of one signature that are compared in one go.
SKETCH, BLOCK = 1024, 2000

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over their whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return tuple(out)


class Shingles:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self, words: int):
        self.words = words
        self.up, self.down = _powers(1 << 16)

    def __call__(self, text: str | None) -> np.ndarray:
        """Shingles of lower-cased (A-Z) words between ASCII white space.

        A text with fewer words than a shingle gives them all as one; null or
        wordless texts give none.
        """
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        data = np.frombuffer(b" ".join(words), dtype=np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = _powers(2 * len(data))
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=total[1:])
        ends = np.append(np.flatnonzero(data == 32), len(data))
        starts = np.append(0, ends[:-1] + 1)
        n = min(self.words, len(words))
        first, last = starts[:len(starts) - n + 1], ends[n - 1:]
        return np.unique(mix((total[last] - total[first]) * self.down[first]))


@cache
def bands(percent: int, limit: int = 1 << 40) -> tuple[tuple[int, int, int], ...]:
    """Bands of set sizes as (smallest, largest, most differing shingles of a linked pair)."""
    out, low = [], 1
    while low < limit:
        high = max(low, int(low * BAND) - 1)
        out.append((low, high, (100 - percent) * 2 * high // (100 + percent)))
        low = high + 1
    return tuple(out)


@cache
def _edges(partitions: int) -> np.ndarray:
    return np.array([(i << 64) // partitions for i in range(1, partitions)], dtype=np.uint64)


def signatures(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Per band in which the set can have partners: the band, its signatures, and how many of
    them any partner shares at least.

    A pair belongs to the band of its larger set, so a set near the top of its band
    also signs in the next one.  Where no difference is allowed, equal sets are all
    there is, and no signature is needed.  Should a small set fall into too few
    partitions, its single shingles sign for it as well.
    """
    n = len(shingles)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    for band, (low, high, k) in enumerate(bands(percent)):
        if low * percent > 100 * n:
            break
        if n > high or k == 0:
            continue
        groups = (k * SPOILT + 1) * 6 // (5 * comb(GROUP, SPARE)) + 2
        cuts = np.concatenate([[0], np.searchsorted(shingles, _edges(groups * GROUP)), [n]])
        sizes = np.diff(cuts).reshape(groups, GROUP)
        parts = np.diff(sums[cuts]).reshape(groups, GROUP)
        found = []
        for place, subset in enumerate(combinations(range(GROUP), GROUP - SPARE)):
            full = np.flatnonzero(sizes[:, subset].sum(axis=1))
            found.append(mix(parts[full][:, subset].sum(axis=1, dtype=np.uint64)
                             + mix((full * comb(GROUP, SPARE) + place).astype(np.uint64))))
        found = np.concatenate(found)
        shared = len(found) - k * SPOILT
        if shared < 1:
            found, shared = np.concatenate([found, shingles]), 1
        # The lowest bits name the band.
        yield band, (found & ~np.uint64(63)) | np.uint64(band), shared


def shingle_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Replaces ``text`` by ``n_shingles``, ``set_id`` (equal for equal sets, null for empty
    ones) and ``needs`` (band and least number of shared signatures of a partner)."""
    def start():
        shingles = Shingles(words)

        def measure(batch: list) -> dict:
            sets = [shingles(text) for text in batch]
            return {"n_shingles": [len(s) for s in sets],
                    "set_id": [_set_id(s) if len(s) else None for s in sets],
                    "needs": [[{"band": b, "shared": m} for b, _, m in signatures(s, percent)]
                              for s in sets]}

        return measure

    return measure_texts(texts, "text", start, "n_shingles bigint, set_id bigint, "
                                               "needs array<struct<band:int,shared:int>>")


def _set_id(shingles: np.ndarray) -> int:
    place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix((mix(shingles) * (2 * place + np.uint64(1))).sum(keepdims=True)).view(np.int64)[0])


def shared_signatures(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Signatures of two or more different sets: ``signature``, ``set_id`` and ``company``.

    Tasks sign copies once, sort their signatures and send them packed, so the shuffle
    carries 16 bytes for each.  ``company`` is the number of sets
    with the signature.
    """
    parts = 16 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair = np.dtype([("signature", np.uint64), ("set_id", np.int64)])

    def unique(rows: list[np.ndarray]) -> np.ndarray:
        held, rows = rows, np.concatenate(rows) if rows else np.empty(0, dtype=pair)
        held.clear()
        rows = rows[np.lexsort((rows["set_id"], rows["signature"]))]
        return rows[np.append(True, rows[1:] != rows[:-1])] if len(rows) else rows

    def send(rows: list[np.ndarray]) -> pa.RecordBatch:
        rows = unique(rows)
        # Signatures are evenly spread, so equal ranges of them hold equal numbers.
        part = (((rows["signature"] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)
        starts = np.flatnonzero(np.diff(part, prepend=np.int32(-1)))
        ends = (np.append(starts, len(rows)) * pair.itemsize).astype(np.int32)
        # The rows themselves are the column's data, cut where a part ends.
        pairs = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(rows.view(np.uint8))])
        return pa.RecordBatch.from_arrays([pa.array(part[starts]), pairs], names=["part", "pairs"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, held, n, signed = Shingles(words), [], 0, set()
        for batch in batches:
            for text in batch.column("text"):
                own = shingles(text.as_py())
                set_id = _set_id(own) if len(own) else None
                if set_id is None or set_id in signed:
                    continue
                if len(signed) == SIGNED:
                    signed.clear()
                signed.add(set_id)
                for _, found, _ in signatures(own, percent):
                    rows = np.empty(len(found), dtype=pair)
                    rows["signature"], rows["set_id"] = found, set_id
                    held.append(rows)
                    n += len(found)
                if n > FLUSH:
                    yield send(held)
                    n = 0
        yield send(held)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by part, so only one part is held at a time.
        packed = ((part, pairs) for b in batches for part, pairs in zip(b.column("part").to_pylist(), b.column("pairs")))
        for _, rows in groupby(packed, key=itemgetter(0)):
            yield from match_part(unique([np.frombuffer(pairs.as_py(), dtype=pair) for _, pairs in rows]))

    def match_part(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, sizes = np.unique(rows["signature"], return_counts=True)
        company = np.repeat(sizes, sizes)
        rows, company = rows[company > 1], company[company > 1]
        for at in range(0, len(rows), 100_000):
            part = rows[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["signature"].astype(np.int64)), pa.array(part["set_id"].astype(np.int64)),
                 pa.array(company[at:at + 100_000])],
                names=["signature", "set_id", "company"])

    return (small_batches(texts).select("text").mapInArrow(sign, "part int, pairs binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(match, "signature bigint, set_id bigint, company bigint"))


def likely_partners(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose set has enough shared signatures in the band to be linked.

    Passages that many documents quote make signatures common, but a document that
    merely quotes one has too few of them and leaves here.
    """
    band = F.col("signature").bitwiseAND(63).cast("int").alias("band")
    needs = sets.where("set_id is not null").select("set_id", F.explode("needs").alias("need")).select(
        "set_id", "need.*").groupBy("set_id", "band").agg(F.max("shared").alias("least"))
    enough = (shared.groupBy("set_id", band).agg(F.count(F.lit(1)).alias("n"))
              .join(needs, ["set_id", "band"]).where("n >= least").select("set_id", "band"))
    return shared.select("*", band).join(enough, ["set_id", "band"], "left_semi").drop("band")


def sketch(shingles: np.ndarray) -> bytes:
    """One bit for each of ``SKETCH`` classes of shingles: whether their number is odd.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    return np.packbits(np.bincount((shingles >> np.uint64(20)).astype(np.int64) % SKETCH,
                                   minlength=SKETCH) & 1).tobytes()


def similar_sketches(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (``a``, ``b``) with a common signature that their sketches don't rule out.

    ``rows`` has ``signature``, ``rank`` within it, ``set_id``, ``root``, ``n`` and
    ``sketch``.  Pairs within a root are left out.  A signature with many sets is dealt
    out as pairs of blocks, so no task holds more than two blocks at a time.
    """
    def compare(one: dict, two: dict, same: bool) -> list[np.ndarray]:
        found = []
        for k in range(len(one["n"])):
            rest = slice(k + 1 if same else 0, None)
            apart = np.bitwise_count(two["sketch"][rest] ^ one["sketch"][k]).sum(axis=1)
            allowed = (100 - percent) * (two["n"][rest] + one["n"][k]) // (100 + percent)
            near = np.flatnonzero((apart <= allowed) & (two["root"][rest] != one["root"][k]))
            if len(near):
                other = two["set_id"][rest][near]
                found.append(np.stack([np.minimum(other, one["set_id"][k]),
                                       np.maximum(other, one["set_id"][k])], axis=1))
        return found

    def columns(rows: pa.Table) -> dict:
        out = {c: rows.column(c).to_numpy() for c in ("signature", "x", "y", "block", "set_id", "root", "n")}
        sketches = b"".join(rows.column("sketch").to_pylist())
        return out | {"sketch": np.frombuffer(sketches, dtype=np.uint64).reshape(-1, SKETCH // 64)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict | None = None
        for batch in chain(batches, [None]):
            if batch is not None:
                new = columns(pa.Table.from_batches([batch]))
                held = new if held is None else {c: np.concatenate([held[c], new[c]]) for c in new}
            if held is None or not len(held["n"]):
                continue
            change = np.any([held[c][1:] != held[c][:-1] for c in ("signature", "x", "y")], axis=0)
            starts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(held["n"])]])
            # The last group may go on in the next batch.
            ready = len(starts) - (2 if batch is not None else 1)
            found = []
            for lo, hi in zip(starts[:ready], starts[1:ready + 1]):
                group = {c: v[lo:hi] for c, v in held.items()}
                if group["x"][0] == group["y"][0]:
                    found += compare(group, group, True)
                else:
                    left = group["block"] == group["x"][0]
                    found += compare({c: v[left] for c, v in group.items()},
                                     {c: v[~left] for c, v in group.items()}, False)
            held = {c: v[starts[ready]:] for c, v in held.items()}
            if found:
                pairs = np.unique(np.concatenate(found), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, k].copy()) for k in (0, 1)], names=["a", "b"])

    block = F.floor(F.col("rank") / BLOCK).cast("int")
    last = rows.groupBy("signature").agg(F.max(block).alias("last"))
    meets = F.explode(F.sequence(F.lit(0), "last")).alias("other")
    dealt = rows.join(last, "signature").select("*", block.alias("block"), meets).select(
        "signature", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
        "block", "set_id", "root", "n", "sketch")
    keys = ["signature", "x", "y"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a bigint, b bigint").distinct()


def linked(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of set ids whose sets reach the threshold."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(z.as_py(), dtype=np.uint64) for z in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = contents.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = contents.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a bigint, b bigint")


def set_components(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of every shingle set that is linked with another one.

    First all sets of a signature are compared with one of them.  Signatures whose sets
    are then in one component, or were only two, are done; the sets of the others are
    compared with each other by their sketches, and exactly where those are similar.
    """
    shared = materialize(shared_signatures(texts, words, percent), "signatures")
    partners = likely_partners(shared, sets)
    weight = partners.groupBy("set_id").agg(F.sum("company").alias("weight"))
    order = Window.partitionBy("signature").orderBy(F.desc("weight"), "set_id")
    live = materialize(partners.join(weight, "set_id").select(
        "signature", "set_id", (F.row_number().over(order) - 1).alias("rank")), "partners")
    discard(shared)
    # One document stands for each set that still has partners.
    wanted = live.select("set_id").distinct()
    rows = (sets.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("row").alias("row")))

    def start():
        shingles = Shingles(words)

        def measure(batch: list) -> dict:
            sets = [shingles(text) for text in batch]
            return {"n": [len(s) for s in sets], "sketch": [sketch(s) for s in sets],
                    "shingles": [s.tobytes() for s in sets]}

        return measure

    contents = materialize(measure_texts(
        texts.join(rows, "row").select("set_id", "text").dropDuplicates(["set_id"]),
        "text", start, "n bigint, sketch binary, shingles binary"), "shingles")
    hubs = live.where("rank = 0").select("signature", F.col("set_id").alias("a"))
    stars = live.where("rank > 0").join(hubs, "signature").select("a", F.col("set_id").alias("b")).distinct()
    links = materialize(linked(stars, contents, percent), "linked")
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    placed = live.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    unsettled = placed.groupBy("signature").agg(
        F.max("rank").alias("last"), F.min("root").alias("one"), F.max("root").alias("other")).where(
        "last > 1 and one <> other").select("signature")
    rest = placed.join(unsettled, "signature", "left_semi").join(
        contents.select("set_id", "n", "sketch"), "set_id")
    more = linked(similar_sketches(rest, percent), contents, percent)
    every = materialize(links.unionByName(more), "linked")
    discard(live, contents, links)
    components = connected_components(every)
    discard(every)
    return components


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each row's ``doc_id``, ``row`` key, ``n_shingles``, ``component_id`` and ``root``.

    The component is named by the smallest ``doc_id`` that links lead to; ``root`` tells
    components apart also where no row has a ``doc_id``, and is null without words.  Documents
    with equal sets are always linked; rows without words or text are linked with
    nothing and keep their own ``doc_id``.
    """
    texts = documents.select("doc_id", "text", row_key().alias("row"))
    sets = materialize(shingle_sets(texts, words, percent), "sets")
    roots = set_components(texts, sets, words, percent)
    least = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    placed = least.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    named = placed.groupBy("root").agg(F.min("least").alias("component"))
    names = placed.join(named, "root").select("set_id", "component", "root")
    return sets.join(names, "set_id", "left").select(
        "doc_id", "row", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "root")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-equal rows of ``documents``: four-word shingles, similarity 0.85."""
    return near_duplicates(table(spark, folder, "documents"), words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def keep_first(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest ``doc_id``.

    Rows without a ``doc_id`` come last.  Of rows with equal ``doc_id`` and text any one
    stays.  Rows without words are nobody's duplicates and all stay.
    """
    placed = materialize(near_duplicates(documents, words, percent).where("root is not null").select(
        "doc_id", "row", "root"), "placed")
    first = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    keys = materialize(placed.groupBy("row").agg(F.count(F.lit(1)).alias("n")).join(
        first.select(F.col("first.row").alias("row"), F.lit(True).alias("stays")), "row", "left"), "keys")
    # Written on their own, the rows to leave out and those to fold are small where few are; Spark then
    # sends them to the texts instead of shuffling all texts.
    others = materialize(keys.where("stays is null or n > 1").select("row"), "left-out")
    repeated = materialize(keys.where("stays and n > 1").select("row"), "repeated")
    # Tasks fold their own copies first, so a text with very many copies is no load.
    document = F.struct(*documents.columns).alias("document")
    one_each = documents.select(document, row_key().alias("row")).join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return documents.join(others, row_key() == others["row"], "left_anti").unionByName(one_each.select("document.*"))
