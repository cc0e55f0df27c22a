"""Vector compression: short codes that name the nearest entry of a small codebook for each part.

Components become whole numbers and vectors are cut into equal parts.  Each part position has
a codebook, improved by Lloyd's method: assign every part to its nearest entry, then move each
entry to the mean of its parts.

Assigning uses cover trees.  Each task builds one for its own vectors and each part position:
a node is a ball around one of its points, and its children are balls of half the radius
whose centres are further apart than that.  Where the ball of a node lies nearer to one
entry than to all others, by the triangle inequality, all its points get that entry at once,
and their sum comes from cumulative sums over the tree's order.  Only nodes that entries share
are opened, down to exact comparisons.  The trees are written once and serve every round.

All arithmetic is on integers and exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import materialize, table

#: Components are counted in steps of one part in ``SCALE``.
SCALE = 256
#: Parts of a vector, entries of a codebook, and times that entries move.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Nodes of at most this many points are not split, and nodes have at most this many children.
LEAF, CHILDREN = 16, 64
#: Squared distances of larger whole numbers could overflow.
LIMIT = 1 << 28


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list array as rows of integers: floor(``SCALE`` * component)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(flat * SCALE)
    if len(flat) % (len(vectors) * PARTS) or len(set(np.diff(vectors.offsets.to_numpy()))) > 1:
        raise ValueError(f"vectors must share one length that is a multiple of {PARTS}")
    if np.abs(scaled).max() >= LIMIT:
        raise ValueError(f"vector components must lie between -{LIMIT // SCALE} and {LIMIT // SCALE}")
    return scaled.astype(np.int64).reshape(len(vectors), -1)


def _inside(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges ``low`` to ``high``, and the number of the range of each."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes - low)[owner], owner


class CoverTree:
    """Points in an order in which every node is a range.

    ``nodes`` has a row for each node: first and last place (exclusive), squared radius, and
    the rows of its children (first, last).  The first point of a range is its centre.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, nodes: np.ndarray):
        self.points, self.order, self.nodes = points, order, nodes
        self.sums = np.concatenate([np.zeros((1, points.shape[1]), dtype=np.int64), np.cumsum(points, axis=0)])

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        order, levels, done = np.arange(len(points)), [], 0
        low, high = np.array([0]), np.array([len(points)])
        while len(low):
            place, owner = _inside(low, high)
            own = points[order[place]]
            first = np.cumsum(high - low) - (high - low)
            apart = ((own - own[first][owner]) ** 2).sum(axis=1)
            radius = np.maximum.reduceat(apart, first)
            split = (high - low > LEAF) & (radius > 0)
            nodes = np.stack([low, high, radius, np.zeros_like(low), np.zeros_like(low)], axis=1)
            levels.append(nodes)
            done += len(nodes)
            live = split[owner]
            place, owner, own, apart = place[live], owner[live], own[live], apart[live]
            if not len(place):
                break
            child = cls._net(own, owner, apart, radius)
            ranked = np.lexsort((child, owner))
            order[place] = order[place[ranked]]
            owner, child = owner[ranked], child[ranked]
            starts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (child[1:] != child[:-1])))
            low, high = place[starts], place[np.append(starts[1:], len(place)) - 1] + 1
            parent, begin, count = np.unique(owner[starts], return_index=True, return_counts=True)
            nodes[parent, 3], nodes[parent, 4] = done + begin, done + begin + count
        return cls(points[order], order, np.concatenate(levels))

    @staticmethod
    def _net(points: np.ndarray, owner: np.ndarray, apart: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Children within each node: points join the first centre in half the node's radius,
        and the first point without one is the next centre."""
        child = np.where(4 * apart <= radius[owner], 0, -1)
        nearest = apart.copy()
        for k in range(1, CHILDREN):
            rest = np.flatnonzero(child < 0)
            if not len(rest):
                break
            nodes, first = np.unique(owner[rest], return_index=True)
            centre = points[rest[first]][np.searchsorted(nodes, owner[rest])]
            new = ((points[rest] - centre) ** 2).sum(axis=1)
            child[rest[4 * new <= radius[owner[rest]]]] = k
            if k == CHILDREN - 1:
                # Points far from every centre stay with the last one; its radius tells.
                child[rest] = k
        return child

    def assign(self, book: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ranges of points (first, last, entry) that cover the tree, each with its nearest entry
        of ``book``; of equally near ones, that with the lowest number."""
        # Of equal entries only the first can win, and they would leave every node undecided.
        entry = np.sort(np.unique(book, axis=0, return_index=True)[1])
        book = book[entry]
        at = np.array([0])
        while len(at):
            low, high, radius, begin, end = self.nodes[at].T
            squares = ((self.points[low][:, None, :] - book) ** 2).sum(axis=2)
            near = squares.argmin(axis=1)
            reach = np.sqrt(squares)
            best = reach[np.arange(len(at)), near]
            reach[np.arange(len(at)), near] = np.inf
            # The margin is far above the rounding of square roots.
            sure = (radius == 0) | (best + 2 * np.sqrt(radius) < reach.min(axis=1) * (1 - 1e-9) - 1e-6)
            yield low[sure], high[sure], entry[near[sure]]
            exact, _ = _inside(low[~sure & (end == 0)], high[~sure & (end == 0)])
            for some in np.array_split(exact, 1 + len(exact) // 4096):
                squares = ((self.points[some][:, None, :] - book) ** 2).sum(axis=2)
                yield some, some + 1, entry[squares.argmin(axis=1)]
            at, _ = _inside(begin[~sure], end[~sure])


def plant(vectors: DataFrame) -> DataFrame:
    """Writes the cover trees: one row for each batch of vectors, with their ``vec_id`` and ``label``."""
    kept = [vectors.schema[c] for c in ("vec_id", "label")]
    schema = ", ".join([*(f"{f.name} array<{f.dataType.simpleString()}>" for f in kept),
                        "trees array<struct<points:binary,places:binary,nodes:binary>>"])
    packing = pa.list_(pa.struct([(c, pa.binary()) for c in ("points", "places", "nodes")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = np.split(whole_numbers(batch.column("embedding")), PARTS, axis=1)
            trees = [CoverTree.build(part) for part in parts]
            lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(f.name)) for f in kept]
            packed = [{"points": t.points.tobytes(), "places": t.order.tobytes(), "nodes": t.nodes.tobytes()} for t in trees]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([packed], packing)], names=["vec_id", "label", "trees"])

    return materialize(vectors.mapInArrow(run, schema), "cover-trees")


def read_trees(batch: pa.RecordBatch) -> Iterator[list[CoverTree]]:
    """The trees of each row of ``plant``, by part position."""
    for row in batch.column("trees"):
        trees = []
        for packed in row:
            points, order, nodes = (np.frombuffer(packed[c].as_py(), dtype=np.int64) for c in ("points", "places", "nodes"))
            trees.append(CoverTree(points.reshape(len(order), -1), order, nodes.reshape(-1, 5)))
        yield trees


def add_parts(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each entry of the codebooks, its parts (``n``) and the sum of each component."""
    parts, entries, width = books.shape
    sums, counts = np.zeros(books.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
    for batch in batches:
        for trees in read_trees(batch):
            for k, tree in enumerate(trees):
                for low, high, entry in tree.assign(books[k]):
                    np.add.at(sums[k], entry, tree.sums[high] - tree.sums[low])
                    np.add.at(counts[k], entry, high - low)
    part, entry, place = np.indices(books.shape).reshape(3, -1)
    used = counts[part, entry] > 0
    yield pa.RecordBatch.from_arrays(
        [pa.array(x[used]) for x in (part, entry, place, sums.reshape(-1), counts[part, entry])],
        names=["part", "entry", "place", "total", "n"])


def encode(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``vec_id``, ``label``, ``code`` and squared ``error`` of every vector."""
    for batch in batches:
        for k, trees in enumerate(read_trees(batch)):
            codes = np.zeros((len(trees[0].order), len(trees)), dtype=np.uint8)
            error = np.zeros(len(codes), dtype=np.int64)
            for part, tree in enumerate(trees):
                for low, high, entry in tree.assign(books[part]):
                    place, owner = _inside(low, high)
                    codes[tree.order[place], part] = entry[owner]
                    error[tree.order[place]] += ((tree.points[place] - books[part][entry[owner]]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c)[k].values for c in ("vec_id", "label")]
                + [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)],
                names=["vec_id", "label", "code", "error"])


def compress(vectors: DataFrame) -> DataFrame:
    """The ``code`` and ``error`` of every vector, and how well the codes serve its ``label``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not read.  Vectors
    that are null or hold a null, infinite or undefined component take no part.  The others must
    share one length, a multiple of ``PARTS``, and stay below about a million.  Codebooks start
    as the parts of the ``ENTRIES`` vectors of the smallest ids (of equal ids, the smallest
    vectors), or of all where there are fewer.  Repeated rows count, and return, each time.

    ``code`` has two hex digits for each part, ``label_error`` sums the errors of all vectors with
    the label (null is one, too) and ``codebooks_sha256`` is a checksum of all entries.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    # NaN is larger than any number.
    vectors = vectors.select("vec_id", "embedding", "label").where(finite & (F.size("embedding") > 0))
    trees = plant(vectors)
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).toArrow()
    if not first.num_rows:
        books = np.zeros((PARTS, 0, 0), dtype=np.int64)
    else:
        start = whole_numbers(first.column("embedding").combine_chunks())
        books = start.reshape(len(start), PARTS, -1).transpose(1, 0, 2).copy()
        for _ in range(ROUNDS):
            # One row for each component of the codebooks, whatever the number of vectors.
            moved = (trees.mapInArrow(partial(add_parts, books=books), "part bigint, entry bigint, place bigint, total bigint, n bigint")
                     .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
            part, entry, place, total, n = (moved.column(c).to_numpy() for c in moved.column_names)
            books = books.copy()
            books[part, entry, place] = total // n
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    coded = materialize(trees.mapInArrow(
        partial(encode, books=books),
        f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"), "codes")
    by_label = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    checksum = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    same = coded["label"].eqNullSafe(by_label["label"])
    return coded.join(by_label, same).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The codes of all ``embeddings``."""
    return compress(table(spark, folder, "embeddings"))
