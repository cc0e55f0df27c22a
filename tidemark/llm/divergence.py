"""How much the sources of each language differ in their words.

An audit of a corpus before it is mixed: which sources of a language are written unlike
which others, and which words set a source apart from its language.  A group is a
language and a source; its count matrix has one row for each group and one column for
each word that enough documents of the language use.

Most of that matrix is zero.  Columns are dealt out in blocks of at most some thousand
words, and the matrix of a block is read as a quadtree that halves both sides at each
step.  Two groups are compared by going down both of their trees at once, only where one of
them has a count.  Everything else is a word that neither group uses; such words all
have one price, so they cost a single multiplication.

All numbers are integers and exact for up to 9 * 10**15 words a language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import ascii_words, materialize, table, word_lists

#: A word is a run of letters A-Z, of either case, and characters beyond ASCII.
LETTERS = ascii_words("abcdefghijklmnopqrstuvwxyz")
#: Shares are counted in units of one part in ``SCALE``.
SCALE = 1_000_000_000
#: Different words that a task adds up before it sends them on.
HELD = 300_000
#: Words of a block on average, and groups of a band: together they bound the matrix of a task.
BLOCK, BAND = 4096, 64
#: Places of a matrix that are compared in one go.
PLACES = 1 << 21


def count_words(documents: DataFrame) -> DataFrame:
    """How often each group has each word, and in how many documents (``lang``, ``source``,
    ``term``, ``n``, ``docs``).

    Each group also has a row whose term is null.  Tasks add up their own documents first.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()),
                        ("n", pa.int64()), ("docs", pa.int64())])

    def send(group: tuple[str, str], uses: Counter, docs: Counter) -> pa.RecordBatch:
        terms = [None, *uses]
        return pa.RecordBatch.from_pydict(
            {"lang": [group[0]] * len(terms), "source": [group[1]] * len(terms), "term": terms,
             "n": [0, *uses.values()], "docs": [0, *map(docs.__getitem__, uses)]}, schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in batches:
            groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            for group, text in zip(groups, batch.column("text")):
                uses, docs = found[group]
                held -= len(uses)
                own = set()
                for words in word_lists(text.as_py(), LETTERS):
                    uses.update(words)
                    own.update(words)
                docs.update(own)
                held += len(uses)
                if held > HELD:
                    yield from (send(g, *counts) for g, counts in found.items())
                    found.clear()
                    held = 0
        yield from (send(g, *counts) for g, counts in found.items())

    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return (texts.mapInArrow(count, "lang string, source string, term binary, n bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("term", F.col("term").cast("string")))


def share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a word in a group, as ``shares`` computes it."""
    return F.expr(f"1 + ({SCALE}BD * ({count} + 1)) div ({total} + {terms})")


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / (total + terms)), by long division in three digits of 1000."""
    whole = np.maximum(total + terms, 1)
    out, rest = np.divmod(counts + 1, whole)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digit
    return out + 1


def quadrants(held: np.ndarray, side: int) -> list[np.ndarray]:
    """A quadtree over a matrix: from squares of ``side`` down to single cells, whether any
    cell inside is set.  Missing rows and columns are empty."""
    rows, columns = held.shape
    level = np.zeros((side, -(-columns // side) * side), dtype=bool)
    level[:rows, :columns] = held
    levels = [level]
    while len(levels[-1]) > 1:
        x = levels[-1]
        levels.append(x[::2, ::2] | x[1::2, ::2] | x[::2, 1::2] | x[1::2, 1::2])
    return levels[::-1]


def occupied(one: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every (row of ``one``, row of ``other``, column) where at least one of the two is not zero."""
    side = 1 << (max(len(one), len(other)) - 1).bit_length()
    left, right = quadrants(one > 0, side), quadrants(other > 0, side)
    squares = left[0].shape[1]
    step = max(1, PLACES // side ** 3)
    halves = np.array([[(k >> 2) & 1, (k >> 1) & 1, k & 1] for k in range(8)])
    for first in range(0, squares, step):
        column = np.arange(first, min(first + step, squares))
        at = np.stack([np.zeros_like(column), np.zeros_like(column), column], axis=1)
        for depth, (a, b) in enumerate(zip(left, right)):
            if depth:
                at = (2 * at[:, None, :] + halves).reshape(-1, 3)
            at = at[a[at[:, 0], at[:, 2]] | b[at[:, 1], at[:, 2]]]
        at = at[(at[:, 0] < len(one)) & (at[:, 1] < len(other))]
        yield at[:, 0], at[:, 1], at[:, 2]


def divergence(one: np.ndarray, other: np.ndarray, totals: tuple[np.ndarray, np.ndarray], terms: int,
               whole: bool) -> np.ndarray:
    """What a block of words adds to the distance of each row of ``one`` from each row of ``other``.

    A word that neither uses costs what the first shares say.  With ``whole``, that price is
    charged for all ``terms`` words of the language; the words in use then add the difference.
    """
    def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    zero = [shares(np.zeros_like(t), t, terms) for t in totals]
    unused = price(zero[0][:, None], zero[1][None, :])
    out = unused * (terms if whole else 0)
    p, q = (shares(m, t[:, None], terms) for m, t in zip((one, other), totals))
    for i, j, c in occupied(one, other):
        np.add.at(out.reshape(-1), i * len(other) + j, price(p[i, c], q[j, c]) - unused[i, j])
    return out


def compare_block(cells: pa.Table, band: int) -> pa.Table:
    """Distances between the groups of one or two bands of ``band`` rows, over the words of one block.

    Rows without a term name the groups (``row``, ``source``, ``n``: their words in all);
    the others are counts.
    """
    is_group = pc.is_null(cells.column("term"))
    groups, counts = cells.filter(is_group).sort_by("row"), cells.filter(pc.invert(is_group))
    rows = groups.column("row").to_numpy()
    term = counts.column("term").combine_chunks().dictionary_encode()
    matrix = np.zeros((len(rows), max(1, len(term.dictionary))), dtype=np.int64)
    matrix[np.searchsorted(rows, counts.column("row").to_numpy()), term.indices.to_numpy()] = counts.column("n").to_numpy()
    x, y, block, terms = (groups.column(c)[0].as_py() for c in ("x", "y", "block", "terms"))
    names, totals = np.array(groups.column("source").to_pylist(), dtype=object), groups.column("n").to_numpy()
    bands = [np.flatnonzero(rows // band == k) for k in (x, y)]
    found = []
    for a, b in [bands] if x == y else [bands, bands[::-1]]:
        value = divergence(matrix[a], matrix[b], (totals[a], totals[b]), terms, whole=block == 0)
        i, j = np.nonzero(a[:, None] != b[None, :])
        found.append((names[a[i]], names[b[j]], value[i, j]))
    source, item, value = (np.concatenate(part) for part in zip(*found))
    return pa.table({"lang": pa.array([groups.column("lang")[0].as_py()] * len(value), pa.string()),
                     "source": pa.array(source, pa.string()), "item": pa.array(item, pa.string()),
                     "value": pa.array(value, pa.int64())})


def group_distances(counts: DataFrame, groups: DataFrame, block: int, band: int) -> DataFrame:
    """``value`` for each ordered pair of sources of a language (``lang``, ``source``, ``item``).

    A task holds one block of words and at most two bands of groups, whatever the size of a
    language.
    """
    order = Window.partitionBy("lang").orderBy("source")
    numbered = (groups.withColumn("row", F.row_number().over(order) - 1)
                .withColumn("blocks", F.expr(f"int(terms div {block}) + 1")))
    last = numbered.groupBy("lang").agg(F.expr(f"int(max(row) div {band})").alias("last"))
    numbered = materialize(numbered.join(last, "lang"), "groups")
    heads = numbered.select("*", F.lit(None).cast("string").alias("term"), F.col("total").alias("n"),
                            F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    cells = counts.join(numbered, ["lang", "source"]).withColumn(
        "block", F.expr("int(pmod(xxhash64(term), blocks))"))
    columns = ["lang", "source", "row", "last", "terms", "term", "n", "block"]
    own = F.expr(f"int(row div {band})")
    dealt = heads.select(columns).unionByName(cells.select(columns)).select(
        "*", F.explode(F.expr("sequence(0, last)")).alias("other")).select(
        *columns, F.least(own, "other").alias("x"), F.greatest(own, "other").alias("y"))
    return (dealt.groupBy("lang", "block", "x", "y")
            .applyInArrow(lambda cells: compare_block(cells, band), "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(documents: DataFrame, least_documents: int = 3, top: int = 200,
                      block: int = BLOCK, band: int = BAND) -> DataFrame:
    """Each source's distance from the other sources of its language, and the words it uses most.

    A word counts where at least ``least_documents`` documents of the language have it.  With
    ``p`` for the smoothed share of a word in the source and ``q`` for that in what it is
    compared with, a word adds ``(p - q)**2 / q``.  Rows of part ``pair`` hold the sum over all
    words for each other source (``item``); rows of part ``term`` the ``top`` words more common
    in the source than in its language.  ``rank`` orders both by ``value``.  ``block`` and
    ``band`` bound the words and sources that a task compares; they don't change the result.

    A null text, language or source counts as empty; a source without words is compared all
    the same, and a language without common words has distances of 0.  Repeated rows count each
    time.  Other columns are not read.
    """
    counts = materialize(count_words(documents), "words")
    common = materialize(
        counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("used"))
        .where(F.col("docs") >= least_documents).select("lang", "term", "used"), "common-words")
    kept = materialize(counts.join(common, ["lang", "term"])
                       .select("lang", "source", "term", "n", "used"), "word-counts")
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = common.groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("used").alias("all_used"))
    groups = materialize(
        counts.where("term is null").select("lang", "source").join(used, ["lang", "source"], "left")
        .join(languages, "lang", "left").na.fill(0, ["total", "terms", "all_used"]), "sources")
    words = (kept.join(groups, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     share("n", "total", "terms").alias("p"), share("used", "all_used", "terms").alias("q"))
             .where("p > q").select("lang", "source", "part", "item", F.expr("((p - q) * (p - q)) div q").alias("value")))
    pairs = group_distances(kept, groups, block, band).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(words.withColumn("rank", order).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all ``documents``."""
    return source_divergence(table(spark, folder, "documents"))
