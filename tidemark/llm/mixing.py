"""Mixing documents to target weights under a token budget.

The corpus is a tree: forms of text, languages within a form, sources within a
language.  The token budget flows down from the root in proportion to the weights.
A node never gets more than its documents can give in ``max_epochs`` readings; what
it cannot use goes to its siblings first, and only a shortage of all siblings
reaches the level above.  Each source then gives whole epochs and, from one more
epoch in seeded order, the longest run of documents that fits its budget.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import materialize, table

LEVELS = ("form", "language", "origin")
#: Target weights of the nodes at each level; a node not named here weighs 1.
WEIGHTS = ({"note": 1.0, "article": 6.0, "book": 3.0}, {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}, {})
#: The budget as a share of all tokens, and how often a document may be read.
SHARE, MAX_EPOCHS = 0.6, 2
#: Bits of the seeded order by which a source's documents are first counted in ranges.
RANGES = 12


def tokens() -> Column:
    """The size of ``text``: words and runs of other signs; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+")), F.lit(0)).cast("bigint")


def leaf() -> list[Column]:
    """Where a document hangs in the tree; missing values are nodes named by an empty string."""
    length = F.coalesce(F.length("text"), F.lit(0))
    form = F.when(length < 1000, "note").when(length < 20_000, "article").otherwise("book")
    return [form.alias("form"), F.coalesce("lang", F.lit("")).alias("language"),
            F.coalesce("source", F.lit("")).alias("origin")]


def _share_out(nodes: DataFrame, parent: list[str], weights: dict[str, float], name: str) -> DataFrame:
    """Splits each parent's ``budget`` among its children, none of which can pass its ``capacity``.

    Taken by rising capacity per weight, children are full as long as an equal share by
    weight of what is left exceeds them; the others divide the remainder by weight.
    """
    weight = F.lit(1.0)
    for node, value in weights.items():
        weight = F.when(F.col(name) == node, value).otherwise(weight)
    nodes = nodes.withColumn("weight", weight).withColumn("fill", F.col("capacity") / F.col("weight"))
    order = Window.partitionBy(*parent).orderBy("fill", name)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    nodes = nodes.withColumn("full", F.col("fill") * F.sum("weight").over(after) <= left)
    whole = Window.partitionBy(*parent)
    used = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(whole), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    given = F.when(F.col("full"), F.col("capacity").cast("double")).otherwise(
        (F.col("budget") - used) * F.col("weight") / open_weight)
    return nodes.withColumn("budget", F.greatest(given, F.lit(0.0))).drop("weight", "fill", "full")


def leaf_budgets(sizes: DataFrame, share: float = SHARE, max_epochs: int = MAX_EPOCHS,
                 weights: tuple[dict[str, float], ...] = WEIGHTS) -> DataFrame:
    """The token ``budget`` of each leaf, from the leaves' total ``tokens``."""
    leaves = sizes.withColumn("root", F.lit(0)).withColumn("capacity", F.col("tokens") * max_epochs)
    budgets = leaves.groupBy("root").agg((F.sum("tokens") * min(share, float(max_epochs))).alias("budget"))
    for depth, name in enumerate(LEVELS):
        parent = ["root", *LEVELS[:depth]]
        nodes = leaves.groupBy(*parent, name).agg(F.sum("capacity").alias("capacity")).join(budgets, parent)
        budgets = _share_out(nodes, parent, weights[depth], name).select(*parent, name, "budget")
    return budgets.drop("root")


def _row(documents: DataFrame) -> Column:
    """Tells rows apart that differ in any column."""
    return F.xxhash64(*[F.to_json(F.struct(f.name)) if "map<" in f.dataType.simpleString() else F.col(f.name)
                        for f in documents.schema])


def _order(seed: int) -> Column:
    """A document's place in the order of the epoch that is read in part."""
    return F.xxhash64(F.lit(seed), F.col("epochs"), F.col("row"))


def reading_plan(sized: DataFrame, seed: int, budgets: DataFrame) -> DataFrame:
    """Per leaf its whole ``epochs`` and ``last``, the place up to which one more epoch is read.

    The documents of a leaf are first summed by ranges of the order, so only those in
    the range where the budget ends are sorted.  Equal rows share a place.  If the
    budget ends among them, that place is ``cut`` and ``copies`` of them still fit.
    """
    path = list(LEVELS)
    totals = sized.groupBy(*path).agg(F.sum("tokens").alias("total"))
    plan = totals.join(budgets, path).select(
        *path, F.coalesce(F.floor(F.col("budget") / F.nullif("total", F.lit(0))), F.lit(0)).alias("epochs"),
        "total", "budget").withColumn("rest", F.floor(F.col("budget") - F.col("epochs") * F.col("total")))
    placed = sized.join(plan, path).withColumn("place", _order(seed)).withColumn(
        "range", F.shiftright("place", 64 - RANGES))
    ranges = placed.groupBy(*path, "rest", "range").agg(F.sum("tokens").alias("n"), F.max("place").alias("end"))
    running = F.sum("n").over(Window.partitionBy(*path).orderBy("range"))
    ranges = materialize(ranges.withColumn("sum", running), "ranges")
    whole = ranges.where("sum <= rest").groupBy(*path).agg(F.max("end").alias("last"))
    edge = ranges.where("sum > rest and sum - n <= rest").select(
        *path, "range", (F.col("sum") - F.col("n")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy(*path).orderBy("place")) + F.col("before")
    places = (placed.join(edge, [*path, "range"]).groupBy(*path, "rest", "before", "place")
              .agg(F.sum("tokens").alias("n"), F.max("tokens").alias("each")).withColumn("sum", inside))
    fitting = F.floor((F.col("rest") - F.col("sum") + F.col("n")) / F.col("each"))
    first_over = (F.col("sum") > F.col("rest")) & (F.col("sum") - F.col("n") <= F.col("rest")) & (fitting > 0)
    partly = places.groupBy(*path).agg(
        F.max(F.when(F.col("sum") <= F.col("rest"), F.col("place"))).alias("more"),
        F.max(F.when(first_over, F.col("place"))).alias("cut"), F.max(F.when(first_over, fitting)).alias("copies"))
    return plan.join(whole, path, "left").join(partly, path, "left").select(
        *path, F.col("epochs").cast("bigint").alias("epochs"), F.greatest("last", "more").alias("last"), "cut", "copies")


def mix(documents: DataFrame, share: float = SHARE, max_epochs: int = MAX_EPOCHS,
        weights: tuple[dict[str, float], ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The chosen documents, once for each ``epoch`` (from 1) in which they are read.

    Adds ``form``, ``language``, ``origin`` and ``epoch`` to the columns of
    ``documents``, whose own columns of these names would be replaced.  Null and empty
    texts have no tokens; they are read with the epochs of their leaf.  Repeated rows
    are documents of their own: as many of them are read as the budget allows.
    """
    keyed = documents.select(F.struct(*[c for c in documents.columns if c not in (*LEVELS, "epoch")]).alias("document"),
                             *leaf(), _row(documents).alias("row"), tokens().alias("tokens"))
    sized = materialize(keyed.drop("document"), "sizes")
    sizes = sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    budgets = materialize(leaf_budgets(sizes, share, max_epochs, weights), "budgets")
    plan = materialize(reading_plan(sized, seed, budgets), "reading")
    keyed = keyed.drop("tokens")
    once_more = F.coalesce((_order(seed) <= F.col("last")).cast("int"), F.lit(0))
    plain = keyed.join(plan, list(LEVELS)).where(~_order(seed).eqNullSafe(F.col("cut"))).select(
        "document", *LEVELS, (F.col("epochs") + once_more).alias("times"))
    # Equal rows at the end of a budget are counted and then told apart by number only.
    equal = keyed.join(plan.where("cut is not null"), list(LEVELS)).where(_order(seed) == F.col("cut")).groupBy(
        *LEVELS, "epochs", "copies").agg(F.first("document").alias("document"), F.count(F.lit(1)).alias("n"))
    numbered = equal.withColumn("number", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n")))).select(
        "document", *LEVELS, (F.col("epochs") + (F.col("number") <= F.col("copies")).cast("int")).alias("times"))
    return (plain.unionByName(numbered).where("times > 0")
            .select("document", *LEVELS, F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("epoch"))
            .select("document.*", *LEVELS, "epoch"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows of ``documents`` are read in which epoch, with their leaf and tokens."""
    return mix(table(spark, folder, "documents")).select("doc_id", *LEVELS, "epoch", tokens().alias("tokens"))
