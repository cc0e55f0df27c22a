"""Which change hashes a table may hold, told by a bitmap instead of its rows.

A hash sets one bit.  A record whose bit is unset is new for certain; one whose bit is set may
be stored, and only such records are looked up.  Two bytes for each stored row leave about one
new record in sixteen to be looked up in vain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.specs import LoadSpec
from tidemark.session import checkpoint_root

#: Bits of one bitmap, as Spark's bitmap functions build them, and bits for each hash.
BITS, BITS_EACH = 8 * 4096, 16
#: Bitmaps are built anew once this share of their bits is set.
FULL = 1 / 8
#: Hashes that are sent to all tasks rather than shuffled with the stored rows; 32 bytes each.
FEW = 100_000


def _bit(bitmaps: Column | int) -> Column:
    """The place of a row's ``md5_hash`` among the bits of so many bitmaps."""
    number = F.conv(F.substring("md5_hash", 1, 15), 16, 10).cast("bigint")
    return F.pmod(number, BITS * (F.lit(bitmaps) if isinstance(bitmaps, int) else bitmaps))


def hash_bitmaps(hashes: DataFrame, bitmaps: int) -> DataFrame:
    """The bits of all ``md5_hash`` values: ``number``, ``bits`` and how many ``bitmaps`` there can be."""
    bit = _bit(bitmaps)
    return (hashes.where("md5_hash is not null")
            .groupBy(F.floor(bit / BITS).cast("int").alias("number"))
            .agg(F.bitmap_construct_agg((bit % BITS).cast("int")).alias("bits"))
            .withColumn("bitmaps", F.lit(bitmaps)))


def table_bitmaps(table: DataFrame) -> DataFrame:
    """Bitmaps of a size that suits the table's rows."""
    return hash_bitmaps(table.select("md5_hash"), 1 + 2 * table.count() * BITS_EACH // BITS)


def with_hashes(known: DataFrame, table: DataFrame, hashes: DataFrame) -> DataFrame:
    """``known`` bitmaps after adding ``hashes``, or those of ``table`` where they have become too full.

    Hashes that rows no longer have stay in until then; that costs a look-up and no result.
    """
    used, bitmaps = known.agg(F.sum(F.bitmap_count("bits")), F.max("bitmaps")).first()
    if not bitmaps or used > FULL * bitmaps * BITS:
        return table_bitmaps(table)
    return (known.unionByName(hash_bitmaps(hashes.select("md5_hash"), bitmaps))
            .groupBy("number", "bitmaps").agg(F.bitmap_or_agg("bits").alias("bits")))


def possibly_stored(hashes: DataFrame, known: DataFrame) -> DataFrame:
    """Those of ``hashes`` (one ``md5_hash`` each) whose bit is set; every stored one is among them."""
    bitmaps = known.agg(F.max("bitmaps")).first()[0] or 1
    bit = _bit(bitmaps)
    within = F.col("_bit") % BITS
    byte = F.conv(F.hex(F.substring("bits", (F.floor(within / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (hashes.withColumn("_bit", bit).withColumn("number", F.floor(F.col("_bit") / BITS).cast("int"))
            .join(known.select("number", "bits"), "number")
            .where(F.getbit(byte, (within % 8).cast("int")) == 1).select("md5_hash"))


def rows_in_play(stored: DataFrame, records: DataFrame, spec: LoadSpec, known: DataFrame) -> tuple[DataFrame, bool]:
    """The stored rows that can decide which records are skipped, and whether any record is new.

    These are the rows of the records' keys and any others that hold one of their hashes.  The
    first are found by key, for which a bucketed table is not shuffled.  The others are looked for
    only where a record's hash is not that of its own stored row and has its bit set.
    """
    checkpoint_root(stored.sparkSession)
    keys = list(spec.key)
    own = stored.join(records.select(*keys), keys, "left_semi").select(*stored.columns).checkpoint()
    changed = (records.join(own.select(*keys, "md5_hash"), [*keys, "md5_hash"], "left_anti")
               .select("md5_hash").distinct().checkpoint())
    possible = possibly_stored(changed, known).checkpoint()
    n, found = possible.count(), own
    if n:
        others = stored.join(F.broadcast(possible) if n <= FEW else possible, "md5_hash", "left_semi")
        found = own.unionByName(others.join(own.select(*keys), keys, "left_anti").select(*stored.columns)).checkpoint()
    return found, not changed.join(found.select("md5_hash"), "md5_hash", "left_anti").isEmpty()
