"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.session import fresh_path


#: The folders that ``materialize`` wrote in this run, by the DataFrame that reads each.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def row_key() -> Column:
    """Tells the rows of ``documents`` apart, also where ``doc_id`` is null or repeated."""
    return F.xxhash64("doc_id", "text")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never repeats the work behind them.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    schema = df.schema
    df.write.parquet(path)
    written = spark.read.schema(schema).parquet(path)
    _WRITTEN[written] = path
    return written


def discard(*steps: DataFrame) -> None:
    """Frees the disk space of results of ``materialize`` that nothing reads any more."""
    for step in steps:
        path = _WRITTEN.pop(step)
        context = step.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def spread(df: DataFrame) -> DataFrame:
    """Few but costly rows over as many tasks as a shuffle has, however small they are."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose rows reach Python functions a few MB at a time, however long their texts are.

    An executor holds each batch in its JVM and in its Python worker, once for every core.  A
    limit that the session has chosen itself stays.
    """
    conf, limit = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(limit, None) is None:
        conf.set(limit, "4m")
    return df


def measure_texts(df: DataFrame, column: str, start: Callable[[], Callable[[list], dict]],
                  added: str, keep: bool = False) -> DataFrame:
    """Replace a text column by what a Python function finds in each whole text.

    ``start`` runs once per task and returns the function, which takes a list of
    texts (``None`` for null) and returns the ``added`` columns (a DDL string) as
    lists.  All other columns pass through unchanged.  Rows reach the function in
    slices of bounded size, so that one batch of very long texts stays small.  With
    ``keep``, the text stays as well.
    """
    schema = T.StructType([f for f in df.schema if keep or f.name != column]
                          + T.StructType.fromDDL(added).fields)
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = measure(part.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[f.name], f.type) if f.name in found
                     else part.column(f.name).cast(f.type) for f in types], schema=types)

    return small_batches(df).mapInArrow(run, schema)


def ascii_words(letters: str) -> bytes:
    """A table for ``bytes.translate`` that turns all ASCII characters but ``letters`` into spaces.

    A letter is kept in either case, whichever ``letters`` has, and A-Z become lower case.  The
    bytes of other characters stay, so they belong to words.
    """
    kept = letters.lower()
    return bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).lower() in kept else 32 for b in range(256))


def word_lists(text: bytes, letters: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists that cover about ``size`` bytes each.

    ``letters`` comes from ``ascii_words``.
    """
    start = 0
    while start < len(text):
        # A piece ends before a character that no word holds.
        end = start + size
        while end < len(text) and letters[text[end]] != 32:
            end += 1
        yield text[start:end].translate(letters).split()
        start = end
