"""Rows on their way to Python functions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm.common import small_batches


def test_long_texts_reach_python_in_small_batches(spark):
    texts = spark.range(8000, numPartitions=1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    held = small_batches(texts).mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"rows": [b.num_rows], "size": [b.nbytes]}) for b in batches),
        "rows bigint, size bigint")
    rows, most = held.agg(F.sum("rows"), F.max("size")).first()
    assert rows == 8000
    assert most < 8 << 20
