"""Message topics as DataFrames with Kafka's columns.

A topic holds rows ``(topic, partition, offset, timestamp, key, value)``; keys
and values are bytes.  Messages that were landed in a table of all topics are read
and streamed where they lie: name that table as the store's ``archive``.  New
messages go to one of two stores:

* ``files``: a folder per topic of Parquet files with those columns, written
  by Spark and read as a batch or as a file stream (new files are new
  messages).  This is how topics are landed and replayed without a broker.
* ``kafka``: Spark's Kafka connector (``format("kafka")``); it needs the
  connector on the classpath and a ``kafka.bootstrap.servers`` option.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                "key binary, value binary")
TOPIC_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


@dataclass
class TopicStore:
    spark: SparkSession
    location: str = ""
    store: str = "files"
    options: dict[str, str] = field(default_factory=dict)
    archive: str = ""

    def folder(self, topic: str) -> str:
        return f"{self.location.rstrip('/')}/topic={topic}"

    def read(self, topic: str) -> DataFrame:
        """All messages currently stored in ``topic``, as a batch."""
        if self.store == "kafka":
            return (self.spark.read.format("kafka").options(**self.options)
                    .option("subscribe", topic).option("startingOffsets", "earliest")
                    .load().select(*TOPIC_COLUMNS))
        try:
            df = self.spark.read.schema(TOPIC_SCHEMA).parquet(self.folder(topic))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # An absent folder is an empty topic.
            df = self.spark.createDataFrame([], TOPIC_SCHEMA)
        if self.archive:
            earlier = self.spark.read.parquet(self.archive).filter(F.col("topic") == topic)
            df = earlier.select(*TOPIC_COLUMNS).unionByName(df.select(*TOPIC_COLUMNS))
        return df.select(*TOPIC_COLUMNS)

    def stream(self, *topics: str) -> DataFrame:
        """``topics`` as one stream starting at the earliest message."""
        if self.store == "kafka":
            return (self.spark.readStream.format("kafka").options(**self.options)
                    .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
                    .load().select(*TOPIC_COLUMNS))
        reader = self.spark.readStream.schema(TOPIC_SCHEMA)
        parts = [reader.parquet(self.folder(t)) for t in topics] if self.location else []
        if self.archive:
            # A stream's plain path must be a folder; a pattern also finds a table kept in one file.
            pattern = f"{self.archive[:-1]}[{self.archive[-1]}]"
            parts.append(reader.parquet(pattern).filter(F.col("topic").isin(*topics)))
        return reduce(DataFrame.unionByName, parts).select(*TOPIC_COLUMNS)

    def append(self, topic: str, messages: DataFrame, partitions: int | None = None) -> None:
        """Append messages (``key``, ``value`` and optional ``timestamp``) to ``topic``.

        Returns after every message is stored.  In the file store each message
        gets a partition and the next offsets of that partition.  Every partition
        of ``messages`` becomes one of the topic, unless ``partitions`` sets their number.
        """
        cols = messages.columns
        key = F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary")
        ts = F.col("timestamp") if "timestamp" in cols else F.current_timestamp()
        msgs = messages.select(key.alias("key"), F.col("value").cast("binary").alias("value"),
                               ts.alias("timestamp"))
        if self.store == "kafka":
            (msgs.select("key", "value").write.format("kafka").options(**self.options)
             .option("topic", topic).save())
            return
        start = self.read(topic).groupBy("partition").agg((F.max("offset") + 1).alias("_start"))
        if partitions is not None:
            msgs = msgs.repartition(partitions) if partitions > 1 else msgs.coalesce(1)
        spid = F.spark_partition_id()
        position = F.monotonically_increasing_id() - F.shiftleft(spid.cast("long"), 33)
        numbered = msgs.select("*", spid.alias("partition"), position.alias("_position"))
        out = numbered.join(start, "partition", "left").select(
            F.lit(topic).alias("topic"), "partition",
            (F.coalesce("_start", F.lit(0)) + F.col("_position")).alias("offset"), "timestamp", "key", "value")
        out.write.mode("append").parquet(self.folder(topic))
