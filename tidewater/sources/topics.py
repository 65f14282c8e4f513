"""Topic transport: publish rows as messages and read topics back.

Two transports share one record layout (``topic``, ``key``, ``value`` as
strings, plus ``partition``, ``offset`` and ``ts`` on consumed records):

* :class:`FolderTopics` keeps each topic as a Parquet folder partition
  (``topic=<name>``) under a root on a shared file system. Every Spark task
  writes its own part of a publish, and the job commit makes the whole
  publish visible at once, so a finished publish is flushed.
* :class:`KafkaTopics` uses Spark's Kafka source and sink. It needs the
  ``spark-sql-kafka`` connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Layout of a consumed record.
RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

MESSAGE_COLUMNS = ["topic", "key", "value"]
MESSAGE_SCHEMA = "key string, value string, topic string"


def as_messages(df: DataFrame, value, key=None, topic: str | None = None) -> DataFrame:
    """Project rows to messages: ``topic``, ``key`` and ``value`` as strings.

    ``key`` None gives null keys. ``topic`` None keeps a ``topic`` column of ``df``.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    key_col = F.lit(None).cast("string") if key is None else (
        F.col(key) if isinstance(key, str) else key)
    topic_col = F.lit(topic) if topic is not None else F.col("topic")
    return df.select(topic_col.cast("string").alias("topic"),
                     key_col.cast("string").alias("key"),
                     value_col.cast("string").alias("value"))


def fan_out(messages: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Send every message to each of ``topics``: one copy per topic."""
    topics = list(topics)
    return (messages.drop("topic")
            .withColumn("topic", F.explode(F.array(*[F.lit(t) for t in topics])))
            .select(*MESSAGE_COLUMNS))


class FolderTopics:
    """Topics kept as Parquet partitions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, messages: DataFrame) -> None:
        """Append messages (``topic``, ``key``, ``value``) to their topics."""
        (messages.select(*MESSAGE_COLUMNS)
         .write.mode("append").partitionBy("topic").parquet(self.root))

    def read(self, topics: Iterable[str] | None = None) -> DataFrame:
        """Read topics back (all when ``topics`` is None); the topic filter
        prunes partitions, so other topics are not read."""
        df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.root)
        if topics is not None:
            df = df.where(F.col("topic").isin(list(topics)))
        return df.select(*MESSAGE_COLUMNS)


class KafkaTopics:
    """Topics on a Kafka cluster, through Spark's Kafka connector."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, **options):
        self.spark = spark
        self.servers = bootstrap_servers
        self.options = options

    def publish(self, messages: DataFrame) -> None:
        (messages.select(*MESSAGE_COLUMNS).write.format("kafka")
         .option("kafka.bootstrap.servers", self.servers).options(**self.options).save())

    def read(self, topics: Iterable[str]) -> DataFrame:
        df = (self.spark.read.format("kafka")
              .option("kafka.bootstrap.servers", self.servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest").options(**self.options).load())
        return decode_kafka(df).select(*MESSAGE_COLUMNS)

    def read_stream(self, topics: Iterable[str]) -> DataFrame:
        df = (self.spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", self.servers)
              .option("subscribe", ",".join(topics)).options(**self.options).load())
        return decode_kafka(df)


def decode_kafka(df: DataFrame) -> DataFrame:
    """Kafka rows to the record layout, key and value decoded as UTF-8 strings."""
    return df.select(F.col("topic"), F.col("partition"), F.col("offset"),
                     F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"),
                     F.col("timestamp").alias("ts"))
