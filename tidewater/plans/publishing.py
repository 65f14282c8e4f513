"""Publishing jobs: text sinks, CSV export and topic producers.

Topics go through a transport (:mod:`tidewater.sources.topics`). By default
a folder transport under the shared checkpoint folder is used; pass a
``KafkaTopics`` to publish to a Kafka cluster instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.payloads import sequence_payload, timestamp_payload
from tidewater.operators.messages import CLOCK_TOPICS
from tidewater.plans.tables import load
from tidewater.session import work_dir
from tidewater.sources.csv_text import read_csv, write_csv
from tidewater.sources.text import read_lines, write_lines
from tidewater.sources.topics import FolderTopics, as_messages, fan_out

PASSENGER_SCHEMA = ("PassengerId bigint, Survived int, Pclass int, Name string, Sex string, "
                    "Age double, SibSp int, Parch int, Ticket string, Fare double, "
                    "Cabin string, Embarked string")


def _topics(spark, transport):
    return transport if transport is not None else FolderTopics(spark, work_dir(spark, "topics"))


def line_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Names of female passengers written as text lines and read back."""
    out = out or work_dir(spark, "line_sink")
    women = load(spark, root, "passengers").where(F.col("Sex") == "female")
    write_lines(women, "Name", out)
    return read_lines(spark, out)


def passenger_csv_export(spark, root, out: str | None = None) -> DataFrame:
    """Passengers written as CSV with a header, read back with their types."""
    out = out or work_dir(spark, "passenger_csv")
    write_csv(load(spark, root, "passengers"), out)
    return read_csv(spark, out, schema=PASSENGER_SCHEMA).drop("file_name")


def topic_publish(spark, root, transport=None, topic: str = "passenger.names") -> DataFrame:
    """Every passenger Name as a message with a null key; the topic read back."""
    t = _topics(spark, transport)
    t.publish(as_messages(load(spark, root, "passengers"), "Name", topic=topic))
    return t.read([topic])


def topic_producer_job(spark, root, transport=None, topic: str = "passenger.ids") -> DataFrame:
    """One 'value-<PassengerId>' message per passenger row; the topic read back."""
    t = _topics(spark, transport)
    msgs = as_messages(load(spark, root, "passengers"), sequence_payload("PassengerId"),
                       topic=topic)
    t.publish(msgs)
    return t.read([topic])


def topic_fanout(spark, root, transport=None, source_topic: str = "ingest.seq",
                 targets=("mirror.a", "mirror.b")) -> DataFrame:
    """Every record of ``source_topic`` sent to both ``targets`` in one write."""
    t = _topics(spark, transport)
    rows = load(spark, root, "topic_messages").where(F.col("topic") == source_topic)
    t.publish(fan_out(as_messages(rows, "value", topic=source_topic), targets))
    return t.read(list(targets))


def bulk_producer_job(spark, root, transport=None, targets=("bulk.3", "bulk.4")) -> DataFrame:
    """Each clock record stamped 'value-<epoch ms>' and sent to both targets;
    every task writes its share to both topics in parallel, and the job's
    commit flushes the whole load."""
    t = _topics(spark, transport)
    rows = load(spark, root, "topic_messages").where(F.col("topic").isin(CLOCK_TOPICS))
    t.publish(fan_out(as_messages(rows, timestamp_payload("ts"), topic="clock"), targets))
    return t.read(list(targets))


# Check SQL (DuckDB dialect) for what each job reads back.
LINE_SINK_SQL = "SELECT Name AS value FROM passengers WHERE Sex = 'female'"
PASSENGER_CSV_EXPORT_SQL = "SELECT * FROM passengers"
TOPIC_PUBLISH_SQL = ("SELECT 'passenger.names' AS topic, NULL::VARCHAR AS key, Name AS value "
                     "FROM passengers")
TOPIC_PRODUCER_JOB_SQL = ("SELECT 'passenger.ids' AS topic, NULL::VARCHAR AS key, "
                          "'value-' || PassengerId AS value FROM passengers")
TOPIC_FANOUT_SQL = ("SELECT t.topic, NULL::VARCHAR AS key, m.value FROM topic_messages m, "
                    "(VALUES ('mirror.a'), ('mirror.b')) t(topic) WHERE m.topic = 'ingest.seq'")
BULK_PRODUCER_JOB_SQL = (
    "SELECT t.topic, NULL::VARCHAR AS key, 'value-' || (epoch_us(m.ts) // 1000) AS value "
    "FROM topic_messages m, (VALUES ('bulk.3'), ('bulk.4')) t(topic) "
    "WHERE m.topic IN ('ingest.clock-a', 'ingest.clock-b')")
