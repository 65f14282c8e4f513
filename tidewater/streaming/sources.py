"""Streaming sources.

Consumed topic records arrive either from Kafka (``KafkaTopics.read_stream``)
or as files dropped into a folder on a shared file system, one record per
row with the layout of ``tidewater.sources.topics.RECORD_SCHEMA``. A file
source needs a fixed schema; each new file is read exactly once and the
checkpoint remembers which files were read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.files import file_name_below
from tidewater.sources.topics import RECORD_SCHEMA

MANIFEST_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Run streams over many small files in here: their new files are then looked up in
    at most four tasks a core. By default every file has a task of its own, and a
    stream that restarts looks up the files of its last batch once more."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def read_file_stream(spark: SparkSession, path: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """New files under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_record_stream(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumed records as a stream, optionally only the subscribed ``topics``;
    key and value are strings."""
    df = read_file_stream(spark, path, RECORD_SCHEMA, max_files_per_trigger)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of new text files anywhere below ``folder`` as a stream: ``file_name``
    (the file's path below the folder), ``block`` (where the part of the file starts that
    the line was read with) and ``value``. Only a line feed ends a line. As elsewhere in
    Spark, files and folders whose names start with '.' or '_' are skipped."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(file_name_below(spark, "_metadata.file_path", folder).alias("file_name"),
                                      F.col("_metadata.file_block_start").alias("block"), "value")
