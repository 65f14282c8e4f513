"""Hourly temperatures and failures from a stream of telemetry payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.messages import RECORD_KEY
from tidewater.sources.json_text import is_number, json_type, parse_json_object, repeated_keys
from tidewater.streaming.jobs import TWO_SECONDS, start_append
from tidewater.streaming.keyed_tables import MERGE_ROWS, add_changes, create_table, read_table

HOUR_MICROS = 3_600_000_000


def utc_hour(ts: str) -> Column:
    """The start of an instant's UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)).cast("long") * HOUR_MICROS)


def readings(records: DataFrame) -> DataFrame:
    """Records with ``temp`` and ``ok`` from payloads such as ``{"temp": 17.5, "ok": true}``;
    both are null unless the payload is a JSON object with a number and a boolean."""
    parsed = records.withColumn("_json", parse_json_object("value"))
    usable = is_number("_json", "$.temp") & (json_type("_json", "$.ok") == "BOOLEAN")
    return parsed.withColumns({
        "temp": F.when(usable, F.try_variant_get("_json", "$.temp", "double")),
        "ok": F.when(usable, F.try_variant_get("_json", "$.ok", "boolean"))}).drop("_json")


def start_hourly_readings(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, merge_rows: int = MERGE_ROWS) -> StreamingQuery:
    """Keep figures per UTC hour of the readings' own time in the table ``out``.

    No reading is too late for its hour. Redelivered records count once: the keys of
    all records stay in the stream's state, as do the sums of each hour. Read the table with
    :func:`read_hourly_readings`.
    """
    spark = records.sparkSession
    with repeated_keys(spark):  # the stream keeps the setting that it starts with
        found = readings(records.dropDuplicates(RECORD_KEY)).where(F.col("ok").isNotNull())
        hours = found.groupBy(utc_hour("ts").alias("hour")).agg(
            F.count("*").alias("n_readings"), F.count_if(~F.col("ok")).alias("n_failed"),
            F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"), F.avg("temp").alias("avg_temp"))
        create_table(spark, out, hours.withColumn("version", F.lit(0).cast("long")).schema)

        def write(batch: DataFrame, batch_id: int) -> None:
            add_changes(batch.withColumn("version", F.lit(batch_id).cast("long")), out, batch_id, ["hour"], "version", merge_rows)

        return (hours.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or TWO_SECONDS)).start())


def read_hourly_readings(spark: SparkSession, out: str) -> DataFrame:
    """(hour, n_readings, n_failed, min_temp, max_temp, avg_temp)."""
    return read_table(spark, out, ["hour"], "version").drop("version")


def start_unreadable(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record whose payload is no reading to the table ``out``, once.
    Records without a value are no payloads."""
    with repeated_keys(records.sparkSession):
        bad = readings(records.where(F.col("value").isNotNull())).where(F.col("ok").isNull()).drop("temp", "ok")
        return start_append(bad.dropDuplicates(RECORD_KEY), out, checkpoint, trigger)
