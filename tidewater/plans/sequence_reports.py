"""Reports over ``sequence_lines``: runs of equal consecutive values per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.payloads import sequence_payload as payload
from tidewater.operators import sequences as Q
from tidewater.operators.relational import top_k
from tidewater.plans.tables import load
from tidewater.session import work_dir
from tidewater.sources.files import relative_path
from tidewater.sources.text import read_ordered_lines

SEQ = ["file_name"]


def sequence_lines(spark: SparkSession, root: str) -> DataFrame:
    """The sequence lines table."""
    return load(spark, root, "sequence_lines")


def sequence_count_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Runs of equal lines in each text file of a folder, written as a table.

    Returns ``file_name``, the path below ``folder``, and ``run_count``. Blank lines
    are left out; a file with no other lines has no runs.
    """
    every = read_ordered_lines(spark, folder, skip_blank=False).withColumn("file_name", relative_path(spark, "file_path", folder))
    counts = Q.count_runs(every.where(F.col("value") != ""), SEQ, "pos", "value", per_sequence=True, bucket="block")
    out = out or work_dir(spark, "sequence-counts")
    (every.select("file_name").distinct().join(counts, "file_name", "left")
          .select("file_name", F.coalesce("run_count", F.lit(0)).cast("bigint").alias("run_count"))
          .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def run_count(spark, root):
    """Runs of equal consecutive values over all files."""
    return Q.count_runs(sequence_lines(spark, root), SEQ, "line_no", "value")


def run_count_per_file(spark, root):
    """Runs of equal consecutive values per file."""
    return Q.count_runs(sequence_lines(spark, root), SEQ, "line_no", "value", per_sequence=True)


def _segments(spark, root):
    return Q.run_segments(sequence_lines(spark, root), SEQ, "line_no", "value")


def run_segments(spark, root):
    """One row per run: file, first and last line, value and length."""
    return _segments(spark, root).select("file_name", F.col("start").alias("start_line"),
                                         F.col("end").alias("end_line"), "value", "run_length")


def run_length_stats(spark, root):
    """Per value: runs, longest run and lines."""
    return (_segments(spark, root).groupBy("value")
            .agg(F.count("*").alias("n_runs"), F.max("run_length").alias("longest_run"),
                 F.sum("run_length").alias("n_lines")))


def longest_runs(spark, root, k: int = 100):
    """The ``k`` longest runs with their rank, file, start line and value."""
    segs = _segments(spark, root)
    top = top_k(segs, k, [F.col("run_length").desc(), F.col("file_name").asc(),
                          F.col("start").asc()])
    return top.select("rank", "file_name", F.col("start").alias("start_line"), "value",
                      "run_length")


def run_transitions(spark, root):
    """How often a run of one value is directly followed by a run of another."""
    return Q.transitions(sequence_lines(spark, root), SEQ, "line_no", "value")


def sequence_payload(spark, root):
    """'value-<line number>' for every line."""
    return sequence_lines(spark, root).select("file_name", "line_no",
                                              payload("line_no").alias("value"))


# Check SQL (DuckDB dialect): a global window per file marks run starts.
_STARTS = ("(SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w "
           "AS is_start FROM sequence_lines WINDOW w AS (PARTITION BY file_name ORDER BY line_no))")
_SEGMENTS = (
    "(SELECT file_name, min(line_no) AS start_line, max(line_no) AS end_line, any_value(value) "
    "AS value, count(*) AS run_length FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY "
    f"file_name ORDER BY line_no) AS grp FROM {_STARTS}) GROUP BY file_name, grp)")
RUN_COUNT_SQL = f"SELECT count(*) FILTER (WHERE is_start) AS run_count FROM {_STARTS}"
RUN_COUNT_PER_FILE_SQL = (f"SELECT file_name, count(*) FILTER (WHERE is_start) AS run_count "
                          f"FROM {_STARTS} GROUP BY 1")
RUN_SEGMENTS_SQL = f"SELECT * FROM {_SEGMENTS}"
RUN_LENGTH_STATS_SQL = ("SELECT value, count(*) AS n_runs, max(run_length) AS longest_run, "
                        f"sum(run_length) AS n_lines FROM {_SEGMENTS} GROUP BY 1")
LONGEST_RUNS_SQL = (
    "SELECT row_number() OVER (ORDER BY run_length DESC, file_name, start_line)::INT AS rank, "
    f"file_name, start_line, value, run_length FROM {_SEGMENTS} "
    "ORDER BY run_length DESC, file_name, start_line LIMIT 100")
RUN_TRANSITIONS_SQL = (
    "SELECT prev AS from_value, value AS to_value, count(*) AS n_transitions FROM ("
    "SELECT *, lag(value) OVER w AS prev FROM sequence_lines "
    "WINDOW w AS (PARTITION BY file_name ORDER BY line_no) QUALIFY row_number() OVER w > 1 "
    "AND value IS DISTINCT FROM lag(value) OVER w) GROUP BY 1, 2")
SEQUENCE_PAYLOAD_SQL = "SELECT file_name, line_no, 'value-' || line_no AS value FROM sequence_lines"
