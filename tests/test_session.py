"""Shared work folders and lineage cuts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, cut_lineage, work_dir


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_cut_lineage_keeps_rows_and_shortens_the_plan(spark):
    df = spark.range(100).withColumn("y", F.col("id") * 2)
    for _ in range(5):
        df = df.withColumn("y", F.col("y") + 1)
    cut = cut_lineage(df)
    assert sorted(cut.collect()) == sorted(df.collect())
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()
