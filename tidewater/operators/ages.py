"""Passengers' ages, estimated from the ages of passengers like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.passengers import distinct_passengers, title

# From the most telling field to the least: an estimate uses as many as it can.
FIELDS = ["title", "with_parents_or_children", "class"]
LEAST_MEMBERS = 30

# Training passengers per age, for every group of the first 0 to 3 fields.
AGES_SQL = f"""
SELECT {", ".join(FIELDS)}, {len(FIELDS)} - bit_count(grouping_id()) AS depth, Age, count(*) AS n
FROM {{known}} GROUP BY Age, ROLLUP({", ".join(FIELDS)})"""


def described(df: DataFrame) -> DataFrame:
    """Each passenger once: PassengerId, Age, ``holdout`` and the fields that tell the
    age. The holdout is every fifth id among the known ages."""
    rows = distinct_passengers(df, ["Name", "Age", "Parch", "Pclass"])
    return rows.select("PassengerId", "Age", (F.col("Age").isNotNull() & (F.col("PassengerId") % 5 == 0)).alias("holdout"),
                       F.lower(F.trim(title("Name"))).alias("title"), F.coalesce(F.col("Parch") > 0, F.lit(False)).alias("with_parents_or_children"),
                       F.coalesce("Pclass", F.lit(0)).alias("class"))


def group_medians(known: DataFrame, least: int = LEAST_MEMBERS) -> DataFrame:
    """The median age of every group with at least ``least`` members, and of all.

    Ages are whole or half years, or parts of a baby's first year: passengers are
    counted per age, so that the medians are exact and come from small tables.
    """
    counts = known.sparkSession.sql(AGES_SQL, known=known)
    group = Window.partitionBy("depth", *FIELDS)
    counts = counts.withColumns({"until": F.sum("n").over(group.orderBy("Age")), "members": F.sum("n").over(group)})
    middle = counts.where((F.col("until") * 2 >= F.col("members")) & ((F.col("members") >= least) | (F.col("depth") == 0)))
    return middle.groupBy("depth", *FIELDS).agg(F.min("Age").alias("median"))


def age_estimates(df: DataFrame, least: int = LEAST_MEMBERS) -> DataFrame:
    """(PassengerId, holdout, estimated_age, Age, median_age) of passengers without an
    age and of the holdout, whose ages no estimate learns from.

    The estimate is the median age of training passengers with the same title, the same
    kind of company and the same class, or, while those are fewer than ``least``, of a
    wider group. The median gives the least absolute error that one number for a group can
    give. Estimates are whole numbers plus 0.5. ``median_age`` is that of all training passengers.
    """
    rows = described(df)
    medians = group_medians(rows.where(F.col("Age").isNotNull() & ~F.col("holdout")), least)
    found = rows.where(F.col("Age").isNull() | F.col("holdout"))
    for depth in range(len(FIELDS), -1, -1):
        here = medians.where(F.col("depth") == depth).select(*FIELDS[:depth], F.col("median").alias(f"median_{depth}"))
        found = found.join(here, FIELDS[:depth], "left") if depth else found.join(here, F.lit(True), "left")
    best = F.coalesce(*[f"median_{d}" for d in range(len(FIELDS), -1, -1)], F.lit(0.0))
    return found.select("PassengerId", "holdout", (F.floor(best) + 0.5).cast("double").alias("estimated_age"), "Age", F.col("median_0").alias("median_age"))


def age_errors(estimates: DataFrame) -> DataFrame:
    """One row: the holdout's passengers, the mean absolute error of the estimates, and
    of giving everyone the median age."""
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("Age")))
    return estimates.where("holdout").agg(F.count("*").alias("n_holdout"), off("estimated_age").alias("error"), off("median_age").alias("median_error"))
