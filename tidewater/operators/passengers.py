"""Passenger analytics: ports, families, fares and survival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.passengers import family_id, has_relatives, lower_key, normalized_sex
from tidewater.operators.relational import join_counted, one_row_per_key, top_k_per_group

FAMILY_KEY = ["Pclass", "has_relatives", "Ticket", "Embarked"]
_FAMILY_INPUTS = ["Pclass", "SibSp", "Parch", "Ticket", "Embarked"]


def distinct_passengers(df: DataFrame, columns=None) -> DataFrame:
    """One row per PassengerId (repeated rows of a passenger are identical).

    With ``columns``, only those (and the id) are kept before duplicates are
    dropped, so the scan reads just the columns a report needs: rows of one
    passenger are identical, so they stay identical on any subset.
    """
    if columns is not None:
        keep = ["PassengerId"] + [c for c in columns if c != "PassengerId"]
        df = df.select(*keep)
    return one_row_per_key(df, ["PassengerId"])


def with_family_key(df: DataFrame) -> DataFrame:
    return df.withColumn("has_relatives", has_relatives())


def count_by_port(df: DataFrame) -> DataFrame:
    """Passengers per lower-cased port; a null port is its own group.
    ``pass_count`` counts non-null ids; repeated rows count again."""
    return (df.groupBy(lower_key("Embarked").alias("port"))
              .agg(F.count("PassengerId").alias("pass_count")))


def count_by_port_class(df: DataFrame) -> DataFrame:
    """Distinct passengers per lower-cased port and class."""
    return (distinct_passengers(df, ["Embarked", "Pclass"])
            .groupBy(lower_key("Embarked").alias("port"), F.col("Pclass"))
            .agg(F.count("*").alias("pass_count")))


def family_members(df: DataFrame) -> DataFrame:
    """Passengers per (family_id, Name), highest family id first so relatives
    sit together; then Name ascending with nulls last."""
    return (df.groupBy(family_id().alias("family_id"), F.col("Name"))
              .agg(F.count("PassengerId").alias("family_count"))
              .orderBy(F.col("family_id").desc_nulls_last(), F.col("Name").asc_nulls_last()))


def family_sizes(df: DataFrame) -> DataFrame:
    """Passengers per family: (class, relatives flag, ticket, port), nulls as
    group values. Rows are counted as they are."""
    return (with_family_key(df).groupBy(*FAMILY_KEY)
            .agg(F.count("PassengerId").alias("family_size")))


def family_size_histogram(df: DataFrame) -> DataFrame:
    """Number of families and passengers for every family size (distinct passengers)."""
    sizes = family_sizes(distinct_passengers(df, _FAMILY_INPUTS))
    return (sizes.groupBy("family_size")
                 .agg(F.count("*").alias("n_families"),
                      F.sum("family_size").alias("n_passengers")))


def fare_revenue(df: DataFrame) -> DataFrame:
    """Tickets and revenue per lower-cased port and class.

    A fare is the price of a whole ticket and stands at each of its holders, so a
    ticket's equal fares within a group are one payment. Null fares add nothing.
    """
    port = lower_key("Embarked").alias("port")
    payments = df.select(port, "Pclass", "Ticket", "Fare").distinct()
    tickets = payments.groupBy("port", "Pclass", "Ticket").agg(F.sum("Fare").alias("paid"))
    return tickets.groupBy("port", "Pclass").agg(F.count("Ticket").alias("n_tickets"), F.sum("paid").alias("revenue"))


def missing_relatives(df: DataFrame) -> DataFrame:
    """Passengers who declare more relatives (``n_declared``) than their family has
    other members (``n_found``)."""
    declared = F.coalesce("SibSp", F.lit(0)).cast("bigint") + F.coalesce("Parch", F.lit(0))
    # Passengers without relatives never share a family with those who have some.
    people = with_family_key(distinct_passengers(df, _FAMILY_INPUTS)).where("has_relatives")
    people = people.select("PassengerId", declared.alias("n_declared"), F.struct(*FAMILY_KEY).alias("family"))
    found = join_counted(people, people.groupBy("family").count(), "family").withColumn("n_found", F.col("count") - 1)
    return found.where("n_declared > n_found").select("PassengerId", "n_declared", "n_found")


def family_survival_rates(df: DataFrame) -> DataFrame:
    """Survivors and survival rate of labeled passengers per family size."""
    people = with_family_key(distinct_passengers(df, _FAMILY_INPUTS + ["Survived"]))
    families = people.groupBy(*FAMILY_KEY).agg(F.count("*").alias("family_size"),
                                               F.count("Survived").alias("_labeled"),
                                               F.count_if(F.col("Survived") == 1).alias("_survived"))
    out = families.groupBy("family_size").agg(F.sum("_labeled").alias("n_labeled"),
                                              F.sum("_survived").alias("n_survived"))
    return out.withColumn("survival_rate", F.try_divide(F.col("n_survived"),
                                                        F.col("n_labeled")).cast("double"))


def approx_distinct_families(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct family keys (one pass,
    mergeable partial sketches)."""
    key = F.struct(F.col("Pclass"), has_relatives(), F.col("Ticket"), F.col("Embarked"))
    return df.agg(F.approx_count_distinct(key, rsd).cast("double").alias("n_families_est"))


def fare_stats_by_class(df: DataFrame) -> DataFrame:
    """Passengers, fares present and min/max/mean fare per class."""
    return (distinct_passengers(df, ["Pclass", "Fare"]).groupBy("Pclass")
            .agg(F.count("*").alias("n_passengers"),
                 F.count("Fare").alias("n_fares"),
                 F.min("Fare").alias("min_fare"),
                 F.max("Fare").alias("max_fare"),
                 F.avg("Fare").alias("avg_fare")))


def fare_quantiles_by_class(df: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate 50th/90th/99th percentile fare per class, from mergeable
    quantile sketches (no per-class sort)."""
    q = F.percentile_approx("Fare", [0.5, 0.9, 0.99], accuracy)
    out = (distinct_passengers(df, ["Pclass", "Fare"]).where(F.col("Fare").isNotNull())
           .groupBy("Pclass")
           .agg(F.count("Fare").alias("n_fares"), q.alias("_q")))
    return out.select("Pclass", "n_fares", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def survival_by_sex_class(df: DataFrame) -> DataFrame:
    """Survival counts and rate per normalised sex and class."""
    out = (distinct_passengers(df, ["Sex", "Pclass", "Survived"])
           .groupBy(normalized_sex("Sex").alias("sex"), F.col("Pclass"))
           .agg(F.count("*").alias("n_passengers"),
                F.count("Survived").alias("n_labeled"),
                F.count_if(F.col("Survived") == 1).alias("n_survived")))
    return out.withColumn("survival_rate",
                          F.try_divide(F.col("n_survived"), F.col("n_labeled")).cast("double"))


def top_fares_per_port(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest fares of every lower-cased port (nulls last, ties by id)."""
    people = (distinct_passengers(df, ["Embarked", "Name", "Fare"])
              .withColumn("port", lower_key("Embarked")))
    top = top_k_per_group(people, ["port"], k,
                          [F.col("Fare").desc_nulls_last(), F.col("PassengerId").asc()])
    return top.select("port", "rank", "PassengerId", "Name", "Fare")


def title(name="Name"):
    """The title of a ``Surname, Title. Given`` name ('Mr', 'Mrs', 'Dr'...); '' if none."""
    return F.regexp_extract(F.col(name) if isinstance(name, str) else name, r",\s*([^.,]+)\.", 1)


def survival_by_title(df: DataFrame) -> DataFrame:
    """Passengers, labeled passengers, survivors, survival rate and mean age per
    name title (distinct passengers)."""
    out = (distinct_passengers(df, ["Name", "Age", "Survived"])
           .groupBy(title("Name").alias("title"))
           .agg(F.count("*").alias("n_passengers"),
                F.count("Survived").alias("n_labeled"),
                F.count_if(F.col("Survived") == 1).alias("n_survived"),
                F.avg("Age").alias("avg_age")))
    return out.withColumn("survival_rate",
                          F.try_divide(F.col("n_survived"), F.col("n_labeled")).cast("double"))


def cabin_decks(df: DataFrame) -> DataFrame:
    """Passengers, fares present and mean fare per cabin deck (the letter that
    starts a cabin token); a passenger with cabins on several decks counts
    once on each."""
    people = distinct_passengers(df, ["Cabin", "Fare"]).where(F.col("Cabin").isNotNull())
    decks = F.array_distinct(F.filter(F.transform(F.split("Cabin", " "), lambda c: F.substring(c, 1, 1)),
                                      lambda d: d != ""))
    return (people.select("PassengerId", "Fare", F.explode(decks).alias("deck"))
                  .groupBy("deck")
                  .agg(F.count("*").alias("n_passengers"), F.count("Fare").alias("n_fares"),
                       F.avg("Fare").alias("avg_fare")))
