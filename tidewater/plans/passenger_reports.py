"""Passenger reports over the ``passengers`` table, one function per report.

Each takes a session and the folder holding the tables and returns a
DataFrame; none of them collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.passengers import family_id as family_id_expr
from tidewater.functions.passengers import has_relatives as has_relatives_expr
from tidewater.functions.passengers import lower_key as lower_key_expr
from tidewater.functions.registry import (FAMILY_FUNCTION, PORT_FUNCTION, call,
                                          group_by_function, register_passenger_functions)
from tidewater.operators import ages as A
from tidewater.operators import passengers as P
from tidewater.operators import relational as R
from tidewater.operators import survival as S
from tidewater.plans.tables import load

FAMILY_ARGS = ["Pclass", "Name", "SibSp", "Parch", "Ticket", "Embarked"]


def passengers(spark: SparkSession, root: str) -> DataFrame:
    """The passenger table."""
    return load(spark, root, "passengers")


def project_columns(spark, root):
    """Embarked and PassengerId of every row."""
    return R.project_columns(passengers(spark, root), ["Embarked", "PassengerId"])


def project_field(spark, root, field: str | int = 3):
    """The Name field, chosen by position 3 (or by name)."""
    return R.project_field(passengers(spark, root), field)


def filter_equals(spark, root):
    """Id and name of rows whose Sex is exactly 'male'."""
    return R.filter_equals(passengers(spark, root), "Sex", "male", ["PassengerId", "Name"])


def has_relatives(spark, root):
    """Whether each passenger has a sibling, spouse, parent or child aboard."""
    return passengers(spark, root).select("PassengerId", has_relatives_expr().alias("has_relatives"))


def count_matching(spark, root):
    """Male and female counts from one scan."""
    return R.count_matching(passengers(spark, root), "Sex", {"male": "male", "female": "female"})


def count_by_port(spark, root):
    """Passengers per lower-cased port of boarding; repeated rows count again."""
    return P.count_by_port(passengers(spark, root))


def count_by_port_class(spark, root):
    """Distinct passengers per lower-cased port and class."""
    return P.count_by_port_class(passengers(spark, root))


def family_members(spark, root):
    """Passengers per (family id, name), highest family id first."""
    return P.family_members(passengers(spark, root))


def family_sizes(spark, root):
    """Passengers per family (class, relatives flag, ticket, port)."""
    return P.family_sizes(passengers(spark, root))


def family_size_histogram(spark, root):
    """Number of families and passengers for every family size."""
    return P.family_size_histogram(passengers(spark, root))


def fare_revenue(spark, root):
    """Tickets and revenue per port and class, a shared fare counted once."""
    return P.fare_revenue(passengers(spark, root))


def missing_relatives(spark, root):
    """Passengers who declare more relatives aboard than their family has others."""
    return P.missing_relatives(passengers(spark, root))


def family_survival_rates(spark, root):
    """Survivors and survival rate of labeled passengers per family size."""
    return P.family_survival_rates(passengers(spark, root))


def approx_distinct_family_keys(spark, root):
    """HyperLogLog estimate of the number of families (distinct class, relatives flag, ticket, port)."""
    return P.approx_distinct_families(passengers(spark, root))


def lower_key(spark, root):
    """The lower-cased port code of every row."""
    return passengers(spark, root).select("PassengerId", lower_key_expr("Embarked").alias("port"))


def family_id(spark, root):
    """Family hash label of every passenger row."""
    return passengers(spark, root).select("PassengerId", family_id_expr().alias("family_id"))


def fare_order(spark, root):
    """Every row by fare, highest first, nulls last, ties by id."""
    return R.fare_order(passengers(spark, root))


def top_rows(spark, root, n: int = 1000):
    """The first ``n`` rows of the fare ordering."""
    return R.top_rows(R.fare_order(passengers(spark, root)), n)


def sorted_names(spark, root):
    """Every non-null name in code-point order, repeats kept."""
    return R.sorted_values(passengers(spark, root), "Name")


def fare_stats_by_class(spark, root):
    """Passengers, fares present and min/max/mean fare per class."""
    return P.fare_stats_by_class(passengers(spark, root))


def fare_quantiles_by_class(spark, root):
    """Approximate median, 90th and 99th percentile fare per class."""
    return P.fare_quantiles_by_class(passengers(spark, root))


def survival_by_sex_class(spark, root):
    """Survival counts and rate per normalised sex and class."""
    return P.survival_by_sex_class(passengers(spark, root))


def top_fares_per_port(spark, root):
    """The ten highest fares of every lower-cased port."""
    return P.top_fares_per_port(passengers(spark, root))


def passenger_dedup(spark, root, out: str | None = None):
    """One row per passenger, written as a table and read back."""
    from tidewater.session import work_dir
    out = out or work_dir(spark, "passenger_dedup")
    P.distinct_passengers(passengers(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def udf_register(spark, root, from_sql: bool = False):
    """Register the port and family functions and call them by name.

    ``from_sql`` calls them from SQL text; otherwise from column expressions.
    Both give the same rows.
    """
    register_passenger_functions(spark)
    df = passengers(spark, root)
    if from_sql:
        return df.selectExpr("PassengerId", f"{PORT_FUNCTION}(Embarked) AS port",
                             f"{FAMILY_FUNCTION}({', '.join(FAMILY_ARGS)}) AS family_id")
    return df.select("PassengerId", call(PORT_FUNCTION, "Embarked").alias("port"),
                     call(FAMILY_FUNCTION, *FAMILY_ARGS).alias("family_id"))


def udf_group_key(spark, root):
    """Passengers per port, grouping by the registered port function."""
    register_passenger_functions(spark)
    return group_by_function(passengers(spark, root), PORT_FUNCTION, ["Embarked"], "port",
                             "PassengerId", "pass_count")


def baseline_accuracy(spark, root):
    """Accuracy of the gender and gender-and-class rules on labeled passengers."""
    return S.baseline_accuracy(passengers(spark, root))


def _write_predictions_csv(spark, df: DataFrame, out: str | None, purpose: str) -> DataFrame:
    from tidewater.session import work_dir
    from tidewater.sources.csv_text import read_csv, write_csv
    out = out or work_dir(spark, purpose)
    write_csv(df, out)
    back = read_csv(spark, out, schema="PassengerId bigint, Survived int")
    return back.select("PassengerId", "Survived")


def gender_baseline_predictions(spark, root, out: str | None = None):
    """Every female passenger survives; written as CSV with a header and read back."""
    return _write_predictions_csv(spark, S.gender_baseline(passengers(spark, root)), out,
                                  "gender_baseline")


def gender_class_baseline_predictions(spark, root, out: str | None = None):
    """Females survive unless third class with fare >= 20; written as CSV."""
    return _write_predictions_csv(spark, S.gender_class_baseline(passengers(spark, root)), out,
                                  "gender_class_baseline")


def survival_model(spark, root, out: str | None = None, report: bool = False):
    """Train on labeled non-holdout passengers, predict unlabeled and holdout
    passengers, write the predictions as a table and read them back.

    The holdout accuracy beside the rule baseline's is printed; with ``report``
    it is returned as well: ``(predictions, metrics)``.
    """
    from tidewater.session import work_dir
    out = out or work_dir(spark, "survival_model")
    predictions, metrics = S.survival_model(passengers(spark, root))
    predictions.write.mode("overwrite").parquet(out)
    metrics.show()
    back = spark.read.parquet(out)
    return (back, metrics) if report else back


def age_estimates(spark, root, report: bool = False):
    """Estimated ages of passengers without one, and of a holdout whose known ages show
    how good the estimates are. The mean errors are printed beside those of the median age;
    with ``report``, their row is returned too."""
    found = A.age_estimates(passengers(spark, root))
    errors = A.age_errors(found)
    errors.show()
    found = found.select("PassengerId", "holdout", "estimated_age")
    return (found, errors) if report else found


def survival_by_title(spark, root):
    """Survival and mean age per name title."""
    return P.survival_by_title(passengers(spark, root))


def cabin_decks(spark, root):
    """Passengers and mean fare per cabin deck."""
    return P.cabin_decks(passengers(spark, root))


def ticket_cabin_groups(spark, root):
    """Travel group (smallest id) and its size for every passenger."""
    from tidewater.operators.groups import ticket_cabin_groups as groups
    return groups(passengers(spark, root))




# Check SQL (DuckDB dialect) stating what the reports above return, used
# by the tests to check them on another engine.
_HAS_RELATIVES = "(coalesce(SibSp, 0) > 0 OR coalesce(Parch, 0) > 0)"
# The JVM string hash over UTF-16 code units: a code point above the Basic
# Multilingual Plane counts as its two surrogate units.
_STRING_HASH = ("coalesce(list_reduce(flatten(list_transform(range(1, length({s}) + 1), lambda i: "
                "CASE WHEN unicode({s}[i]) > 65535 THEN [55296 + ((unicode({s}[i]) - 65536) >> 10), "
                "56320 + ((unicode({s}[i]) - 65536) & 1023)] ELSE [unicode({s}[i])] END))::BIGINT[], "
                "lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT), 0)")
_FAMILY_ID = ("(((923521 + 29791 * coalesce(Pclass, 0)::BIGINT + 961 * CASE WHEN "
              + _HAS_RELATIVES + " THEN 1231 ELSE 1237 END + 31 * "
              + _STRING_HASH.format(s="Ticket") + " + " + _STRING_HASH.format(s="Embarked")
              + ") % 4294967296 + 2147483648) % 4294967296 - 2147483648)::INT")
_DISTINCT = "(SELECT DISTINCT * FROM passengers)"
_SEX = "lower(trim(Sex))"
_GENDER_RULE = f"CASE WHEN {_SEX} = 'female' THEN 1 ELSE 0 END"
_GENDER_CLASS_RULE = (f"CASE WHEN {_SEX} = 'female' AND NOT coalesce(Pclass = 3 AND Fare >= 20, false) "
                      "THEN 1 ELSE 0 END")

PROJECT_COLUMNS_SQL = "SELECT Embarked, PassengerId FROM passengers"
PROJECT_FIELD_SQL = "SELECT Name FROM passengers"
FILTER_EQUALS_SQL = "SELECT PassengerId, Name FROM passengers WHERE Sex = 'male'"
HAS_RELATIVES_SQL = f"SELECT PassengerId, {_HAS_RELATIVES} AS has_relatives FROM passengers"
COUNT_MATCHING_SQL = ("SELECT count(*) FILTER (WHERE Sex = 'male') AS male, "
                      "count(*) FILTER (WHERE Sex = 'female') AS female FROM passengers")
COUNT_BY_PORT_SQL = ("SELECT lower(Embarked) AS port, count(PassengerId) AS pass_count "
                     "FROM passengers GROUP BY 1")
COUNT_BY_PORT_CLASS_SQL = ("SELECT lower(Embarked) AS port, Pclass, count(DISTINCT PassengerId) "
                           "AS pass_count FROM passengers GROUP BY 1, 2")
FAMILY_ID_SQL = f"SELECT PassengerId, {_FAMILY_ID} AS family_id FROM passengers"
FAMILY_MEMBERS_SQL = (f"SELECT {_FAMILY_ID} AS family_id, Name, count(PassengerId) AS family_count "
                      "FROM passengers GROUP BY 1, 2")
FAMILY_SIZES_SQL = (f"SELECT Pclass, {_HAS_RELATIVES} AS has_relatives, Ticket, Embarked, "
                    "count(PassengerId) AS family_size FROM passengers GROUP BY 1, 2, 3, 4")
FAMILY_SIZE_HISTOGRAM_SQL = (
    f"SELECT family_size, count(*) AS n_families, sum(family_size) AS n_passengers FROM ("
    f"SELECT count(*) AS family_size FROM {_DISTINCT} "
    f"GROUP BY Pclass, {_HAS_RELATIVES}, Ticket, Embarked) GROUP BY 1")
FAMILY_SURVIVAL_RATES_SQL = (
    "SELECT family_size, count(Survived) AS n_labeled, "
    "count(*) FILTER (WHERE Survived = 1) AS n_survived, "
    "CASE WHEN count(Survived) > 0 THEN (count(*) FILTER (WHERE Survived = 1))::DOUBLE "
    "/ count(Survived) END AS survival_rate FROM ("
    f"SELECT Survived, count(*) OVER (PARTITION BY Pclass, {_HAS_RELATIVES}, Ticket, Embarked) "
    f"AS family_size FROM {_DISTINCT}) GROUP BY 1")
LOWER_KEY_SQL = "SELECT PassengerId, lower(Embarked) AS port FROM passengers"
FARE_ORDER_SQL = "SELECT * FROM passengers ORDER BY Fare DESC NULLS LAST, PassengerId"
TOP_ROWS_SQL = FARE_ORDER_SQL + " LIMIT 1000"
SORTED_NAMES_SQL = "SELECT Name FROM passengers WHERE Name IS NOT NULL ORDER BY Name"
FARE_STATS_BY_CLASS_SQL = (
    "SELECT Pclass, count(*) AS n_passengers, count(Fare) AS n_fares, min(Fare) AS min_fare, "
    f"max(Fare) AS max_fare, avg(Fare) AS avg_fare FROM {_DISTINCT} GROUP BY 1")
SURVIVAL_BY_SEX_CLASS_SQL = (
    f"SELECT {_SEX} AS sex, Pclass, count(*) AS n_passengers, count(Survived) AS n_labeled, "
    "count(*) FILTER (WHERE Survived = 1) AS n_survived, CASE WHEN count(Survived) > 0 THEN "
    "(count(*) FILTER (WHERE Survived = 1))::DOUBLE / count(Survived) END AS survival_rate "
    f"FROM {_DISTINCT} GROUP BY 1, 2")
TOP_FARES_PER_PORT_SQL = (
    "SELECT * FROM (SELECT lower(Embarked) AS port, row_number() OVER (PARTITION BY "
    "lower(Embarked) ORDER BY Fare DESC NULLS LAST, PassengerId)::INT AS rank, PassengerId, "
    f"Name, Fare FROM {_DISTINCT}) WHERE rank <= 10")
PASSENGER_DEDUP_SQL = "SELECT DISTINCT * FROM passengers"
UDF_REGISTER_SQL = (f"SELECT PassengerId, lower(Embarked) AS port, {_FAMILY_ID} AS family_id "
                    "FROM passengers")
UDF_GROUP_KEY_SQL = COUNT_BY_PORT_SQL
BASELINE_ACCURACY_SQL = (
    f"WITH p AS (SELECT Survived, {_GENDER_RULE} AS g, {_GENDER_CLASS_RULE} AS gc "
    f"FROM {_DISTINCT} WHERE Survived IS NOT NULL) "
    "SELECT 'gender' AS model, count(*) AS n_labeled, count(*) FILTER (WHERE g = Survived) "
    "AS n_correct, (count(*) FILTER (WHERE g = Survived))::DOUBLE / nullif(count(*), 0) "
    "AS accuracy FROM p UNION ALL "
    "SELECT 'gender_class', count(*), count(*) FILTER (WHERE gc = Survived), "
    "(count(*) FILTER (WHERE gc = Survived))::DOUBLE / nullif(count(*), 0) FROM p")
FARE_REVENUE_SQL = (
    "SELECT port, Pclass, count(DISTINCT Ticket) AS n_tickets, sum(Fare) AS revenue FROM (SELECT DISTINCT "
    "lower(Embarked) AS port, Pclass, Ticket, Fare FROM passengers) GROUP BY 1, 2")
MISSING_RELATIVES_SQL = (
    "SELECT PassengerId, n_declared, n_found FROM (SELECT PassengerId, coalesce(SibSp, 0)::BIGINT + coalesce(Parch, 0) AS n_declared, "
    "count(*) OVER (PARTITION BY Pclass, coalesce(SibSp, 0) > 0 OR coalesce(Parch, 0) > 0, Ticket, Embarked) - 1 AS n_found "
    f"FROM {_DISTINCT}) WHERE n_declared > n_found")
SURVIVAL_BY_TITLE_SQL = (
    "SELECT regexp_extract(Name, ',\\s*([^.,]+)\\.', 1) AS title, count(*) AS n_passengers, "
    "count(Survived) AS n_labeled, count(*) FILTER (WHERE Survived = 1) AS n_survived, "
    "avg(Age) AS avg_age, CASE WHEN count(Survived) > 0 THEN (count(*) FILTER (WHERE Survived = 1))"
    f"::DOUBLE / count(Survived) END AS survival_rate FROM {_DISTINCT} GROUP BY 1")
GENDER_BASELINE_PREDICTIONS_SQL = (f"SELECT DISTINCT PassengerId, ({_GENDER_RULE})::INT AS Survived "
                                   "FROM passengers")
GENDER_CLASS_BASELINE_PREDICTIONS_SQL = (
    f"SELECT DISTINCT PassengerId, ({_GENDER_CLASS_RULE})::INT AS Survived FROM passengers")
CABIN_DECKS_SQL = (
    "SELECT deck, count(*) AS n_passengers, count(Fare) AS n_fares, avg(Fare) AS avg_fare FROM ("
    "SELECT DISTINCT PassengerId, Fare, d[1] AS deck FROM (SELECT PassengerId, Fare, "
    "unnest(string_split(Cabin, ' ')) AS d FROM (SELECT DISTINCT PassengerId, Cabin, Fare "
    "FROM passengers) WHERE Cabin IS NOT NULL) WHERE d <> '') GROUP BY 1")
# Travel groups by label propagation in a keyed recursive query: each round
# passes the smallest label of a changed passenger to its tokens and on to the
# tokens' passengers, keeping a label only when it is smaller.
TICKET_CABIN_GROUPS_SQL = """
WITH RECURSIVE
p AS (SELECT DISTINCT PassengerId AS id, Ticket, Cabin FROM passengers),
tok AS (SELECT id, 'T:' || Ticket AS t FROM p WHERE Ticket IS NOT NULL
        UNION SELECT id, 'C:' || c FROM (SELECT id, unnest(string_split(Cabin, ' ')) AS c FROM p
                                         WHERE Cabin IS NOT NULL) WHERE regexp_matches(c, '[0-9]')),
lab(id, label) USING KEY (id) AS (
  SELECT id, id FROM p
  UNION
  SELECT t1.id, min(tl.label) AS label
  FROM (SELECT t2.t, min(w.label) AS label FROM lab w JOIN tok t2 ON t2.id = w.id GROUP BY t2.t) tl
  JOIN tok t1 ON t1.t = tl.t
  JOIN recurring.lab cur ON cur.id = t1.id
  GROUP BY t1.id
  HAVING min(tl.label) < min(cur.label)
)
SELECT id AS PassengerId, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM lab
"""
