"""Named scalar functions for SQL and DataFrame callers.

The two passenger functions are registered as SQL functions
(``CREATE TEMPORARY FUNCTION .. RETURN <expression>``). Their bodies are
plain SQL expressions, which the optimizer inlines into the calling query,
so calls by name run in the JVM with no Python round trip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.passengers import family_hash_sql

PORT_FUNCTION = "embarked_udf"
FAMILY_FUNCTION = "family_udf"


def register_passenger_functions(spark: SparkSession, port_name: str = PORT_FUNCTION,
                                 family_name: str = FAMILY_FUNCTION) -> None:
    """Register for this session:

    * ``port_name(embarked STRING) RETURNS STRING``: lower-cased port code;
    * ``family_name(clazz INT, name STRING, sibsp INT, parch INT, ticket STRING,
      embarked STRING) RETURNS INT``: the family hash (``name`` is accepted
      and ignored).
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {port_name}(embarked STRING) "
              "RETURNS STRING RETURN lower(embarked)")
    body = family_hash_sql("clazz", "sibsp", "parch", "ticket", "embarked")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {family_name}(clazz INT, name STRING, "
              f"sibsp INT, parch INT, ticket STRING, embarked STRING) RETURNS INT RETURN {body}")


def register_python_function(spark: SparkSession, name: str, fn: Callable, return_type) -> None:
    """Register a caller's own Python function by name with a return type.

    Python functions run outside the JVM; prefer SQL bodies for hot paths.
    """
    spark.udf.register(name, fn, return_type)


def call(name: str, *cols) -> Column:
    """Call a registered function by name."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])


def group_by_function(df, name: str, args, alias: str, count_col: str, count_alias: str):
    """Group rows by the result of the function ``name`` and count non-null
    ``count_col`` per group."""
    return (df.groupBy(call(name, *args).alias(alias))
              .agg(F.count(count_col).alias(count_alias)))
