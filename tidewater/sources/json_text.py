"""JSON Lines reading.

Lines are parsed into Spark's VARIANT type, which keeps the JSON types of the
values, so a name given as a number or a salary given as a string can be told
apart from well-typed ones. All parsing runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.common import as_col
from tidewater.operators.relational import select_where

_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE")
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Let JSON objects repeat a key, in which case its last value counts. Holds for
    what is added to a DataFrame inside, also when it runs later."""
    before = spark.conf.get(_REPEATED_KEYS)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_KEYS, before)


def parse_json_object(line) -> Column:
    """The line as a VARIANT when it is a valid JSON object, else null."""
    # The parser stops after the first value; as part of an array the line must
    # end where its value ends.
    both = F.try_parse_json(F.concat(F.lit("["), as_col(line), F.lit("\n,0]")))
    alone = F.try_variant_get(both, "$[2]", "variant").isNull() & (F.try_variant_get(both, "$[1]", "int") == 0)
    v = F.try_variant_get(both, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(v).startswith("OBJECT"), v)


def json_type(v, path: str) -> Column:
    """Type name of the value at ``path`` ('STRING', 'BIGINT', 'VOID' for null...);
    null when the key is missing."""
    return F.schema_of_variant(F.variant_get(as_col(v), path, "variant"))


def string_field(v, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(as_col(v), path, "string"))


def is_number(v, path: str) -> Column:
    """Whether the value at ``path`` is a JSON number; null when the key is missing."""
    t = json_type(v, path)
    found = F.lit(False)
    for prefix in _NUMERIC_PREFIXES:
        found = found | t.startswith(prefix)
    return found


def integral_field(v, path: str) -> Column:
    """The value at ``path`` as BIGINT when it is a JSON number with an integral
    value (4500 and 4500.0 both give 4500), else null."""
    exact = F.try_variant_get(as_col(v), path, "decimal(38,19)")
    whole = F.try_variant_get(as_col(v), path, "bigint")
    return F.when(is_number(v, path) & (exact == F.floor(exact)), whole)


def staff_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse staff JSON lines: adds ``_json`` (object or null), ``name`` and ``salary``.

    Blank lines are removed. Of a repeated key, the last value counts.
    """
    df = lines.where(F.trim(as_col(line_col)) != "")
    with repeated_keys(lines.sparkSession):
        df = df.withColumn("_json", parse_json_object(line_col))
    return (df.withColumn("name", string_field("_json", "$.name"))
              .withColumn("salary", integral_field("_json", "$.salary")))


def json_scan(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
              line_col: str = "line") -> DataFrame:
    """Records with a name and an integer salary from JSON Lines text.

    Blank lines and lines that are not a JSON object give no row. ``name`` is
    the top-level string "name" (else null); ``salary`` the top-level integral
    number "salary" (else null). Other keys are ignored.
    """
    df = staff_records(lines, line_col)
    return select_where(df, F.col("_json").isNotNull(), [file_col, line_no_col, "name", "salary"])


def staff_bad_records(lines: DataFrame, file_col: str = "file_name",
                      line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Quarantine of unusable staff lines with the first reason that applies:
    'not_json', 'no_name' or 'bad_salary'. Blank lines are ignored."""
    df = staff_records(lines, line_col)
    reason = (F.when(F.col("_json").isNull(), "not_json")
               .when(F.col("name").isNull(), "no_name")
               .when(F.col("salary").isNull(), "bad_salary"))
    df = df.withColumn("reason", reason)
    return select_where(df, F.col("reason").isNotNull(), [file_col, line_no_col, line_col, "reason"])


def staff_register(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per staff name, trimmed and lower-cased, with its usable records and the
    lowest and highest salary, which differ if the name is listed with several."""
    name = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", "")).alias("name")
    usable = F.col("name").isNotNull() & F.col("salary").isNotNull()
    good = select_where(staff_records(lines, line_col), usable, ["name", "salary"])
    return good.groupBy(name).agg(F.count("*").alias("n_records"), F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))


def read_json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON Lines files; pass a ``schema`` to skip the inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
