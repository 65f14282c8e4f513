"""Staff records given as JSON Lines text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.tables import load
from tidewater.sources import json_text as J


def employee_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw staff JSON lines table."""
    return load(spark, root, "employee_lines")


def json_scan(spark, root):
    """Name and integer salary of every JSON object line."""
    return J.json_scan(employee_lines(spark, root))


def staff_bad_records(spark, root, out: str | None = None):
    """Unusable staff lines with their reason, written as a table."""
    from tidewater.session import work_dir
    out = out or work_dir(spark, "staff_quarantine")
    J.staff_bad_records(employee_lines(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def staff_names_job(spark, root):
    """Every staff name, exactly as stored, ascending by code point, repeats
    kept. The caller may collect the ordered result as a list."""
    recs = J.json_scan(employee_lines(spark, root))
    return recs.where(F.col("name").isNotNull()).select("name").orderBy("name")


def staff_register(spark, root):
    """Staff names with their number of records and range of salaries."""
    return J.staff_register(employee_lines(spark, root))


# Check SQL (DuckDB dialect) for the staff jobs.
_OBJ = "(coalesce(json_type(j) = 'OBJECT', false))"
_NAME = "CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END"
_SAL_NUM = "json_type(j, '$.salary') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
_SALARY = (f"CASE WHEN {_SAL_NUM} AND json_extract(j, '$.salary')::DOUBLE = "
           "floor(json_extract(j, '$.salary')::DOUBLE) "
           "THEN json_extract(j, '$.salary')::DOUBLE::BIGINT END")
_LINES = "(SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM employee_lines)"
_NONBLANK = "trim(line) <> ''"
JSON_SCAN_SQL = (f"SELECT file_name, line_no, {_NAME} AS name, {_SALARY} AS salary "
                 f"FROM {_LINES} WHERE {_NONBLANK} AND {_OBJ}")
STAFF_BAD_RECORDS_SQL = (
    f"SELECT * FROM (SELECT file_name, line_no, line, CASE WHEN NOT {_OBJ} THEN 'not_json' "
    f"WHEN ({_NAME}) IS NULL THEN 'no_name' WHEN ({_SALARY}) IS NULL THEN 'bad_salary' END AS reason "
    f"FROM {_LINES} WHERE {_NONBLANK}) WHERE reason IS NOT NULL")
STAFF_NAMES_JOB_SQL = f"SELECT name FROM ({JSON_SCAN_SQL}) WHERE name IS NOT NULL ORDER BY name"
STAFF_REGISTER_SQL = (
    "SELECT lower(regexp_replace(name, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS name, count(*) AS n_records, min(salary) AS min_salary, "
    f"max(salary) AS max_salary FROM ({JSON_SCAN_SQL}) WHERE name IS NOT NULL AND salary IS NOT NULL GROUP BY 1")
