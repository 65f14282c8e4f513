"""CSV reading and writing.

Two entry points read CSV:

* :func:`parse_csv_lines` parses a table of raw CSV lines (one row per line,
  with the file it came from and its line number). Incoming files often arrive this way, already split
  into lines by an ingestion system, and keeping the line number lets bad
  lines be reported precisely.
* :func:`read_csv` reads CSV files from a folder with ``spark.read.csv``.

Quoting follows RFC 4180: a quoted field loses its quotes and a doubled quote
inside it becomes one. Nothing is trimmed and empty fields are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.common import as_col

# The passenger manifest header and the types of its columns.
MANIFEST_COLUMNS: list[tuple[str, str]] = [
    ("PassengerId", "bigint"), ("Pclass", "int"), ("Name", "string"), ("Sex", "string"),
    ("Age", "double"), ("SibSp", "int"), ("Parch", "int"), ("Ticket", "string"),
    ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"),
]

# Parser options: RFC 4180 quoting, no trimming.
CSV_READ_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

_INTEGER_RE = r"^[+-]?[0-9]+$"
_DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_final_cr(line) -> Column:
    """Drop one final carriage return (files written with CRLF line ends)."""
    return F.regexp_replace(as_col(line), "\r$", "")


# One field after its comma: unquoted characters and quoted stretches, in which
# commas don't count. A quote that nothing closes runs to the end of the line.
# Nothing is given back while matching, so fields may be of any length.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def csv_fields(line) -> Column:
    """The fields of a CSV line, an array of strings. A quoted field loses its
    quotes and a doubled quote inside it becomes one; empty fields are null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), as_col(line)), F.lit(_FIELD), F.lit(1))

    def plain(field: Column) -> Column:
        quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))

    return F.transform(raw, plain)


def is_integer_text(c) -> Column:
    return as_col(c).rlike(_INTEGER_RE)


def is_decimal_text(c) -> Column:
    return as_col(c).rlike(_DECIMAL_RE)


def typed_field(text, dtype: str) -> Column:
    """Convert a field's text to ``dtype``; text that is not of that kind gives null."""
    c = as_col(text)
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return F.when(is_integer_text(c), c.try_cast(dtype))
    if dtype in ("double", "float"):
        return F.when(is_decimal_text(c), c.try_cast(dtype))
    if dtype == "string":
        return c
    return c.try_cast(dtype)


def prepared_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                   line_col: str = "line", header: bool = True,
                   names: Sequence[str] = tuple(name for name, _ in MANIFEST_COLUMNS)) -> DataFrame:
    """Lines with the final CR dropped, blank lines removed and, with a header,
    the header lines marked.

    Adds ``text`` (the prepared line) and, with ``header``, ``is_header`` and
    ``header``: the place of each of ``names`` in the file's header, found once a file
    (0 if it isn't there). The header of a file is its first line. Lines
    equal to it anywhere in the file are headers again (files concatenated
    upstream) and are not records.
    """
    df = lines.withColumn("text", strip_final_cr(line_col))
    if header:
        firsts = lines.groupBy(file_col).agg(F.min(line_no_col).alias(line_no_col))
        firsts = (df.join(firsts, [file_col, line_no_col])
                    .select(file_col, F.col("text").alias("_header"), csv_fields("text").alias("_fields")).distinct()
                    .select(file_col, "_header", F.struct(*[
                        F.array_position("_fields", F.lit(n)).cast("int").alias(n) for n in names]).alias("header")))
        df = df.join(firsts, on=file_col, how="left")
        df = df.withColumn("is_header", F.col("text") == F.col("_header")).drop("_header")
    return df.where(F.col("text") != "")


def named_field(fields: str, name: str, header: str = "header") -> Column:
    """The field that stands where ``name`` stands in the header; null without one."""
    place = F.col(header).getField(name)
    return F.when(place > 0, F.get(fields, place - 1))


def parse_csv_lines(lines: DataFrame, columns: Sequence[tuple[str, str]] = tuple(MANIFEST_COLUMNS),
                    header: bool = True, file_col: str = "file_name",
                    line_no_col: str = "line_no", line_col: str = "line",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Parse CSV lines into typed columns.

    With ``header``, each file's first line is its header, lines equal to it are
    dropped, and a column takes the field under its name. Without a header,
    every non-blank line is a record, ``columns`` go by position and should be
    strings.

    A field that does not parse as its type is null and the row stays; a line
    with fewer fields has nulls for the missing ones and extra fields are
    ignored. Output: file, line number, ``keep`` columns, then ``columns``.
    """
    df = prepared_lines(lines, file_col, line_no_col, line_col, header, [name for name, _ in columns])
    if header:
        df = df.where(~F.col("is_header"))
    df = df.withColumn("_f", csv_fields("text"))
    out = [F.col(file_col), F.col(line_no_col), *[F.col(k) for k in keep]]
    out += [typed_field(named_field("_f", name) if header else F.get("_f", F.lit(i)), t).alias(name)
            for i, (name, t) in enumerate(columns)]
    return df.select(*out)


def positional_columns(n: int) -> list[tuple[str, str]]:
    """String columns ``_c0`` .. ``_c{n-1}``, as Spark names headerless CSV columns."""
    return [(f"_c{i}", "string") for i in range(n)]


# Stands for null while reading, so that only an unquoted empty field is null
# and a quoted empty field ("") stays an empty string.
_NULL_SENTINEL = "\u0000"


def read_csv(spark: SparkSession, path: str, header: bool = True,
             schema: T.StructType | str | None = None, infer_schema: bool = False,
             keep_empty_strings: bool = True, multi_line: bool = False,
             **options) -> DataFrame:
    """Read CSV files with RFC 4180 quoting and untrimmed fields.

    An unquoted empty field is null; with ``keep_empty_strings`` a quoted
    empty field ("") is an empty string, as :func:`write_csv` writes it.
    Give a ``schema`` where possible; inference costs an extra pass over the
    data. ``multi_line`` allows line breaks inside quoted fields, at the cost
    of reading each file in one task instead of in splits. Adds
    ``file_name``, the path of the file each row came from.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("header", header)
    if keep_empty_strings:
        reader = reader.option("nullValue", _NULL_SENTINEL)
    reader = reader.option("multiLine", str(multi_line).lower()).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    df = reader.csv(path)
    return df.withColumn("file_name", F.col("_metadata.file_path"))


def csv_record(columns: Sequence[str | Column]) -> Column:
    """One CSV line of these columns. A field that holds a comma, a quote or a line
    break, or starts or ends with white space, is quoted with inner quotes
    doubled; null is empty and an empty string is two quotes."""
    def field(c) -> Column:
        text = as_col(c).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        plain = text.rlike(r'(?s)^[^\s",](?:[^",\r\n]*[^\s",])?$')
        return F.when(text.isNull(), "").when(plain, text).otherwise(quoted)

    return F.concat_ws(",", *[field(c) for c in columns])


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write CSV files that read back unchanged with :func:`read_csv`; see
    :func:`csv_record` for quoting. Records are complete lines, so Spark's writer
    is given a separator and a quote that do not occur in text."""
    names = ",".join('"' + c.replace('"', '""') + '"' if any(x in c for x in ',"') else c for c in df.columns)
    (df.select(csv_record([F.col("`" + c.replace("`", "``") + "`") for c in df.columns]).alias(names))
       .write.mode(mode).option("header", header).option("sep", "\u0001").option("quote", "\u0000")
       .option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
