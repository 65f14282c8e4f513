"""Column expressions over passenger records.

All of them are built from Spark's own SQL functions, so they run inside the
JVM and inside whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.common import as_col


def has_relatives(sibsp="SibSp", parch="Parch") -> Column:
    """True when the sibling/spouse or parent/child count is positive.

    A null count acts as 0, so the flag is never null.
    """
    return (F.coalesce(as_col(sibsp), F.lit(0)) > 0) | (F.coalesce(as_col(parch), F.lit(0)) > 0)


def lower_key(col="Embarked") -> Column:
    """Lower-cased category code (Unicode lower case, no trimming); null stays null."""
    return F.lower(as_col(col))


def normalized_sex(col="Sex") -> Column:
    """Sex with surrounding white space removed and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(as_col(col), r"(?U)^\s+|\s+$", ""))


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


# JVM String.hashCode() over the UTF-16 code units of {s}, as an unsigned value
# in [0, 2^32); 0 for null. The code units come from the UTF-16BE bytes.
JAVA_STRING_HASH_SQL = (
    "coalesce(aggregate(regexp_extract_all(hex(encode({s}, 'UTF-16BE')), '([0-9A-F]{{4}})', 1), "
    "CAST(0 AS BIGINT), (h, g) -> pmod(h * 31 + CAST(conv(g, 16, 10) AS BIGINT), 4294967296)), "
    "CAST(0 AS BIGINT))"
)

# Objects.hash(class, has_relatives, ticket, port) of the JVM, as a signed INT:
# 31^4 + 31^3*c + 31^2*f + 31*S(ticket) + S(port) wrapped to 32 bits, where c is
# the class (0 if null), f is 1231 when the passenger has relatives and 1237
# otherwise (a null count acts as 0) and S is the string hash above.
FAMILY_HASH_SQL = (
    "CAST(pmod(pmod(923521"
    " + 29791 * pmod(coalesce(CAST({pclass} AS BIGINT), CAST(0 AS BIGINT)), 4294967296)"
    " + 961 * CASE WHEN coalesce({sibsp}, 0) > 0 OR coalesce({parch}, 0) > 0"
    " THEN 1231 ELSE 1237 END"
    " + 31 * {ticket_hash} + {embarked_hash}"
    ", 4294967296) + 2147483648, 4294967296) - 2147483648 AS INT)"
)


def java_string_hash(text: str) -> Column:
    """String.hashCode() of the JVM for column ``text``, as a signed INT; 0 for null."""
    unsigned = JAVA_STRING_HASH_SQL.format(s=_sql_name(text))
    return F.expr(f"CAST(pmod({unsigned} + 2147483648, 4294967296) - 2147483648 AS INT)")


def family_hash_sql(pclass: str, sibsp: str, parch: str, ticket: str, embarked: str) -> str:
    """SQL text of the family hash over the given SQL expressions."""
    return FAMILY_HASH_SQL.format(pclass=pclass, sibsp=sibsp, parch=parch,
                                  ticket_hash=JAVA_STRING_HASH_SQL.format(s=ticket),
                                  embarked_hash=JAVA_STRING_HASH_SQL.format(s=embarked))


def family_id(pclass: str = "Pclass", sibsp: str = "SibSp", parch: str = "Parch",
              ticket: str = "Ticket", embarked: str = "Embarked") -> Column:
    """Family hash label of the named columns (see ``FAMILY_HASH_SQL``).

    The port is not lower-cased. Different families can share a label; it is
    a label, not an identity.
    """
    return F.expr(family_hash_sql(*[_sql_name(c) for c in (pclass, sibsp, parch, ticket, embarked)]))
