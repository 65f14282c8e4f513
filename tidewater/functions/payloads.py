"""Message payload builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.common import as_col

DEFAULT_PREFIX = "value-"


def epoch_millis(ts) -> Column:
    """Whole milliseconds since 1970-01-01 00:00:00 UTC, fraction dropped.

    A ``timestamp`` is an instant, so the result does not depend on the
    session time zone.
    """
    return F.unix_millis(as_col(ts))


def epoch_millis_ntz(ts) -> Column:
    """Epoch milliseconds of a ``timestamp_ntz`` read as UTC wall-clock time."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            as_col(ts))


def sequence_payload(seq, prefix: str = DEFAULT_PREFIX) -> Column:
    """Message text: the prefix followed by the sequence number in decimal."""
    return F.concat(F.lit(prefix), as_col(seq).cast("bigint").cast("string"))


def timestamp_payload(ts, prefix: str = DEFAULT_PREFIX) -> Column:
    """Message text: the prefix followed by the epoch milliseconds of ``ts``."""
    return F.concat(F.lit(prefix), epoch_millis(ts).cast("string"))


def payload_number(value, prefix: str = DEFAULT_PREFIX) -> Column:
    """The number after the prefix, or null unless the text is prefix + digits."""
    pattern = "^" + prefix.replace("-", "\\-") + "([0-9]+)$"
    digits = F.regexp_extract(as_col(value), pattern, 1)
    return F.when(as_col(value).rlike(pattern), F.try_to_number(digits, F.lit("9" * 38)))
