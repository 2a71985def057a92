"""Conversions between the raw strings of a drop and typed values.

Unparseable strings become null and never fail a job. Each function takes a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted formats. Spark's own casts are more lenient: for example, a time without a date gets today's date.
_LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?([T ]\d\d?:\d\d?(:\d\d?(\.\d+)?)?)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d| [A-Za-z][\w/]+)"
_INTEGER_PATTERN = r"[+-]?\d+"

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _full_match_sql(column: str, pattern: str) -> str:
    """Build a SQL predicate that matches the whole string, ignoring surrounding ASCII whitespace."""
    return rf"`{column}` RLIKE r'^\s*{pattern}\s*\z'"


def is_blank(column: str) -> Column:
    """Check whether the string is empty or contains only ASCII whitespace."""
    return F.col(column).rlike(r"^\s*\z")


def parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp. Values without a time zone are treated as UTC.

    Nearly all values have the format ``YYYY-MM-DDThh:mm:ss``. A fast path detects those by their separators,
    at a tenth of the cost of the regular expression that validates the other formats.
    """
    quoted_col = f"`{column}`"
    fast_path_condition = (
        f"octet_length({quoted_col}) = 19 AND {quoted_col} >= '0001'"
        f" AND substr({quoted_col}, 8, 1) = '-' AND substr({quoted_col}, 17, 1) = ':'"
    )
    since_epoch = f"try_cast({quoted_col} AS timestamp_ntz) - {_EPOCH}"
    return F.expr(f"""CASE
            WHEN {fast_path_condition} THEN timestamp_seconds(cast({since_epoch} AS bigint))
            WHEN {_full_match_sql(column, _LOCAL_TIME_PATTERN)} THEN timestamp_seconds(cast({since_epoch} AS decimal(18, 6)))
            WHEN {_full_match_sql(column, _LOCAL_TIME_PATTERN + _TIMEZONE_PATTERN)} THEN try_cast({quoted_col} AS timestamp)
        END""")


def parse_as(column: str, data_type: str) -> Column:
    """Parse a string as the Spark SQL type ``data_type``. Integers allow only a sign and digits, so ``1.0`` is invalid."""
    if data_type == "timestamp":
        return parse_timestamp(column)
    if data_type in _INTEGER_TYPES:
        return F.expr(
            f"CASE WHEN {_full_match_sql(column, _INTEGER_PATTERN)} THEN try_cast(`{column}` AS {data_type}) END"
        )
    return F.col(column).try_cast(data_type)


def format_as_string(column: str, data_type: str) -> Column:
    """Format a value of type ``data_type`` as a string that round-trips through ``parse_as``.

    Timestamps become ``YYYY-MM-DDThh:mm:ss.ffffff`` in UTC; those without a time zone are assumed to be UTC already.
    """
    if data_type == "timestamp":
        timestamp_ntz = F.expr(
            f"{_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros(`{column}`)"
        )
    elif data_type == "timestamp_ntz":
        timestamp_ntz = F.col(column)
    else:
        return F.col(column).cast("string")
    iso_string = F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))
    return F.rpad(
        F.rpad(iso_string, F.greatest(F.length(iso_string), F.lit(20)), "."), 26, "0"
    )
