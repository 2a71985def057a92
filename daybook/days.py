"""Date helpers. Drops arrive daily, and stored tables are overwritten by daily partition."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A day is a YYYY-MM-DD string, which also names its directory.
Day = str
DayOrDays = str | date | Iterable[str | date]


def parse_days(days: DayOrDays) -> list[Day]:
    """Validate one or more days and return them deduplicated, in ascending order."""
    unique_days = {
        str(day) for day in ([days] if isinstance(days, str | date) else days)
    }
    for text in unique_days:
        if not is_day(text):
            raise ValueError(f"{text!r} is not a date of the form YYYY-MM-DD")
    return sorted(unique_days)


def is_day(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def shift_day(day: Day, offset_days: int) -> Day:
    return (date.fromisoformat(day) + timedelta(days=offset_days)).isoformat()


def day_range(start: Day, end: Day) -> list[Day]:
    """Return every day from ``start`` to ``end``, inclusive."""
    num_days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    return [shift_day(start, offset) for offset in range(num_days)]


def day_literal(day: Day | None) -> Column:
    return F.lit(day).cast("date")


def day_array(days: Iterable[Day]) -> Column:
    """Return the days as a date array literal, in ascending order."""
    return F.expr(f"cast(array({_to_sql_date_list(days)}) AS array<date>)")


def in_days(days: Iterable[Day], column: str = "snapshot_date") -> Column:
    """Build a date filter that Spark can use for partition pruning and row group skipping."""
    dates_sql = _to_sql_date_list(days)
    return F.expr(f"`{column}` IN ({dates_sql})") if dates_sql else F.lit(False)


def collect_distinct_days(df: DataFrame, column: str = "snapshot_date") -> list[Day]:
    """Return the distinct days of a date column in ascending order. Only one row per day reaches the driver."""
    rows = (
        df.select(column).distinct().selectExpr(f"cast(`{column}` AS string)").collect()
    )
    return sorted(day for (day,) in rows if day is not None)


def _to_sql_date_list(days: Iterable[Day]) -> str:
    return ", ".join(f"DATE'{day}'" for day in sorted(days))
