"""Expressions for unpivoting columns into rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def unpivot_columns(
    columns: Iterable[str], build_fields: Callable[[str], Mapping[str, Column]]
) -> Column:
    """Generate one row per column, holding its ``column_name`` and the fields returned by ``build_fields``.

    The fields may be aggregates, so that all columns are aggregated in one pass and unpivoted afterwards.
    """

    def build_row(column: str) -> Column:
        values = (value.alias(field) for field, value in build_fields(column).items())
        return F.struct(F.lit(column).alias("column_name"), *values)

    return F.inline(F.array(*map(build_row, columns)))
