"""Column expressions for comparing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def changed_columns(old: Column, new: Column, columns: Sequence[str]) -> Column:
    """List the fields that differ between two structs as ``"a, b"``, or ``""`` if none do. Uses null-safe equality."""
    return F.concat_ws(
        ", ",
        *(F.when(~old[column].eqNullSafe(new[column]), column) for column in columns),
    )


def differs_from_previous(columns: Sequence[str], window: WindowSpec) -> Column:
    """Flag the first row of a window and every row where one of the columns changes. Uses null-safe equality."""
    values = F.struct(*columns)
    return ~values.eqNullSafe(F.lag(values).over(window))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the mode of pre-counted values, ignoring nulls. Ties are broken by the smallest value."""
    candidate = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), candidate))["value"]
