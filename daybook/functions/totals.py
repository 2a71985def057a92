"""Aggregations that tolerate overflow and outliers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_sum(amount: Column | str) -> Column:
    """Sum a column, returning null on 64-bit overflow so that one extreme value cannot fail a job or a stream.

    A null amount is treated as a subtotal that overflowed, and makes the sum null as well.
    """
    return F.when(F.count(amount) == F.count("*"), F.try_sum(amount))


def array_median(values: Column) -> Column:
    """Return the median of a small array, averaging the middle two values if its size is even; null if it is empty."""
    sorted_values = F.array_sort(values)
    midpoint = (F.size(values) - 1) / 2
    return (
        F.get(sorted_values, F.floor(midpoint).cast("int"))
        + F.get(sorted_values, F.ceil(midpoint).cast("int"))
    ) / 2
