"""Validate tables against their declared schemas."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when a table's columns do not match its declared schema."""


def check_schema(
    actual_schema: StructType, expected_schema: StructType, table_name: str
) -> None:
    """Raise ``SchemaMismatch`` on the first column with an unexpected name, position or type."""
    for actual, expected in zip_longest(actual_schema, expected_schema):
        if actual is None:
            raise SchemaMismatch(f"{table_name}: column {expected.name} is missing")
        if expected is None:
            raise SchemaMismatch(f"{table_name}: column {actual.name} is not declared")
        if actual.name != expected.name:
            raise SchemaMismatch(
                f"{table_name}: expected column {expected.name}, found {actual.name}"
            )
        actual_type = actual.dataType.simpleString()
        expected_type = expected.dataType.simpleString()
        if actual_type != expected_type:
            raise SchemaMismatch(
                f"{table_name}: column {actual.name} is {actual_type}, declared {expected_type}"
            )


def select_declared_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the ``schema`` columns present in ``df``. Reports omit the provenance columns of stored tables."""
    return df.selectExpr(*(f"`{name}`" for name in schema.names if name in df.columns))
