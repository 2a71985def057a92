"""Column expressions shared by corpus operators, and helpers for adding result columns to input rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join


def to_utf8(text: Column | str) -> Column:
    """Encode text as valid UTF-8 bytes. Null becomes empty, and invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def digest(content: Column | str) -> Column:
    """Return the SHA-256 hash of ``content``, truncated to 16 bytes, for use as a join key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudorandom number in [0, 1) that is deterministic across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, is nonzero and has only finite components."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def pack_row_struct(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``extra_cols``, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_row_struct(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add ``results``, replacing any columns with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update(
        {name.lower(): result.alias(name) for name, result in results.items()}
    )
    return df.select(*columns.values())


def join_results_by_key(df: DataFrame, results: DataFrame, count_col: str) -> DataFrame:
    """Left-join ``results`` to ``df`` on ``key``. ``count_col`` holds the number of rows for each key.

    Hot keys are salted by ``id`` and input partition id, so they are split even if ids are null or duplicated.
    """
    return lookup_join(
        df, results, ["key"], "left", ["id", F.spark_partition_id()], key_size=count_col
    )
