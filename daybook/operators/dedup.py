"""Deterministic deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyarrow import RecordBatch, compute
from pyspark.sql import DataFrame

from daybook.functions.text import parse_as
from daybook.operators.joins import KeyFilter
from daybook.spec import Feed


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], limit: int, rank: str
) -> DataFrame:
    """Return the top ``limit`` rows per key by the SQL sort expressions ``order``, numbered from 1 in ``rank``.

    Spark applies this form of rank filter both before and after the shuffle, so each map task
    emits at most ``limit`` rows per key, however skewed the key is.
    """
    window = f"PARTITION BY {', '.join(f'`{name}`' for name in key)} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank}").filter(
        f"{rank} <= {limit}"
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return top_per_key(rows, key, order, limit=1, rank="_rank").drop("_rank")


def tie_breakers(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return sort expressions for a deterministic order: ``columns``, then any lineage columns, nulls last."""
    lineage_cols = [
        name for name in ("source_file", "ingested_at") if name in rows.columns
    ]
    return [f"`{name}` NULLS LAST" for name in dict.fromkeys([*columns, *lineage_cols])]


def deduplicate_per_drop(valid: DataFrame, feed: Feed, time_col: str) -> DataFrame:
    """Keep the row with the earliest ``time_col`` per drop and key, breaking ties by ascending value columns."""
    return first_per_key(
        valid,
        [*feed.key, "snapshot_date"],
        tie_breakers(valid, [time_col, *feed.value_columns]),
    )


def split_duplicate_candidates(
    bronze: DataFrame, feed: Feed, save_temp: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split Bronze rows into possible duplicates and rows whose key is unique in its drop. Only hashes are shuffled."""
    key = [
        (
            parse_as(name, feed.columns[name])
            if name in feed.typed_columns
            else f"`{name}`"
        )
        for name in feed.key
    ]
    return KeyFilter(bronze, [*key, "snapshot_date"], save_temp, repeated=True).split(
        bronze
    )


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so it would send a whole retry storm to one task.
    """

    def deduplicate_batches(batches: Iterable[RecordBatch]) -> Iterator[RecordBatch]:
        for batch in batches:
            yield batch.take(compute.index_in(batch[key].unique(), batch[key]))

    return rows.mapInArrow(deduplicate_batches, rows.schema)
