"""Helpers for running NumPy code on Arrow batches and groups of rows in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from daybook.llm.support.arrays import (
    sizes_to_bounds,
    iter_chunk_ranges,
    flatten_bytes,
    run_bounds,
)
from daybook.runtime import create_scratch_folder, session_settings, temporary_tables

MaterializeFn = Callable[[DataFrame], DataFrame]
Columns = Sequence[pa.Array | np.ndarray | list]

CHUNK_SIZE = 1 << 20
ARROW_BATCH_BYTES = 1 << 23

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TASKS_PER_PARTITION = 4
_LIBRARY_ARCHIVE = "daybook-tasks.zip"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Provide temporary tables for a multi-step job, deleting each step's shuffle files once its table is written."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(spark, settings), temporary_tables(spark) as materialize:
        yield materialize


@contextmanager
def rolling_table(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Provide a temporary table for iterative state. Writing a new table deletes the previous one."""
    with ExitStack() as stack:

        def replace_table(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(temporary_tables(spark))(df)

        yield replace_table


def _configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this library to executors so they can import it without installing it.

    By default a batch of documents can reach 64 MB, and each worker would hold several copies of it. An explicitly
    configured batch size is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    if any(name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("daybook"), "daybook"):
            archive.writestr(name, source)
    target = create_scratch_folder(spark, "library") / _LIBRARY_ARCHIVE
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri)


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to a non-null text or list column, in chunks of about ``CHUNK_SIZE`` elements."""
    _configure_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            is_list = pa.types.is_list(values.type)
            bounds = (
                sizes_to_bounds(values.value_lengths().to_numpy())
                if is_list
                else flatten_bytes(values)[1]
            )
            for start, end in iter_chunk_ranges(bounds, CHUNK_SIZE):
                yield func(values[start:end]).cast(arrow_type)
        _release_memory()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a ``func`` that yields plain columns in ``schema`` order."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by non-null ``key_cols`` and call ``func`` with batches of complete groups and their bounds.

    Calling once per batch instead of per group keeps millions of small groups cheap. The caller must limit group size.
    """

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            bounds = run_bounds(
                *(batch[name].to_numpy(zero_copy_only=False) for name in key_cols)
            )
            if len(bounds) > 2:
                yield from func(batch[: bounds[-2]], bounds[:-1])
            pending_group = batch[bounds[-2] :]
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return map_batches(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols),
        process_partition,
        schema,
    )


def map_each_group(
    df: DataFrame, key_col: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to one group at a time. Intended for large groups whose size the caller limits."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_arrays(
            list(func(_to_record_batch(group))), schema=arrow_schema
        )

    return df.groupBy(key_col).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bounded-size group of ``left`` and the matching group of ``right``, which may be empty."""
    _configure_session(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not len(left_group):
            return arrow_schema.empty_table()
        return pa.Table.from_arrays(
            list(func(_to_record_batch(left_group), _to_record_batch(right_group))),
            schema=arrow_schema,
        )

    return (
        left.groupBy(key_col)
        .cogroup(right.groupBy(key_col))
        .applyInArrow(process_cogroup, schema)
    )


def repartition_round_robin(
    df: DataFrame, group_id_col: str, num_groups: int
) -> DataFrame:
    """Assign groups to partitions round-robin by zero-based integer id; hash partitioning would be uneven."""
    max_partitions = _TASKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.repartitionById(max(min(num_groups, max_partitions), 1), group_id_col)


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )
