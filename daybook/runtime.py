"""Spark runtime utilities for shared scratch storage, size estimates and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from daybook.sources.files import Location, ManagedDirectory

T = TypeVar("T")

# During a sort or aggregation, compressed Parquet expands about 15x in memory and shuffle data about 5x.
SCAN_BYTES = 16 << 20
SHUFFLE_BYTES = 32 << 20
# Every ingested row includes its source file path, which compresses well in a shuffle, so rows expand 10x afterwards.
SORT_ROWS = 500_000
SORT_BYTES = 8 << 20
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_WRITE_DEFAULTS = {
    # A task that writes only a few date partitions can keep a writer open for each and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Spark's default, INT96, encodes each timestamp as a 12-byte binary that the writer must copy, hash and compare.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_bounds_lock = threading.Lock()
_bounded_blocks: Counter[SparkSession] = Counter()
_bounds: dict[SparkSession, ExitStack] = {}


def _get_shared_folder(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_folder = ManagedDirectory(
            Location(spark, tempfile.gettempdir()), "daybook"
        )
        temp_folder.remove_at_exit()
        folder = temp_folder.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = ManagedDirectory(
        Location(spark, _get_shared_folder(spark)), f"daybook-{label}"
    )
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that survives executor loss.

    Unlike a checkpoint, the table has accurate size statistics, so later joins can decide whether to broadcast it.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``materialize`` whose tables are removed on context exit, for jobs that run repeatedly."""
    folder = ManagedDirectory(
        Location(spark, _get_shared_folder(spark)), "daybook-tables"
    )
    try:
        yield lambda rows: _store(rows, ManagedDirectory(folder, "table"))
    finally:
        folder.remove()


def _store(rows: DataFrame, folder: ManagedDirectory) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, preserving partitioning and ordering."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def materialize_for_broadcast(lookup: DataFrame) -> DataFrame:
    """Materialize a derived lookup estimated to be too large to broadcast, so the planner uses its actual size.

    Spark estimates an aggregate's size from its input. Writing the small side of a join once is far cheaper
    than shuffling the large side unnecessarily.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def bounded_tasks(spark: SparkSession, *shuffled: DataFrame) -> Iterator[None]:
    """Temporarily cap the input size per task, so that more data produces more tasks rather than larger ones.

    Adaptive query execution never splits window or aggregate partitions. Pass the stored tables that the block
    sorts or groups by key as ``shuffled``, so that the shuffle partition count scales with their row count.

    Stricter session settings are preserved. Contexts may overlap across threads; the last to exit restores the config.
    """
    row_count = sum(table.count() for table in shuffled if not fits_broadcast(table))
    with _bounds_lock:
        if not _bounded_blocks[spark]:
            _bounds[spark] = ExitStack()
            _bounds[spark].enter_context(
                session_settings(spark, _get_task_limit_settings(spark))
            )
        if row_count > SORT_ROWS:
            _bounds[spark].enter_context(
                session_settings(spark, _get_sort_settings(spark, row_count))
            )
        _bounded_blocks[spark] += 1
    try:
        yield
    finally:
        with _bounds_lock:
            _bounded_blocks[spark] -= 1
            if not _bounded_blocks[spark]:
                del _bounded_blocks[spark]
                _bounds.pop(spark).close()


def _get_task_limit_settings(spark: SparkSession) -> dict[str, str]:
    size_settings = _cap_size_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
            _ADVISORY_PARTITION_SIZE_KEY: SHUFFLE_BYTES,
        },
    )
    return size_settings | {
        name: spark.conf.get(name, value) for name, value in _WRITE_DEFAULTS.items()
    }


def _get_sort_settings(spark: SparkSession, row_count: int) -> dict[str, str]:
    min_partitions = math.ceil(row_count / SORT_ROWS)
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    partition_settings = {
        name: str(max(min_partitions, int(spark.conf.get(name, default_partitions))))
        for name in config_keys
    }
    return partition_settings | _cap_size_settings(
        spark, {_ADVISORY_PARTITION_SIZE_KEY: SORT_BYTES}
    )


def _cap_size_settings(spark: SparkSession, sizes: Mapping[str, int]) -> dict[str, str]:
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return {
        name: str(min(size, parse_bytes(spark.conf.get(name, str(size)))))
        for name, size in sizes.items()
    }
