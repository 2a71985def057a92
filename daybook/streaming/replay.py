"""Replay stored rows through a streaming job to backfill its tables or validate it against the batch job.

Drops are replayed oldest first in several batches, and a batch boundary may fall inside a drop. The job
restarts from its checkpoint for each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.days import day_array, collect_distinct_days
from daybook.runtime import run_concurrently, create_scratch_folder, session_settings
from daybook.sources.drops import write_drops
from daybook.sources.files import Location
from daybook.spec import Feed
from daybook.streaming.runner import Sink, read_bronze_stream, run_available_now

NUM_REPLAY_BATCHES = 3


def replay_bronze(
    tables: Sequence[DataFrame], feed: Feed, job: Callable[[DataFrame], list[Sink]]
) -> None:
    """Replay each of ``tables`` as a separate stream and run ``job`` on the union of the streams."""
    spark = tables[0].sparkSession
    # One concurrent file writer per replay batch lets tasks skip the sort before a partitioned write.
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(NUM_REPLAY_BATCHES + 1)}
    ):
        staged_batches = run_concurrently(
            spark, *(partial(_write_replay_batches, table) for table in tables)
        )
    input_dirs = [create_scratch_folder(spark, "inbox") for _ in tables]
    for batch_dirs in zip(*staged_batches):
        for batch_dir, input_dir in zip(batch_dirs, input_dirs):
            if batch_dir.exists():
                batch_dir.move_to(input_dir / batch_dir.name)
        streams = [
            read_bronze_stream(spark, feed, input_dir.path, recursiveFileLookup="true")
            for input_dir in input_dirs
        ]
        run_available_now(spark, job(reduce(DataFrame.unionByName, streams)))


def replay_lines(lines: DataFrame, root: str, job: Callable[[], list[Sink]]) -> None:
    """Write the ``raw_line`` values to drop files under ``root`` in batches, running ``job`` after each write."""
    replay_batch = _assign_replay_batch(lines)
    for batch_id in range(NUM_REPLAY_BATCHES):
        if write_drops(lines.filter(replay_batch == batch_id), root, append=True):
            run_available_now(lines.sparkSession, job())


def _write_replay_batches(rows: DataFrame) -> list[Location]:
    """Write the rows to Parquet in a single pass, partitioned by replay batch, and return the partition paths."""
    staging_dir = create_scratch_folder(rows.sparkSession, "deliveries") / "rows"
    rows.withColumn("delivery", _assign_replay_batch(rows)).write.partitionBy(
        "delivery"
    ).parquet(staging_dir.path)
    return [
        staging_dir / f"delivery={batch_id}" for batch_id in range(NUM_REPLAY_BATCHES)
    ]


def _assign_replay_batch(rows: DataFrame) -> Column:
    """Return each row's replay batch. Drops are hashed into buckets, which are divided evenly among the batches."""
    days = collect_distinct_days(rows)
    drop_index = F.array_position(day_array(days), F.col("snapshot_date")) - 1
    bucket = drop_index * NUM_REPLAY_BATCHES + F.pmod(
        F.xxhash64(*rows.columns), NUM_REPLAY_BATCHES
    )
    return F.floor(bucket / max(len(days), 1))
