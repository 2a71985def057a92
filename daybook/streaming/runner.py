"""Helpers for reading, writing and running Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daybook.runtime import session_settings
from daybook.sources.drops import STREAM_OPTIONS
from daybook.sources.lake import Lake
from daybook.sources.tables import DailyTable
from daybook.spec import Feed
from daybook.streaming.appender import append_once


@dataclass(frozen=True)
class Sink:
    """A configured stream writer and the Spark SQL settings required when starting it."""

    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)


def read_bronze_stream(
    spark: SparkSession, feed: Feed, path: str, **options: str
) -> DataFrame:
    """Stream Bronze rows from the Parquet files in ``path``. ``options`` are passed to Spark's file source."""
    reader = spark.readStream.schema(feed.bronze_schema).options(
        **STREAM_OPTIONS | options
    )
    return reader.parquet(path).select(*feed.bronze_schema.names)


def build_append_writer(
    table: DailyTable, df: DataFrame, lake: Lake, name: str
) -> DataStreamWriter:
    """Build a writer that appends the stream to ``table`` with exactly-once semantics."""
    progress_path = f"{lake.stream_progress_path(name)}/table"
    return build_foreach_batch_writer(
        lambda batch, batch_id: append_once(table, batch, progress_path, batch_id),
        df,
        lake,
        name,
    )


def build_foreach_batch_writer(
    process_batch: Callable[[DataFrame, int], object],
    df: DataFrame,
    lake: Lake,
    name: str,
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. ``process_batch`` must be idempotent, as a restart may retry the last batch."""
    return df.writeStream.foreachBatch(process_batch).options(
        checkpointLocation=lake.stream_progress_path(name)
    )


def start(
    spark: SparkSession, sinks: Iterable[Sink], **trigger: str | bool
) -> list[StreamingQuery]:
    """Start the queries from their checkpoints, with a trigger such as ``processingTime="5 minutes"``."""
    queries: list[StreamingQuery] = []
    try:
        for sink in sinks:
            with session_settings(spark, sink.settings):
                queries.append(sink.writer.trigger(**trigger).start())
    except Exception:
        _stop_queries(queries)
        raise
    return queries


def run_available_now(spark: SparkSession, sinks: Iterable[Sink]) -> None:
    """Process all data that has arrived since the last run, then stop."""
    queries = start(spark, sinks, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        _stop_queries(queries)


def _stop_queries(queries: Iterable[StreamingQuery]) -> None:
    for query in queries:
        query.stop()
