"""Streaming aggregations over Bronze plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.days import collect_distinct_days
from daybook.feeds import PLAYS
from daybook.functions.times import hour_start, to_utc_date
from daybook.functions.totals import safe_sum
from daybook.operators.facts import compute_fact_changes
from daybook.operators.validation import is_rejected, valid_rows, with_typed_columns
from daybook.runtime import temporary_tables
from daybook.sources.lake import Lake
from daybook.sources.tables import DailyTable, Table
from daybook.spec import Feed
from daybook.streaming.runner import (
    Sink,
    build_append_writer,
    build_foreach_batch_writer,
)


def _build_snapshot_sink(
    table: Table, totals: DataFrame, lake: Lake, name: str
) -> Sink:
    """Build a sink that overwrites ``table`` on every batch with a small aggregate kept in Spark's state store."""
    return Sink(
        build_foreach_batch_writer(
            lambda batch, _: table.rewrite(batch), totals, lake, name
        ).outputMode("complete")
    )


class DailyCounts:
    """Maintain fact counts per event date, restating them when late plays arrive.

    A duplicate that was recorded earlier can move a fact to another date. The job therefore appends every counted
    row to its own ledger, and each batch adds its new facts to the totals and retracts the ones they supersede.
    """

    name = "live_daily_counts"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        # total_ms is a wide decimal so that an extreme duration does not overflow and can be retracted later.
        schema = "event_date date, plays bigint, late_plays bigint, total_ms decimal(38, 0), last_batch bigint"
        self.table = Table(lake.spark, lake.derived_path(self.name), schema)
        self.ledger = DailyTable(
            lake.spark, lake.derived_path(f"{self.name}_ledger"), PLAYS.silver_schema
        )

    def read(self) -> DataFrame:
        columns = [
            "event_date",
            "plays",
            "late_plays",
            "try_cast(total_ms AS bigint) AS total_ms",
        ]
        return self.table.read().filter("plays > 0").selectExpr(*columns)

    def sinks(self, bronze: DataFrame) -> list[Sink]:
        return [
            Sink(build_foreach_batch_writer(self.apply, bronze, self.lake, self.name))
        ]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Totals are written first and record ``batch_id``, so retries are idempotent."""

        def to_deltas(facts: DataFrame, sign: int) -> DataFrame:
            late_delta = f"if(snapshot_date > event_date, {sign}, 0)"
            duration_delta = f"{sign} * ms_played"
            return facts.selectExpr(
                "event_date", str(sign), late_delta, duration_delta, str(batch_id)
            )

        # Source file and ingestion time do not affect the counts, so the ledger stores both as null.
        without_lineage = batch.withColumns(
            {name: F.nullif(name, name) for name in ("source_file", "ingested_at")}
        )
        with temporary_tables(self.lake.spark) as materialize:
            added, superseded = compute_fact_changes(
                self.ledger.read(collect_distinct_days(batch)),
                without_lineage,
                PLAYS,
                materialize,
            )
            totals = self.table.read()
            if totals.filter(F.col("last_batch") == batch_id).isEmpty():
                sums = (
                    F.sum(name).alias(name)
                    for name in ("plays", "late_plays", "total_ms")
                )
                combined = totals.union(to_deltas(added, 1)).union(
                    to_deltas(superseded, -1)
                )
                self.table.rewrite(
                    combined.groupBy("event_date").agg(
                        *sums, F.max("last_batch").alias("last_batch")
                    )
                )
            self.ledger.append(added)


class HourlyTraffic:
    """Count valid rows per event hour. Accepted totals are final ``cutoff_days`` after the event date.

    Lateness is based on each row's drop date rather than a watermark, so the result is independent of arrival
    order. Rows past the cutoff are counted separately and written to the ``too_late`` table.
    """

    name = "hourly_traffic"

    def __init__(self, lake: Lake, cutoff_days: int = 3) -> None:
        self.lake = lake
        self.cutoff_days = cutoff_days
        schema = "hour_start timestamp, accepted_rows bigint, total_ms bigint, too_late_rows bigint"
        self.table = Table(lake.spark, lake.derived_path(self.name), schema)
        self.too_late = DailyTable(
            lake.spark, lake.derived_path("too_late_plays"), PLAYS.typed_schema
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def sinks(self, bronze: DataFrame) -> list[Sink]:
        plays = valid_rows(bronze, PLAYS)
        is_late = (
            F.datediff("snapshot_date", to_utc_date("played_at")) > self.cutoff_days
        )
        hourly_totals = plays.groupBy(hour_start("played_at").alias("hour_start")).agg(
            F.count_if(~is_late).alias("accepted_rows"),
            safe_sum(F.when(is_late, 0).otherwise(F.col("ms_played"))).alias(
                "total_ms"
            ),
            F.count_if(is_late).alias("too_late_rows"),
        )
        return [
            _build_snapshot_sink(self.table, hourly_totals, self.lake, self.name),
            Sink(
                build_append_writer(
                    self.too_late, plays.filter(is_late), self.lake, "too_late_plays"
                )
            ),
        ]


class RejectMonitor:
    """Track a feed's reject rate per source file, alerting when it exceeds one row in ``alert_one_in``.

    The number of files is unbounded, so counts are kept in a table partitioned by drop date rather than in a state
    store. Each batch overwrites only the affected partitions.
    """

    def __init__(self, lake: Lake, feed: Feed = PLAYS, alert_one_in: int = 20) -> None:
        self.lake = lake
        self.feed = feed
        self.alert_one_in = alert_one_in
        self.name = f"{feed.name}_reject_rates"
        schema = (
            "snapshot_date date, source_file string, row_count bigint, rejected_rows bigint,"
            " reject_rate double, alert boolean, last_batch bigint"
        )
        self.table = DailyTable(lake.spark, lake.derived_path(self.name), schema)

    def read(self) -> DataFrame:
        return self.table.read().drop("last_batch")

    def sinks(self, bronze: DataFrame) -> list[Sink]:
        return [
            Sink(build_foreach_batch_writer(self.apply, bronze, self.lake, self.name))
        ]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the per-file counts, skipping files already updated by ``batch_id``."""
        file_key = ["snapshot_date", "source_file"]
        rejected_count = F.count_if(is_rejected(self.feed.enforced_rules))
        by_file = with_typed_columns(batch, self.feed).groupBy(*file_key)
        with temporary_tables(self.lake.spark) as materialize:
            counts = materialize(
                by_file.agg(
                    F.count("*").alias("row_count"),
                    rejected_count.alias("rejected_rows"),
                )
            )
            days = collect_distinct_days(counts)
            stored_counts = self.table.read(days).select(*counts.columns, "last_batch")
            new_counts = counts.withColumn("last_batch", F.lit(batch_id)).join(
                stored_counts, [*file_key, "last_batch"], "anti"
            )
            totals = (
                stored_counts.unionByName(new_counts)
                .groupBy(*file_key)
                .agg(
                    F.sum("row_count").alias("row_count"),
                    F.sum("rejected_rows").alias("rejected_rows"),
                    F.expr("sum(rejected_rows) / sum(row_count) AS reject_rate"),
                    F.expr(
                        f"sum(rejected_rows) * {self.alert_one_in} > sum(row_count) AS alert"
                    ),
                    F.max("last_batch").alias("last_batch"),
                )
            )
            self.table.rewrite(totals, days)
