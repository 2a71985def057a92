"""Recovery scenarios that report table state after reruns, corrected deliveries and restarts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.analytics.loads import (
    union_with_label,
    count_rows_by_layer,
    summarize_layers,
    diff_tables,
)
from daybook.days import collect_distinct_days, in_days
from daybook.feeds import PLAYS, USERS
from daybook.functions.totals import safe_sum
from daybook.plans.corrections import reprocess_quarantine, replace_extracts
from daybook.plans.ingest import (
    LostColumns,
    ingest,
    land,
    load,
    build_merged_history,
    resume,
    store_bronze,
    store_silver,
)
from daybook.plans.verification import compare_with_bronze
from daybook.queries.dataset import union_feed_reports
from daybook.queries.workspace import FIRST_RUN, SECOND_RUN, Workspace
from daybook.runtime import materialize
from daybook.spec import Feed, not_negative


def rerun_plays_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all plays, then rerun the earliest drop. Only that partition's ``ingested_at`` changes in Silver."""
    return _rerun_earliest(Workspace(spark, data_dir), PLAYS)


def rerun_users_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all user extracts, then rerun the earliest. The rerun neither adds versions nor reverts any user."""
    return _rerun_earliest(Workspace(spark, data_dir), USERS)


def idempotent_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every drop twice and count the differing rows per layer, ignoring ``ingested_at``."""
    return union_feed_reports(
        spark, partial(_rerun_differences, Workspace(spark, data_dir))
    )


def replace_corrected_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite play partitions with the resent data and count rows per snapshot date and layer."""
    work = Workspace(spark, data_dir)
    work.load(PLAYS, work.archive.bronze(PLAYS))
    resent_days = work.load(PLAYS, work.archive.resent(PLAYS))

    layers = work.lake.read_layers(PLAYS)
    counts_df = count_rows_by_layer(layers, work.lake.started_days(PLAYS))
    total_duration_df = (
        layers["silver"]
        .groupBy("snapshot_date")
        .agg(safe_sum("ms_played").alias("total_ms"))
    )
    return counts_df.join(total_duration_df, "snapshot_date", "left").select(
        "snapshot_date",
        in_days(resent_days).alias("replaced"),
        *counts_df.columns[1:],
        F.expr("if(silver_rows = 0, 0, total_ms) AS total_ms"),
    )


def stale_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the resent plays to Bronze only, then detect stale downstream partitions from the stored data alone."""
    work = Workspace(spark, data_dir)
    work.load(PLAYS, work.archive.bronze(PLAYS))
    resent_df = work.archive.resent(PLAYS)
    store_bronze(work.lake, PLAYS, resent_df, collect_distinct_days(resent_df))
    return compare_with_bronze(work.lake, PLAYS)


def strict_contract_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the resent plays in strict mode. A drop missing a required column leaves its partition unchanged."""
    work = Workspace(spark, data_dir)
    work.refine(PLAYS, work.archive.bronze(PLAYS))
    resent_df = work.archive.resent(PLAYS)
    days, missing_columns_by_day = collect_distinct_days(resent_df), {}
    try:
        load(work.lake, PLAYS, resent_df, days, strict=True)
    except LostColumns as exc:
        missing_columns_by_day = exc.by_day

    missing_column_exprs = (
        F.when(in_days([day]), ", ".join(columns))
        for day, columns in missing_columns_by_day.items()
    )
    return count_rows_by_layer(
        {"silver": work.lake.facts(PLAYS).read(days)}, days
    ).select(
        "snapshot_date",
        (~in_days(missing_columns_by_day)).alias("accepted"),
        F.coalesce(*missing_column_exprs, F.lit("")).alias("missing_columns"),
        "silver_rows",
    )


def merge_corrected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the resent extracts into the user history. Versions are updated or inserted, never deleted."""
    work = Workspace(spark, data_dir)
    work.refine(USERS, work.archive.bronze(USERS))
    work.refine(USERS, work.archive.resent(USERS))
    return work.lake.history(USERS).read()


def rebuild_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the user history with the resent extracts, removing versions found only in the extracts they replace."""
    work = Workspace(spark, data_dir)
    work.load(USERS, work.archive.bronze(USERS))
    resent_df = work.archive.resent(USERS)
    replace_extracts(work.lake, USERS, resent_df, collect_distinct_days(resent_df))
    return work.lake.history(USERS).read()


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined plays with a relaxed rule that allows zero durations, and return Silver."""
    work = Workspace(spark, data_dir)
    work.refine(PLAYS, work.archive.bronze(PLAYS))
    reprocess_quarantine(
        work.lake, PLAYS.with_rule_replaced("ms_played <= 0", not_negative("ms_played"))
    )
    return work.lake.facts(PLAYS).read()


def resume_plays_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the latest drop's quarantine write, then resume ingestion over all dates.

    Return row counts and ingestion times per layer and snapshot date, showing that only that drop was reprocessed.
    """
    work = Workspace(spark, data_dir)
    lake = work.lake
    source = work.source(PLAYS)
    days = work.restore_drops(PLAYS)
    earlier_days, latest_days = days[:-1], days[-1:]
    ingest(lake, PLAYS, source, earlier_days, FIRST_RUN)
    land(lake, PLAYS, source, latest_days, FIRST_RUN)
    store_silver(lake, PLAYS, lake.bronze(PLAYS).read(latest_days), latest_days)

    resume(lake, PLAYS, source, days, SECOND_RUN)
    return summarize_layers(lake.read_layers(PLAYS), days)


def recover_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure while merging the latest extract, then restart with only that extract.

    The failure occurs after the overwrite has cleared the history table but before it writes any new rows.
    Return the history after the restart.
    """
    work = Workspace(spark, data_dir)
    bronze_df = work.archive.bronze(USERS)
    days = work.archive.drops(USERS)
    earlier_days, latest_days = days[:-1], days[-1:]
    work.refine(USERS, bronze_df, earlier_days)
    history_table = work.lake.history(USERS)
    history_table.stage(
        build_merged_history(work.lake, USERS, bronze_df.filter(in_days(latest_days)))
    )
    history_table.empty().write.parquet(history_table.path, mode="overwrite")

    work.refine(USERS, bronze_df, latest_days)
    return work.lake.history(USERS).read()


def _rerun_earliest(work: Workspace, feed: Feed) -> DataFrame:
    days = work.restore_drops(feed)
    ingest(work.lake, feed, work.source(feed), days, FIRST_RUN)
    ingest(work.lake, feed, work.source(feed), days[:1], SECOND_RUN)
    return work.lake.silver(feed).read()


def _rerun_differences(work: Workspace, feed: Feed) -> DataFrame:
    def read_layers_without_ingested_at() -> dict[str, DataFrame]:
        return {
            layer: df.drop("ingested_at")
            for layer, df in work.lake.read_layers(feed).items()
        }

    days = work.restore_drops(feed)
    ingest(work.lake, feed, work.source(feed), days, FIRST_RUN)
    first_run_layers = {
        layer: materialize(df)
        for layer, df in read_layers_without_ingested_at().items()
    }
    ingest(work.lake, feed, work.source(feed), days, SECOND_RUN)
    diffs_by_layer = {
        layer: diff_tables(first_run_layers[layer], rerun_df)
        for layer, rerun_df in read_layers_without_ingested_at().items()
    }
    return union_with_label(diffs_by_layer, "layer")
