"""Tests for the query plan properties that determine job cost at scale."""

import re

import pytest
from pyarrow import parquet
from pyspark.sql import DataFrameWriter

from daybook import PLAYS, USERS
from daybook.operators.facts import build_facts
from daybook.operators.validation import rejected_rows
from daybook.plans.derived import UniquePlays
from daybook.plans.erasure import erase
from daybook.queries import arrivals, listening
from daybook.queries.dataset import ArchiveDataset
from daybook.runtime import session_settings
from daybook.sources.drops import read_drops
from daybook.streaming.layers import upsert_history
from tests.helpers import (
    data_dir,
    day,
    days,
    make_facts_df,
    make_df,
    make_play,
    user,
    users,
    collect_values,
    write_drop,
)


@pytest.fixture
def archive(spark):
    return ArchiveDataset(spark, data_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def get_downstream_operators(df, table):
    """Return the names of the operators downstream of scans of ``table`` in the optimized plan of ``df``."""

    def walk(node, ancestors):
        children = node.children()
        if not children.size() and f"{table.path}/" in "".join(
            map(str, get_input_files(node))
        ):
            yield from ancestors
        for i in range(children.size()):
            yield from walk(children.apply(i), [*ancestors, node.nodeName()])

    def get_input_files(leaf):
        return (
            leaf.relation().inputFiles() if leaf.nodeName() == "LogicalRelation" else []
        )

    return set(walk(df._jdf.queryExecution().optimizedPlan(), []))


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame subsequently written to a table or to temporary storage."""
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: written_dfs.append(df) or original_init(writer, df),
    )
    return written_dfs


def test_history_upsert_skips_window_and_aggregate_for_unaffected_users(
    spark, lake, at_either_size, written
):
    upsert_history(lake, USERS, users(spark, user("u1"), user("u2")))
    upsert_history(lake, USERS, users(spark, user("u2", 2)))
    operators = set().union(
        *(get_downstream_operators(df, lake.history(USERS)) for df in written)
    )
    assert "Join" in operators and not operators & {
        "Window",
        "Aggregate",
        "RepartitionByExpression",
    }


def test_unique_plays_update_skips_window_and_aggregate_for_unaffected_plays(
    spark, lake, at_either_size, written
):
    for drop in (1, 2):
        UniquePlays(lake).update(
            make_facts_df(
                spark, make_play("resent", drop), make_play(f"p{drop}", drop)
            ),
            days(drop),
        )
    operators = set().union(
        *(get_downstream_operators(df, UniquePlays(lake).table) for df in written)
    )
    assert "Join" in operators and not operators & {"Window", "Aggregate"}


def test_erasing_few_accounts_does_not_shuffle_stored_rows(spark, lake, written):
    silver = lake.facts(PLAYS)
    silver.replace(
        make_facts_df(spark, make_play("p1", user_id="closed"), make_play("p2"))
    )
    erase(silver, make_df(spark, [("closed",)], "user_id string"))
    operators = set().union(*(get_downstream_operators(df, silver) for df in written))
    assert "Join" in operators and not operators & {
        "RebalancePartitions",
        "RepartitionByExpression",
    }
    assert collect_values(silver.read(), "play_id") == ["p2"]


def test_landing_and_validation_do_not_shuffle(spark, source, plan_of):
    write_drop(source, 1, [make_play()])
    assert (
        count_shuffles(
            plan_of(rejected_rows(read_drops(spark, PLAYS, source, day(1)), PLAYS))
        )
        == 0
    )


def test_build_facts_partially_deduplicates_before_single_shuffle(archive, plan_of):
    plan = plan_of(build_facts(archive.bronze(PLAYS), PLAYS))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*WindowGroupLimit [^\n]*Partial", plan, re.DOTALL)
    assert "Python" not in plan


def test_history_adds_one_shuffle_after_deduplication(archive, plan_of):
    assert (
        count_shuffles(plan_of(archive.kept_users())),
        count_shuffles(plan_of(archive.history())),
    ) == (1, 2)


def test_snapshot_date_filter_is_pushed_down_through_validation_and_dedup(
    archive, plan_of
):
    for df in (archive.facts(), archive.quarantine(USERS)):
        plan = plan_of(df.filter("snapshot_date = DATE'2025-10-10'"), "formatted")
        assert "EqualTo(snapshot_date,2025-10-10)" in plan


def test_counting_facts_prunes_columns_and_does_not_sort(spark, plan_of):
    plan = plan_of(arrivals.rows_per_snapshot(spark, data_dir("sf0.001")), "formatted")
    assert (
        "struct<play_id:string,user_id:string,played_at:string,ms_played:string,snapshot_date:date>"
        in plan
    )
    assert "Sort" not in plan


def test_history_above_broadcast_threshold_uses_salted_join(
    spark, as_if_large, plan_of
):
    plan = plan_of(listening.plays_with_user_version(spark, data_dir("sf0.001")))
    assert re.search(r"SortMergeJoin \[user_id#\d+, _salt#", plan)
    assert all(
        "_key_hash" in line for line in plan.splitlines() if "BroadcastHashJoin" in line
    )
    assert "NestedLoop" not in plan


def test_hot_key_detection_does_not_recompute_facts(spark, as_if_large, plan_of):
    plan = plan_of(listening.plays_with_user_version(spark, data_dir("sf0.001")))
    assert len(re.findall(r"WindowGroupLimit [^\n]*Final", plan)) == 1


def test_rejected_rows_casts_column_once_across_rules(archive, plan_of):
    plan = plan_of(rejected_rows(archive.bronze(PLAYS), PLAYS))
    assert len(re.findall(r"try_cast\(ms_played#", plan)) == 1


def test_timestamps_are_written_as_int64_by_default(spark, lake):
    config_key = "spark.sql.parquet.outputTimestampType"
    with session_settings(spark, {config_key: "INT96"}):
        spark.conf.unset(config_key)
        lake.facts(PLAYS).replace(make_facts_df(spark, make_play()), days(1))
    (file_path,) = lake.facts(PLAYS).read().inputFiles()
    schema = parquet.read_metadata(file_path).schema
    assert schema.column(schema.names.index("played_at")).physical_type == "INT64"
