"""CLI tests against a data lake populated through the CLI itself."""

import pytest

from daybook import PLAYS, USERS, Lake
from daybook.cli import main
from daybook.plans.derived import UniquePlays
from daybook.plans.warehouse import SegmentedPlays
from daybook.queries.catalog import LAKE_REPORTS
from daybook.queries.dataset import LakeDataset
from daybook.sources.drops import read_drops
from tests.helpers import (
    day,
    parse_timestamp,
    make_play,
    collect_rows,
    user,
    collect_values,
    write_drop,
)

SKIPS_FEED_TOML = """
kind = "facts"
name = "skips"
key = ["session", "position"]
event_time = "skipped_at"
record_time = "skipped_at"
rules = [{readable = "skipped_at"}, {reason = "far down the queue", fails_when = "position_c > %d"}]
columns = {session = "string", position = "int", skipped_at = "timestamp"}
"""


def run(lake, command):
    return main([*command.split(), "--output-dir", lake.root])


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    source = tmp_path_factory.mktemp("source")
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    write_drop(
        source / "plays", 1, [make_play("p1"), make_play("bad", ms_played="3:07")]
    )
    write_drop(source / "plays", 2, [make_play("p1"), make_play("p2", 2)])
    write_drop(source / "users", 1, [user()])
    date_args = "--snapshot-date 2026-03-01 --through 2026-03-02"
    assert (
        run(lake, f"daily --source {source} {date_args} --run-time 2026-03-10T02:00")
        == 0
    )
    return lake


def test_daily_loads_both_feeds_with_the_given_run_time(loaded):
    assert collect_values(loaded.facts(PLAYS).read(), "play_id") == ["p1", "p1", "p2"]
    assert collect_values(loaded.history(USERS).read(), "ingested_at") == [
        parse_timestamp("2026-03-10T02:00")
    ]


def test_report_prints_or_saves_results(spark, loaded, tmp_path, capsys):
    run(loaded, "report quarantine_salvage")
    assert "187000" in capsys.readouterr().out
    run(loaded, f"report daily_event_counts --save {tmp_path}/counts")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/counts")) == [
        (day(1), 2),
        (day(2), 1),
    ]


def test_lake_reports_read_stored_layers(spark, loaded):
    assert collect_rows(
        LakeDataset(spark, loaded.root).unique_plays(), "play_id", "snapshot_date"
    ) == [
        ("p1", day(1)),
        ("p2", day(2)),
    ]
    row_counts = {
        "rows_per_snapshot": 2,
        "schema_contract": 22,
        "plays_with_user_version": 3,
        "history_integrity_audit": 0,
    }
    assert {
        name: LAKE_REPORTS[name](spark, loaded.root).count() for name in row_counts
    } == row_counts


def test_export_can_be_streamed_into_another_lake(loaded, lake, source):
    run(
        loaded,
        f"export --feed plays --snapshot-date 2026-03-01 2026-03-02 --target {source}",
    )
    run(lake, f"stream --feed plays --source {source}")
    columns = [*PLAYS.columns, "event_date", "snapshot_date"]
    assert collect_rows(lake.facts(PLAYS).read(), *columns) == collect_rows(
        loaded.facts(PLAYS).read(), *columns
    )
    assert lake.quarantine(PLAYS).read().isEmpty()


def test_maintenance_commands_leave_healthy_silver_tables_unchanged(loaded, capsys):
    rows_before = [collect_rows(loaded.silver(feed).read()) for feed in (PLAYS, USERS)]
    date_args = "--snapshot-date 2026-03-01"
    daily_commands = [
        f"{command} {date_args}"
        for command in ("derive", "star", "compact --feed plays", "repair --feed plays")
    ]
    for command in (
        *daily_commands,
        "rebuild --feed users",
        "erase --dry-run",
        "erase",
        "status --feed users",
    ):
        assert run(loaded, command) == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [
        "refined again: no day",
        "closed accounts: 0",
        "2026-03-01 finished",
    ]
    assert [
        collect_rows(loaded.silver(feed).read()) for feed in (PLAYS, USERS)
    ] == rows_before


def test_corrections_propagate_to_derived_tables_and_exports_when_one_day_is_rejected(
    lake, source, tmp_path, capsys
):
    date_args = "--snapshot-date 2026-03-01 --through 2026-03-03"

    def ingest_derive_and_export(*drops):
        for day_number, rows in enumerate(drops, start=1):
            write_drop(source, day_number, rows)
        exit_code = run(
            lake, f"ingest --strict --feed plays --source {source} {date_args}"
        )
        run(lake, f"derive {date_args}")
        run(lake, f"export --feed plays {date_args} --target {tmp_path}/export")
        return exit_code

    assert (
        ingest_derive_and_export(
            [make_play("p1", ms_played="100")], [make_play("p2")], [make_play("p3")]
        )
        == 0
    )
    assert (
        ingest_derive_and_export(
            [make_play("p1", ms_played="900")],
            [make_play("p2", ms_played="0")],
            [make_play(None)],
        )
        == 1
    )
    assert "2026-03-03 has no play_id" in capsys.readouterr().err
    for derived_table in (UniquePlays(lake), SegmentedPlays(lake)):
        assert collect_rows(derived_table.read(), "play_id", "ms_played") == [
            ("p1", 900),
            ("p3", 1000),
        ]
    exported_df = read_drops(
        lake.spark, PLAYS, f"{tmp_path}/export", [day(1), day(2), day(3)]
    )
    assert collect_rows(exported_df, "play_id", "ms_played") == [
        ("p1", "900"),
        ("p3", "1000"),
    ]


def test_toml_feed_is_ingested_and_quarantined_rows_are_released_after_relaxing_rule(
    spark, lake, source, tmp_path
):
    write_drop(
        source,
        1,
        [
            {"session": "s", "position": position, "skipped_at": "2026-03-01"}
            for position in (1, 1, 2, 500)
        ],
    )
    config_path = tmp_path / "skips.toml"
    config_path.write_text(SKIPS_FEED_TOML % 100)
    run(
        lake,
        f"ingest --feed {config_path} --source {source} --snapshot-date 2026-03-01",
    )
    assert collect_values(
        spark.read.parquet(f"{lake.root}/silver/skips"), "position"
    ) == [1, 2]

    config_path.write_text(SKIPS_FEED_TOML % 1000)
    run(lake, f"release --feed {config_path}")
    assert collect_values(
        spark.read.parquet(f"{lake.root}/silver/skips"), "position"
    ) == [1, 2, 500]


def test_missing_drop_exits_with_status_1_and_error_message(lake, source, capsys):
    assert (
        run(lake, f"ingest --feed plays --source {source} --snapshot-date 2026-03-01")
        == 1
    )
    assert "no drop of plays" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "refine --feed plays --snapshot-date 2026-3-1",
        "refine --feed plays --snapshot-date 2026-03-02 --through 2026-03-01",
        "refine --feed missing.toml --snapshot-date 2026-03-01",
        "rebuild --feed plays",
    ],
)
def test_invalid_arguments_exit_with_status_2(lake, command):
    with pytest.raises(SystemExit, match="2"):
        run(lake, command)
