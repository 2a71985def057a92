"""Tests for reading and writing JSON file drops. The corrupt records are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from daybook import PLAYS, FactFeed, MissingDrop, export_drops
from daybook.operators.validation import valid_rows
from daybook.sources.drops import read_drops
from tests.helpers import (
    LANDED_AT,
    day,
    days,
    make_df,
    parse_timestamp,
    make_play,
    collect_rows,
    collect_values,
    write_drop,
)


def test_read_preserves_raw_values(spark, source):
    lines = [
        '{"play_id": " p\\u00e9 ", "ms_played": 1.50, "unknown": 1}',
        '{"ms_played": [1,  2], "play_id": true}',
        '{"PLAY_ID": "p3", "nested": {"play_id": "p3"}, "ms_played": null}',
    ]
    write_drop(source, 1, lines)
    raw_rows = collect_rows(
        read_drops(spark, PLAYS, source, day(1)),
        "play_id",
        "ms_played",
        "_corrupt_record",
    )
    assert raw_rows == [
        (None, None, None),
        (" p\u00e9 ", "1.50", None),
        ("true", "[1,  2]", None),
    ]


def test_read_preserves_corrupt_records_and_skips_blank_lines(spark, source):
    corrupt_lines = ['{"play_id": "p1", "user_id": "u', "42", "null", "<html>", '""']
    write_drop(source, 1, [*corrupt_lines, "", " \t", "\f"])
    raw_rows = collect_rows(
        read_drops(spark, PLAYS, source, day(1)), "play_id", "_corrupt_record"
    )
    assert raw_rows == [(None, line) for line in sorted(corrupt_lines)]


def test_read_adds_ingestion_metadata(spark, source):
    write_drop(source, 1, [make_play("p1", 9)], "a.json")
    write_drop(source, 2, [make_play("p2", 9)], "b.json")
    write_drop(source, 3, [make_play("p3", 9)])
    raw_df = read_drops(spark, PLAYS, source, days(1, 2), LANDED_AT)
    run_time = LANDED_AT.replace(tzinfo=None)
    assert collect_rows(raw_df, "snapshot_date", "source_file", "ingested_at") == [
        (day(1), f"file:{source}/{day(1)}/a.json", run_time),
        (day(2), f"file:{source}/{day(2)}/b.json", run_time),
    ]


def test_missing_drop_error_lists_all_missing_dates(spark, source):
    write_drop(source, 2, [make_play()])
    with pytest.raises(MissingDrop, match="2026-03-01, 2026-03-03"):
        read_drops(spark, PLAYS, source, days(1, 2, 3))


def test_export_round_trip_preserves_flat_table(spark, source):
    columns = {"id": "bigint", "note": "string", "at": "timestamp", "due": "date"}
    columns |= {"weight": "double", "price": "decimal(12,3)", "paid": "boolean"}
    feed = FactFeed(
        name="orders", columns=columns, key=("id",), event_time="at", record_time="at"
    )
    rows = [
        (None, None, None, None, None, None, None, day(1)),
        (
            -(2**63),
            "",
            parse_timestamp("1969-12-31T23:59:59.000001"),
            date(1999, 1, 2),
            0.1 + 0.2,
            Decimal(0),
            False,
            day(1),
        ),
        (
            7,
            ' "a"\n\\\U0001f3b5 ',
            parse_timestamp("2026-09-27T02:30:00"),
            day(5),
            1e-300,
            Decimal("-1.250"),
            True,
            day(2),
        ),
    ]
    schema = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in (columns | {"snapshot_date": "date"}).items()
    )
    exported_dates = export_drops(make_df(spark, rows, schema), source)
    assert (
        collect_rows(
            valid_rows(read_drops(spark, feed, source, exported_dates), feed),
            *columns,
            "snapshot_date",
        )
        == rows
    )


def test_reexporting_a_day_overwrites_only_its_directory(spark, source):
    schema = "play_id string, snapshot_date date"
    export_drops(make_df(spark, [("old", day(1)), ("other", day(2))], schema), source)
    assert export_drops(make_df(spark, [("new", day(1))], schema), source) == days(1)
    assert collect_values(read_drops(spark, PLAYS, source, days(1, 2)), "play_id") == [
        "new",
        "other",
    ]


def test_export_rejects_nested_columns_and_null_snapshot_dates(spark, source):
    with pytest.raises(TypeError, match="tags"):
        export_drops(
            make_df(spark, [(["a"], day(1))], "tags array<string>, snapshot_date date"),
            source,
        )
    with pytest.raises(ValueError, match="needs a snapshot_date"):
        export_drops(
            make_df(spark, [("a", None)], "tag string, snapshot_date date"), source
        )
