"""Edge-case rows for testing query correctness. All data is synthetic, including the malformed text."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow
from pyarrow import parquet

# Strings sort by code point, so the second ID precedes the third; UTF-16 ordering would reverse them.
EDGE_CASE_IDS = [
    "",
    "\uff21",
    "\U0001f3b5",
    " 77",
    "077",
    "x" * 3000,
    'a "quoted"\\id\n',
]

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "10:00:00",
    "2025-02-30T10:00:00",
    "2025-10-20T24:00:00",
    "2025-10-20",
    "\t2025-10-20 23:59:59.9999999 ",
    "2025-10-20T23:30:00-02:00",
    "2025-10-21T01:30:00Z",
    "1969-12-31T23:59:59.5",
    "1500-01-01T00:00:00",
    "9998-12-31T23:59:59",
    "1760464920",
    "14/10/2025 18:02",
]

EDGE_CASE_DURATIONS = [
    None,
    "",
    "0",
    "-0",
    "+7",
    " 12 ",
    "1.0",
    "1e3",
    "\u0661\u0662",
    "4294967296",
    str(2**63),
    str(2**60),
]


def copy_with_edge_cases(source_dir, target_dir):
    """Copy a dataset, appending edge-case rows to the earliest and latest snapshots of each table."""
    row_factories = {
        "bronze_plays": _make_plays,
        "resent_plays": _make_plays,
        "bronze_users": _make_users,
        "resent_users": _make_users,
        "play_lines": lambda day: _make_raw_lines(_make_plays(day)),
        "user_lines": lambda day: _make_raw_lines(_make_users(day)),
        "stored_users": lambda day: _make_stored_versions(),
    }
    metadata = {
        "ingested_at": datetime(2025, 11, 3, tzinfo=UTC),
        "source_file": "odd.json",
        "file_name": "odd.json",
    }
    for name, make_rows in row_factories.items():
        table = parquet.read_table(Path(source_dir) / f"{name}.parquet")
        days = table["snapshot_date"].drop_null().to_pylist()
        rows = [
            metadata | {"snapshot_date": day} | row
            for day in (min(days), max(days))
            for row in make_rows(day)
        ]
        rows_with_ids = [row | {"line_id": -i} for i, row in enumerate(rows, start=1)]
        combined = pyarrow.concat_tables(
            [table, pyarrow.Table.from_pylist(rows_with_ids, table.schema)]
        )
        parquet.write_table(combined, Path(target_dir) / f"{name}.parquet")
    return str(target_dir)


def _make_plays(day):
    noon = f"{day}T12:00:00"
    base_row = {
        "user_id": "odd",
        "content_id": "1",
        "device_id": "1",
        "played_at": noon,
        "created_at": noon,
    }
    base_row |= {"play_id": "tied", "ms_played": "60000"}
    return [
        {},
        {},
        *(
            base_row
            | dict.fromkeys(["play_id", "user_id", "content_id", "device_id"], value)
            for value in EDGE_CASE_IDS
        ),
        *(
            base_row | {"play_id": f"played {ts}", "played_at": ts}
            for ts in EDGE_CASE_TIMESTAMPS
        ),
        *(
            base_row | {"play_id": "recorded", "created_at": ts, "content_id": ts}
            for ts in EDGE_CASE_TIMESTAMPS
        ),
        *(
            base_row | {"play_id": f"lasted {duration}", "ms_played": duration}
            for duration in EDGE_CASE_DURATIONS
        ),
        *(base_row | {"device_id": device_id} for device_id in (None, "10", "2", "2")),
        *(
            base_row | {"play_id": "undated", "created_at": None, "ms_played": duration}
            for duration in ("9", "10")
        ),
        base_row
        | {"play_id": "on the gap", "played_at": f"{day}T12:30:00", "content_id": None},
        base_row | {"play_id": "past the gap", "played_at": f"{day}T13:00:00.000001"},
    ]


def _make_users(day):
    base_row = {
        "user_id": "odd",
        "email": "",
        "country": "SE",
        "plan_tier": "free",
        "created_at": "2025-01-06",
    }
    return [
        {},
        {},
        *(
            base_row | {"user_id": value, "email": value, "country": value}
            for value in EDGE_CASE_IDS
        ),
        *(
            base_row | {"user_id": f"changed {ts}", "updated_at": ts}
            for ts in EDGE_CASE_TIMESTAMPS
        ),
        *(
            base_row | {"user_id": f"joined {ts}", "created_at": ts}
            for ts in EDGE_CASE_TIMESTAMPS
        ),
        *(
            base_row | {"updated_at": f"{day}T12:00:00", "plan_tier": plan}
            for plan in (None, str(day), str(day))
        ),
        base_row | {"user_id": "silent", "country": str(day), "plan_tier": None},
        base_row | {"user_id": f"only on {day}"},
    ]


def _make_raw_lines(rows):
    edge_case_lines = [
        "",
        " \t",
        "\f",
        "null",
        "42",
        '"text"',
        "not json",
        '{"user_id": "cut',
        '{"user_id": "1", "x": {',
    ]
    edge_case_lines += [
        '{"User_ID": "1", "extra": {"user_id": "2"}, "tags": [1], "": null, "user\\u005fid": true}'
    ]
    return [{"raw_line": line} for line in [*map(json.dumps, rows), *edge_case_lines]]


def _make_stored_versions():
    valid_from = datetime(2025, 1, 6, tzinfo=UTC)
    base_row = {
        "user_id": "odd",
        "email": "old",
        "valid_from": valid_from,
        "is_current": True,
    }
    undated = base_row | {"valid_from": None, "snapshot_date": None}
    return [
        base_row,
        base_row | {"valid_to": valid_from},
        undated,
        undated | {"email": None},
        undated | {"user_id": ""},
    ]
