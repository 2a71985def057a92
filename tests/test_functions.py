"""Tests for parsing and formatting typed values. The invalid inputs are synthetic."""

import pytest

from daybook.functions.text import format_as_string, parse_as
from daybook.functions.times import hour_of_day, to_utc_date
from daybook.functions.totals import safe_sum
from daybook.runtime import session_settings
from tests.helpers import make_df, parse_timestamp, collect_rows, collect_values

VALID_TIMESTAMPS = {
    "2026-03-01T10:00:00": "2026-03-01T10:00:00",
    "2026-03-01 10:00:00": "2026-03-01T10:00:00",
    "2026-03-01": "2026-03-01T00:00:00",
    " 2026-03-01T10:00:00\t\n": "2026-03-01T10:00:00",
    "2026-03-01T10:00:00.123456789012": "2026-03-01T10:00:00.123456",
    "2026-03-01T10:00:00.5Z": "2026-03-01T10:00:00.5",
    "2026-03-01T23:30:00-02:00": "2026-03-02T01:30:00",
    "1969-12-31T23:59:59.25": "1969-12-31T23:59:59.25",
    # This time falls in a daylight saving gap in the session time zone.
    "2026-09-27T02:30:00": "2026-09-27T02:30:00",
}
INVALID_TIMESTAMPS = [
    "",
    "now",
    "10:00:00",
    "01/03/2026 10:00:00",
    "1772359200",
    "2026-02-30T10:00:00",
    "2026-03-01T24:00:00",
]

VALID_INTEGERS = {
    "7": 7,
    "+7": 7,
    "-7": -7,
    "007": 7,
    " 7\n": 7,
    "4294967296": 2**32,
    str(2**63 - 1): 2**63 - 1,
}
INVALID_INTEGERS = [
    "",
    "NaN",
    "1.0",
    "1e3",
    "1,000",
    "0x10",
    "7 7",
    "\u0667",
    "\u00a07",
    "7\x00",
    str(2**63),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_sql_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def parse_values(spark, raw_values, data_type):
    raw_df = make_df(spark, [(text,) for text in raw_values], "raw string")
    return dict(collect_rows(raw_df, "raw", parse_as("raw", data_type)))


def test_parses_timestamps_as_utc_and_invalid_values_as_null(spark, either_sql_mode):
    expected = {
        text: parse_timestamp(utc_text) for text, utc_text in VALID_TIMESTAMPS.items()
    } | dict.fromkeys([*INVALID_TIMESTAMPS, None])
    assert parse_values(spark, expected, "timestamp") == expected


def test_integer_parsing_requires_ascii_digits_with_optional_sign(
    spark, either_sql_mode
):
    expected = VALID_INTEGERS | dict.fromkeys([*INVALID_INTEGERS, None])
    assert parse_values(spark, expected, "bigint") == expected


def test_formats_timestamps_with_microsecond_precision(spark):
    iso_strings = [
        "0987-01-01T00:00:00.000000",
        "1969-12-31T23:59:59.500000",
        "2026-09-27T02:30:00.000001",
    ]
    timestamps_df = make_df(
        spark,
        [(parse_timestamp(text),) for text in iso_strings] + [(None,)],
        "time timestamp",
    )
    assert collect_values(timestamps_df, format_as_string("time", "timestamp")) == [
        None,
        *iso_strings,
    ]


def test_pre_epoch_dates_and_hours_round_down(spark):
    timestamp = parse_timestamp("1969-12-31T23:59:59.5")
    timestamps_df = make_df(spark, [(timestamp,)], "time timestamp")
    assert collect_rows(timestamps_df, to_utc_date("time"), hour_of_day("time")) == [
        (timestamp.date(), 23)
    ]


def test_safe_sum_returns_null_on_overflow_and_propagates_null(spark, either_sql_mode):
    amounts_df = make_df(
        spark,
        [("sane", 1), ("sane", 2), ("absurd", 2**63 - 1), ("absurd", 1)],
        "name string, ms bigint",
    )
    subtotals_df = amounts_df.groupBy("name").agg(safe_sum("ms").alias("ms"))
    assert collect_rows(subtotals_df) == [("absurd", None), ("sane", 3)]
    assert collect_rows(subtotals_df.agg(safe_sum("ms"))) == [(None,)]
