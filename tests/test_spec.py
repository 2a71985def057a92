"""Tests for feed specs and date parsing."""

from dataclasses import replace
from datetime import date

import pytest

from daybook import PLAYS, USERS, Rule, feed_from_toml, not_negative
from daybook.days import day_range, parse_days

USERS_FEED_TOML = """
kind = "dimension"
name = "users"
key = ["user_id"]
version_time = ["updated_at", "created_at"]
tracked = ["country", "plan_tier"]
rules = [{required = "user_id"}, {required = "email"}]

[columns]
user_id = "string"
email = "string"
country = "string"
plan_tier = "string"
created_at = "timestamp"
updated_at = "timestamp"
"""


def test_toml_feed_matches_python_definition():
    assert feed_from_toml(USERS_FEED_TOML) == USERS


@pytest.mark.parametrize(
    "right, wrong",
    [('"dimension"', '"cube"'), ('{required = "email"}', '{wanted = "email"}')],
)
def test_rejects_toml_with_unknown_feed_or_rule_kind(right, wrong):
    with pytest.raises(ValueError, match="must be one of"):
        feed_from_toml(USERS_FEED_TOML.replace(right, wrong))


@pytest.mark.parametrize(
    "feed, change, complaint",
    [
        (PLAYS, {"name": "../plays"}, "not a plain identifier"),
        (PLAYS, {"key": ()}, "needs a key"),
        (PLAYS, {"key": ("track_id",)}, "track_id is not a column"),
        (PLAYS, {"event_time": "ms_played"}, "must be a timestamp"),
        (PLAYS, {"columns": {**PLAYS.columns, "Event_Date": "date"}}, "add themselves"),
        (
            PLAYS,
            {"columns": {**PLAYS.columns, "ms_played_c": "string"}},
            "add themselves",
        ),
        (USERS, {"tracked": ("user_id",)}, "not attributes"),
    ],
)
def test_rejects_invalid_feed_spec(feed, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(feed, **change)


def test_rejects_rule_reason_containing_separator():
    with pytest.raises(ValueError, match="free of"):
        Rule("short, or long", "true")


def test_required_columns_are_derived_from_rules():
    assert PLAYS.required_columns == ["play_id", "user_id", "played_at", "ms_played"]
    assert USERS.required_columns == ["user_id", "email"]


def test_replacing_rule_preserves_rule_order():
    relaxed_feed = PLAYS.with_rule_replaced("ms_played <= 0", not_negative("ms_played"))
    assert relaxed_feed.rules == (*PLAYS.rules[:-1], not_negative("ms_played"))
    with pytest.raises(ValueError, match="has no rule"):
        PLAYS.with_rule_replaced("too loud", not_negative("ms_played"))


def test_dates_are_deduplicated_and_sorted():
    assert parse_days(["2026-03-02", date(2026, 3, 1), "2026-03-02"]) == [
        "2026-03-01",
        "2026-03-02",
    ]
    assert day_range("2028-02-28", "2028-03-01") == [
        "2028-02-28",
        "2028-02-29",
        "2028-03-01",
    ]


@pytest.mark.parametrize(
    "text",
    ["", "2026-3-1", "20260301", "2026-02-30", "2026-03-01T00:00", "2026-03-*", ".."],
)
def test_rejects_malformed_date(text):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        parse_days(text)
