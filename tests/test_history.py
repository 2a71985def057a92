"""Tests for slowly changing dimension (SCD Type 2) history."""

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from daybook import USERS
from daybook.analytics.versions import find_integrity_violations
from daybook.operators.history import (
    kept_rows,
    merge_history,
    collapse_untracked_changes,
)
from daybook.operators.validation import rejected_rows
from tests.helpers import (
    day,
    make_df,
    make_history_df,
    parse_timestamp,
    collect_rows,
    user,
    users,
    collect_values,
)

JOINED = "2026-01-01T08:00:00"
EARLY = "2026-02-01T00:00:00"
MIDDLE = "2026-02-02T00:00:00"
LATE = "2026-02-03T00:00:00"

extract_row_strategy = st.builds(
    user,
    user_id=st.sampled_from(["u1", "u2", "", None]),
    drop=st.integers(1, 4),
    email=st.sampled_from(["a@example.com", "", None]),
    country=st.sampled_from(["SE", "se", None]),
    updated_at=st.sampled_from([None, EARLY, MIDDLE, LATE]),
)


def merge_user_rows(spark, existing_df, *rows):
    return merge_history(existing_df, kept_rows(users(spark, *rows), USERS), USERS)


def build_reference_history(rows):
    def get_valid_from(row):
        return parse_timestamp(row["updated_at"] or row["created_at"])

    valid_rows = [
        row for row in rows if row["user_id"] is not None and row["email"] is not None
    ]
    deduplicated = {}
    for row in sorted(
        valid_rows,
        key=lambda row: (
            get_valid_from(row),
            row["email"],
            row["country"] is None,
            row["country"],
        ),
    ):
        deduplicated.setdefault((row["snapshot_date"], row["user_id"]), row)
    versions = {
        (row["user_id"], get_valid_from(row)): row
        for _, row in sorted(deduplicated.items())
    }
    for (user_id, valid_from), (next_user_id, next_valid_from) in pairwise(
        [*sorted(versions), (None, None)]
    ):
        valid_to, row = next_valid_from if next_user_id == user_id else None, versions[
            user_id, valid_from
        ]
        yield user_id, valid_from, valid_to, valid_to is None, row["email"], row[
            "country"
        ], row["snapshot_date"]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(extract_row_strategy, min_size=12, max_size=30),
    first_drops=st.sets(st.integers(1, 4)),
)
def test_drops_merged_in_any_order_match_reference_history(spark, rows, first_drops):
    first_batch = [row for row in rows if row["snapshot_date"].day in first_drops]
    second_batch = [row for row in rows if row["snapshot_date"].day not in first_drops]
    history_df = merge_user_rows(
        spark, make_history_df(spark, *first_batch), *second_batch
    )
    columns = [
        "user_id",
        "valid_from",
        "valid_to",
        "is_current",
        "email",
        "country",
        "snapshot_date",
    ]
    assert collect_rows(history_df, *columns) == list(build_reference_history(rows))


def test_rejects_user_rows_without_id_email_or_valid_from(spark):
    raw_df = users(
        spark,
        user(email=""),
        user(email=None),
        user(None, created_at="junk"),
        user(updated_at="junk"),
    )
    reasons = collect_values(rejected_rows(raw_df, USERS), "reject_reason")
    assert reasons == ["null email", "null user_id, invalid valid_from"]


def test_late_arriving_change_is_inserted_between_existing_versions(spark):
    existing_df = make_history_df(
        spark, user(drop=1), user(drop=2, updated_at=LATE, plan_tier="family")
    )
    history_df = merge_user_rows(
        spark, existing_df, user(drop=3, updated_at=MIDDLE, plan_tier="premium")
    )
    assert collect_rows(
        history_df, "valid_from", "valid_to", "is_current", "plan_tier"
    ) == [
        (parse_timestamp(JOINED), parse_timestamp(MIDDLE), False, "free"),
        (parse_timestamp(MIDDLE), parse_timestamp(LATE), False, "premium"),
        (parse_timestamp(LATE), None, True, "family"),
    ]


def test_merge_updates_version_from_latest_drop_and_retains_absent_users(spark):
    existing_df = make_history_df(
        spark,
        user("amended", 2),
        user("corrected", 2),
        user("outdated", 2),
        user("absent", 2),
    )
    drop_by_user = {"amended": 3, "corrected": 2, "outdated": 1}
    history_df = merge_user_rows(
        spark,
        existing_df,
        *(user(user_id, drop, country="ZA") for user_id, drop in drop_by_user.items()),
    )
    assert collect_rows(history_df, "user_id", "country", "is_current") == [
        ("absent", "SE", True),
        ("amended", "ZA", True),
        ("corrected", "ZA", True),
        ("outdated", "SE", True),
    ]


def test_merge_repairs_corrupt_history_regardless_of_rows_per_user(
    spark, at_either_size
):
    start_times = [
        None,
        *(parse_timestamp(f"2025-01-{day_number:02}") for day_number in range(1, 21)),
    ]
    corrupt_rows = [
        ("u1", "a@example.com", "SE", "free", valid_from, None, True, None, None, None)
        for valid_from in start_times * 2
    ]
    history_df = merge_user_rows(
        spark, make_df(spark, corrupt_rows, USERS.silver_schema), user()
    )
    assert collect_rows(history_df, "valid_from", "valid_to") == list(
        pairwise([*start_times, parse_timestamp(JOINED), None])
    )


def test_built_history_has_no_integrity_violations(spark):
    history_df = make_history_df(
        spark, user(drop=1), user(drop=2, updated_at=LATE), user("u2")
    )
    assert find_integrity_violations(history_df, USERS).isEmpty()


def test_collapses_consecutive_versions_with_same_tracked_attributes(spark):
    history_df = make_history_df(
        spark,
        user(drop=1),
        user(drop=2, updated_at=EARLY, email="b@example.com"),
        user(drop=3, updated_at=LATE),
        user(drop=4, updated_at=MIDDLE, country=None),
    )
    assert collect_rows(
        collapse_untracked_changes(history_df, USERS),
        "valid_from",
        "email",
        "country",
        "snapshot_date",
        "versions",
    ) == [
        (parse_timestamp(JOINED), "b@example.com", "SE", day(2), 2),
        (parse_timestamp(MIDDLE), "a@example.com", None, day(4), 1),
        (parse_timestamp(LATE), "a@example.com", "SE", day(3), 1),
    ]
