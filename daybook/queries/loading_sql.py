"""DuckDB reference SQL for the ingestion queries. File-based results exclude ``source_file`` because it is a path."""

from __future__ import annotations

from daybook.queries.dataset_sql import (
    FACTS,
    HISTORY,
    PLAYS_WITH_REJECT_REASON,
    USERS_WITH_REJECT_REASON,
    DEDUPLICATED_USERS,
    LANDED_PLAYS,
    LANDED_USERS,
    RESENT_PLAYS,
    RESENT_USERS,
    STORED_HISTORY,
    facts,
    history,
    plays_with_reject_reason,
    users_with_reject_reason,
    kept_users,
    parse_raw_lines,
    select_rejected,
    count_rows_in_drop,
)

_EXPORT_FORMAT = "'%Y-%m-%dT%H:%M:%S.%f'"

LINE_FACTS = facts(LANDED_PLAYS)
LINE_HISTORY = history(kept_users(LANDED_USERS))
REJECTED_PLAY_LINES = select_rejected(plays_with_reject_reason(LANDED_PLAYS))
REJECTED_USER_LINES = select_rejected(users_with_reject_reason(LANDED_USERS))

BRONZE_FROM_PLAY_LINES = f"SELECT * EXCLUDE (source_file) FROM {LANDED_PLAYS}"
BRONZE_FROM_USER_LINES = f"SELECT * EXCLUDE (source_file) FROM {LANDED_USERS}"
FACTS_FROM_LINES = f"SELECT * EXCLUDE (source_file) FROM {LINE_FACTS}"
HISTORY_FROM_LINES = f"SELECT * EXCLUDE (source_file) FROM {LINE_HISTORY}"
MERGED_HISTORY_FROM_LINES = f"SELECT * EXCLUDE (source_file) FROM {history(kept_users(LANDED_USERS), STORED_HISTORY)}"
QUARANTINE_FROM_LINES = f"SELECT * EXCLUDE (source_file) FROM {REJECTED_PLAY_LINES}"

SILVER_PLAYS = f"SELECT * FROM {FACTS}"
SILVER_USERS = f"SELECT * FROM {HISTORY}"
RESENT_FACTS = f"SELECT * FROM {facts(RESENT_PLAYS)}"
RESENT_HISTORY = f"SELECT * FROM {history(kept_users(RESENT_USERS))}"
MERGED_HISTORY = f"SELECT * FROM {history(DEDUPLICATED_USERS, STORED_HISTORY)}"
QUARANTINED_PLAYS = f"SELECT * FROM {select_rejected(PLAYS_WITH_REJECT_REASON)}"
QUARANTINED_USERS = f"SELECT * FROM {select_rejected(USERS_WITH_REJECT_REASON)}"

LANDED_COUNTS = f"""
SELECT 'plays' AS feed, snapshot_date, count(*) AS bronze_rows, count(_corrupt_record) AS corrupt_rows
FROM {LANDED_PLAYS} GROUP BY ALL
UNION ALL
SELECT 'users', snapshot_date, count(*), count(_corrupt_record) FROM {LANDED_USERS} GROUP BY ALL
"""

LAYER_COUNTS = f"""
SELECT 'plays' AS feed, snapshot_date, {count_rows_in_drop(LANDED_PLAYS)} AS bronze_rows,
       {count_rows_in_drop(REJECTED_PLAY_LINES)} AS quarantine_rows, {count_rows_in_drop(LINE_FACTS)} AS silver_rows
FROM (SELECT DISTINCT snapshot_date FROM play_lines) drops
UNION ALL
SELECT 'users', snapshot_date, {count_rows_in_drop(LANDED_USERS)}, {count_rows_in_drop(REJECTED_USER_LINES)},
       {count_rows_in_drop(LINE_HISTORY)}
FROM (SELECT DISTINCT snapshot_date FROM user_lines) drops
"""

PLAY_LAYER_SUMMARY = " UNION ALL ".join(
    f"""SELECT snapshot_date, '{layer}' AS layer, count(ingested_at) AS row_count, max(ingested_at) AS ingested_at
        FROM (SELECT DISTINCT snapshot_date FROM play_lines) LEFT JOIN {relation} USING (snapshot_date) GROUP BY ALL"""
    for layer, relation in {
        "bronze": LANDED_PLAYS,
        "silver": LINE_FACTS,
        "quarantine": REJECTED_PLAY_LINES,
    }.items()
)

EXPORTED_PLAYS = f"""
SELECT play_id, user_id, content_id, device_id, strftime(played_at, {_EXPORT_FORMAT}) AS played_at,
       strftime(created_at, {_EXPORT_FORMAT}) AS created_at, strftime(updated_at, {_EXPORT_FORMAT}) AS updated_at,
       ms_played::VARCHAR AS ms_played, snapshot_date
FROM {FACTS}
"""

EXPORTED_USERS = f"""
SELECT user_id, email, country, plan_tier, strftime(created_at, {_EXPORT_FORMAT}) AS created_at,
       strftime(updated_at, {_EXPORT_FORMAT}) AS updated_at, snapshot_date
FROM {DEDUPLICATED_USERS}
"""

ROWS_BY_APP_VERSION = f"""
SELECT snapshot_date,
       if(snapshot_date = (SELECT max(snapshot_date) FROM play_lines), app_version, NULL) AS app_version,
       count(*) AS row_count
FROM {parse_raw_lines("play_lines", "app_version")} GROUP BY 1, 2
"""
