"""DuckDB queries that fully recompute the derived tables."""

from __future__ import annotations

from daybook.queries.dataset_sql import (
    CORRECTED_PLAYS,
    FACTS,
    HISTORY,
    PLAYS_WITH_REJECT_REASON,
    USERS_WITH_REJECT_REASON,
    DEDUPLICATED_USERS,
    RESENT_USERS,
    facts,
    history,
    kept_users,
    select_rejected,
)

UNIQUE_PLAYS = f"""
SELECT * EXCLUDE (ingested_at, source_file), count(*) OVER play AS deliveries,
       max(snapshot_date) OVER play AS last_snapshot_date
FROM {FACTS}
WINDOW play AS (PARTITION BY play_id)
QUALIFY snapshot_date = min(snapshot_date) OVER play
"""

DAILY_TITLE_TOTALS = f"""
SELECT event_date, content_id, count(*) AS plays, sum(ms_played)::BIGINT AS total_ms
FROM {facts(CORRECTED_PLAYS)} GROUP BY ALL
"""

EVENT_DAY_CONTENTS = f"""
SELECT event_date, count(*) AS plays, sum(ms_played)::BIGINT AS total_ms, count(DISTINCT snapshot_date) AS drops,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM bronze_plays) AS rewritten
FROM {FACTS} GROUP BY 1
"""

EXACT_ACTIVE_LISTENERS = f"""
WITH listened AS (SELECT DISTINCT event_date, user_id FROM {FACTS})
SELECT days.event_date,
       count(DISTINCT user_id) FILTER (days.event_date - listened.event_date < 1) AS listeners_1d,
       count(DISTINCT user_id) FILTER (days.event_date - listened.event_date < 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d
FROM (SELECT DISTINCT event_date FROM listened) days
JOIN listened ON listened.event_date BETWEEN days.event_date - 27 AND days.event_date
GROUP BY 1
"""

CORRECTED_SEGMENTED_PLAYS = f"""
SELECT play.* EXCLUDE (created_at, updated_at, ingested_at, source_file), country, plan_tier
FROM (FROM {facts(CORRECTED_PLAYS)} QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY play_id)) play
ASOF LEFT JOIN {history(kept_users(RESENT_USERS), HISTORY)} known
    ON play.user_id = known.user_id AND played_at >= valid_from
"""

PLAYS_BY_USER_KEY = f"""
WITH dimension AS (
    SELECT row_number() OVER (ORDER BY first_kept, user_id) AS user_key,
           user_id, country, plan_tier, valid_from, valid_to
    FROM {HISTORY}
    JOIN (SELECT user_id, valid_from, min(snapshot_date) AS first_kept FROM {DEDUPLICATED_USERS} GROUP BY ALL)
        USING (user_id, valid_from)
), keyed AS (
    SELECT coalesce(user_key, 0) AS user_key, ms_played
    FROM {FACTS} play ASOF LEFT JOIN dimension ON play.user_id = dimension.user_id AND played_at >= valid_from
)
SELECT listed.*, count(ms_played) AS plays, coalesce(sum(ms_played), 0)::BIGINT AS total_ms
FROM (FROM dimension UNION ALL BY NAME SELECT 0 AS user_key) listed LEFT JOIN keyed USING (user_key) GROUP BY ALL
"""

_STORED_TABLES = {
    ("plays", "bronze"): "bronze_plays",
    ("plays", "quarantine"): select_rejected(PLAYS_WITH_REJECT_REASON),
    ("plays", "silver"): FACTS,
    ("users", "bronze"): "bronze_users",
    ("users", "quarantine"): select_rejected(USERS_WITH_REJECT_REASON),
    ("users", "silver"): HISTORY,
}

PURGE_COUNTS = """
WITH recent AS (SELECT DISTINCT snapshot_date FROM bronze_users ORDER BY 1 DESC LIMIT 3),
closed AS (
    SELECT user_id FROM bronze_users WHERE user_id IS NOT NULL
    EXCEPT SELECT user_id FROM bronze_users SEMI JOIN recent USING (snapshot_date)
)
""" + " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{layer}' AS layer, count(*) AS rows_before,
               count(closed.user_id) AS rows_removed, count(*) - count(closed.user_id) AS rows_after
        FROM {relation} layer_rows LEFT JOIN closed ON layer_rows.user_id = closed.user_id"""
    for (feed, layer), relation in _STORED_TABLES.items()
)
