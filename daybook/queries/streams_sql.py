"""DuckDB batch queries that compute the final state of the streaming tables."""

from __future__ import annotations

from daybook.queries.dataset_sql import FACTS, VALID_PLAYS, plays_with_reject_reason
from daybook.queries.listening_sql import with_session_number, with_user_version

DAILY_COUNTS = f"""
SELECT event_date, count(*) AS plays, count(*) FILTER (snapshot_date > event_date) AS late_plays,
       sum(ms_played)::BIGINT AS total_ms
FROM {FACTS} GROUP BY 1
"""

HOURLY_TRAFFIC = f"""
SELECT date_trunc('hour', played_at) AS hour_start, count(*) FILTER (NOT too_late) AS accepted_rows,
       sum(if(too_late, 0, ms_played))::BIGINT AS total_ms, count(*) FILTER (too_late) AS too_late_rows
FROM (SELECT *, snapshot_date - event_date > 3 AS too_late FROM {VALID_PLAYS}) GROUP BY 1
"""

REJECT_RATES = f"""
SELECT *, rejected_rows / row_count AS reject_rate, rejected_rows * 20 > row_count AS alert
FROM (SELECT snapshot_date, source_file, count(*) AS row_count, count(*) FILTER (reject_reason <> '') AS rejected_rows
      FROM {plays_with_reject_reason("(FROM bronze_plays UNION ALL FROM resent_plays)")} GROUP BY ALL)
"""

ENRICHED_PLAYS = f"""
SELECT snapshot_date, play_id, user_id, played_at, ms_played, valid_from, country, plan_tier
FROM {with_user_version(VALID_PLAYS)}
"""

LIVE_SESSIONS = f"""
SELECT user_id, min(played_at) AS session_start, max(played_at) AS last_played_at, count(DISTINCT play_id) AS plays
FROM {with_session_number(VALID_PLAYS)} GROUP BY user_id, session_no
"""
