"""DuckDB reference queries for the listening reports."""

from __future__ import annotations

from daybook.queries.dataset_sql import FACTS, HISTORY, DEDUPLICATED_USERS, VALID_USERS


def with_user_version(plays: str) -> str:
    return f"""(
        SELECT plays.*, valid_from, country, plan_tier
        FROM {plays} plays
        ASOF LEFT JOIN {HISTORY} history ON plays.user_id = history.user_id AND played_at >= valid_from)"""


def with_session_number(plays: str) -> str:
    return f"""(
        SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY played_at) AS session_no
        FROM (SELECT *, if(played_at <= lag(played_at) OVER in_order + INTERVAL 30 MINUTE, 0, 1) AS opens
              FROM {plays} WINDOW in_order AS (PARTITION BY user_id ORDER BY played_at)))"""


PLAYS_WITH_VERSION = f"""
SELECT snapshot_date, play_id, user_id, played_at, ms_played, valid_from, country, plan_tier
FROM {with_user_version(FACTS)}
"""

UNMATCHED_PLAYS = f"""
SELECT user_id,
       CASE WHEN user_id IN (SELECT user_id FROM {VALID_USERS}) THEN 'before first version'
            WHEN user_id IN (SELECT user_id FROM bronze_users) THEN 'quarantined user'
            ELSE 'unknown user' END AS problem,
       count(*) AS plays, min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM {with_user_version(FACTS)} WHERE valid_from IS NULL GROUP BY user_id
"""

LISTENING_BY_SEGMENT = f"""
SELECT event_date, country, plan_tier, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       sum(ms_played)::BIGINT AS total_ms
FROM {with_user_version(FACTS)} GROUP BY ALL
"""

WEEKLY_CHARTS = f"""
WITH titles AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, country, content_id, count(*) AS plays,
           count(DISTINCT user_id) AS listeners
    FROM {with_user_version(FACTS)} WHERE content_id IS NOT NULL GROUP BY ALL
)
SELECT week_start, country,
       (row_number() OVER (PARTITION BY week_start, country ORDER BY plays DESC, content_id))::INTEGER AS chart_rank,
       content_id, plays, listeners
FROM titles QUALIFY chart_rank <= 10
"""

USER_SUMMARIES = f"""
WITH facts AS (SELECT *, count(*) OVER (PARTITION BY user_id, content_id) AS title_plays FROM {FACTS})
SELECT user_id, country, plan_tier, count(play_id) AS plays, coalesce(sum(ms_played), 0)::BIGINT AS total_ms,
       count(DISTINCT event_date) AS active_days, count(DISTINCT content_id) AS titles,
       max(played_at) AS last_played_at,
       first(content_id ORDER BY title_plays DESC, content_id) FILTER (content_id IS NOT NULL) AS top_content_id
FROM {HISTORY} LEFT JOIN facts USING (user_id) WHERE is_current GROUP BY ALL
"""

SESSIONS = f"""
SELECT user_id, min(played_at) AS session_start, max(played_at) AS last_played_at, count(*) AS plays,
       sum(ms_played)::BIGINT AS total_ms, count(DISTINCT device_id) AS devices
FROM {with_session_number(FACTS)} GROUP BY user_id, session_no
"""

CONCURRENT_PLAYS = f"""
WITH plays AS (
    SELECT play_id, user_id, event_date, epoch_us(played_at)::HUGEINT AS starts,
           epoch_us(played_at) + ms_played::HUGEINT * 1000 AS ends
    FROM {FACTS} QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY play_id)
),
loads AS (
    SELECT plays.play_id, plays.user_id, plays.event_date, count(*) AS running
    FROM plays JOIN plays other
      ON other.user_id = plays.user_id AND other.starts <= plays.starts AND plays.starts < other.ends
    GROUP BY ALL
)
SELECT user_id, event_date, max(running) AS peak, count(*) FILTER (running > 1) AS overlapping_plays,
       count(*) AS plays
FROM loads GROUP BY ALL HAVING max(running) > 1
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', min(created_at))::DATE AS cohort_week FROM {VALID_USERS} GROUP BY 1)
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INTEGER AS week_no,
       count(DISTINCT user_id) AS active_users, cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM members JOIN {FACTS} USING (user_id) WHERE event_date >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
"""

RESTATEMENTS = f"""
WITH looked_up AS (
    SELECT event_date, ms_played,
           first(struct_pack(country, plan_tier) ORDER BY valid_from DESC, kept.snapshot_date DESC)
               FILTER (kept.snapshot_date <= plays.snapshot_date) AS was,
           first(struct_pack(country, plan_tier) ORDER BY valid_from DESC, kept.snapshot_date DESC) AS now
    FROM {FACTS} plays JOIN {DEDUPLICATED_USERS} kept ON plays.user_id = kept.user_id AND valid_from <= played_at
    GROUP BY plays.snapshot_date, play_id, event_date, ms_played
)
SELECT event_date, was.country AS reported_country, was.plan_tier AS reported_plan_tier,
       now.country AS country, now.plan_tier AS plan_tier, count(*) AS plays, sum(ms_played)::BIGINT AS total_ms
FROM looked_up
WHERE was.country IS DISTINCT FROM now.country OR was.plan_tier IS DISTINCT FROM now.plan_tier
GROUP BY ALL
"""
