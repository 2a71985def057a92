"""DuckDB reference queries for play counts by arrival date and event date."""

from __future__ import annotations

from daybook.queries.dataset_sql import FACTS

PLAYS_PER_DROP = f"SELECT snapshot_date, count(*) AS plays FROM {FACTS} GROUP BY 1"

PLAYS_PER_EVENT_DAY = f"SELECT event_date, count(*) AS plays FROM {FACTS} GROUP BY 1"

LATE_PLAYS = f"""
SELECT snapshot_date, play_id, user_id, played_at, ms_played, event_date,
       (snapshot_date - event_date)::INTEGER AS days_late
FROM {FACTS} WHERE event_date < snapshot_date
"""

ARRIVAL_CURVES = f"""
SELECT event_date, snapshot_date, (snapshot_date - event_date)::INTEGER AS lag_days, count(*) AS plays,
       (sum(count(*)) OVER so_far)::BIGINT AS plays_so_far,
       sum(count(*)) OVER so_far / sum(count(*)) OVER (PARTITION BY event_date) AS share_so_far
FROM {FACTS} GROUP BY 1, 2
WINDOW so_far AS (PARTITION BY event_date ORDER BY snapshot_date)
"""

FINAL_COUNT_ESTIMATES = f"""
WITH facts AS {FACTS},
mature AS (
    SELECT snapshot_date - event_date AS lag FROM facts
    WHERE snapshot_date - event_date <= 7
      AND event_date >= (SELECT min(snapshot_date) FROM bronze_plays)
      AND event_date <= (SELECT max(snapshot_date) - 7 FROM bronze_plays)
),
recent AS (
    SELECT age, (SELECT max(snapshot_date) FROM bronze_plays) - age::INTEGER AS event_date FROM range(7) ages(age)
),
measured AS (
    SELECT event_date, (SELECT count(*) FROM facts WHERE facts.event_date = recent.event_date) AS observed,
           (SELECT count(*) FROM mature WHERE lag <= age) / (SELECT nullif(count(*), 0) FROM mature) AS completeness
    FROM recent WHERE event_date IS NOT NULL
)
SELECT *, observed / nullif(completeness, 0) AS estimated FROM measured
"""
