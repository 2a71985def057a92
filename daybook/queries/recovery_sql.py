"""DuckDB reference SQL for the expected table state after reruns, corrections and restarts."""

from __future__ import annotations

from daybook.queries.dataset_sql import (
    BRONZE_PLAYS,
    CORRECTED_PLAYS,
    CORRECTED_USERS,
    FACTS,
    HISTORY,
    RESENT_PLAYS,
    RESENT_USERS,
    SECOND_RUN,
    facts,
    deduplicate_plays,
    history,
    plays_with_reject_reason,
    kept_users,
    select_rejected,
    count_rows_in_drop,
    valid_plays,
)
from daybook.queries.loading_sql import (
    FACTS_FROM_LINES,
    HISTORY_FROM_LINES,
    LAYER_COUNTS,
    PLAY_LAYER_SUMMARY,
)


def _with_rerun_timestamp(query: str, condition: str) -> str:
    return f"SELECT * REPLACE (if({condition}, {SECOND_RUN}, ingested_at) AS ingested_at) FROM ({query})"


FACTS_AFTER_RERUN = _with_rerun_timestamp(
    FACTS_FROM_LINES, "snapshot_date = (SELECT min(snapshot_date) FROM play_lines)"
)

HISTORY_AFTER_RERUN = _with_rerun_timestamp(
    HISTORY_FROM_LINES, "snapshot_date = (SELECT min(snapshot_date) FROM user_lines)"
)

LAYERS_AFTER_RESUME = _with_rerun_timestamp(
    PLAY_LAYER_SUMMARY,
    "row_count > 0 AND snapshot_date = (SELECT max(snapshot_date) FROM play_lines)",
)

RERUN_DIFFERENCES = f"""
SELECT feed, replace(layer, '_rows', '') AS layer, sum(n)::BIGINT AS rows_before, sum(n)::BIGINT AS rows_after,
       0::BIGINT AS differing_rows
FROM ({LAYER_COUNTS}) UNPIVOT (n FOR layer IN (bronze_rows, quarantine_rows, silver_rows))
GROUP BY 1, 2
"""

LAYERS_AFTER_CORRECTION = f"""
WITH silver AS {facts(CORRECTED_PLAYS)}
SELECT snapshot_date, snapshot_date IN (SELECT snapshot_date FROM resent_plays) AS replaced,
       {count_rows_in_drop(CORRECTED_PLAYS)} AS bronze_rows,
       {count_rows_in_drop(select_rejected(plays_with_reject_reason(CORRECTED_PLAYS)))} AS quarantine_rows,
       {count_rows_in_drop("silver")} AS silver_rows,
       (SELECT coalesce(sum(ms_played), 0)::BIGINT FROM silver WHERE snapshot_date = drops.snapshot_date) AS total_ms
FROM (SELECT DISTINCT snapshot_date FROM {CORRECTED_PLAYS}) drops
"""

SCHEMA_CHECK_RESULTS = f"""
SELECT snapshot_date, missing_columns = '' AS accepted, missing_columns,
       if(missing_columns = '', {count_rows_in_drop(facts(RESENT_PLAYS))}, {count_rows_in_drop(FACTS)}) AS silver_rows
FROM (SELECT snapshot_date, concat_ws(', ',
          CASE WHEN count(play_id) = 0 THEN 'play_id' END,
          CASE WHEN count(user_id) = 0 THEN 'user_id' END,
          CASE WHEN count(played_at) = 0 THEN 'played_at' END,
          CASE WHEN count(ms_played) = 0 THEN 'ms_played' END) AS missing_columns
      FROM resent_plays GROUP BY 1) drops
"""

HISTORY_WITH_CORRECTIONS = f"SELECT * FROM {history(kept_users(RESENT_USERS), HISTORY)}"

REBUILT_HISTORY = f"SELECT * FROM {history(kept_users(CORRECTED_USERS))}"

_VALID_WITH_ZERO = (
    "reject_reason = '' OR (reject_reason = 'ms_played <= 0' AND ms_played_c = 0)"
)
FACTS_WITH_ZERO_DURATIONS = (
    f"SELECT * FROM {deduplicate_plays(valid_plays(BRONZE_PLAYS, _VALID_WITH_ZERO))}"
)

_REFINED_LAYERS = {
    "silver": (FACTS, facts(CORRECTED_PLAYS)),
    "quarantine": (
        select_rejected(plays_with_reject_reason(BRONZE_PLAYS)),
        select_rejected(plays_with_reject_reason(CORRECTED_PLAYS)),
    ),
}

LAYER_CONSISTENCY = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, snapshot_date, sum(had)::BIGINT AS stored_rows,
               sum(wanted)::BIGINT AS expected_rows, bool_and(had = wanted) AS agrees
        FROM (SELECT * EXCLUDE (is_stored), count_if(is_stored) AS had, count_if(NOT is_stored) AS wanted
              FROM (SELECT *, true AS is_stored FROM {stored} UNION ALL SELECT *, false FROM {expected})
              GROUP BY ALL)
        GROUP BY ALL""" for layer, (stored, expected) in _REFINED_LAYERS.items()
)
