"""DuckDB SQL equivalents of the individual load steps."""

from __future__ import annotations

from daybook.queries.dataset_sql import (
    BRONZE_USERS,
    CORRECTED_USERS,
    FACTS,
    HISTORY,
    PLAYS_WITH_REJECT_REASON,
    USERS_WITH_REJECT_REASON,
    DEDUPLICATED_USERS,
    LANDED_PLAYS,
    LANDED_USERS,
    PLAY_COLUMNS,
    PROVENANCE,
    STORED_HISTORY,
    VALID_PLAYS,
    VALID_USERS,
    VERSION_COLUMNS,
    history,
    union_versions_sql,
)


def _plays_rejected_for(reason_pattern: str) -> str:
    return f"""
    SELECT snapshot_date, {PLAY_COLUMNS},
           array_to_string(regexp_extract_all(reject_reason, '{reason_pattern}'), ', ') AS reject_reason
    FROM {PLAYS_WITH_REJECT_REASON} WHERE regexp_matches(reject_reason, '{reason_pattern}')"""


SCANNED_PLAY_LINES = f"SELECT * EXCLUDE (ingested_at, source_file) FROM {LANDED_PLAYS}"
USER_LINES_WITH_PROVENANCE = (
    f"SELECT user_id, ingested_at, snapshot_date FROM {LANDED_USERS}"
)
LATEST_EXTRACT = f"SELECT * FROM {BRONZE_USERS} WHERE snapshot_date = (SELECT max(snapshot_date) FROM bronze_users)"
REPLACED_EXTRACTS = f"SELECT * FROM {CORRECTED_USERS}"
REPAIRED_HISTORY = f"SELECT * FROM {history(STORED_HISTORY)}"

HISTORY_SIZES = """
SELECT 'later run' AS run, count(*) AS versions, count(DISTINCT user_id) AS users FROM stored_users
UNION ALL
SELECT 'first run', 0, 0
"""

PARSED_TIMES = f"""
SELECT snapshot_date, play_id, played_at, played_at_c, created_at, created_at_c, updated_at, updated_at_c
FROM {PLAYS_WITH_REJECT_REASON}
"""
PARSED_DURATIONS = f"SELECT snapshot_date, play_id, ms_played, ms_played_c FROM {PLAYS_WITH_REJECT_REASON}"

PLAYS_WITHOUT_IDS = _plays_rejected_for(r"null \w+")
UNPARSEABLE_PLAYS = _plays_rejected_for(r"invalid \w+")
PLAYS_OUT_OF_RANGE = _plays_rejected_for("ms_played <= 0")
PLAY_VALIDATION_RESULTS = (
    f"SELECT snapshot_date, play_id, reject_reason FROM {PLAYS_WITH_REJECT_REASON}"
)

USER_VALIDATION_RESULTS = f"""
SELECT if(reject_reason = '', 'valid', 'quarantined') AS outcome, snapshot_date, user_id, email
FROM {USERS_WITH_REJECT_REASON}
"""

CONFORMED_PLAYS = f"SELECT * FROM {VALID_PLAYS}"
EVENT_DATES = f"SELECT snapshot_date, play_id, played_at, event_date FROM {VALID_PLAYS}"
DEDUPLICATED_EVENTS = f"SELECT * EXCLUDE (event_date) FROM {FACTS}"

VERSION_STARTS = f"SELECT snapshot_date, user_id, created_at, updated_at, valid_from FROM {VALID_USERS}"
DEDUPLICATED_ENTITIES = (
    f"SELECT {VERSION_COLUMNS}, {PROVENANCE} FROM {DEDUPLICATED_USERS}"
)
UNIONED_VERSIONS = (
    f"SELECT * FROM {union_versions_sql(DEDUPLICATED_USERS, STORED_HISTORY)}"
)
DEDUPLICATED_VERSIONS = f"SELECT {VERSION_COLUMNS}, {PROVENANCE} FROM {HISTORY}"
CLOSED_VERSIONS = f"SELECT {VERSION_COLUMNS}, {PROVENANCE}, valid_to FROM {HISTORY}"
CURRENT_FLAGS = f"SELECT user_id, valid_from, valid_to, is_current FROM {HISTORY}"
