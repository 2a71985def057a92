"""DuckDB reference subqueries over the archive tables, shared by the ``_sql`` modules.

These are written independently of the Spark code and the feed definitions. Timestamps are UTC without a
time zone, and DuckDB sorts nulls last in both ascending and descending order.
"""

from __future__ import annotations

PLAY_COLUMNS = "play_id, user_id, content_id, device_id, played_at, created_at, updated_at, ms_played"
USER_COLUMNS = "user_id, email, country, plan_tier, created_at, updated_at"
VERSION_COLUMNS = "user_id, email, country, plan_tier, valid_from"
PROVENANCE = "ingested_at, source_file, snapshot_date"

FIRST_RUN = "TIMESTAMP '2025-11-07 02:00:00'"
SECOND_RUN = "TIMESTAMP '2025-11-08 02:00:00'"

IS_BLANK = "regexp_full_match(raw_line, '[[:space:]]*')"
JSON_OBJECT = (
    "CASE WHEN json_type(try_cast(raw_line AS JSON)) = 'OBJECT' THEN raw_line END"
)


def parse_timestamp_sql(text: str) -> str:
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    offset_pattern = r"([+-])(\d\d:\d\d)[[:space:]]*$"
    return rf"""CASE WHEN regexp_full_match({text},
            '[[:space:]]*\d{{4}}-\d\d-\d\d({time_pattern}(\.\d+)?(Z|[+-]\d\d:\d\d)?)?[[:space:]]*')
        THEN try_cast(regexp_extract({text}, '\d{{4}}-\d\d-\d\d({time_pattern}(\.\d{{1,6}})?)?') AS TIMESTAMP)
            - coalesce(try_cast(regexp_extract({text}, '{offset_pattern}', 2) || ':00' AS INTERVAL), INTERVAL 0 SECOND)
              * if(regexp_extract({text}, '{offset_pattern}', 1) = '-', -1, 1)
    END"""


def parse_integer_sql(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT)"


def select_archived(table: str) -> str:
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at) FROM {table})"


def parse_raw_lines(lines: str, columns: str) -> str:
    fields = ", ".join(
        f"json_extract_string(record, '$.{name}') AS {name}"
        for name in columns.split(", ")
    )
    return f"""(
        SELECT {fields}, if(record IS NULL, raw_line, NULL) AS _corrupt_record,
               {FIRST_RUN} AS ingested_at, file_name AS source_file, snapshot_date
        FROM (SELECT *, {JSON_OBJECT} AS record FROM {lines} WHERE NOT {IS_BLANK}))"""


def plays_with_reject_reason(bronze: str) -> str:
    return f"""(
        SELECT *, concat_ws(', ',
            CASE WHEN play_id IS NULL THEN 'null play_id' END,
            CASE WHEN user_id IS NULL THEN 'null user_id' END,
            CASE WHEN played_at_c IS NULL THEN 'invalid played_at' END,
            CASE WHEN ms_played_c IS NULL THEN 'invalid ms_played' END,
            CASE WHEN ms_played_c <= 0 THEN 'ms_played <= 0' END) AS reject_reason
        FROM (SELECT *, {parse_timestamp_sql("played_at")} AS played_at_c, {parse_timestamp_sql("created_at")} AS created_at_c,
                     {parse_timestamp_sql("updated_at")} AS updated_at_c, {parse_integer_sql("ms_played")} AS ms_played_c
              FROM {bronze}))"""


def valid_plays(bronze: str, condition: str = "reject_reason = ''") -> str:
    return f"""(
        SELECT play_id, user_id, content_id, device_id, played_at_c AS played_at, created_at_c AS created_at,
               updated_at_c AS updated_at, ms_played_c AS ms_played, played_at_c::DATE AS event_date, {PROVENANCE}
        FROM {plays_with_reject_reason(bronze)} WHERE {condition})"""


def deduplicate_plays(valid: str) -> str:
    return f"""(
        FROM {valid}
        QUALIFY row_number() OVER (
            PARTITION BY snapshot_date, play_id
            ORDER BY created_at, user_id, content_id, device_id, played_at, updated_at, ms_played,
                     source_file, ingested_at) = 1)"""


def facts(bronze: str) -> str:
    return deduplicate_plays(valid_plays(bronze))


def users_with_reject_reason(bronze: str) -> str:
    return f"""(
        SELECT *, concat_ws(', ',
            CASE WHEN user_id IS NULL THEN 'null user_id' END,
            CASE WHEN email IS NULL THEN 'null email' END,
            CASE WHEN coalesce(updated_at_c, created_at_c) IS NULL THEN 'invalid valid_from' END) AS reject_reason
        FROM (SELECT *, {parse_timestamp_sql("created_at")} AS created_at_c, {parse_timestamp_sql("updated_at")} AS updated_at_c
              FROM {bronze}))"""


def valid_users(bronze: str) -> str:
    return f"""(
        SELECT user_id, email, country, plan_tier, created_at_c AS created_at, updated_at_c AS updated_at,
               {PROVENANCE}, coalesce(updated_at_c, created_at_c) AS valid_from
        FROM {users_with_reject_reason(bronze)} WHERE reject_reason = '')"""


def kept_users(bronze: str) -> str:
    return f"""(
        FROM {valid_users(bronze)}
        QUALIFY row_number() OVER (
            PARTITION BY snapshot_date, user_id
            ORDER BY valid_from, email, country, plan_tier, created_at, updated_at, source_file, ingested_at) = 1)"""


def union_versions_sql(deduplicated: str, stored: str | None = None) -> str:
    incoming = f"SELECT {VERSION_COLUMNS}, {PROVENANCE}, false AS is_stored FROM {deduplicated}"
    if stored is None:
        return f"({incoming})"
    return f"({incoming} UNION ALL SELECT {VERSION_COLUMNS}, {PROVENANCE}, true FROM {stored})"


def history(deduplicated: str, stored: str | None = None) -> str:
    return f"""(
        SELECT {VERSION_COLUMNS}, lead(valid_from) OVER timeline AS valid_to,
               lead(valid_from) OVER timeline IS NULL AS is_current, {PROVENANCE}
        FROM (FROM {union_versions_sql(deduplicated, stored)}
              QUALIFY row_number() OVER (
                  PARTITION BY user_id, valid_from
                  ORDER BY snapshot_date DESC, is_stored, email, country, plan_tier, source_file, ingested_at) = 1)
        WINDOW timeline AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST))"""


def select_rejected(rows_with_reason: str) -> str:
    return f"(FROM {rows_with_reason} WHERE reject_reason <> '')"


def count_rows_in_drop(table: str) -> str:
    """Build a correlated scalar subquery that counts the rows of ``table`` for the outer ``drops.snapshot_date``."""
    return f"(SELECT count(*) FROM {table} counted WHERE counted.snapshot_date = drops.snapshot_date)"


BRONZE_PLAYS = select_archived("bronze_plays")
BRONZE_USERS = select_archived("bronze_users")
RESENT_PLAYS = select_archived("resent_plays")
RESENT_USERS = select_archived("resent_users")
LANDED_PLAYS = parse_raw_lines("play_lines", PLAY_COLUMNS)
LANDED_USERS = parse_raw_lines("user_lines", USER_COLUMNS)

CORRECTED_PLAYS = f"(FROM {BRONZE_PLAYS} ANTI JOIN resent_plays USING (snapshot_date) UNION ALL FROM {RESENT_PLAYS})"
CORRECTED_USERS = f"(FROM {BRONZE_USERS} ANTI JOIN resent_users USING (snapshot_date) UNION ALL FROM {RESENT_USERS})"

STORED_HISTORY = f"""(
    SELECT * REPLACE (make_timestamp(epoch_us(valid_from)) AS valid_from,
                      make_timestamp(epoch_us(valid_to)) AS valid_to)
    FROM {select_archived("stored_users")})"""

PLAYS_WITH_REJECT_REASON = plays_with_reject_reason(BRONZE_PLAYS)
USERS_WITH_REJECT_REASON = users_with_reject_reason(BRONZE_USERS)
VALID_PLAYS = valid_plays(BRONZE_PLAYS)
VALID_USERS = valid_users(BRONZE_USERS)
FACTS = facts(BRONZE_PLAYS)
DEDUPLICATED_USERS = kept_users(BRONZE_USERS)
HISTORY = history(DEDUPLICATED_USERS)
