"""DuckDB reference SQL for the data quality reports."""

from __future__ import annotations

from daybook.queries.dataset_sql import (
    FACTS,
    IS_BLANK,
    JSON_OBJECT,
    PLAYS_WITH_REJECT_REASON,
    USERS_WITH_REJECT_REASON,
    LANDED_PLAYS,
    PLAY_COLUMNS,
    RESENT_PLAYS,
    USER_COLUMNS,
    VALID_PLAYS,
    facts,
    parse_integer_sql,
    parse_timestamp_sql,
    valid_plays,
)

_UNPIVOTED_VALUES = f"""(
    SELECT 'plays' AS feed, snapshot_date, column_name, raw
    FROM bronze_plays UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({PLAY_COLUMNS}))
    UNION ALL
    SELECT 'users', snapshot_date, column_name, raw
    FROM bronze_users UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({USER_COLUMNS})))"""

_VALIDATION_RESULTS = f"""(
    SELECT 'plays' AS feed, snapshot_date, play_id AS id, reject_reason FROM {PLAYS_WITH_REJECT_REASON}
    UNION ALL
    SELECT 'users', snapshot_date, user_id, reject_reason FROM {USERS_WITH_REJECT_REASON})"""

COLUMN_COMPLETENESS = f"""
SELECT feed, snapshot_date, column_name, count(*) AS row_count, count(raw) AS filled_count,
       count(raw) = 0 AS vanished,
       column_name IN ('play_id', 'user_id', 'played_at', 'ms_played', 'email') AS is_required
FROM {_UNPIVOTED_VALUES} GROUP BY 1, 2, 3
"""

EXACT_COLUMN_PROFILE = f"""
SELECT feed, snapshot_date, column_name, count(*) - count(raw) AS null_count,
       count(*) FILTER (raw = '') AS empty_count, max(length(raw))::INTEGER AS max_length,
       count(DISTINCT raw) AS exact_distinct
FROM {_UNPIVOTED_VALUES} GROUP BY ALL
"""

HOT_KEYS = f"""
SELECT column_name, raw AS key_value, count(*) AS approx_rows
FROM {_UNPIVOTED_VALUES} WHERE feed = 'plays' AND column_name LIKE '%_id' AND raw IS NOT NULL
GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM bronze_plays)
"""

REJECT_REASON_COUNTS = f"""
SELECT feed, snapshot_date, reason, count(*) AS row_count, count(*) FILTER (reason = reject_reason) AS sole_count
FROM (SELECT *, unnest(string_split(reject_reason, ', ')) AS reason FROM {_VALIDATION_RESULTS} WHERE reject_reason <> '')
GROUP BY ALL
"""

RECONCILIATION = f"""
SELECT feed, snapshot_date, count(*) AS raw_rows, count(*) FILTER (reject_reason <> '') AS rejected_rows,
       count(*) FILTER (reject_reason = '') - count(DISTINCT id) FILTER (reject_reason = '') AS duplicate_rows,
       count(DISTINCT id) FILTER (reject_reason = '') AS kept_rows
FROM {_VALIDATION_RESULTS} GROUP BY ALL
"""

REJECTED_PLAY_OUTCOMES = f"""
SELECT *, CASE WHEN first_valid IS NULL THEN 'lost'
               WHEN first_valid > first_rejected THEN 'recovered'
               ELSE 'covered' END AS status
FROM (SELECT play_id, count(*) AS rejected_rows, min(snapshot_date) AS first_rejected
      FROM {PLAYS_WITH_REJECT_REASON} WHERE reject_reason <> '' AND play_id IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT play_id, min(snapshot_date) AS first_valid FROM {VALID_PLAYS} GROUP BY 1) USING (play_id)
"""

CAST_FAILURES = f"""
WITH outcomes AS (
    SELECT *, count(*) OVER (PARTITION BY feed, snapshot_date, column_name, raw) AS copies,
           if(column_name = 'ms_played', {parse_integer_sql("raw")} IS NOT NULL, {parse_timestamp_sql("raw")} IS NOT NULL) AS ok
    FROM {_UNPIVOTED_VALUES} WHERE column_name IN ('played_at', 'created_at', 'updated_at', 'ms_played')
)
SELECT feed, snapshot_date, column_name, count(*) - count(raw) AS null_count,
       count(raw) FILTER (ok) AS readable_count, count(raw) FILTER (NOT ok) AS unreadable_count,
       first(raw ORDER BY copies DESC, raw) FILTER (NOT ok AND raw IS NOT NULL) AS top_unreadable
FROM outcomes GROUP BY ALL
"""

CONFLICTING_DUPLICATES = f"""
WITH copies AS (
    SELECT *, (user_id, content_id, device_id, played_at, ms_played) AS variant,
           rank() OVER (PARTITION BY snapshot_date, play_id ORDER BY created_at) = 1 AS is_earliest
    FROM {VALID_PLAYS}
)
SELECT snapshot_date, play_id, count(*) AS copies, count(DISTINCT variant) AS variants,
       min(created_at) AS first_created_at, count(DISTINCT variant) FILTER (is_earliest) > 1 AS tied,
       min(ms_played) AS min_ms, max(ms_played) AS max_ms
FROM copies GROUP BY ALL HAVING count(*) > 1
"""

DROP_VOLUMES = """
WITH drops AS (
    SELECT 'plays' AS feed, snapshot_date, count(*) AS n FROM bronze_plays GROUP BY ALL
    UNION ALL
    SELECT 'users', snapshot_date, count(*) FROM bronze_users GROUP BY ALL
),
calendar AS (
    SELECT feed,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM drops GROUP BY feed
),
measured AS (
    SELECT feed, snapshot_date, coalesce(n, 0) AS row_count,
           (SELECT median(earlier.n::DOUBLE) FROM drops earlier
            WHERE earlier.feed = calendar.feed
              AND calendar.snapshot_date - earlier.snapshot_date BETWEEN 1 AND 7) AS baseline
    FROM calendar LEFT JOIN drops USING (feed, snapshot_date)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
               WHEN row_count < 0.5 * baseline THEN 'low'
               WHEN row_count > 1.5 * baseline THEN 'high'
               ELSE 'ok' END AS status
FROM measured
"""

JSON_FIELD_PROFILE = f"""
WITH lines AS (
    SELECT 'plays' AS feed, '{PLAY_COLUMNS}' AS known, snapshot_date, {JSON_OBJECT} AS record FROM play_lines
    UNION ALL
    SELECT 'users', '{USER_COLUMNS}', snapshot_date, {JSON_OBJECT} FROM user_lines
),
fields AS (
    SELECT feed, snapshot_date, field.key AS field_name, field.key IN string_split(known, ', ') AS declared,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type,
           min(snapshot_date) OVER (PARTITION BY feed, field.key) AS first_seen
    FROM lines, LATERAL json_each(record) field
)
SELECT feed, snapshot_date, field_name, json_type, count(*) AS line_count, declared, first_seen
FROM fields GROUP BY ALL
"""

FILE_AUDIT = f"""
WITH files AS (
    SELECT snapshot_date, file_name, count(*) AS line_count, count(*) FILTER (blank) AS blank_lines,
           count(*) FILTER (NOT blank AND record IS NULL) AS corrupt_lines, count(record) AS objects,
           min(line_id) FILTER (NOT blank AND record IS NULL) AS first_corrupt_line_id,
           max(length(raw_line))::INTEGER AS longest_line
    FROM (SELECT *, {IS_BLANK} AS blank, {JSON_OBJECT} AS record FROM play_lines) GROUP BY ALL
),
passed AS (
    SELECT snapshot_date, source_file AS file_name, count(*) AS n FROM {valid_plays(LANDED_PLAYS)} GROUP BY ALL
)
SELECT snapshot_date, file_name, line_count, blank_lines, corrupt_lines, coalesce(n, 0) AS valid_lines,
       objects - coalesce(n, 0) AS rejected_lines, first_corrupt_line_id, longest_line
FROM files LEFT JOIN passed USING (snapshot_date, file_name)
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM now.{name} THEN '{name}' END"
    for name in PLAY_COLUMNS.split(", ")[1:]
)

FACT_CHANGES = f"""
SELECT snapshot_date, play_id,
       CASE WHEN was.play_id IS NULL THEN 'added' WHEN now.play_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       if(was.play_id = now.play_id, concat_ws(', ', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
       was.ms_played AS old_ms, now.ms_played AS new_ms
FROM (FROM {FACTS} SEMI JOIN resent_plays USING (snapshot_date)) was
FULL JOIN {facts(RESENT_PLAYS)} now USING (snapshot_date, play_id)
WHERE concat_ws(', ', {_CHANGED_COLUMNS}) <> ''
"""

SPELLING_VARIANTS = f"""
SELECT column_name, variant, variant_rows, first_value(variant) OVER family AS usual,
       first_value(variant_rows) OVER family AS usual_rows
FROM (SELECT column_name, raw AS variant, count(*) AS variant_rows FROM {_UNPIVOTED_VALUES}
      WHERE feed = 'users' AND column_name NOT LIKE '%ed_at' AND raw IS NOT NULL GROUP BY ALL)
WINDOW family AS (PARTITION BY column_name, lower(trim(variant, ' ')) ORDER BY variant_rows DESC, variant)
QUALIFY variant <> usual
"""

RECOVERABLE_PLAYS = rf"""
SELECT snapshot_date, play_id, user_id, played_at, ms_played,
       coalesce(played_at_c, time_read) AS repaired_played_at, coalesce(ms_played_c, ms_read) AS repaired_ms_played,
       concat_ws(', ', time_repair, ms_repair) AS repairs,
       played_at_c IS NOT NULL OR snapshot_date - time_read::DATE BETWEEN 0 AND 27 AS plausible
FROM (
    SELECT *,
        CASE WHEN played_at SIMILAR TO '\d{{10}}' THEN 'epoch seconds'
             WHEN played_at SIMILAR TO '\d{{13}}' THEN 'epoch milliseconds'
             WHEN played_at SIMILAR TO '\d\d/\d\d/\d{{4}} \d\d:\d\d' THEN 'day-first date' END AS time_repair,
        CASE WHEN time_repair = 'day-first date' THEN try_strptime(played_at, '%d/%m/%Y %H:%M')
             WHEN time_repair LIKE 'epoch%' THEN epoch_ms(try_cast(rpad(played_at, 13, '0') AS BIGINT))
        END AS time_read,
        CASE WHEN ms_played_c IS NOT NULL THEN NULL
             WHEN ms_played SIMILAR TO '\d{{1,3}}(,\d\d\d)+' THEN 'thousands separators'
             WHEN ms_played SIMILAR TO '\d+ms' THEN 'unit suffix'
             WHEN ms_played SIMILAR TO '\d{{1,3}}:[0-5]\d' THEN 'minutes and seconds'
             WHEN ms_played SIMILAR TO '\d{{1,9}}(\.\d+)?(e\d)?' THEN 'decimal number' END AS ms_repair,
        CASE WHEN ms_repair = 'minutes and seconds'
             THEN try_cast(ms_played[:-4] AS BIGINT) * 60000 + try_cast(ms_played[-2:] AS BIGINT) * 1000
             WHEN ms_repair = 'decimal number' THEN try_cast(round(try_cast(ms_played AS DOUBLE)) AS BIGINT)
             WHEN ms_repair IS NOT NULL THEN try_cast(regexp_replace(ms_played, '\D', '', 'g') AS BIGINT)
        END AS ms_read
    FROM {PLAYS_WITH_REJECT_REASON} WHERE reject_reason <> '' AND play_id IS NOT NULL AND user_id IS NOT NULL)
WHERE repaired_played_at IS NOT NULL AND repaired_ms_played > 0
"""


def _null_columns_sql(columns: str) -> str:
    return (
        "concat_ws(', ', "
        + ", ".join(
            f"if({name} IS NULL, '{name}', NULL)" for name in columns.split(", ")
        )
        + ")"
    )


def _power_of_two_bucket(expr: str) -> str:
    return f"(sign({expr}) * 2 ** floor(log2(abs({expr}) + 0.5)))::BIGINT::TEXT"


FEATURE_DRIFT = f"""
WITH traits AS (
    SELECT 'plays' AS feed, snapshot_date,
           unnest(['minutes_played', 'hour_of_day', 'days_late', 'missing_columns']) AS trait,
           unnest([{_power_of_two_bucket("floor(ms_played_c / 60000)")},
                   hour(played_at_c)::TEXT,
                   {_power_of_two_bucket("snapshot_date - played_at_c::DATE")},
                   {_null_columns_sql(PLAY_COLUMNS)}]) AS bucket
    FROM {PLAYS_WITH_REJECT_REASON}
    UNION ALL
    SELECT 'users', snapshot_date, unnest(['country', 'plan_tier', 'missing_columns']),
           unnest([country, plan_tier, {_null_columns_sql(USER_COLUMNS)}])
    FROM bronze_users
),
cells AS (
    SELECT feed, trait, snapshot_date AS day, coalesce(bucket, '(none)') AS label, count(*) AS n
    FROM traits GROUP BY ALL
),
grid AS (
    SELECT feed, day AS snapshot_date, trait, label, total::BIGINT AS row_count, coalesce(n, 0) / total AS own,
           (sum(total) OVER week_before)::BIGINT AS baseline_rows, median(own) OVER week_before AS usual
    FROM (SELECT feed, trait, day, sum(n) AS total FROM cells GROUP BY ALL)
    JOIN (SELECT DISTINCT feed, trait, label FROM cells) USING (feed, trait)
    LEFT JOIN cells USING (feed, trait, day, label)
    WINDOW week_before AS (
        PARTITION BY feed, trait, label ORDER BY day
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, distance > 0.05 + 2 * noise AS drifted
FROM (SELECT feed, snapshot_date, trait, row_count, baseline_rows, sum(abs(gain)) / 2 AS distance,
             sum(sqrt(share * (1 - share) * (1 / row_count + 1 / baseline_rows) / (2 * pi()))) AS noise,
             first(label ORDER BY gain DESC, label) FILTER (gain > 0) AS most_grown
      FROM (SELECT *, round(own - usual, 12) AS gain, (own + usual) / 2 AS share FROM grid WHERE baseline_rows > 0)
      GROUP BY ALL)
"""
