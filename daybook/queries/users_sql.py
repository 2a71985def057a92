"""DuckDB SQL equivalents of the user history queries."""

from __future__ import annotations

from daybook.queries.dataset_sql import HISTORY, DEDUPLICATED_USERS, VERSION_COLUMNS

CURRENT_VERSIONS = (
    f"SELECT {VERSION_COLUMNS}, snapshot_date FROM {HISTORY} WHERE is_current"
)

TRACKED_HISTORY = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY valid_from)
            - row_number() OVER (PARTITION BY user_id, country, plan_tier ORDER BY valid_from) AS run
    FROM {HISTORY}
)
SELECT user_id, last(email ORDER BY valid_from) AS email, country, plan_tier, min(valid_from) AS valid_from,
       last(valid_to ORDER BY valid_from) AS valid_to, bool_or(is_current) AS is_current,
       last(snapshot_date ORDER BY valid_from) AS snapshot_date, count(*) AS versions
FROM runs GROUP BY user_id, country, plan_tier, run
"""

HISTORY_LISTING = f"""
SELECT row_number() OVER (ORDER BY user_id, valid_from) AS line_no, {VERSION_COLUMNS}, valid_to, is_current
FROM {HISTORY} ORDER BY line_no
"""

LATE_VERSIONS = f"""
WITH seen AS (
    SELECT user_id, valid_from, lag(valid_from) OVER timeline AS previous_valid_from,
           lead(valid_from) OVER timeline AS valid_to, min(snapshot_date) AS first_seen
    FROM {DEDUPLICATED_USERS} GROUP BY 1, 2
    WINDOW timeline AS (PARTITION BY user_id ORDER BY valid_from)
)
SELECT seen.*, (seen.first_seen - seen.valid_from::DATE)::INTEGER AS days_late,
       bool_or(earlier.valid_from > seen.valid_from) AS out_of_order
FROM seen JOIN seen earlier ON earlier.user_id = seen.user_id AND earlier.first_seen < seen.first_seen
WHERE seen.valid_from::DATE < seen.first_seen
GROUP BY ALL
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN {column} IS DISTINCT FROM lag({column}) OVER deliveries THEN '{column}' END"
    for column in ("email", "country", "plan_tier", "valid_from")
)

CHANGE_FEED = f"""
WITH compared AS (
    SELECT *, row_number() OVER deliveries = 1 AS is_new, concat_ws(', ', {_CHANGED_COLUMNS}) AS differences
    FROM {DEDUPLICATED_USERS}
    WINDOW deliveries AS (PARTITION BY user_id ORDER BY snapshot_date)
)
SELECT user_id, snapshot_date, if(is_new, 'insert', 'update') AS change_type, email, country, plan_tier,
       valid_from, if(is_new, NULL, differences) AS changed_columns, differences NOT LIKE '%valid_from' AS silent
FROM compared WHERE differences <> ''
"""

KNOWN_STATES = f"""
WITH kept AS {DEDUPLICATED_USERS},
after_drop AS (
    SELECT drops.user_id, drops.snapshot_date AS known_from, shown.valid_from, shown.email, shown.country,
           shown.plan_tier
    FROM kept drops JOIN kept shown ON shown.user_id = drops.user_id AND shown.snapshot_date <= drops.snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY drops.user_id, drops.snapshot_date ORDER BY shown.valid_from DESC, shown.snapshot_date DESC) = 1
),
changes AS (
    FROM after_drop
    QUALIFY (valid_from, email, country, plan_tier) IS DISTINCT FROM
        lag((valid_from, email, country, plan_tier)) OVER (PARTITION BY user_id ORDER BY known_from)
)
SELECT user_id, known_from, lead(known_from) OVER (PARTITION BY user_id ORDER BY known_from) AS known_to,
       valid_from, email, country, plan_tier
FROM changes
"""

HISTORY_WITH_DELETES = f"""
WITH last_seen AS (SELECT user_id, max(snapshot_date) AS seen_on FROM bronze_users GROUP BY 1),
marked AS (
    SELECT *, if(is_current, (SELECT min(later.snapshot_date) FROM bronze_users later
                              WHERE later.snapshot_date > seen_on), NULL) AS deleted_on
    FROM {HISTORY} JOIN last_seen USING (user_id)
)
SELECT {VERSION_COLUMNS}, if(deleted_on IS NULL, valid_to, greatest(deleted_on::TIMESTAMP, valid_from)) AS valid_to,
       is_current AND deleted_on IS NULL AS is_current, deleted_on
FROM marked
"""

INTEGRITY_VIOLATIONS = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, valid_from) AS copy_no,
           (SELECT min(later.valid_from) FROM stored_users later
            WHERE later.user_id = stored_users.user_id AND later.valid_from > stored_users.valid_from) AS next_from
    FROM stored_users
),
offences AS (
    SELECT user_id, unnest([
        CASE WHEN valid_from IS NULL THEN 'null valid_from' END,
        CASE WHEN is_current = (valid_to IS NOT NULL) THEN 'wrong flag' END,
        CASE WHEN valid_from IS NOT NULL AND copy_no > 1 THEN 'repeated version' END,
        CASE WHEN valid_to < next_from THEN 'gap' END,
        CASE WHEN next_from < coalesce(valid_to, 'infinity') THEN 'overlap' END,
        CASE WHEN valid_from IS NOT NULL AND next_from IS NULL AND valid_to IS NOT NULL
             THEN 'closed last version' END]) AS violation
    FROM placed
)
SELECT user_id, violation, count(*) AS row_count FROM offences WHERE violation IS NOT NULL GROUP BY ALL
"""

DAILY_USER_BASE = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM bronze_users
)
SELECT as_of_date, country, plan_tier, count(*) AS user_count
FROM calendar JOIN {HISTORY} ON valid_from < as_of_date + 1 AND coalesce(valid_to >= as_of_date + 1, true)
GROUP BY ALL
"""

PLAN_TRANSITIONS = f"""
WITH stays AS (
    SELECT user_id, valid_from, plan_tier AS to_tier, lag(plan_tier) OVER timeline AS from_tier
    FROM {HISTORY}
    WINDOW timeline AS (PARTITION BY user_id ORDER BY valid_from)
    QUALIFY row_number() OVER timeline = 1 OR to_tier IS DISTINCT FROM from_tier
),
moves AS (SELECT *, lag(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS since FROM stays)
SELECT valid_from::DATE AS move_date, from_tier, to_tier, count(*) AS moves, count(DISTINCT user_id) AS user_count,
       avg((epoch_us(valid_from) - epoch_us(since)) / 86400e6) AS avg_stay_days
FROM moves WHERE since IS NOT NULL GROUP BY ALL
"""

TURNOVER = """
WITH drops AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
    FROM (SELECT DISTINCT snapshot_date FROM bronze_users)
),
accounts AS (SELECT list(DISTINCT snapshot_date) AS days FROM bronze_users WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT snapshot_date,
       (SELECT count(*) FROM accounts WHERE snapshot_date IN days AND previous IN days) AS stayed,
       (SELECT count(*) FROM accounts WHERE snapshot_date = list_min(days)) AS joined,
       (SELECT count(*) FROM accounts
        WHERE snapshot_date IN days AND previous NOT IN days AND list_min(days) < snapshot_date) AS returned,
       (SELECT count(*) FROM accounts
        WHERE previous IN days AND snapshot_date NOT IN days AND list_max(days) > snapshot_date) AS skipped,
       (SELECT count(*) FROM accounts WHERE previous = list_max(days)) AS gone
FROM drops
"""
