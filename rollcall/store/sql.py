"""DuckDB SQL equivalents of the queries that maintain stored tables."""

from rollcall.ingest.sql import FLATTENED
from rollcall.sql import (
    PROFILE_COLUMNS,
    TYPED_USERS,
    ALL_PROFILE_FIELDS,
    top_row_per_key,
    newest,
)

DAILY_CENSUS = f"""
WITH dated AS (
    SELECT run_id, (started_ms - (started_ms % 86400000 + 86400000) % 86400000) // 86400000 AS day
    FROM crawl_runs)
SELECT day_no, type_then AS user_type, count(*) AS accounts
FROM (
    SELECT day_no,
        CASE WHEN user_type > 1 THEN user_type
             WHEN last_seen.time < (day_no + 1 - 180) * 86400 THEN 1 ELSE 0 END AS type_then
    FROM {TYPED_USERS} JOIN dated USING (run_id)
    JOIN (SELECT DISTINCT day AS day_no FROM dated) ON day <= day_no
    QUALIFY row_number() OVER (
        PARTITION BY day_no, id
        ORDER BY run_id DESC, last_seen.time DESC NULLS LAST, last_seen.platform DESC NULLS LAST,
            type_then DESC) = 1)
GROUP BY ALL"""

LAST_FETCHED = f"""(
    SELECT * FROM {FLATTENED}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY sent_at DESC, response_id DESC, entry_no DESC) = 1)"""

_TRACKED_COLUMNS = ("first_name", "last_name", "city.id", "is_closed", "deactivated")
_TRACKED_PER_RUN = top_row_per_key("id, run_id", "last_seen.time", *_TRACKED_COLUMNS)
_TYPE_PER_RUN = top_row_per_key("id, run_id", "last_seen.time", "user_type")
_CITY_PER_RUN = top_row_per_key("id, run_id", "last_seen.time", "city.id")

CLASSIFIED_USERS = f"""
SELECT id, city, country, first_name, last_name, last_seen.platform AS platform,
    is_closed, user_type
FROM {TYPED_USERS}"""

LATEST_ROWS = f"SELECT {PROFILE_COLUMNS}, run_id FROM {newest(*ALL_PROFILE_FIELDS)}"

UPSERTED_PROFILES = f"""
WITH held AS (SELECT {PROFILE_COLUMNS} FROM {newest(*ALL_PROFILE_FIELDS)}),
fresh AS (SELECT {PROFILE_COLUMNS} FROM {LAST_FETCHED})
SELECT fresh.*, CASE WHEN held.id IS NULL THEN 'inserted'
                     WHEN to_json(fresh) = to_json(held) THEN 'unchanged'
                     ELSE 'updated' END AS change
FROM fresh LEFT JOIN held ON held.id = fresh.id
UNION ALL SELECT *, 'kept' FROM held ANTI JOIN fresh USING (id)"""

PROFILE_VERSIONS = f"""
SELECT id, (row_number() OVER history)::INT AS version_no, run_id AS from_run_id,
    lead(run_id) OVER history AS to_run_id,
    first_name, last_name, city.id AS city_id, is_closed, deactivated
FROM (
    SELECT *, json_array({", ".join(_TRACKED_COLUMNS)}) AS tracked FROM {_TRACKED_PER_RUN}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY run_id))
WINDOW history AS (PARTITION BY id ORDER BY run_id)"""

TYPE_TRANSITIONS = f"""
SELECT from_type, type AS to_type, count(*) AS step_count, count(DISTINCT id) AS accounts
FROM (SELECT id, type, lag(type) OVER (PARTITION BY id ORDER BY run_id) AS from_type
      FROM {_TYPE_PER_RUN})
WHERE from_type IS NOT NULL GROUP BY ALL"""

CITY_TRANSITIONS = f"""
SELECT from_city_id, to_city_id, count(*) AS moves, count(DISTINCT id) AS accounts
FROM (SELECT id, lag(city.id) OVER (PARTITION BY id ORDER BY run_id) AS from_city_id,
          city.id AS to_city_id
      FROM {_CITY_PER_RUN} WHERE city.id IS NOT NULL)
WHERE from_city_id <> to_city_id GROUP BY ALL"""

SCRUBBED_USERS = f"""
WITH deleted AS (SELECT id FROM {newest("deactivated = 'deleted'")} WHERE deactivated = 'deleted')
SELECT {PROFILE_COLUMNS}, run_id FROM users ANTI JOIN deleted USING (id)
UNION ALL BY NAME SELECT id, deactivated, run_id FROM users SEMI JOIN deleted USING (id)"""
