"""DuckDB SQL equivalents of the audit queries."""

from rollcall.ingest.sql import VALIDATED_RESPONSES
from rollcall.sql import PROFILE_COLUMNS, TYPED_USERS

_VALID_RESPONSES = f"(SELECT * FROM {VALIDATED_RESPONSES} WHERE verdict = 'valid')"

_VALID_USERS = f"""(
    SELECT response_id, unnest(json_extract(document, '$.response.users[*]')) AS entry
    FROM {_VALID_RESPONSES})"""

RATE_BREACHES = """
SELECT response_id, credential, count(*) OVER (
    PARTITION BY credential ORDER BY sent_us
    RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS calls_in_second
FROM (SELECT DISTINCT response_id, credential, epoch_us(sent_at) AS sent_us FROM responses)
QUALIFY calls_in_second > 3"""

ERROR_SUMMARY = f"""
SELECT method, error_code, count(*) AS error_count, count(DISTINCT response_id) AS response_count,
    count(DISTINCT run_id) AS run_count, first(message ORDER BY alike DESC, message) AS top_message
FROM (
    SELECT *, count(*) OVER (PARTITION BY method, error_code, message) AS alike
    FROM (
        SELECT response_id, run_id, entry ->> 'method' AS method,
            (entry ->> 'error_code')::INT AS error_code,
            entry ->> 'error_msg' AS message
        FROM (SELECT *, unnest(json_extract(document, '$.execute_errors[*]')) AS entry
              FROM {_VALID_RESPONSES})))
GROUP BY ALL"""

CITY_TITLES = f"""
SELECT city_id, first(spelling ORDER BY entries DESC, spelling) AS title, count(*) AS spellings,
    sum(entries)::BIGINT AS mentions, city_id IN (SELECT code FROM cities) AS known
FROM (SELECT try_cast(entry ->> '$.city.id' AS INT) AS city_id,
          entry ->> '$.city.title' AS spelling, count(*) AS entries
      FROM {_VALID_USERS} GROUP BY ALL)
WHERE city_id IS NOT NULL AND spelling <> '' GROUP BY city_id"""

UNKNOWN_FIELDS = f"""
SELECT level, field, count(*) AS occurrences, count(DISTINCT response_id) AS response_count
FROM (SELECT response_id, 'body' AS level, unnest(json_keys(document)) AS field FROM {_VALID_RESPONSES}
      UNION ALL SELECT response_id, 'user', unnest(json_keys(entry)) FROM {_VALID_USERS})
WHERE CASE level WHEN 'body' THEN field NOT IN ('response', 'execute_errors')
      ELSE field NOT IN ('id', 'city', 'country', 'first_name', 'last_name', 'last_seen',
                         'can_access_closed', 'is_closed', 'photos', 'deactivated') END
GROUP BY ALL"""

REPEATED_IDS = f"""
SELECT id, count(*) AS row_count, count(DISTINCT run_id) AS run_count,
    count(DISTINCT json_array({PROFILE_COLUMNS})) AS variants, count(DISTINCT type) AS type_count
FROM {TYPED_USERS} GROUP BY id HAVING row_count > 1"""

STORED_FAULTS = """
SELECT id, run_id, fault, count(*) AS row_count
FROM (
    SELECT id, run_id, unnest([
        CASE WHEN first_name IN ('', 'DELETED') OR last_name IN ('', 'DELETED') THEN 'raw_name' END,
        CASE WHEN city.title IS NOT NULL OR country.title IS NOT NULL THEN 'kept_title' END,
        CASE WHEN deactivated NOT IN ('deleted', 'banned') THEN 'odd_deactivated' END,
        CASE WHEN last_seen.platform NOT BETWEEN 1 AND 7 THEN 'unknown_platform' END,
        CASE WHEN city.id IS NOT NULL AND code IS NULL THEN 'unknown_city' END,
        CASE WHEN country.id <> country_code THEN 'country_mismatch' END,
        CASE WHEN kind IS NULL THEN 'unknown_run' END,
        CASE WHEN kind = 'range' AND (id < start_id OR id > start_id::HUGEINT + id_count)
             THEN 'outside_range' END]) AS fault
    FROM users LEFT JOIN cities ON code = city.id LEFT JOIN crawl_runs USING (run_id))
WHERE fault IS NOT NULL GROUP BY ALL"""

FIELD_COVERAGE = """
SELECT *, filled < live_rows * usual_share - 4 * sqrt(live_rows * usual_share * (1 - usual_share))
    AS suspect
FROM (
    SELECT *, sum(filled) OVER per_field / sum(live_rows) OVER per_field AS usual_share
    FROM (UNPIVOT (SELECT run_id, count(*) AS live_rows,
                       count(COLUMNS(* EXCLUDE (id, deactivated, run_id)))
                   FROM users WHERE deactivated IS NULL GROUP BY run_id)
          ON COLUMNS(* EXCLUDE (run_id, live_rows)) INTO NAME field VALUE filled)
    WINDOW per_field AS (PARTITION BY field))"""
