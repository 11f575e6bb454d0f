"""DuckDB SQL equivalents of the streaming jobs' final results."""

from rollcall.ingest.sql import BODY_VERDICTS, FLATTENED, VALIDATED_RESPONSES
from rollcall.plans.sql import RANGE_PLAN
from rollcall.sql import PROFILE_COLUMNS, TYPED_USERS
from rollcall.store.sql import LAST_FETCHED

_CALLS = """(
    SELECT DISTINCT response_id, credential, status, epoch_us(sent_at) AS sent_us FROM responses)"""

LANDED_PROFILES = (
    f"SELECT response_id, entry_no, run_id, {PROFILE_COLUMNS} FROM {FLATTENED}"
)

TYPE_COUNTS = f"""
SELECT type, count(*) AS row_count, count(DISTINCT id) AS amount FROM {TYPED_USERS} GROUP BY type"""

CURRENT_PROFILES = f"SELECT {PROFILE_COLUMNS}, response_id FROM {LAST_FETCHED}"

FETCH_HEALTH = f"""
SELECT credential, (floor(sent_us / 600000000) * 600)::BIGINT AS window_start, count(*) AS calls,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (verdict <> 'valid') AS rejected,
    coalesce(sum(user_count), 0)::BIGINT AS profiles
FROM {_CALLS} LEFT JOIN ({BODY_VERDICTS}) USING (response_id) GROUP BY ALL"""

RUN_PROGRESS = f"""
SELECT run_id, count(*) AS planned, count(is_done) AS done,
    min(request_no) FILTER (is_done IS NULL) AS first_open
FROM {RANGE_PLAN} JOIN crawl_runs USING (run_id)
LEFT JOIN (SELECT DISTINCT run_id, request_no, true AS is_done
           FROM {VALIDATED_RESPONSES} WHERE verdict = 'valid')
    USING (run_id, request_no)
WHERE state = 'pending' GROUP BY run_id"""

FAILURE_SESSIONS = f"""
SELECT credential, floor(min(sent_us) / 1000)::BIGINT AS first_ms,
    floor(max(sent_us) / 1000)::BIGINT AS last_ms, count(*) AS failures
FROM (
    SELECT *, count(*) FILTER (pause >= 120000000)
        OVER (PARTITION BY credential ORDER BY sent_us) AS spell
    FROM (SELECT *, sent_us - lag(sent_us) OVER (PARTITION BY credential ORDER BY sent_us) AS pause
          FROM {_CALLS} WHERE status IS DISTINCT FROM 200))
GROUP BY credential, spell HAVING failures >= 3"""
