"""Run settings and request plans in DuckDB SQL."""

from rollcall.sql import PARSED_LINES, newest


def requests_for_four_slots(ids_query: str) -> str:
    """Build the SQL for a four-slot request plan from a query that selects distinct ids."""
    return f"""
    SELECT request_no, (((request_no + 1) * 4 - 1) // count(*) OVER ())::INT AS slot, user_ids
    FROM (
        SELECT request_no, string_agg(id::VARCHAR, ',' ORDER BY id) AS user_ids
        FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 24 AS request_no FROM ({ids_query}))
        GROUP BY request_no)"""


SETTINGS = """(
    SELECT *, CASE WHEN problem IS NULL
        THEN 'data_' || start_id || '_' || finish_id || '_' || started_ms END AS out_folder
    FROM (
        SELECT *, CASE WHEN finish_id IS NULL THEN 'bad_range'
                       WHEN coalesce(slots, 0) < 1 THEN 'no_slots'
                       WHEN kind = 'range' AND batch_size < 24 THEN 'small_batch'
                       WHEN backoff_s < 0 OR max_retries < 0 THEN 'bad_retry' END AS problem
        FROM (
            SELECT * REPLACE (coalesce(batch_size, 100008) AS batch_size,
                              coalesce(backoff_s, 5) AS backoff_s,
                              coalesce(max_retries, 10) AS max_retries),
                CASE WHEN id_count >= 0
                     THEN try_cast(start_id::HUGEINT + id_count AS BIGINT) END AS finish_id
            FROM crawl_runs)))"""

RANGE_PLAN = f"""(
    SELECT run_id, request_no, batch_no, ids,
        ((row_number() OVER (PARTITION BY run_id, batch_no ORDER BY request_no) * slots - 1)
            // count(*) OVER (PARTITION BY run_id, batch_no))::INT AS slot
    FROM (
        SELECT run_id, slots, step // 24 AS request_no,
            step // 24 // (batch_size // 24) AS batch_no, list(start_id + step ORDER BY step) AS ids
        FROM (SELECT *, unnest(generate_series(0, id_count)) AS step
              FROM {SETTINGS} WHERE kind = 'range' AND problem IS NULL)
        GROUP BY ALL))"""

LIST_PLAN = f"""(
    SELECT run_id, request_no, ids,
        (((request_no + 1) * slots - 1) // count(*) OVER (PARTITION BY run_id))::INT AS slot
    FROM (
        SELECT run_id, slots, place // 24 AS request_no, list(id ORDER BY place) AS ids
        FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no) - 1 AS place
              FROM {PARSED_LINES}
              QUALIFY bool_and(id IS NOT NULL) OVER (PARTITION BY run_id))
        JOIN {SETTINGS} USING (run_id)
        WHERE kind = 'list' AND problem IS NULL
        GROUP BY ALL))"""

ALL_PLANS = f"""(
    SELECT run_id, request_no, slot, ids FROM {RANGE_PLAN}
    UNION ALL SELECT run_id, request_no, slot, ids FROM {LIST_PLAN})"""

RESOLVED_RUN_SETTINGS = f"""
SELECT run_id, finish_id, batch_size, backoff_s, max_retries, problem, out_folder FROM {SETTINGS}"""

RANGE_REQUESTS = f"""
SELECT run_id, request_no, batch_no, slot, array_to_string(ids, ',') AS user_ids
FROM {RANGE_PLAN}"""

LIST_REQUESTS = f"""
SELECT run_id, request_no, slot, array_to_string(ids, ',') AS user_ids FROM {LIST_PLAN}"""

ID_LIST_CHECKS = f"""
SELECT run_id, count(*) AS line_count, count(*) - count(id) AS bad_lines,
    min(line_no) FILTER (id IS NULL) AS first_bad_line, count(DISTINCT id) AS distinct_ids,
    count(*) = count(id) AS accepted
FROM {PARSED_LINES} GROUP BY run_id"""

STALE_REQUESTS = requests_for_four_slots(
    f"""
    SELECT id FROM {newest("deactivated IS NULL")} LEFT JOIN crawl_runs USING (run_id)
    WHERE deactivated IS NULL AND coalesce(started_ms / 1000 < 1702598400 - 30 * 86400, true)"""
)
