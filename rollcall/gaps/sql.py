"""DuckDB SQL queries for gaps, coverage and overlaps."""

from rollcall.ingest.sql import FLATTENED
from rollcall.plans.sql import ALL_PLANS, requests_for_four_slots
from rollcall.sql import ID_RANGES

MISSING_IDS = f"""
SELECT first_id + unnest(generate_series(0, last_id - first_id)) AS id
FROM {ID_RANGES} WHERE state = 'stored'
EXCEPT SELECT id FROM users"""

MISSING_INTERVALS = f"""
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS missing
FROM (SELECT id, id::HUGEINT - row_number() OVER (ORDER BY id) AS stretch FROM ({MISSING_IDS}))
GROUP BY stretch"""

GAP_REQUESTS = requests_for_four_slots(MISSING_IDS)

UNSTORED_REQUESTS = requests_for_four_slots(f"""
    SELECT unnest(ids) AS id FROM {ALL_PLANS} JOIN crawl_runs USING (run_id)
    WHERE state = 'pending'
    EXCEPT SELECT id FROM users""")

RANGE_COVERAGE = f"""
SELECT r.run_id, last_id - first_id + 1 AS wanted, count(DISTINCT id) AS present,
    count(DISTINCT id) FILTER (u.run_id = r.run_id) AS saved_by_run,
    last_id - first_id + 1 - count(DISTINCT id) AS missing
FROM {ID_RANGES} r LEFT JOIN users u ON id BETWEEN first_id AND last_id
WHERE state = 'stored' GROUP BY r.run_id, first_id, last_id"""

RANGE_OVERLAPS = f"""
SELECT a.run_id AS run_a, b.run_id AS run_b,
    greatest(a.first_id, b.first_id) AS first_id, least(a.last_id, b.last_id) AS last_id,
    least(a.last_id, b.last_id) - greatest(a.first_id, b.first_id) + 1 AS shared_ids
FROM {ID_RANGES} a JOIN {ID_RANGES} b
    ON a.run_id < b.run_id AND a.first_id <= b.last_id AND b.first_id <= a.last_id"""

UNCRAWLED_RANGES = f"""
SELECT reached + 1 AS first_id, next_id - 1 AS last_id,
    try_cast(next_id::HUGEINT - reached - 1 AS BIGINT) AS uncrawled
FROM (
    SELECT first_id AS next_id, max(last_id) OVER (
        ORDER BY first_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM {ID_RANGES})
WHERE next_id > reached::HUGEINT + 1"""

REPAIRED_GAPS = f"""
WITH missing AS ({MISSING_IDS}),
turns AS (
    SELECT id, response_id,
        row_number() OVER (PARTITION BY id ORDER BY sent_at, response_id) AS turn
    FROM (SELECT DISTINCT id, response_id, sent_at
          FROM (SELECT run_id, request_no, unnest(ids) AS id FROM {ALL_PLANS})
          JOIN responses USING (run_id, request_no) JOIN missing USING (id))),
delivered AS (
    SELECT id, min(turn) AS turn, arg_min(response_id, turn) AS response_id
    FROM turns SEMI JOIN {FLATTENED} USING (response_id, id) GROUP BY id),
before_first_empty AS (SELECT * FROM delivered QUALIFY turn = dense_rank() OVER (ORDER BY turn))
SELECT id, turn::INT AS recovered_round, response_id
FROM missing LEFT JOIN before_first_empty USING (id)"""
