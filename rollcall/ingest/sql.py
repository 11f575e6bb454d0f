"""DuckDB SQL implementations of the fetch and parsing queries."""

from rollcall.plans.sql import ALL_PLANS, LIST_PLAN, RANGE_PLAN, SETTINGS
from rollcall.sql import PROFILE_COLUMNS, typed


def _is_json_type(value: str, json_type: str) -> str:
    return f"json_type({value}) = '{json_type}'"


def _fits_integer_type(value: str, width: str) -> str:
    is_integer = f"json_type({value}) IN ('BIGINT', 'UBIGINT')"
    return f"({is_integer} AND try_cast({value}::VARCHAR AS {width}) IS NOT NULL)"


def _is_null_or(value: str, check: str) -> str:
    return f"(coalesce(json_type({value}), 'NULL') = 'NULL' OR {check})"


def _array_elements(value: str) -> str:
    return f"json_extract({value}, '$[*]')"


def _all_elements_match(value: str, name: str, check: str) -> str:
    invalid_elements = f"list_filter({_array_elements(value)}, lambda {name}: NOT coalesce({check}, false))"
    return f"({_is_json_type(value, 'ARRAY')} AND len({invalid_elements}) = 0)"


def _extract_field(value: str, path: str) -> str:
    return f"json_extract({value}, '$.{path}')"


def _is_valid_user(user: str) -> str:
    def check_optional(path: str, check, *args: str) -> str:
        return _is_null_or(
            _extract_field(user, path), check(_extract_field(user, path), *args)
        )

    string_fields = (
        "first_name",
        "last_name",
        "deactivated",
        "city.title",
        "country.title",
    )
    checks = [
        _fits_integer_type(_extract_field(user, "id"), "BIGINT"),
        *(
            check_optional(path, _is_json_type, "OBJECT")
            for path in ("city", "country")
        ),
        *(check_optional(path, _is_json_type, "VARCHAR") for path in string_fields),
        *(
            check_optional(path, _is_json_type, "BOOLEAN")
            for path in ("can_access_closed", "is_closed")
        ),
        *(
            check_optional(path, _fits_integer_type, "INT")
            for path in ("city.id", "country.id", "last_seen.platform")
        ),
        _is_null_or(
            _extract_field(user, "last_seen"),
            _fits_integer_type(_extract_field(user, "last_seen.time"), "BIGINT"),
        ),
        check_optional(
            "photos", _all_elements_match, "photo", _fits_integer_type("photo", "INT")
        ),
    ]
    return f"({' AND '.join(checks)})"


def _is_valid_photo_entry(entry: str) -> str:
    photos_check = _all_elements_match(
        _extract_field(entry, "photos"), "photo", _fits_integer_type("photo", "INT")
    )
    return f"({_fits_integer_type(_extract_field(entry, 'user_id'), 'BIGINT')} AND {photos_check})"


def _is_valid_error(error: str) -> str:
    string_checks = " AND ".join(
        _is_json_type(_extract_field(error, name), "VARCHAR")
        for name in ("method", "error_msg")
    )
    return f"({string_checks} AND {_fits_integer_type(_extract_field(error, 'error_code'), 'INT')})"


def _is_valid_response(reply: str) -> str:
    checks = [
        _all_elements_match(
            _extract_field(reply, "response.users"), "u", _is_valid_user("u")
        ),
        _all_elements_match(
            _extract_field(reply, "response.photos_dates"),
            "d",
            _is_valid_photo_entry("d"),
        ),
        _all_elements_match(
            _extract_field(reply, "execute_errors"), "e", _is_valid_error("e")
        ),
    ]
    return f"({' AND '.join(checks)})"


def _place(name: str) -> str:
    place_id = f"{_extract_field('entry', f'{name}.id')}::INT"
    return f"""CASE WHEN {_is_json_type(_extract_field("entry", name), "OBJECT")}
        THEN {{'id': {place_id}, 'title': NULL::VARCHAR}} END AS {name}"""


# DuckDB's JSON reader also accepts NaN and trailing commas; the decoder's own tests cover those.
VALIDATED_RESPONSES = f"""(
    SELECT *, CASE WHEN document IS NULL THEN 'not_json'
                   WHEN {_is_valid_response("document")} THEN 'valid' ELSE 'bad_shape' END AS verdict
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document
          FROM responses WHERE status = 200))"""


def _build_profiles_sql(verdict: str) -> str:
    """Build a subquery that extracts and cleans the valid users from bodies with this verdict."""
    return f"""(
    WITH bodies AS MATERIALIZED (SELECT * FROM {VALIDATED_RESPONSES} WHERE verdict = '{verdict}'),
    listed AS (
        SELECT response_id, run_id, sent_at, unnest(items) AS entry,
            generate_subscripts(items, 1) - 1 AS entry_no
        FROM (SELECT *, json_extract(document, '$.response.users[*]') AS items FROM bodies)),
    entries AS MATERIALIZED (SELECT * FROM listed WHERE {_is_valid_user("entry")}),
    dated AS (
        SELECT response_id, unnest(items) AS album, generate_subscripts(items, 1) AS place
        FROM (SELECT *, json_extract(document, '$.response.photos_dates[*]') AS items FROM bodies)),
    sound_dated AS MATERIALIZED (SELECT * FROM dated WHERE {_is_valid_photo_entry("album")}),
    albums AS (
        SELECT response_id, (album -> 'user_id')::BIGINT AS id,
            arg_max((album -> 'photos')::INT[], place) AS photos
        FROM sound_dated GROUP BY ALL)
    SELECT response_id, entry_no::INT AS entry_no, run_id, sent_at, id,
        {_place("city")}, {_place("country")},
        nullif(nullif(entry ->> 'first_name', ''), 'DELETED') AS first_name,
        nullif(nullif(entry ->> 'last_name', ''), 'DELETED') AS last_name,
        CASE WHEN json_type(entry -> 'last_seen') = 'OBJECT'
             THEN {{'time': (entry ->> '$.last_seen.time')::BIGINT,
                    'platform': (entry ->> '$.last_seen.platform')::INT}} END AS last_seen,
        (entry ->> 'can_access_closed')::BOOLEAN AS can_access_closed,
        (entry ->> 'is_closed')::BOOLEAN AS is_closed,
        photos, entry ->> 'deactivated' AS deactivated
    FROM (SELECT *, (entry -> 'id')::BIGINT AS id FROM entries)
    LEFT JOIN albums USING (response_id, id))"""


FLATTENED = _build_profiles_sql("valid")

_PENDING_REQUESTS = f"(SELECT * FROM {ALL_PLANS} JOIN {SETTINGS} USING (run_id) WHERE state = 'pending')"

_ATTEMPTS = """(
    SELECT *, row_number() OVER (PARTITION BY run_id, request_no ORDER BY sent_at, response_id) AS n
    FROM (SELECT DISTINCT run_id, request_no, sent_at, response_id, status FROM responses))"""

FETCHED = f"""(
    WITH used AS (
        SELECT p.run_id, p.request_no, p.kind, p.ids, p.backoff_s, p.max_retries,
            min(n) FILTER (status = 200) AS answered_at,
            arg_min(response_id, n) FILTER (status = 200) AS response_id,
            coalesce(answered_at, count(n))::INT AS tries
        FROM {_PENDING_REQUESTS} p LEFT JOIN {_ATTEMPTS} t
            ON t.run_id = p.run_id AND t.request_no = p.request_no
            AND n <= p.max_retries::BIGINT + 1
        GROUP BY p.run_id, p.request_no, p.kind, p.ids, p.backoff_s, p.max_retries)
    SELECT *,
        CASE WHEN answered_at IS NOT NULL THEN 'answered'
             WHEN tries > max_retries THEN 'exhausted' ELSE 'unanswered' END AS outcome,
        coalesce(list_sum([backoff_s * least(1::BIGINT << least(k - 1, 40), max_retries)
                           FOR k IN range(1, tries)]), 0)::BIGINT AS waited_s
    FROM used)"""

INGESTED = f"""(
    SELECT f.run_id, f.request_no, f.kind, {PROFILE_COLUMNS}
    FROM {FETCHED} f JOIN {FLATTENED} USING (response_id))"""

FETCH_OUTCOMES = (
    f"SELECT run_id, request_no, outcome, tries, response_id, waited_s FROM {FETCHED}"
)

LOST_IDS = f"""
SELECT asked.run_id, asked.request_no, asked.id,
    CASE WHEN outcome <> 'answered' THEN outcome
         WHEN verdict <> 'valid' THEN verdict ELSE 'omitted' END AS reason
FROM (SELECT DISTINCT run_id, request_no, outcome, response_id, unnest(ids) AS id
      FROM {FETCHED}) asked
LEFT JOIN {VALIDATED_RESPONSES} judged USING (response_id)
ANTI JOIN {FLATTENED} got ON got.response_id = asked.response_id AND got.id = asked.id"""

FAILED_REQUESTS = f"""
SELECT f.run_id, f.request_no,
    CASE WHEN tries = 0 THEN 'not_sent' WHEN t.status IS NULL THEN 'no_connection'
         WHEN t.status <> 200 THEN 'http_error'
         WHEN verdict = 'bad_shape' AND {_is_json_type(_extract_field("document", "error"), "OBJECT")}
         THEN 'service_error' END AS cause,
    t.response_id, r.credential, t.status,
    CASE WHEN {_fits_integer_type(_extract_field("document", "error.error_code"), "INT")}
         THEN {_extract_field("document", "error.error_code")}::INT END AS error_code,
    r.body AS error_text
FROM {FETCHED} f
LEFT JOIN {_ATTEMPTS} t ON t.run_id = f.run_id AND t.request_no = f.request_no AND n = tries
LEFT JOIN (SELECT DISTINCT * FROM responses) r ON r.response_id = t.response_id
LEFT JOIN {VALIDATED_RESPONSES} j ON j.response_id = t.response_id
WHERE cause IS NOT NULL"""

CRAWL_FORECAST = f"""
WITH plan AS (
    SELECT run_id, batch_no, slot FROM {RANGE_PLAN}
    UNION ALL SELECT run_id, 0, slot FROM {LIST_PLAN}),
batches AS (
    SELECT run_id, batch_no, sum(n) AS size, count(*) AS width, max(n) AS longest
    FROM (SELECT *, count(*) AS n FROM plan GROUP BY ALL) GROUP BY ALL)
SELECT run_id, sum(size)::BIGINT AS requests, count(*) AS batches,
    max(width)::INT AS workers_needed, max(width) > 4 AS short_of_workers,
    sum(longest) / 3 AS ideal_s, sum(longest * ((width + 3) // 4)) / 3 AS expected_s
FROM batches JOIN crawl_runs USING (run_id) WHERE state = 'pending' GROUP BY run_id"""

RUN_YIELDS = f"""
SELECT run_id, count(*) AS requests, sum(tries)::BIGINT AS calls, sum(waited_s)::BIGINT AS waited_s,
    count(*) FILTER (outcome <> 'answered') AS given_up,
    count(*) FILTER (reason IN ('not_json', 'bad_shape')) AS rejected_bodies,
    sum(list_unique(ids))::BIGINT AS asked_ids, coalesce(sum(lost), 0)::BIGINT AS lost_ids,
    1 - lost_ids / asked_ids AS delivered_share
FROM {FETCHED}
LEFT JOIN (SELECT run_id, request_no, reason, count(*) AS lost FROM ({LOST_IDS}) GROUP BY ALL)
    USING (run_id, request_no)
GROUP BY run_id"""

RETRY_SWEEP = f"""
SELECT retries AS max_retries, count(run_id) AS requests,
    count(*) FILTER (answered_at <= retries + 1) AS answered,
    sum(least(coalesce(answered_at, recorded, 0), retries + 1))::BIGINT AS calls
FROM (SELECT unnest([0, 1, 2, 3, 5, 10, 20]) AS retries)
LEFT JOIN {_PENDING_REQUESTS} ON true
LEFT JOIN (SELECT run_id, request_no, min(n) FILTER (status = 200) AS answered_at,
               count(*) AS recorded
           FROM {_ATTEMPTS} GROUP BY ALL) USING (run_id, request_no)
GROUP BY retries"""

DRY_RUN_WORKLOAD = f"""
SELECT run_id, out_folder, count(DISTINCT slot) AS busy_slots, count(*) AS requests,
    sum(len(ids))::BIGINT AS asked_ids, (max(of_slot) + 2) // 3 AS least_s,
    NULL::BIGINT AS saved_rows
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, slot) AS of_slot FROM {ALL_PLANS})
JOIN {SETTINGS} USING (run_id)
WHERE state = 'pending' GROUP BY run_id, out_folder"""

BODY_VERDICTS = f"""
SELECT response_id, verdict,
    CASE WHEN verdict = 'valid'
         THEN json_array_length(document, '$.response.users')::INT END AS user_count
FROM {VALIDATED_RESPONSES}"""

FLATTENED_PROFILES = f"SELECT response_id, entry_no, {PROFILE_COLUMNS} FROM {FLATTENED}"

SALVAGED_PROFILES = f"SELECT response_id, entry_no, {PROFILE_COLUMNS} FROM {_build_profiles_sql('bad_shape')}"

RANGE_PROFILES = (
    f"SELECT run_id, {PROFILE_COLUMNS} FROM {INGESTED} WHERE kind = 'range'"
)

SAVED_BATCHES = f"""
SELECT run_id, batch_no, min(ids[1]) AS first_id, max(ids[-1]) AS last_id, count(*) AS requests,
    coalesce(sum(saved), 0)::BIGINT AS saved_rows
FROM {RANGE_PLAN}
JOIN crawl_runs USING (run_id)
LEFT JOIN (SELECT run_id, request_no, count(*) AS saved FROM {INGESTED} GROUP BY ALL)
    USING (run_id, request_no)
WHERE state = 'pending' GROUP BY run_id, batch_no"""

_STORED_AND_NEW = f"""(
    SELECT {PROFILE_COLUMNS}, true AS was_stored FROM users
    UNION ALL SELECT {PROFILE_COLUMNS}, false FROM {INGESTED})"""

TYPES_BEFORE_AND_AFTER = f"""
SELECT type, count(DISTINCT id) FILTER (was_stored) AS amount_before,
    count(DISTINCT id) AS amount_after
FROM {typed(_STORED_AND_NEW)} WHERE id < 837015103 GROUP BY type"""
