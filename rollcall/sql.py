"""SQL fragments shared by the DuckDB queries in each package's ``sql`` module.

Those queries are reference implementations of the named queries and run against views named after
the tables. Tests compare the results of the two; no job runs the SQL.
"""

PROFILE_COLUMNS = """id, city, country, first_name, last_name, last_seen,
    can_access_closed, is_closed, photos, deactivated"""

# Sort keys for a full profile. A null struct sorts before a struct of nulls.
ALL_PROFILE_FIELDS = (
    *("city IS NOT NULL", "city.id", "city.title"),
    *("country IS NOT NULL", "country.id", "country.title"),
    *(
        "first_name",
        "last_name",
        "last_seen IS NOT NULL",
        "can_access_closed",
        "is_closed",
    ),
    *("photos", "deactivated"),
)


def typed(profiles: str) -> str:
    """Build a subquery that adds photo metrics, ``user_type`` and ``type`` to profile rows."""
    return f"""(
    SELECT *,
        coalesce(list_count(photos), 0) AS photo_count,
        list_min(photos)::BIGINT AS first_photo,
        len(list_filter(photos, lambda t: t <= list_min(photos)::BIGINT + 3600)) AS burst_count,
        coalesce(photo_count > 3 AND burst_count * 100 > photo_count * 70, false) AS has_burst,
        CASE WHEN deactivated = 'deleted' THEN 3
             WHEN deactivated IS NOT NULL THEN 4
             WHEN has_burst THEN 2
             WHEN last_seen.time < 1702598400 - 180 * 86400 THEN 1
             ELSE 0 END AS user_type,
        ['active', 'non-active', 'bot', 'deleted', 'banned'][user_type + 1] AS type
    FROM {profiles})"""


TYPED_USERS = typed("users")


def top_row_per_key(keys: str, *order_by: str) -> str:
    """Build a subquery of the top classified row per key by ``order_by`` descending, nulls last."""
    order_clause = ", ".join(f"{expr} DESC NULLS LAST" for expr in order_by)
    return f"""(
    SELECT * FROM {TYPED_USERS}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_clause}) = 1)"""


def newest(*tiebreakers: str) -> str:
    """Build a subquery of the latest row per account. As in the jobs, greater values win ties."""
    return top_row_per_key(
        "id", "run_id", "last_seen.time", "last_seen.platform", *tiebreakers
    )


ID_RANGES = """(
    SELECT run_id, state, start_id AS first_id, (start_id::HUGEINT + id_count)::BIGINT AS last_id
    FROM crawl_runs
    WHERE kind = 'range' AND id_count >= 0
        AND start_id::HUGEINT + id_count <= 9223372036854775807)"""

PARSED_LINES = """(
    SELECT *,
        CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN try_cast(line AS BIGINT) END AS id
    FROM id_lines)"""
