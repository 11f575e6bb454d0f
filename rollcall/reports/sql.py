"""DuckDB SQL implementations of the reports."""

from rollcall.sql import TYPED_USERS, newest

_TYPE_COUNTS = """
    count(DISTINCT id) FILTER (type = 'active') AS active,
    count(DISTINCT id) FILTER (type = 'non-active') AS non_active,
    count(DISTINCT id) FILTER (type = 'bot') AS bot,
    count(DISTINCT id) FILTER (type = 'deleted') AS deleted,
    count(DISTINCT id) FILTER (type = 'banned') AS banned"""

_IN_LARGE_CITIES = f"""{TYPED_USERS} JOIN cities ON code = city.id
WHERE code IN (1, 2, 49, 60, 72, 99, 123, 183, 282, 314)"""

_UPLOADS = """(
    SELECT DISTINCT id, t::BIGINT AS t
    FROM (SELECT id, unnest(photos) AS t FROM users) WHERE t IS NOT NULL)"""

ACCOUNTS_BY_TYPE = (
    f"SELECT type, count(DISTINCT id) AS amount FROM {TYPED_USERS} GROUP BY type"
)

TYPES_BY_CITY = f"""
SELECT title, type, count(DISTINCT id) AS amount FROM {_IN_LARGE_CITIES} GROUP BY ALL"""

TYPES_BY_CITY_MATRIX = (
    f"SELECT title, {_TYPE_COUNTS} FROM {_IN_LARGE_CITIES} GROUP BY title"
)

ACCOUNTS_BY_PLATFORM = """
SELECT ['мобильная версия', 'iPhone', 'iPad', 'Android', 'Windows Phone', 'Windows 10',
        'полная версия сайта'][last_seen.platform] AS platform_name, count(DISTINCT id) AS amount
FROM users WHERE last_seen.platform BETWEEN 1 AND 7 GROUP BY ALL ORDER BY amount DESC"""

TOP_CITIES = """
SELECT title, number_of_users
FROM (SELECT city.id AS code, count(DISTINCT id) AS number_of_users FROM users
      GROUP BY ALL ORDER BY number_of_users DESC, code NULLS LAST LIMIT 10)
JOIN cities USING (code) ORDER BY number_of_users DESC"""

OPEN_AND_CLOSED = """
SELECT is_closed, count(DISTINCT id) AS amount
FROM users WHERE coalesce(deactivated, '') = '' GROUP BY ALL"""

NAMESAKES = """
SELECT count(DISTINCT id) AS amount
FROM users WHERE (first_name, last_name) = ('Velmira', 'Tosvarek')"""

TOP_LAST_NAMES = """
SELECT last_name, count(DISTINCT id) AS amount FROM users
WHERE last_name IS NOT NULL AND deactivated IS NULL
GROUP BY ALL ORDER BY amount DESC, last_name LIMIT 10"""

TOP_FIRST_NAMES = """
SELECT first_name, count(DISTINCT id) AS amount FROM users
WHERE first_name <> 'DELETED' AND deactivated IS NULL
GROUP BY ALL ORDER BY amount DESC, first_name LIMIT 10"""

PHOTOS_BY_YEAR = """
SELECT (1970 + floor(t / (365 * 86400)))::INT AS year, count(*) AS photos_amount
FROM (SELECT unnest(photos) AS t FROM users) WHERE t IS NOT NULL GROUP BY ALL ORDER BY year"""

WITHOUT_PHOTOS = f"""
SELECT count(DISTINCT id) AS amount
FROM {TYPED_USERS} WHERE deactivated IS NULL AND photo_count = 0"""

RECENT_VISITORS = """
SELECT count(DISTINCT id) AS amount FROM users WHERE last_seen.time >= 1617840000"""

RECENT_VISITORS_BY_TYPE = f"""
SELECT type, count(DISTINCT id) AS amount FROM {TYPED_USERS}
WHERE id IN (SELECT id FROM users WHERE last_seen.time >= 1617840000) GROUP BY type"""

ALL_REPORTS = f"""
SELECT 'report_types' AS report, type AS label, NULL::VARCHAR AS detail, amount
FROM ({ACCOUNTS_BY_TYPE})
UNION ALL SELECT 'report_types_by_city', title, type, amount FROM ({TYPES_BY_CITY})
UNION ALL SELECT 'report_platforms', platform_name, NULL, amount FROM ({ACCOUNTS_BY_PLATFORM})
UNION ALL SELECT 'report_top_cities', title, NULL, number_of_users FROM ({TOP_CITIES})
UNION ALL SELECT 'report_open_closed', is_closed::VARCHAR, NULL, amount FROM ({OPEN_AND_CLOSED})
UNION ALL SELECT 'report_namesakes', NULL, NULL, amount FROM ({NAMESAKES})
UNION ALL SELECT 'report_top_last_names', last_name, NULL, amount FROM ({TOP_LAST_NAMES})
UNION ALL SELECT 'report_top_first_names', first_name, NULL, amount FROM ({TOP_FIRST_NAMES})
UNION ALL SELECT 'report_photos_by_year', year::VARCHAR, NULL, photos_amount FROM ({PHOTOS_BY_YEAR})
UNION ALL SELECT 'report_no_photos', NULL, NULL, amount FROM ({WITHOUT_PHOTOS})
UNION ALL SELECT 'report_recent_visits', NULL, NULL, amount FROM ({RECENT_VISITORS})
UNION ALL SELECT 'report_recent_by_type', type, NULL, amount FROM ({RECENT_VISITORS_BY_TYPE})"""

CITY_SHARES = """
SELECT city.id AS city_id, title, count(DISTINCT id) AS accounts,
    count(DISTINCT id) / (SELECT count(DISTINCT id) FROM users) AS share
FROM users LEFT JOIN cities ON code = city.id GROUP BY city_id, title"""

TYPES_BY_LOCATION = f"""
WITH placed AS (SELECT id, type, country.id AS country_id, city.id AS city_id FROM {TYPED_USERS})
SELECT level, country_id, city_id, type, title AS country_title, accounts
FROM (SELECT 'city' AS level, country_id, city_id, type, count(DISTINCT id) AS accounts
      FROM placed GROUP BY ALL
      UNION ALL SELECT 'country', country_id, NULL, type, count(DISTINCT id)
      FROM placed GROUP BY ALL
      UNION ALL SELECT 'all', NULL, NULL, type, count(DISTINCT id) FROM placed GROUP BY ALL)
LEFT JOIN countries ON code = country_id"""

TOP_FIRST_NAMES_PER_CITY = """
SELECT city_id,
    (row_number() OVER (PARTITION BY city_id ORDER BY amount DESC, first_name))::INT AS place,
    first_name, amount
FROM (SELECT city.id AS city_id, first_name, count(DISTINCT id) AS amount FROM users
      WHERE deactivated IS NULL AND city.id IS NOT NULL AND first_name NOT IN ('', 'DELETED')
      GROUP BY ALL)
QUALIFY place <= 3"""

SEARCH_MATCH_COUNTS = """
SELECT search_id, coalesce(named, 0) AS amount, coalesce(live, 0) AS live_amount
FROM name_searches
LEFT JOIN (SELECT first_name, last_name, count(DISTINCT id) AS named,
               count(DISTINCT id) FILTER (deactivated IS NULL) AS live
           FROM users GROUP BY ALL) USING (first_name, last_name)"""

NAMESAKE_GROUPS = """
SELECT trim(lower(nfc_normalize(first_name)), ' ') AS first_key,
    trim(lower(nfc_normalize(last_name)), ' ') AS last_key,
    count(DISTINCT id) AS accounts, count(DISTINCT (first_name, last_name)) AS spellings
FROM users
WHERE first_name <> 'DELETED' AND last_name <> 'DELETED' AND first_key <> '' AND last_key <> ''
GROUP BY ALL HAVING accounts > 1"""

BURST_EVIDENCE = f"""
SELECT id, run_id, photo_count::INT AS photo_count, first_photo, burst_count::INT AS burst_count,
    burst_count / photo_count AS burst_ratio
FROM {TYPED_USERS} WHERE photo_count > 0"""

UPLOADS_BY_MONTH = f"""
SELECT year(taken)::INT AS year, month(taken)::INT AS month, count(*) AS uploads,
    count(DISTINCT id) AS uploaders, count(*) FILTER (is_first) AS first_uploaders
FROM (SELECT id, epoch_ms(t * 1000) AS taken, t = min(t) OVER (PARTITION BY id) AS is_first
      FROM {_UPLOADS})
GROUP BY ALL"""

UPLOAD_SESSIONS = f"""
SELECT id, session_no, min(t) AS first_time, max(t) AS last_time, count(*) AS uploads
FROM (SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY t))::INT AS session_no
      FROM (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY id ORDER BY t) > 3600, true) AS starts
            FROM {_UPLOADS}))
GROUP BY ALL"""

PLATFORM_SHARES = f"""
SELECT *, accounts / sum(accounts) OVER (PARTITION BY year) AS share
FROM (SELECT year(epoch_ms(last_seen.time * 1000))::INT AS year, last_seen.platform AS platform,
          count(*) AS accounts
      FROM {newest()} WHERE last_seen.time BETWEEN -62135596800 AND 253402300799 GROUP BY ALL)"""

COHORT_RETENTION = f"""
SELECT *, sum(accounts) OVER (PARTITION BY cohort_year ORDER BY years_active DESC)
    / sum(accounts) OVER (PARTITION BY cohort_year) AS retained_share
FROM (SELECT year(epoch_ms(first_photo * 1000))::INT AS cohort_year,
          greatest((last_seen.time::HUGEINT - first_photo) // 31536000, 0)::BIGINT AS years_active,
          count(*) AS accounts
      FROM {newest("if(deactivated IS NULL, first_photo, NULL)")}
      WHERE deactivated IS NULL AND last_seen.time IS NOT NULL AND photo_count > 0 GROUP BY ALL)"""

TYPES_BY_BLOCK = f"""
SELECT id - (id % 1000 + 1000) % 1000 AS block_start, count(*) AS accounts, {_TYPE_COUNTS}
FROM {newest("user_type")} GROUP BY block_start"""

IDLE_SWEEP = f"""
SELECT idle_days,
    count(DISTINCT id) FILTER (
        coalesce(last_seen.time >= 1702598400 - idle_days * 86400, true)) AS active,
    count(DISTINCT id) FILTER (last_seen.time < 1702598400 - idle_days * 86400) AS non_active,
    count(DISTINCT id) FILTER (last_seen.time IS NULL) AS never_seen
FROM (SELECT unnest([7, 30, 90, 180, 365, 730]) AS idle_days)
LEFT JOIN (SELECT id, last_seen
           FROM {TYPED_USERS} WHERE user_type < 2) ON true GROUP BY idle_days"""

BOT_SWEEP = f"""
SELECT photos_over, window_s, percent_over, count(DISTINCT id) FILTER (
    photo_count > photos_over
    AND 100 * len(list_filter(photos, lambda t: t <= first_photo + window_s))
        > percent_over * photo_count) AS bots
FROM (SELECT *, unnest([50, 70, 90]) AS percent_over
      FROM (SELECT *, unnest([600, 3600, 86400]) AS window_s
            FROM (SELECT unnest([2, 3, 5]) AS photos_over)))
LEFT JOIN (SELECT id, photos, photo_count, first_photo
           FROM {TYPED_USERS} WHERE deactivated IS NULL) ON true
GROUP BY ALL"""

BAN_WAVES = """
SELECT min(id) AS first_id, max(id) AS last_id, count(DISTINCT id) AS accounts,
    count(DISTINCT city.id) AS city_count
FROM (SELECT *, id::HUGEINT - dense_rank() OVER (ORDER BY id) AS stretch
      FROM users WHERE deactivated <> 'deleted')
GROUP BY stretch HAVING accounts >= 5"""

BOT_FARMS = f"""
WITH RECURSIVE suspects AS (
    SELECT id, first_photo FROM {newest("if(has_burst, first_photo, NULL)")} WHERE has_burst),
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target FROM suspects a JOIN suspects b
        ON b.id::HUGEINT BETWEEN a.id::HUGEINT - 24 AND a.id::HUGEINT + 24
        AND a.id <> b.id AND abs(a.first_photo - b.first_photo) <= 3600),
reached AS (
    SELECT source AS id, source AS origin FROM links GROUP BY source HAVING source < min(target)
    UNION SELECT target, origin FROM reached JOIN links ON source = id)
SELECT *, count(*) OVER (PARTITION BY farm_id) AS farm_size
FROM (SELECT id, min(origin) AS farm_id FROM reached GROUP BY id)"""
