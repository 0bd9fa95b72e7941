"""Reference SQL (DuckDB dialect) stating what the usage report jobs return.

Each constant computes the same rows as the job of the same name in
``classlens.plans.usage_reports`` with its default parameters, over views
named after the input tables. The tests run both and compare the results.
"""

from __future__ import annotations

from classlens.plans.inputs import LAST_DAY, LAUNCH_DAY, REPORT_ZONE, USAGE_END, USAGE_START

_IN_TERM = f"ts >= TIMESTAMP '{USAGE_START}' AND ts < TIMESTAMP '{USAGE_END}' + INTERVAL 1 DAY"
_NULLS_LAST = "school_name ASC NULLS LAST, school_code ASC NULLS LAST"

# Usage and adoption per school of the default search (East zone, autumn term).
USAGE_PER_SCHOOL = f"""
SELECT school_name, school_code,
       CAST(count(session_id) AS BIGINT) AS total_usage,
       CAST(count(DISTINCT teacher_id) AS BIGINT) AS unique_users
FROM analysis_sessions
WHERE zone_code = '{REPORT_ZONE}' AND {_IN_TERM}
GROUP BY school_name, school_code
ORDER BY total_usage DESC, {_NULLS_LAST}
"""

# Sessions within the autumn term by calendar day.
SESSIONS_IN_TERM = f"SELECT * FROM analysis_sessions WHERE {_IN_TERM}"

# Sessions of the East zone, cluster E3, primary schools.
SESSIONS_IN_SCOPE = f"""
SELECT * FROM analysis_sessions
WHERE zone_code = '{REPORT_ZONE}' AND cluster_code = 'E3' AND school_type = 'PRIMARY'
"""

# Usage and adoption per school and postal code (the map query).
USAGE_PER_SCHOOL_POSTAL = f"""
SELECT school_name, school_code, postal_code,
       CAST(count(session_id) AS BIGINT) AS total_usage,
       CAST(count(DISTINCT teacher_id) AS BIGINT) AS unique_users
FROM analysis_sessions
WHERE zone_code = '{REPORT_ZONE}' AND {_IN_TERM}
GROUP BY school_name, school_code, postal_code
ORDER BY total_usage DESC, {_NULLS_LAST}, postal_code ASC NULLS LAST
"""

# Usage and adoption per school over the whole log.
USAGE_PER_SCHOOL_ALL_TIME = f"""
SELECT school_name, school_code,
       CAST(count(session_id) AS BIGINT) AS total_usage,
       CAST(count(DISTINCT teacher_id) AS BIGINT) AS unique_users
FROM analysis_sessions
GROUP BY school_name, school_code
ORDER BY total_usage DESC, {_NULLS_LAST}
"""

# First ten sessions by delivery time.
FIRST_SESSIONS = """
SELECT * FROM analysis_sessions
ORDER BY loaded_at ASC NULLS LAST, ts ASC NULLS LAST, session_id ASC NULLS LAST
LIMIT 10
"""

# Distinct values of the four filter columns.
FILTER_VALUES = """
SELECT DISTINCT 'school_name' AS dimension, school_name AS value FROM analysis_sessions
UNION ALL SELECT DISTINCT 'school_type', school_type FROM analysis_sessions
UNION ALL SELECT DISTINCT 'zone_code', zone_code FROM analysis_sessions
UNION ALL SELECT DISTINCT 'cluster_code', cluster_code FROM analysis_sessions
"""

# First and last calendar day with a session.
SESSION_DAY_RANGE = """
SELECT CAST(min(ts) AS DATE) AS min_date, CAST(max(ts) AS DATE) AS max_date FROM analysis_sessions
"""


def _headline(source: str, by: str = "") -> str:
    group = f"GROUP BY {by}" if by else ""
    key = f"{by}, " if by else ""
    return f"""
SELECT {key}CAST(count(DISTINCT school_name) AS BIGINT) AS n_schools,
       CAST(coalesce(sum(unique_users), 0) AS BIGINT) AS n_teachers,
       CAST(coalesce(sum(total_usage), 0) AS BIGINT) AS total_usage,
       round_even(CAST(coalesce(sum(total_usage), 0) AS DOUBLE)
                  / nullif(coalesce(sum(unique_users), 0), 0) * 10, 0) / 10 AS avg_usage_per_teacher
FROM ({source}) u {group}
"""


# Headline figures of the default search.
HEADLINE_FIGURES = _headline(USAGE_PER_SCHOOL)

# Headline figures per zone.
HEADLINE_FIGURES_PER_ZONE = _headline(
    f"""
SELECT zone_code, school_name, school_code,
       count(session_id) AS total_usage, count(DISTINCT teacher_id) AS unique_users
FROM analysis_sessions
WHERE zone_code IN ('1', '2', '3', '4') AND {_IN_TERM}
GROUP BY zone_code, school_name, school_code
""",
    "zone_code",
)

# Sessions and active teachers per zone and month.
MONTHLY_ZONE_USAGE = """
SELECT zone_code, CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(count(session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT teacher_id) AS BIGINT) AS active_teachers
FROM analysis_sessions WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

# Teachers by month of their first session.
NEW_TEACHERS_PER_MONTH = """
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS month, CAST(count(*) AS BIGINT) AS new_teachers
FROM (SELECT teacher_id, min(ts) AS first_ts FROM analysis_sessions
      WHERE teacher_id IS NOT NULL AND ts IS NOT NULL GROUP BY teacher_id)
GROUP BY 1
"""

# Teachers with sessions at two or more school codes.
TEACHERS_AT_SEVERAL_SCHOOLS = """
SELECT teacher_id, CAST(count(DISTINCT school_code) AS BIGINT) AS n_schools,
       CAST(count(session_id) AS BIGINT) AS sessions
FROM analysis_sessions WHERE teacher_id IS NOT NULL
GROUP BY teacher_id HAVING count(DISTINCT school_code) >= 2
"""


def _ranked(measure: str) -> str:
    return f"""
SELECT *, CAST(row_number() OVER (ORDER BY {measure} DESC, {_NULLS_LAST}) AS BIGINT) AS rank,
       count(*) OVER () AS n
FROM ({USAGE_PER_SCHOOL})
"""


_COLS = "school_name, school_code, total_usage, unique_users, rank"

# Schools of the default search ranked by usage, and its first and last three.
USAGE_RANKING = f"SELECT {_COLS} FROM ({_ranked('total_usage')}) ORDER BY rank"
TOP_THREE_BY_USAGE = f"SELECT {_COLS} FROM ({_ranked('total_usage')}) WHERE rank <= 3 ORDER BY rank"
BOTTOM_THREE_BY_USAGE = f"SELECT {_COLS} FROM ({_ranked('total_usage')}) WHERE rank > n - 3 ORDER BY rank"

# Schools of the default search ranked by distinct teachers, and its first and last three.
ADOPTION_RANKING = f"SELECT {_COLS} FROM ({_ranked('unique_users')}) ORDER BY rank"
TOP_THREE_BY_ADOPTION = f"SELECT {_COLS} FROM ({_ranked('unique_users')}) WHERE rank <= 3 ORDER BY rank"
BOTTOM_THREE_BY_ADOPTION = f"SELECT {_COLS} FROM ({_ranked('unique_users')}) WHERE rank > n - 3 ORDER BY rank"

# Both ranks and top/bottom-three bands of every school in the default search.
LEADERBOARD = f"""
WITH r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_usage DESC, {_NULLS_LAST}) AS BIGINT) AS usage_rank,
            CAST(row_number() OVER (ORDER BY unique_users DESC, {_NULLS_LAST}) AS BIGINT) AS adoption_rank,
            count(*) OVER () AS n
  FROM ({USAGE_PER_SCHOOL})
)
SELECT school_name, school_code, total_usage, unique_users, usage_rank, adoption_rank,
       CASE WHEN usage_rank <= 3 AND usage_rank > n - 3 THEN 'both' WHEN usage_rank <= 3 THEN 'top'
            WHEN usage_rank > n - 3 THEN 'bottom' END AS usage_band,
       CASE WHEN adoption_rank <= 3 AND adoption_rank > n - 3 THEN 'both' WHEN adoption_rank <= 3 THEN 'top'
            WHEN adoption_rank > n - 3 THEN 'bottom' END AS adoption_band
FROM r ORDER BY usage_rank
"""

_TIER = """CASE WHEN total_usage > 0.75 * mean_usage THEN 'high'
            WHEN total_usage > 0.40 * mean_usage THEN 'medium' ELSE 'low' END"""

# The map query's rows with their tier against the mean of all rows.
USAGE_TIERS = f"""
SELECT *, {_TIER} AS tier
FROM (SELECT *, avg(total_usage) OVER () AS mean_usage FROM ({USAGE_PER_SCHOOL_POSTAL}))
"""

_USABLE = """
SELECT school_name, latitude, longitude FROM school_locations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
"""

# All-time usage rows that have a usable location, with coordinates.
LOCATED_SCHOOLS = f"""
SELECT u.school_name, u.school_code, u.total_usage, u.unique_users, l.latitude, l.longitude
FROM ({USAGE_PER_SCHOOL_ALL_TIME}) u JOIN ({_USABLE}) l ON u.school_name = l.school_name
"""

# The map table: tiers, coordinates, colour and radius.
MAP_POINTS = f"""
SELECT t.school_name, t.school_code, t.postal_code, t.total_usage, t.unique_users, t.mean_usage, t.tier,
       l.latitude, l.longitude,
       CASE t.tier WHEN 'high' THEN '#22c55e' WHEN 'medium' THEN '#f5b03b' ELSE '#f05454' END AS color,
       CAST(CASE t.tier WHEN 'high' THEN 7 WHEN 'medium' THEN 5 ELSE 3 END AS INTEGER) AS radius
FROM ({USAGE_TIERS}) t JOIN ({_USABLE}) l ON t.school_name = l.school_name
"""

# Tiers for all four zones, each against its own mean.
ZONE_TIERS = f"""
SELECT zone_code, school_name, school_code, postal_code, total_usage, unique_users, mean_usage, {_TIER} AS tier
FROM (
  SELECT *, avg(total_usage) OVER (PARTITION BY zone_code) AS mean_usage
  FROM (SELECT zone_code, school_name, school_code, postal_code,
               CAST(count(session_id) AS BIGINT) AS total_usage,
               CAST(count(DISTINCT teacher_id) AS BIGINT) AS unique_users
        FROM analysis_sessions
        WHERE zone_code IN ('1', '2', '3', '4') AND {_IN_TERM}
        GROUP BY 1, 2, 3, 4)
)
"""

# Every school with its zone's name.
SCHOOL_ZONE_NAMES = """
SELECT school_code, school_name, zone_code,
       CASE zone_code WHEN '1' THEN 'East' WHEN '2' THEN 'West' WHEN '3' THEN 'North' WHEN '4' THEN 'South' END
         AS zone_name
FROM schools
"""

# The school dimension with usable coordinates by exact name.
SCHOOL_REFERENCE = f"""
SELECT s.school_code, s.school_name, s.zone_code, l.latitude, l.longitude
FROM schools s LEFT JOIN ({_USABLE}) l ON s.school_name = l.school_name
"""

# All-time usage per school as JSON records in rank order.
USAGE_RECORDS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_usage DESC, {_NULLS_LAST}) AS BIGINT) AS rank,
       CAST(json_object('school_name', school_name, 'school_code', school_code,
                        'total_usage', total_usage, 'unique_users', unique_users) AS VARCHAR) AS record
FROM ({USAGE_PER_SCHOOL_ALL_TIME})
"""

# Every delivered row, as loaded.
ALL_SESSIONS = "SELECT * FROM analysis_sessions"

# Codes whose sessions carry two or more names, one row per (code, name).
SCHOOL_NAME_VARIANTS = """
WITH per_name AS (
  SELECT school_code, school_name, CAST(count(session_id) AS BIGINT) AS sessions
  FROM analysis_sessions WHERE school_name IS NOT NULL GROUP BY 1, 2
)
SELECT p.school_code, p.school_name, p.sessions,
       CASE WHEN s.school_name IS NOT NULL THEN p.school_name = s.school_name END AS is_current
FROM per_name p LEFT JOIN schools s ON p.school_code = s.school_code
WHERE p.school_code IN (SELECT school_code FROM per_name GROUP BY school_code HAVING count(*) >= 2)
"""

# School names on sessions without a usable location, with the reason.
UNLOCATED_SCHOOLS = f"""
SELECT * FROM (
  SELECT u.school_name, CAST(count(DISTINCT u.school_code) AS BIGINT) AS school_codes,
         CAST(count(u.session_id) AS BIGINT) AS sessions,
         CASE WHEN u.school_name IS NULL THEN 'no name'
              WHEN NOT EXISTS (SELECT 1 FROM school_locations l WHERE l.school_name = u.school_name) THEN 'no location'
              WHEN NOT EXISTS (SELECT 1 FROM ({_USABLE}) l WHERE l.school_name = u.school_name)
                THEN 'unusable coordinates' END AS reason
  FROM analysis_sessions u GROUP BY u.school_name
) WHERE reason IS NOT NULL
"""

# Session ids delivered in more than one row.
REDELIVERED_SESSIONS = """
SELECT session_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT loaded_at) AS BIGINT) AS load_times,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM analysis_sessions WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(*) > 1
"""

# Teachers and sessions per zone and band of sessions per teacher.
TEACHER_ACTIVITY_BANDS = """
SELECT zone_code,
       CASE WHEN s = 0 THEN '0' WHEN s = 1 THEN '1' WHEN s <= 5 THEN '2-5' WHEN s <= 20 THEN '6-20' ELSE '21+' END
         AS band,
       CAST(count(*) AS BIGINT) AS teachers, CAST(sum(s) AS BIGINT) AS sessions
FROM (SELECT zone_code, teacher_id, count(session_id) AS s FROM analysis_sessions
      WHERE teacher_id IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
"""

# Rows per month of arrival by delay between ts and loaded_at.
LATE_ARRIVALS = """
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d <= 1) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE d > 1 AND d <= 30) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE d > 30) AS BIGINT) AS very_late,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS no_ts
FROM (SELECT *, date_diff('day', CAST(ts AS DATE), CAST(loaded_at AS DATE)) AS d FROM analysis_sessions
      WHERE loaded_at IS NOT NULL)
GROUP BY 1
"""

# School codes whose session rows differ from the dimension in zone, cluster or type.
SCHOOL_ATTRIBUTE_DRIFT = """
SELECT * FROM (
  SELECT a.school_code, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE a.zone_code IS DISTINCT FROM s.zone_code) AS BIGINT) AS zone_mismatches,
         CAST(count(*) FILTER (WHERE a.cluster_code IS DISTINCT FROM s.cluster_code) AS BIGINT) AS cluster_mismatches,
         CAST(count(*) FILTER (WHERE a.school_type IS DISTINCT FROM s.school_type) AS BIGINT) AS type_mismatches
  FROM analysis_sessions a JOIN schools s ON a.school_code = s.school_code
  GROUP BY a.school_code
) WHERE zone_mismatches + cluster_mismatches + type_mismatches > 0
"""

# Active teachers per first-session month and months since it.
TEACHER_COHORT_RETENTION = """
WITH active AS (
  SELECT DISTINCT teacher_id, CAST(date_trunc('month', ts) AS DATE) AS month
  FROM analysis_sessions WHERE teacher_id IS NOT NULL AND ts IS NOT NULL
),
cohort AS (SELECT teacher_id, min(month) AS cohort_month FROM active GROUP BY teacher_id)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS teachers,
       CAST((SELECT count(*) FROM cohort x WHERE x.cohort_month = c.cohort_month) AS BIGINT) AS cohort_size
FROM active a JOIN cohort c USING (teacher_id)
GROUP BY c.cohort_month, months_since
"""

# The latest delivery of every usable session, with the attributes of its school.
CONFORMED_SESSIONS = """
SELECT x.session_id, x.teacher_id, x.ts, x.school_code, s.school_name, s.postal_code, s.zone_code,
       s.cluster_code, s.school_type, x.loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY session_id
                                   ORDER BY loaded_at DESC, ts NULLS LAST, teacher_id NULLS LAST, school_code) AS n
      FROM analysis_sessions
      WHERE session_id IS NOT NULL AND school_code IN (SELECT school_code FROM schools)) x
JOIN schools s ON s.school_code = x.school_code
WHERE x.n = 1
"""

# Each teacher's runs of consecutive weeks of use.
TEACHER_USAGE_SPELLS = """
WITH weeks AS (
  SELECT teacher_id, CAST(date_trunc('week', ts) AS DATE) AS week, count(session_id) AS sessions
  FROM analysis_sessions WHERE teacher_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
),
marked AS (SELECT *, week - 7 * CAST(row_number() OVER (PARTITION BY teacher_id ORDER BY week) AS INTEGER) AS run FROM weeks),
spells AS (
  SELECT teacher_id, min(week) AS first_week, max(week) AS last_week, CAST(count(*) AS INTEGER) AS weeks, CAST(sum(sessions) AS BIGINT) AS sessions
  FROM marked GROUP BY teacher_id, run
)
SELECT *, CAST((lead(first_week) OVER (PARTITION BY teacher_id ORDER BY first_week) - last_week) // 7 - 1 AS INTEGER) AS weeks_until_next FROM spells
"""

ONBOARDING_CURVE = f"""
WITH members AS (
  SELECT p.teacher_id, s.zone_code, min(greatest(coalesce(start_date, DATE '{LAUNCH_DAY}'), DATE '{LAUNCH_DAY}')) AS joined,
    max(least(coalesce(end_date, DATE '{LAST_DAY}'), DATE '{LAST_DAY}')) AS gone
  FROM staff_postings p JOIN schools s USING (school_code)
  WHERE p.teacher_id IS NOT NULL AND coalesce(start_date <= end_date, true)
    AND coalesce(start_date <= DATE '{LAST_DAY}', true) AND coalesce(end_date >= DATE '{LAUNCH_DAY}', true)
  GROUP BY 1, 2
),
used AS (
  SELECT teacher_id, min(CAST(ts AS DATE)) AS first_use FROM analysis_sessions
  WHERE CAST(ts AS DATE) BETWEEN DATE '{LAUNCH_DAY}' AND DATE '{LAST_DAY}' GROUP BY 1
),
ends AS (
  SELECT zone_code, coalesce(first_use <= gone, false) AS starts, (CASE WHEN first_use <= gone THEN first_use ELSE gone END - joined) // 7 AS week
  FROM members LEFT JOIN used USING (teacher_id) WHERE first_use IS NULL OR first_use >= joined
),
weeks AS (SELECT zone_code, unnest(range(max(week) + 1)) AS week FROM ends GROUP BY 1),
counts AS (
  SELECT w.zone_code, w.week, count(*) AS at_risk, count(*) FILTER (e.starts AND e.week = w.week) AS started
  FROM weeks w JOIN ends e ON e.zone_code IS NOT DISTINCT FROM w.zone_code AND e.week >= w.week GROUP BY 1, 2
)
SELECT zone_code, CAST(week AS INTEGER) AS week, at_risk, started,
  1 - product(1 - started / at_risk) OVER (PARTITION BY zone_code ORDER BY week) AS share_started
FROM counts
"""

# Mean usage of all schools within two kilometres of each placed school, by comparing all pairs.
LOW_USAGE_AREAS = f"""
WITH placed AS (
  SELECT r.school_code, r.school_name, r.latitude, r.longitude, coalesce(u.n, 0) AS total_usage
  FROM ({SCHOOL_REFERENCE}) r LEFT JOIN (SELECT school_code, count(session_id) AS n FROM analysis_sessions GROUP BY 1) u ON u.school_code = r.school_code
  WHERE r.latitude IS NOT NULL
),
areas AS (
  SELECT a.school_code, count(*) AS area_schools, avg(b.total_usage) AS area_usage
  FROM placed a JOIN placed b ON 2 * 6371 * asin(sqrt(least(1, power(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 2
  GROUP BY 1
)
SELECT p.*, area_schools, area_usage,
       CASE WHEN area_usage > 0.75 * m THEN 'high' WHEN area_usage > 0.4 * m THEN 'medium' ELSE 'low' END AS tier
FROM placed p JOIN areas USING (school_code), (SELECT avg(total_usage) AS m FROM placed)
"""
