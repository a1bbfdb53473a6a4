"""Profiling, data quality checks and cleaning in DuckDB SQL."""

from footcast.plans.features_sql import WEEKLY_COUNTS
from footcast.schemas import RAW_TABLES

_IN_CATALOGUE = """EXISTS (
    FROM landmark_meta AS site WHERE site.city = v.city AND site.landmark_id = v.landmark_id)"""

DAILY_VOLUME_PROFILE = """
SELECT city, count(*) AS days_count, avg(n) AS mean_visits, stddev_samp(n) AS std_visits,
       min(n) AS min_visits, quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50,
       quantile_cont(n, 0.75) AS p75, max(n) AS max_visits
FROM (
    SELECT city, visit_timestamp::DATE, count(*) AS n
    FROM visits WHERE city NOTNULL AND visit_timestamp NOTNULL GROUP BY ALL
)
GROUP BY city
"""

REFERRAL_SHARES = """
SELECT referral_source, visits,
       (units + (2 * rest > total OR 2 * rest = total AND units % 2 = 1)::INT) / 1000 AS share
FROM (
    SELECT *, visits * 1000 // total AS units, visits * 1000 % total AS rest
    FROM (
        SELECT referral_source, count(*) AS visits, sum(count(*)) OVER () AS total
        FROM visits WHERE referral_source NOTNULL GROUP BY referral_source
    )
)
"""

RAW_TABLE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           {len(schema)} AS column_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """ for table, schema in RAW_TABLES.items() for column in schema.names)

RAW_DATA_AUDIT = f"""
SELECT 'visit_rows' AS check_name, count(*) AS observed FROM visits
UNION ALL SELECT 'event_rows', count(*) FROM city_events
UNION ALL SELECT 'distinct_cities', count(DISTINCT city) FROM visits
UNION ALL SELECT 'distinct_landmark_ids', count(DISTINCT landmark_id) FROM visits
UNION ALL SELECT 'repeated_visits', count(*) - count(DISTINCT visit_id) FROM visits
UNION ALL SELECT 'null_key_visits', count(*) FROM visits
    WHERE city ISNULL OR landmark_id ISNULL OR visit_timestamp ISNULL
UNION ALL SELECT 'out_of_span_visits', count(*) FROM visits
    WHERE year(visit_timestamp) NOT IN (2023, 2024)
UNION ALL SELECT 'unlisted_landmark_visits', count(*) FROM visits AS v
    WHERE city NOTNULL AND landmark_id NOTNULL AND NOT {_IN_CATALOGUE}
UNION ALL SELECT 'no_weather_visits', count(*) FROM visits AS v
    WHERE city NOTNULL AND visit_timestamp NOTNULL AND NOT EXISTS (
        FROM weather_daily AS w WHERE w.city = v.city AND w.date = v.visit_timestamp::DATE)
UNION ALL SELECT 'max_weather_rows_per_day', coalesce(max(n), 0) FROM (
    SELECT count(*) AS n FROM weather_daily WHERE city NOTNULL AND date NOTNULL GROUP BY city, date)
UNION ALL SELECT 'max_events_per_day', coalesce(max(n), 0) FROM (
    SELECT count(*) AS n FROM city_events WHERE city NOTNULL AND date NOTNULL GROUP BY city, date)
UNION ALL SELECT 'weather_flag_conflicts', count(*) FROM weather_daily
    WHERE is_rainy <> (precipitation_mm > 3) OR is_hot_day <> (temp_c >= 28)
       OR is_cold_day <> (temp_c <= 8)
"""

SERIES_COVERAGE_AUDIT = f"""
SELECT city, landmark_id, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*) AS visited_weeks,
       (max(week_start) - min(week_start)) // 7 + 1 - count(*) AS missing_weeks,
       coalesce(max(days_to_next) // 7 - 1, 0) AS longest_gap_weeks,
       greatest(count(*) - 3, 0) AS feature_rows,
       count(*) FILTER (place > 2 AND days_to_next > 7) AS gap_target_rows,
       count(*) FILTER (place > 2 AND days_to_next NOTNULL AND NOT has_weather) AS no_weather_rows,
       bool_or(is_listed) AS is_listed
FROM (
    SELECT *, row_number() OVER series AS place,
           lead(week_start) OVER series - week_start AS days_to_next, {_IN_CATALOGUE} AS is_listed,
           EXISTS (FROM weather_daily AS w
                   WHERE w.city = v.city AND w.date - v.week_start BETWEEN 0 AND 6) AS has_weather
    FROM ({WEEKLY_COUNTS}) AS v
    WINDOW series AS (PARTITION BY city, landmark_id ORDER BY week_start)
)
GROUP BY city, landmark_id
"""

MISSPELT_LANDMARK_KEYS = f"""
SELECT v.city, v.landmark_id, v.visits,
       first(m.city ORDER BY m.city, m.landmark_id) AS listed_city,
       first(m.landmark_id ORDER BY m.city, m.landmark_id) AS listed_landmark_id,
       count(*) AS candidates
FROM (SELECT city, landmark_id, count(*) AS visits FROM visits GROUP BY ALL) AS v
JOIN (SELECT DISTINCT city, landmark_id FROM landmark_meta) AS m
  ON lower(trim(m.city, ' ')) = lower(trim(v.city, ' '))
 AND lower(trim(m.landmark_id, ' ')) = lower(trim(v.landmark_id, ' '))
WHERE NOT {_IN_CATALOGUE}
GROUP BY 1, 2, 3
"""

CLEAN_VISITS = f"""
SELECT visit_id, count(*) AS copies, status
FROM (
    SELECT visit_id,
           CASE WHEN city ISNULL OR landmark_id ISNULL OR visit_timestamp ISNULL THEN 'missing_key'
                WHEN year(visit_timestamp) NOT IN (2023, 2024) THEN 'out_of_span'
                WHEN NOT {_IN_CATALOGUE} THEN 'unknown_landmark'
                WHEN party_size < 1 OR party_size > 6 THEN 'bad_party_size'
                WHEN session_duration_sec < 300 OR session_duration_sec > 18000 THEN 'bad_duration'
                ELSE 'ok' END AS status
    FROM visits AS v
)
GROUP BY visit_id, status
"""
