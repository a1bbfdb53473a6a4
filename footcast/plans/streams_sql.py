"""DuckDB SQL batch equivalents of the streaming jobs' output after all input is processed."""

from footcast.plans.backtests_sql import error_measures
from footcast.plans.features_sql import WEEKLY_COUNTS, WEEKLY_VISITS

STREAM_WEEKLY_VISITS = WEEKLY_VISITS

STREAM_VISIT_INGEST = """
SELECT CASE WHEN city ISNULL OR landmark_id ISNULL OR visit_timestamp ISNULL THEN 'quarantine'
            ELSE 'accepted' END AS destination,
       city, date_trunc('week', visit_timestamp)::DATE AS week_start,
       count(*) AS stored_visits, coalesce(sum(party_size), 0)::BIGINT AS people
FROM (SELECT DISTINCT * FROM visits)
GROUP BY ALL
"""

STREAM_DAILY_DEMAND_CONTEXT = """
SELECT city, date, visits,
       (sum(visits) OVER (PARTITION BY city ORDER BY date
                          RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS trailing_7d_visits,
       temp_c, is_rainy, coalesce(intensity, 0) AS max_event_intensity
FROM (
    SELECT city, visit_timestamp::DATE AS date, count(*) AS visits
    FROM visits WHERE city NOTNULL AND visit_timestamp NOTNULL GROUP BY ALL
)
LEFT JOIN weather_daily USING (city, date)
LEFT JOIN (
    SELECT city, date, max(event_intensity) AS intensity FROM city_events GROUP BY ALL
) USING (city, date)
"""

STREAM_VISITOR_STATE = """
SELECT user_id, count(DISTINCT visit_id) AS visits,
       min(visit_timestamp) AS first_visit_at, max(visit_timestamp) AS last_visit_at,
       first(city ORDER BY visit_timestamp, visit_id) AS first_city,
       first(landmark_id ORDER BY visit_timestamp, visit_id) AS first_landmark_id,
       count(DISTINCT visit_id) > 1 AS has_returned
FROM visits
WHERE user_id NOTNULL AND visit_timestamp NOTNULL
GROUP BY user_id
"""

STREAM_FORECAST_ERRORS = f"""
WITH counts (city, landmark_id, week_start, n) AS ({WEEKLY_COUNTS})
SELECT city, week_start AS target_week, count(*) AS forecasts, {error_measures("coalesce(n, 0)")}
FROM (SELECT city, landmark_id, week_start + 7 AS week_start, n AS forecast FROM counts)
LEFT JOIN counts USING (city, landmark_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM counts)
GROUP BY 1, 2
"""

STREAM_WEEKLY_WEATHER = """
SELECT city, date_trunc('week', date)::DATE AS week_start,
       count(*) FILTER (is_late) AS late_readings, count(*) FILTER (holds) AS days_reported,
       avg(temp_c) FILTER (holds) AS avg_temp,
       coalesce(sum(precipitation_mm) FILTER (holds), 0) AS precipitation_sum,
       count(*) FILTER (holds AND precipitation_mm > 3) AS rainy_days_count,
       count(*) FILTER (holds AND temp_c >= 28) AS hot_days_count
FROM (
    SELECT *, NOT is_late AND 1 = row_number() OVER (
                  PARTITION BY city, date, is_late ORDER BY received_at DESC, reading_id DESC
              ) AS holds
    FROM (
        SELECT DISTINCT *, received_at::DATE - date > 7 AS is_late
        FROM weather_feed WHERE city NOTNULL AND date NOTNULL
    )
)
GROUP BY 1, 2
"""
