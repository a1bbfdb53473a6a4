"""DuckDB SQL for the demand analyses, using brute force where it is easiest to read."""

from footcast.plans.features_sql import LAG_ROLLING_FEATURES, holiday_flag, season_of

_CATALOGUE = "(SELECT DISTINCT * FROM landmark_meta)"
_DISTINCT_VALID_VISITS = """(
    SELECT DISTINCT *, CASE WHEN party_size >= 1 THEN party_size ELSE 1 END AS people FROM visits
    WHERE city NOTNULL AND landmark_id NOTNULL AND visit_timestamp NOTNULL
)"""

LANDMARK_DAY_VISITS = """
SELECT city, landmark_id, visit_timestamp::DATE AS date, count(*) AS n FROM visits GROUP BY ALL
"""

WEATHER_IMPACT = f"""
SELECT indoor_outdoor, is_rainy, is_hot_day, is_cold_day, count(*) AS landmark_days,
       sum(actual)::BIGINT AS visits, avg(actual) AS avg_daily_visits,
       sum(actual) / nullif(sum(usual), 0) AS demand_index
FROM (
    SELECT *, coalesce(n, 0) AS actual,
           avg(coalesce(n, 0)) OVER (PARTITION BY city, landmark_id) AS usual
    FROM {_CATALOGUE} JOIN weather_daily USING (city)
    LEFT JOIN ({LANDMARK_DAY_VISITS}) USING (city, landmark_id, date)
)
GROUP BY ALL
"""

EVENT_TYPE_UPLIFT = """
WITH days AS (SELECT city, visit_timestamp::DATE AS date, count(*) AS n FROM visits GROUP BY ALL),
listed AS (SELECT DISTINCT * FROM city_events WHERE city NOTNULL AND year(date) IN (2023, 2024)),
controls AS (
    SELECT city, date AS event_day, event_type, event_intensity,
           date + unnest([-14, -7, 7, 14]) AS date
    FROM listed
), expectations AS (
    SELECT city, event_day AS date, event_type, event_intensity, avg(coalesce(n, 0)) AS expected
    FROM controls ANTI JOIN listed USING (city, date) LEFT JOIN days USING (city, date)
    WHERE year(controls.date) IN (2023, 2024)
    GROUP BY 1, 2, 3, 4
)
SELECT event_type, event_intensity, count(*) AS event_days, sum(coalesce(n, 0))::BIGINT AS visits,
       sum(expected) AS expected_visits,
       sum(coalesce(n, 0)) / nullif(sum(expected), 0) AS uplift_ratio
FROM expectations LEFT JOIN days USING (city, date)
GROUP BY ALL
"""

HOLIDAY_WEEK_UPLIFT = f"""
WITH counts AS (
    SELECT city, date_trunc('week', visit_timestamp)::DATE AS monday, count(*) AS n FROM visits
    WHERE city NOTNULL AND visit_timestamp::DATE BETWEEN '2023-01-02' AND '2024-12-29' GROUP BY ALL
), weeks AS (
    SELECT city, {season_of("monday")} AS season, {holiday_flag("monday")} = 1 AS is_holiday,
           coalesce(n, 0) AS n
    FROM (
        SELECT DISTINCT city, DATE '2023-01-02' + 7 * unnest(range(104))::INT AS monday FROM counts
    )
    LEFT JOIN counts USING (city, monday)
)
SELECT city, season, count(*) FILTER (is_holiday) AS holiday_weeks,
       count(*) FILTER (NOT is_holiday) AS other_weeks,
       avg(n) FILTER (is_holiday) AS avg_holiday_visits,
       avg(n) FILTER (NOT is_holiday) AS avg_other_visits,
       avg_holiday_visits / nullif(avg_other_visits, 0) AS uplift_ratio
FROM weeks
GROUP BY city, season
"""

PRICE_SENSITIVITY = f"""
SELECT category, count(*) AS landmarks, avg(x) AS avg_ticket_price,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM (
    SELECT city, landmark_id, category, ticket_price AS x, ln(count(*)) AS y
    FROM {_CATALOGUE} JOIN visits USING (city, landmark_id) WHERE ticket_price NOTNULL GROUP BY ALL
)
GROUP BY category
"""

DEMAND_ROLLUP = f"""
SELECT CASE WHEN city ISNULL THEN 'overall' WHEN landmark_id ISNULL THEN 'city'
            ELSE 'landmark' END AS level,
       ym, city, landmark_id, count(*) AS visits, count(DISTINCT user_id) AS users,
       sum(people)::BIGINT AS people, sum(people * coalesce(ticket_price, 0)) AS ticket_value
FROM (
    SELECT *, strftime(visit_timestamp, '%Y-%m') AS ym
    FROM {_DISTINCT_VALID_VISITS} LEFT JOIN {_CATALOGUE} USING (city, landmark_id)
)
GROUP BY ym, ROLLUP (city, landmark_id)
"""

YEAR_OVER_YEAR_GROWTH = """
WITH monthly AS (
    SELECT city, landmark_id, date_trunc('month', visit_timestamp)::DATE AS month_start,
           count(*) AS visits
    FROM visits WHERE city NOTNULL AND landmark_id NOTNULL AND visit_timestamp NOTNULL GROUP BY ALL
)
SELECT city, landmark_id, month_start, visits, coalesce(earlier, 0) AS prior_year_visits,
       visits / earlier AS growth_ratio,
       visits / sum(visits) OVER (PARTITION BY city, month_start) AS city_share,
       (rank() OVER (PARTITION BY city, month_start ORDER BY visits DESC))::INT AS city_rank
FROM monthly LEFT JOIN (
    SELECT city, landmark_id, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
           visits AS earlier
    FROM monthly
) USING (city, landmark_id, month_start)
"""

DAILY_PEAK_OCCUPANCY = f"""
WITH stays AS (
    SELECT city, landmark_id, people, visit_timestamp AS came,
           visit_timestamp + to_seconds(session_duration_sec) AS went
    FROM {_DISTINCT_VALID_VISITS} WHERE session_duration_sec > 0
), instants AS (
    SELECT a.city, a.landmark_id, a.came, a.arrivals, sum(stays.people)::BIGINT AS present
    FROM (SELECT city, landmark_id, came, count(*) AS arrivals FROM stays GROUP BY ALL) AS a
    JOIN stays ON stays.city = a.city AND stays.landmark_id = a.landmark_id
              AND stays.came <= a.came AND a.came < stays.went
    GROUP BY ALL
)
SELECT city, landmark_id, came::DATE AS date, sum(arrivals)::BIGINT AS arrivals,
       max(present) AS peak_people, first(came ORDER BY present DESC, came) AS peak_time
FROM instants
GROUP BY ALL
"""

WEEKLY_DEMAND_ANOMALIES = f"""
SELECT city, landmark_id, week_start, current_week_visit_count, rolling_mean_4w, rolling_std_4w,
       (current_week_visit_count - rolling_mean_4w)
           / greatest(rolling_std_4w, sqrt(rolling_mean_4w)) AS z_score,
       CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM ({LAG_ROLLING_FEATURES})
QUALIFY row_number() OVER (PARTITION BY city, landmark_id ORDER BY week_start) > 4
    AND abs(z_score) > 3.000001
"""

RETURNING_VISITOR_FLAG = """
SELECT *, CASE WHEN user_id NOTNULL THEN 1 < row_number() OVER (
              PARTITION BY user_id ORDER BY visit_timestamp NULLS LAST, visit_id
          ) END AS is_repeat_visit
FROM (SELECT DISTINCT visit_id, user_id, visit_timestamp FROM visits)
"""

VISITOR_COHORT_RETENTION = """
WITH members AS (
    SELECT user_id, date_trunc('month', first(visit_timestamp) OVER own)::DATE AS cohort_month,
           first(referral_source) OVER own AS source,
           date_diff('month', cohort_month, date_trunc('month', visit_timestamp)) AS months_since
    FROM visits WHERE user_id NOTNULL AND year(visit_timestamp) IN (2023, 2024)
    WINDOW own AS (PARTITION BY user_id ORDER BY visit_timestamp, visit_id)
)
SELECT cohort_month, source AS referral_source, months_since::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_month, source) AS cohort_users
    FROM members
)
GROUP BY 1, 2, 3, cohort_users
"""

SEGMENT_BEHAVIOUR_PROFILE = f"""
SELECT user_segment, device, category, count(*) AS visits, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY user_segment) AS segment_share,
       avg(party_size) AS avg_party_size, median(session_duration_sec) AS median_duration_sec,
       avg(session_duration_sec / (60.0 * avg_visit_time_min))
           FILTER (avg_visit_time_min > 0) AS avg_stay_ratio
FROM (SELECT DISTINCT * FROM visits) LEFT JOIN {_CATALOGUE} USING (city, landmark_id)
GROUP BY user_segment, device, category
"""
