"""DuckDB SQL for the daily demand score, its calibration and the daily visit forecast."""

from footcast.plans.analysis_sql import LANDMARK_DAY_VISITS

_SCORES = """
SELECT city, landmark_id, date, event_type, event_intensity,
       CASE WHEN score < 0.2 THEN 0.2 ELSE score END AS demand_score
FROM (
    SELECT city, landmark_id, date,
           coalesce(kind, 'none') AS event_type, coalesce(strength, 0) AS event_intensity,
           (32 + 140 * popularity_base_score)
           * [0.88, 0.88, 0.88, 1.15, 1.15, 1.35, 1.35, 1.35, 1.15, 1.15, 0.95, 0.95][month(date)]
           * if(isodow(date) > 5, 1.2, 1)
           * (1 + 0.12 * event_intensity)
           * if(is_rainy AND indoor_outdoor = 'outdoor', 0.72, 1)
           * if(is_rainy AND indoor_outdoor = 'indoor', 1.04, 1)
           * if(indoor_outdoor = 'outdoor', if(temp_c > 31, 0.88, if(temp_c < 6, 0.84, 1.04)), 1)
           * demand_factor * exp(-ticket_price / 120) AS score
    FROM (SELECT DISTINCT *, DATE '{first}' + unnest(range({days}))::INT AS date FROM landmark_meta)
    LEFT JOIN weather_daily USING (city, date)
    LEFT JOIN city_factors USING (city)
    LEFT JOIN (
        SELECT DISTINCT ON (city, date) city, date,
               coalesce(event_type, 'none') AS kind, coalesce(event_intensity, 0) AS strength
        FROM city_events ORDER BY strength DESC, kind
    ) USING (city, date)
)
"""

DAILY_DEMAND_SCORE = _SCORES.format(first="2023-01-01", days=731)

DAILY_VISIT_OUTLOOK = f"""
WITH seen AS (
    SELECT city, landmark_id, count(*) AS visits, min(visit_timestamp)::DATE AS first_day
    FROM visits WHERE visit_timestamp::DATE BETWEEN '2023-10-01' AND '2024-09-30' GROUP BY ALL
), rates AS (
    SELECT city, landmark_id, visits, sum(demand_score) AS score_sum
    FROM ({_SCORES.format(first="2023-10-01", days=366)}) JOIN seen USING (city, landmark_id)
    WHERE date >= first_day GROUP BY ALL
)
SELECT city, landmark_id, date, demand_score, coalesce(visits, 0) AS history_visits,
       demand_score * visits / score_sum AS expected_visits
FROM ({_SCORES.format(first="2024-10-01", days=182)}) LEFT JOIN rates USING (city, landmark_id)
"""

DEMAND_SCORE_CALIBRATION = f"""
SELECT city, landmark_id, sum(actual)::BIGINT AS visits, sum(demand_score) AS score_sum,
       sum(actual) / sum(demand_score) AS visits_per_point,
       avg(abs(actual - scale * demand_score)) AS mae,
       CASE WHEN count(DISTINCT actual) > 1 AND count(DISTINCT demand_score) > 1
            THEN corr(demand_score, actual) END AS correlation
FROM (
    SELECT *, coalesce(n, 0) AS actual,
           sum(coalesce(n, 0)) OVER site / sum(demand_score) OVER site AS scale
    FROM ({DAILY_DEMAND_SCORE}) LEFT JOIN ({LANDMARK_DAY_VISITS}) USING (city, landmark_id, date)
    WHERE demand_score NOTNULL
    WINDOW site AS (PARTITION BY city, landmark_id)
)
GROUP BY city, landmark_id
"""
