"""DuckDB SQL for baseline errors, prediction intervals, feature drift and exponential smoothing."""

from footcast.columns import NUMERIC_INPUTS
from footcast.plans.features_sql import (
    LABELLED_WEEKS,
    WEEKLY_COUNTS,
    WEEKLY_FEATURES,
    unpivot_features,
    with_recency_rank,
)


def error_measures(actual_col: str = "next_week_visit_count") -> str:
    """Return SQL aggregates for the MAE, RMSE and MAPE of the ``forecast`` column."""
    return f"""
        avg(abs({actual_col} - forecast)) AS mae, sqrt(avg(({actual_col} - forecast) ** 2)) AS rmse,
        100 * avg(abs({actual_col} - forecast) / greatest(abs({actual_col}), 1)) AS mape
    """


BASELINE_METRIC_BREAKDOWNS = f"""
SELECT model,
       CASE WHEN city ISNULL THEN 'overall' WHEN landmark_id ISNULL THEN 'city'
            ELSE 'landmark' END AS level,
       city, landmark_id, count(*) AS test_rows, {error_measures()}
FROM (
    SELECT *, unnest(['baseline', 'rolling_mean']) AS model,
           unnest([current_week_visit_count, rolling_mean_4w]) AS forecast
    FROM ({LABELLED_WEEKS}) WHERE age <= 12
)
GROUP BY model, ROLLUP (city, landmark_id)
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH weeks AS (
    SELECT *, ((age + 11) // 12)::INT AS fold,
           min(week_start) OVER (PARTITION BY (age + 11) // 12) AS cutoff
    FROM ({LABELLED_WEEKS})
), tested AS (
    SELECT *, coalesce((
        SELECT avg(past.next_week_visit_count) FROM weeks AS past
        WHERE past.city = own.city AND past.landmark_id = own.landmark_id
          AND past.week_start < own.cutoff), current_week_visit_count) AS history_mean
    FROM weeks AS own WHERE fold <= 4
)
SELECT fold, model, city, cutoff, count(*) AS test_rows, {error_measures()}
FROM (
    SELECT *, unnest(['baseline', 'rolling_mean', 'history_mean']) AS model,
           unnest([current_week_visit_count, rolling_mean_4w, history_mean]) AS forecast
    FROM tested
)
GROUP BY fold, model, city, cutoff
"""

FORECAST_INTERVALS = f"""
WITH weeks AS (
    SELECT *, next_week_visit_count - current_week_visit_count AS miss FROM ({LABELLED_WEEKS})
), holdout AS (
    SELECT *, coalesce(own, (SELECT list(miss ORDER BY miss) FROM weeks WHERE age > 12)) AS misses
    FROM weeks LEFT JOIN (
        SELECT city, landmark_id, list(miss ORDER BY miss) AS own
        FROM weeks WHERE age > 12 GROUP BY ALL HAVING count(*) >= 20
    ) USING (city, landmark_id)
    WHERE age <= 12
)
SELECT city, landmark_id, week_start, next_week_visit_count::DOUBLE AS next_week_visit_count,
       current_week_visit_count::DOUBLE AS forecast,
       greatest(forecast + misses[(len(misses) + 9) // 10], 0) AS lower_bound,
       greatest(forecast + misses[(9 * len(misses) + 9) // 10], 0) AS upper_bound,
       if(own ISNULL, 'pooled', 'series') AS basis,
       next_week_visit_count BETWEEN lower_bound AND upper_bound AS covered
FROM holdout
"""

FEATURE_DRIFT = f"""
WITH features AS ({with_recency_rank(WEEKLY_FEATURES)})
SELECT name AS feature,
       count(*) FILTER (age > 12 AND value ISNULL) AS train_nulls,
       count(*) FILTER (age <= 12 AND value ISNULL) AS test_nulls,
       avg(value) FILTER (age > 12) AS train_mean, avg(value) FILTER (age <= 12) AS test_mean,
       stddev_samp(value) FILTER (age > 12) AS train_std,
       CASE WHEN count(DISTINCT value) FILTER (age > 12) > 1
            THEN (test_mean - train_mean) / train_std END AS standardized_shift
FROM ({unpivot_features(NUMERIC_INPUTS, "DOUBLE")})
GROUP BY name
"""

EXPONENTIAL_SMOOTHING_FORECAST = f"""
WITH RECURSIVE series AS (
    SELECT city, landmark_id, week_start, current_week_visit_count::DOUBLE AS y,
           row_number() OVER (site ORDER BY week_start) AS t, count(*) OVER site AS n
    FROM ({WEEKLY_COUNTS}) WINDOW site AS (PARTITION BY city, landmark_id)
), smoothed AS (
    SELECT city, landmark_id, week_start, t, n, unnest(range(1, 11)) / 10 AS alpha,
           0::DOUBLE AS sse, y AS forecast
    FROM series WHERE t = 1 AND n >= 3
    UNION ALL
    SELECT s.city, s.landmark_id, s.week_start, s.t, s.n, alpha,
           sse + (y - forecast) ** 2, forecast + alpha * (y - forecast)
    FROM smoothed AS p
    JOIN series AS s ON s.city = p.city AND s.landmark_id = p.landmark_id AND s.t = p.t + 1
)
SELECT DISTINCT ON (city, landmark_id)
       city, landmark_id, n AS weeks, week_start AS last_week, alpha, sse, forecast
FROM smoothed WHERE t = n
QUALIFY sse <= min(sse) OVER (PARTITION BY city, landmark_id) * 1.000000001 + 1e-9
ORDER BY alpha
"""
