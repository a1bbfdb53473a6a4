"""The weekly feature table and its parts in DuckDB SQL."""

from footcast.columns import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from footcast.plans.ingest_sql import parsed_lines


def season_of(date_col: str) -> str:
    """Return a SQL expression for the meteorological season of ``date_col``."""
    return f"['winter', 'spring', 'summer', 'autumn'][month({date_col}) % 12 // 3 + 1]"


def holiday_flag(week_col: str) -> str:
    """Return SQL that is 1 if the week starting on Monday ``week_col`` has a holiday, else 0."""
    return f"({week_col} IN (SELECT date_trunc('week', holiday_date)::DATE FROM holiday_dates))::INT"


def _weekly_visits(visits: str) -> str:
    return f"""
    SELECT city, landmark_id, date_trunc('week', visit_timestamp)::DATE AS week_start,
           count(*) AS current_week_visit_count,
           avg((isodow(visit_timestamp) > 5)::INT) AS is_weekend_ratio,
           avg(is_returning_user::INT) AS returning_user_ratio,
           avg(session_duration_sec) AS avg_session_duration_sec,
           avg(party_size) AS avg_party_size
    FROM {visits}
    WHERE city NOTNULL AND landmark_id NOTNULL AND visit_timestamp NOTNULL
    GROUP BY ALL
    """


def _weekly_context(weather: str, events: str) -> str:
    return f"""
    SELECT city, week_start, coalesce(weather_days, 0) AS weather_days,
           avg_temp, rainy_days_count, precipitation_sum, hot_days_count,
           coalesce(events, 0) AS events_count_week, coalesce(intensity, 0) AS max_event_intensity
    FROM (
        SELECT city, date_trunc('week', date)::DATE AS week_start, count(*) AS weather_days,
               avg(temp_c) AS avg_temp, count(*) FILTER (is_rainy) AS rainy_days_count,
               sum(coalesce(precipitation_mm, 0)) AS precipitation_sum,
               count(*) FILTER (is_hot_day) AS hot_days_count
        FROM {weather} GROUP BY ALL
    ) FULL JOIN (
        SELECT city, date_trunc('week', date)::DATE AS week_start,
               count(*) AS events, max(event_intensity) AS intensity
        FROM {events} WHERE city NOTNULL AND date NOTNULL GROUP BY ALL
    ) USING (city, week_start)
    """


def _with_lags(weekly_query: str) -> str:
    return f"""
    SELECT *,
           lag(current_week_visit_count, 1) OVER series AS visits_last_week,
           lag(current_week_visit_count, 2) OVER series AS visits_last_2_weeks,
           CASE WHEN row_number() OVER series > 2
                THEN avg(current_week_visit_count) OVER recent END AS rolling_mean_4w,
           coalesce(stddev_samp(current_week_visit_count) OVER recent, 0) AS rolling_std_4w,
           lead(current_week_visit_count) OVER series AS next_week_visit_count
    FROM ({weekly_query})
    WINDOW series AS (PARTITION BY city, landmark_id ORDER BY week_start),
           recent AS (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
    """


def feature_table(
    visits: str = "visits",
    catalogue: str = "(SELECT DISTINCT * FROM landmark_meta)",
    weather: str = "weather_daily",
    events: str = "city_events",
) -> str:
    """Build the feature table query from the given table names or subqueries."""
    return f"""
    SELECT city, landmark_id, week_start,
           current_week_visit_count::DOUBLE AS current_week_visit_count,
           is_weekend_ratio, returning_user_ratio, avg_session_duration_sec, avg_party_size,
           landmark_name, category, ticket_price, indoor_outdoor,
           avg_visit_time_min::DOUBLE AS avg_visit_time_min, popularity_base_score,
           avg_temp, rainy_days_count::DOUBLE AS rainy_days_count, precipitation_sum,
           hot_days_count::DOUBLE AS hot_days_count,
           coalesce(events_count_week, 0)::DOUBLE AS events_count_week,
           coalesce(max_event_intensity, 0)::DOUBLE AS max_event_intensity,
           weekofyear(week_start)::INT AS week_of_year, month(week_start)::INT AS month,
           {season_of("week_start")} AS season, {holiday_flag("week_start")} AS is_holiday_week,
           visits_last_week::DOUBLE AS visits_last_week,
           visits_last_2_weeks::DOUBLE AS visits_last_2_weeks, rolling_mean_4w, rolling_std_4w,
           next_week_visit_count::DOUBLE AS next_week_visit_count
    FROM ({_with_lags(_weekly_visits(visits))})
    LEFT JOIN {catalogue} USING (city, landmark_id)
    LEFT JOIN ({_weekly_context(weather, events)}) USING (city, week_start)
    WHERE visits_last_2_weeks NOTNULL AND next_week_visit_count NOTNULL
    """


def with_recency_rank(weekly_query: str) -> str:
    """Add ``age``, a dense rank of weeks where 1 is the latest. The holdout is ``age <= 12``."""
    return f"SELECT *, dense_rank() OVER (ORDER BY week_start DESC) AS age FROM ({weekly_query})"


def _valid_records(dataset: str) -> str:
    return f"(SELECT * FROM ({parsed_lines(dataset)}) WHERE status = 'ok')"


WEEKLY_FEATURES = feature_table()

CSV_TO_WEEKLY_FEATURES = feature_table(
    _valid_records("visits"),
    f"(SELECT DISTINCT ON (city, landmark_id) * FROM {_valid_records('landmark_meta')} ORDER BY line_id)",
    _valid_records("weather_daily"),
    _valid_records("city_events"),
)

WEEKLY_VISITS = _weekly_visits("visits")

WEEKLY_CITY_CONTEXT = _weekly_context("weather_daily", "city_events")

WEEKLY_COUNTS = f"""
SELECT city, landmark_id, week_start, current_week_visit_count FROM ({WEEKLY_VISITS})
"""

LAG_ROLLING_FEATURES = _with_lags(WEEKLY_COUNTS)

LABELLED_WEEKS = with_recency_rank(f"""
SELECT * FROM ({LAG_ROLLING_FEATURES})
WHERE visits_last_2_weeks NOTNULL AND next_week_visit_count NOTNULL
""")

CALENDAR_FEATURES = f"""
SELECT date, month(date)::INT AS month, (isodow(date) - 1)::INT AS day_of_week,
       isodow(date) > 5 AS is_weekend, week_start, weekofyear(week_start)::INT AS week_of_year,
       month(week_start)::INT AS week_month, {season_of("week_start")} AS season,
       {holiday_flag("week_start")} AS is_holiday_week
FROM (
    SELECT moment::DATE AS date, date_trunc('week', moment)::DATE AS week_start
    FROM (
        SELECT unnest(generate_series(
            min(visit_timestamp)::DATE, max(visit_timestamp)::DATE, INTERVAL 1 DAY)) AS moment
        FROM visits
    )
)
"""

GAP_FILLED_LAG_FEATURES = _with_lags(f"""
WITH counts AS ({_weekly_visits("(FROM visits WHERE year(visit_timestamp) IN (2023, 2024))")})
SELECT city, landmark_id, week_start,
       coalesce(current_week_visit_count, 0) AS current_week_visit_count
FROM (
    SELECT city, landmark_id, unnest(generate_series(
        min(week_start), (SELECT max(week_start) FROM counts), INTERVAL 7 DAY))::DATE AS week_start
    FROM counts GROUP BY city, landmark_id
) LEFT JOIN counts USING (city, landmark_id, week_start)
""")

WEATHER_FLAGS = """
SELECT DISTINCT reading_id, city, date, temp_c, precipitation_mm,
       precipitation_mm > 3 AS is_rainy, temp_c >= 28 AS is_hot_day, temp_c <= 8 AS is_cold_day
FROM weather_feed
"""

TIME_SPLIT = f"""
SELECT city, landmark_id, week_start, next_week_visit_count::DOUBLE AS next_week_visit_count,
       max(week_start) FILTER (age = 12) OVER () AS cutoff,
       CASE WHEN age > 12 THEN 'train' ELSE 'test' END AS split
FROM ({LABELLED_WEEKS})
"""


def unpivot_features(columns: tuple[str, ...], sql_type: str) -> str:
    """Build SQL to unpivot ``features`` columns into ``place``, ``name`` and ``value`` rows."""
    return " UNION ALL ".join(
        f"""SELECT city, landmark_id, week_start, age,
                   {index} AS place, '{name}' AS name, {name}::{sql_type} AS value FROM features"""
        for index, name in enumerate(columns)
    )


ENCODED_FEATURES = f"""
WITH features AS ({with_recency_rank(WEEKLY_FEATURES)}),
categories AS ({unpivot_features(CATEGORICAL_INPUTS, "VARCHAR")}),
vocabulary AS (
    SELECT place, value, row_number() OVER (ORDER BY place, value) - 1 AS feature_index
    FROM categories WHERE age > 12 AND value NOTNULL GROUP BY place, value
)
SELECT city, landmark_id, week_start, feature_index::INT AS feature_index,
       name || '=' || value AS feature, 1::DOUBLE AS feature_value
FROM categories JOIN vocabulary USING (place, value)
UNION ALL
SELECT city, landmark_id, week_start, (place + (SELECT count(*) FROM vocabulary))::INT, name,
       coalesce(value, avg(value) FILTER (age > 12) OVER (PARTITION BY place), 0)
FROM ({unpivot_features(NUMERIC_INPUTS, "DOUBLE")})
"""

DATED_REQUESTS = r"""
SELECT *, CASE WHEN regexp_full_match(week_start_date, '\d{4}-\d\d-\d\d')
               THEN try_cast(week_start_date AS DATE) END AS week_start
FROM score_requests
"""

REQUEST_LOOKUP = f"""
WITH history AS ({LAG_ROLLING_FEATURES})
SELECT request_id, week_start,
       CASE WHEN city ISNULL OR landmark_id ISNULL OR week_start_date ISNULL THEN 'invalid_request'
            WHEN week_start ISNULL THEN 'invalid_date'
            WHEN known ISNULL THEN 'unknown_series'
            WHEN history.week_start ISNULL THEN 'no_such_week'
            WHEN visits_last_2_weeks ISNULL OR next_week_visit_count ISNULL
                 THEN 'incomplete_history'
            ELSE 'ok' END AS status,
       if(status = 'ok', history.current_week_visit_count, NULL)::DOUBLE
           AS current_week_visit_count,
       if(status = 'ok', history.visits_last_week, NULL)::DOUBLE AS visits_last_week,
       if(status = 'ok', history.rolling_mean_4w, NULL) AS rolling_mean_4w
FROM ({DATED_REQUESTS})
LEFT JOIN (SELECT DISTINCT city, landmark_id, true AS known FROM history) USING (city, landmark_id)
LEFT JOIN history USING (city, landmark_id, week_start)
"""
