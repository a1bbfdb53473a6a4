"""Standard demand reports in DuckDB SQL."""


def _rounded_quotient(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL to round an integer ratio exactly to ``scale`` decimals, ties away from zero."""
    scaled_quotient = f"(2 * {10**scale} * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"(sign({numerator}) * ({scaled_quotient}))::DOUBLE / {10**scale}"


def _rounded_mean(column: str) -> str:
    return _rounded_quotient(f"sum({column})", f"count({column})", 2)


TOP_LANDMARKS = """
SELECT city, landmark_id, count(*) AS total_visits
FROM visits
GROUP BY ALL
ORDER BY total_visits DESC, city NULLS FIRST, landmark_id NULLS FIRST
LIMIT 20
"""

MONTHLY_SEASONALITY = """
SELECT city, month(visit_timestamp)::INT AS month, count(*) AS monthly_visits
FROM visits
GROUP BY ALL
"""

WEEKEND_RATIO = f"""
SELECT *, {_rounded_quotient("weekend_visits", "weekday_visits", 4)} AS weekend_weekday_ratio
FROM (
    SELECT city,
           count(*) FILTER (isodow(visit_timestamp) > 5) AS weekend_visits,
           count(*) FILTER (isodow(visit_timestamp) <= 5) AS weekday_visits
    FROM visits
    GROUP BY ALL
)
"""

PRICE_VS_DEMAND = """
SELECT DISTINCT city, landmark_id, ticket_price, popularity_base_score,
       (SELECT count(*) FROM visits
        WHERE visits.city = site.city AND visits.landmark_id = site.landmark_id) AS visits_count
FROM landmark_meta AS site
"""

RETURNING_USER_IMPACT = f"""
SELECT city, is_returning_user::INT AS is_returning_user, count(*) AS visits,
       {_rounded_mean("session_duration_sec")} AS avg_session_duration,
       {_rounded_mean("party_size")} AS avg_party_size
FROM visits
GROUP BY 1, 2
"""

REFERRAL_MIX = """
SELECT city, strftime(visit_timestamp, '%Y-%m') AS ym, referral_source, count(*) AS visits
FROM visits
GROUP BY ALL
"""

WEEKLY_TREND = """
SELECT city, date_trunc('week', visit_timestamp)::DATE AS week_start, count(*) AS weekly_visits
FROM visits
GROUP BY ALL
"""

EVENT_IMPACT = f"""
SELECT city, (events > 0)::INT AS has_event,
       {_rounded_mean("n")} AS avg_daily_visits,
       {_rounded_mean("intensity")} AS avg_event_intensity,
       count(*) AS days_count
FROM (
    SELECT days.city, days.date, n,
           count(city_events.date) AS events, coalesce(max(event_intensity), 0) AS intensity
    FROM (
        SELECT city, visit_timestamp::DATE AS date, count(*) AS n FROM visits GROUP BY ALL
    ) AS days
    LEFT JOIN city_events USING (city, date)
    GROUP BY 1, 2, 3
)
GROUP BY 1, 2
"""
