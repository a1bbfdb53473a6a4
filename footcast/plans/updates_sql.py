"""DuckDB SQL queries that fully recompute each table with all late-arriving changes applied."""

from footcast.plans.features_sql import feature_table

MERGE_VISIT_CHANGES = """
WITH decided AS (
    SELECT DISTINCT ON (visit_id) * FROM visit_changes
    WHERE op IN ('upsert', 'delete') ORDER BY change_id DESC
)
SELECT DISTINCT *, NULL::BIGINT AS last_change_id FROM visits ANTI JOIN decided USING (visit_id)
UNION ALL
SELECT * EXCLUDE (change_id, received_at, op), change_id FROM decided WHERE op = 'upsert'
"""

REFRESH_WEEKLY_FEATURES = feature_table(visits=f"({MERGE_VISIT_CHANGES})")

UPSERT_WEATHER_FEED = """
WITH winners AS (
    SELECT DISTINCT ON (city, date) * FROM weather_feed
    WHERE city NOTNULL AND date NOTNULL ORDER BY received_at DESC, reading_id DESC
)
SELECT *, NULL::BIGINT AS reading_id FROM weather_daily ANTI JOIN winners USING (city, date)
UNION ALL
SELECT city, date, temp_c, precipitation_mm,
       precipitation_mm > 3, temp_c >= 28, temp_c <= 8, reading_id
FROM winners
"""
