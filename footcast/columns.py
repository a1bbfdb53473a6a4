"""The roles that columns play in the weekly feature table."""

SERIES_KEY = ("city", "landmark_id")
WEEK = "week_start"
SERIES_WEEK_KEY = (*SERIES_KEY, WEEK)
CITY_DAY_KEY = ("city", "date")
CITY_WEEK_KEY = ("city", WEEK)

VISIT_COUNT = "current_week_visit_count"
TARGET = "next_week_visit_count"
PREDICTION = "predicted_next_week_visit_count"

# Model input columns, in encoding order.
CATEGORICAL_INPUTS = ("city", "landmark_id", "category", "indoor_outdoor", "season")
NUMERIC_INPUTS = (
    "week_of_year",
    "month",
    "is_weekend_ratio",
    "is_holiday_week",
    "visits_last_week",
    "visits_last_2_weeks",
    "rolling_mean_4w",
    "rolling_std_4w",
    "ticket_price",
    "popularity_base_score",
    "avg_visit_time_min",
    "avg_temp",
    "rainy_days_count",
    "precipitation_sum",
    "hot_days_count",
    "events_count_week",
    "max_event_intensity",
    "current_week_visit_count",
    "returning_user_ratio",
    "avg_session_duration_sec",
    "avg_party_size",
)
