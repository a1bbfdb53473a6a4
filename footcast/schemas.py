"""Declared schemas of the input tables and of the weekly feature table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT, LONG = IntegerType(), LongType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


VISITS = build_schema(
    visit_id=STRING,
    user_id=LONG,
    city=STRING,
    landmark_id=STRING,
    visit_timestamp=LOCAL_TIME,
    party_size=INT,
    device=STRING,
    referral_source=STRING,
    session_duration_sec=INT,
    is_returning_user=BOOLEAN,
    user_segment=STRING,
)
LANDMARK_META = build_schema(
    landmark_id=STRING,
    landmark_name=STRING,
    city=STRING,
    category=STRING,
    ticket_price=DOUBLE,
    indoor_outdoor=STRING,
    avg_visit_time_min=INT,
    popularity_base_score=DOUBLE,
)
WEATHER_DAILY = build_schema(
    city=STRING,
    date=DATE,
    temp_c=DOUBLE,
    precipitation_mm=DOUBLE,
    is_rainy=BOOLEAN,
    is_hot_day=BOOLEAN,
    is_cold_day=BOOLEAN,
)
CITY_EVENTS = build_schema(
    city=STRING, date=DATE, event_type=STRING, event_intensity=INT
)

RAW_TABLES = {
    "visits": VISITS,
    "landmark_meta": LANDMARK_META,
    "weather_daily": WEATHER_DAILY,
    "city_events": CITY_EVENTS,
}

TABLES = {
    **RAW_TABLES,
    "holiday_dates": build_schema(holiday_date=DATE, holiday_name=STRING),
    "city_factors": build_schema(city=STRING, demand_factor=DOUBLE),
    "raw_csv_lines": build_schema(
        line_id=LONG, dataset=STRING, file_name=STRING, line_no=LONG, line=STRING
    ),
    "visit_changes": build_schema(
        build_schema(change_id=LONG, received_at=LOCAL_TIME, op=STRING), VISITS
    ),
    "weather_feed": build_schema(
        reading_id=LONG,
        received_at=LOCAL_TIME,
        city=STRING,
        date=DATE,
        temp_c=DOUBLE,
        precipitation_mm=DOUBLE,
    ),
    "score_requests": build_schema(
        request_id=LONG,
        received_at=LOCAL_TIME,
        city=STRING,
        landmark_id=STRING,
        week_start_date=STRING,
    ),
    "request_payloads": build_schema(
        payload_id=LONG, received_at=LOCAL_TIME, body=STRING
    ),
}

WEEKLY_FEATURES = build_schema(
    city=STRING,
    landmark_id=STRING,
    week_start=DATE,
    current_week_visit_count=DOUBLE,
    is_weekend_ratio=DOUBLE,
    returning_user_ratio=DOUBLE,
    avg_session_duration_sec=DOUBLE,
    avg_party_size=DOUBLE,
    landmark_name=STRING,
    category=STRING,
    ticket_price=DOUBLE,
    indoor_outdoor=STRING,
    avg_visit_time_min=DOUBLE,
    popularity_base_score=DOUBLE,
    avg_temp=DOUBLE,
    rainy_days_count=DOUBLE,
    precipitation_sum=DOUBLE,
    hot_days_count=DOUBLE,
    events_count_week=DOUBLE,
    max_event_intensity=DOUBLE,
    week_of_year=INT,
    month=INT,
    season=STRING,
    is_holiday_week=INT,
    visits_last_week=DOUBLE,
    visits_last_2_weeks=DOUBLE,
    rolling_mean_4w=DOUBLE,
    rolling_std_4w=DOUBLE,
    next_week_visit_count=DOUBLE,
)
