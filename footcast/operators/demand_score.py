"""Rule-based daily demand scores per landmark, and visit estimates derived from them."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from footcast.columns import CITY_DAY_KEY, SERIES_KEY
from footcast.functions.arithmetic import correlation
from footcast.functions.dates import (
    REPORTING_SPAN,
    DateSpan,
    map_month_to_value,
    is_weekend,
)
from footcast.functions.nulls import null_to_zero, present
from footcast.operators.joins import skew_aware_join
from footcast.operators.reports import count_visits_per_day
from footcast.session import get_shuffle_partitions
from footcast.sources.storage import materialize

# The months of each travel season. These are not the meteorological seasons.
TRAVEL_SEASONS = {
    "low": (1, 2, 3),
    "shoulder": (4, 5, 9, 10),
    "peak": (6, 7, 8),
    "late": (11, 12),
}
NO_EVENT = "none"


@dataclass(frozen=True)
class ScoreRules:
    """The base level and the multipliers of the demand score."""

    base: float = 32.0
    per_popularity: float = 140.0
    seasons: dict[str, float] = field(
        default_factory=lambda: {
            "low": 0.88,
            "shoulder": 1.15,
            "peak": 1.35,
            "late": 0.95,
        }
    )
    weekend: float = 1.2
    per_event_intensity: float = 0.12
    rain_outdoor: float = 0.72
    rain_indoor: float = 1.04
    hot_above_c: float = 31.0
    hot_outdoor: float = 0.88
    cold_below_c: float = 6.0
    cold_outdoor: float = 0.84
    mild_outdoor: float = 1.04
    price_scale: float = 120.0
    floor: float = 0.2


def travel_season(date_col: Column | str) -> Column:
    """Return the travel season of a date or timestamp."""
    return map_month_to_value(
        date_col, {months: name for name, months in TRAVEL_SEASONS.items()}
    )


def _get_most_intense_events(events: DataFrame) -> DataFrame:
    """Return each city-day's most intense event, breaking ties by type in code point order."""
    event = struct(
        (-col("event_intensity").cast("long")).alias("order"),
        "event_type",
        "event_intensity",
    )
    return (
        events.fillna({"event_type": NO_EVENT, "event_intensity": 0})
        .groupBy(*CITY_DAY_KEY)
        .agg(F.min(event).alias("event"))
    )


def build_city_day_conditions(
    catalogue: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    span: DateSpan = REPORTING_SPAN,
) -> DataFrame:
    """Build a row per catalogue city and day in the span, with weather and most intense event."""
    spark = catalogue.sparkSession
    # Repartition explicitly, or AQE would coalesce the few cities into one task before the explode.
    cities = (
        catalogue.select("city").distinct().repartition(get_shuffle_partitions(spark))
    )
    city_days = cities.withColumn("date", explode(span.days()))
    return (
        city_days.join(weather.filter(span.holds("date")), list(CITY_DAY_KEY), "left")
        .join(
            _get_most_intense_events(events.filter(span.holds("date"))),
            list(CITY_DAY_KEY),
            "left",
        )
        .select(
            *CITY_DAY_KEY,
            "temp_c",
            "is_rainy",
            isnotnull("event").alias("has_event"),
            coalesce("event.event_type", lit(NO_EVENT)).alias("event_type"),
            null_to_zero("event.event_intensity").alias("event_intensity"),
        )
    )


def _demand_score(rules: ScoreRules) -> Column:
    is_outdoor = col("indoor_outdoor") == "outdoor"
    is_indoor = col("indoor_outdoor") == "indoor"
    is_rainy = col("is_rainy")
    temperature = col("temp_c")
    season_factor = map_month_to_value(
        "date", {TRAVEL_SEASONS[name]: f for name, f in rules.seasons.items()}
    )
    rain_factor = when(is_rainy & is_outdoor, rules.rain_outdoor).when(
        is_rainy & is_indoor, rules.rain_indoor
    )
    temperature_factor = (
        when(temperature > rules.hot_above_c, rules.hot_outdoor)
        .when(temperature < rules.cold_below_c, rules.cold_outdoor)
        .otherwise(rules.mild_outdoor)
    )
    return (
        (rules.base + rules.per_popularity * col("popularity_base_score"))
        * season_factor
        * when(is_weekend("date"), rules.weekend).otherwise(1.0)
        * (1 + rules.per_event_intensity * col("event_intensity"))
        * rain_factor.otherwise(1.0)
        * when(is_outdoor, temperature_factor).otherwise(1.0)
        * col("demand_factor")
        * exp(-col("ticket_price") / rules.price_scale)
    )


def compute_daily_scores(
    catalogue: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    city_factors: DataFrame,
    span: DateSpan = REPORTING_SPAN,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Score every catalogued landmark on every day of the span.

    The score is null if the popularity, price or city factor is missing. Weather and events are
    joined at city level first, so the landmark-day grid is produced by the last join and is never
    shuffled.
    """
    grid = _build_score_grid(catalogue, weather, events, city_factors, span, rules)
    return grid.select(
        *SERIES_KEY, "date", "event_type", "event_intensity", "demand_score"
    )


def _build_score_grid(
    catalogue: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    city_factors: DataFrame,
    span: DateSpan,
    rules: ScoreRules,
) -> DataFrame:
    """Score each landmark-day, keeping all catalogue and daily condition columns."""
    city_days = build_city_day_conditions(catalogue, weather, events, span).join(
        city_factors, "city", "left"
    )
    score = col("demand_score")
    return (
        skew_aware_join(catalogue, city_days, ["city"], SERIES_KEY, "inner")
        .withColumn("demand_score", _demand_score(rules))
        .withColumn(
            "demand_score", when(score < rules.floor, rules.floor).otherwise(score)
        )
    )


def estimate_visits_from_scores(
    visits: DataFrame,
    catalogue: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    city_factors: DataFrame,
    history_span: DateSpan,
    forecast_span: DateSpan,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Estimate visits over ``forecast_span`` from each landmark's historical visits-per-score rate.

    The rate is ``history_visits`` divided by the sum of scores in ``history_span``, starting on the
    first visit date so that a landmark that opened late isn't penalized. ``expected_visits`` is
    null without a score or a historical visit. Rates are joined to the catalogue, so neither daily
    grid is shuffled.
    """
    visit_stats = (
        visits.filter(history_span.holds("visit_timestamp"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("visits"),
            to_date(F.min("visit_timestamp")).alias("first_day"),
        )
    )
    visited_landmarks = materialize(catalogue.join(visit_stats, list(SERIES_KEY)))
    rates = (
        _build_score_grid(
            visited_landmarks, weather, events, city_factors, history_span, rules
        )
        .filter(col("date") >= col("first_day"))
        .groupBy(*SERIES_KEY, "visits")
        .agg(F.sum("demand_score").alias("score_sum"))
    )
    catalogue_with_rates = materialize(catalogue.join(rates, list(SERIES_KEY), "left"))
    return _build_score_grid(
        catalogue_with_rates, weather, events, city_factors, forecast_span, rules
    ).select(
        *SERIES_KEY,
        "date",
        "demand_score",
        null_to_zero("visits").alias("history_visits"),
        (col("demand_score") * col("visits") / col("score_sum")).alias(
            "expected_visits"
        ),
    )


def compute_score_calibration(scores: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute each landmark's visits per score point, with MAE and correlation against actuals."""
    daily_scores = (
        scores.filter(present("demand_score"))
        .join(count_visits_per_day(visits, *SERIES_KEY), [*SERIES_KEY, "date"], "left")
        .select(*SERIES_KEY, "demand_score", null_to_zero("visits").alias("actual"))
    )
    landmark_window = Window.partitionBy(*SERIES_KEY)
    scale = F.sum("actual").over(landmark_window) / F.sum("demand_score").over(
        landmark_window
    )
    return (
        daily_scores.withColumn("scale", scale)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("actual").alias("visits"),
            F.sum("demand_score").alias("score_sum"),
            F.max("scale").alias("visits_per_point"),
            avg(F.abs(col("actual") - col("scale") * col("demand_score"))).alias("mae"),
            correlation("demand_score", "actual").alias("correlation"),
        )
    )
