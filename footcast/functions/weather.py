"""Thresholds and flags for rainy, hot and cold days."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

WEATHER_FLAGS = ("is_rainy", "is_hot_day", "is_cold_day")


@dataclass(frozen=True)
class WeatherThresholds:
    """Thresholds for the three weather flags."""

    rainy_above_mm: float = 3.0
    hot_from_c: float = 28.0
    cold_up_to_c: float = 8.0


def derive_weather_flags(
    thresholds: WeatherThresholds = WeatherThresholds(),
) -> dict[str, Column]:
    """Derive flags from ``temp_c`` and ``precipitation_mm``. A null input gives a null flag."""
    return {
        "is_rainy": col("precipitation_mm") > thresholds.rainy_above_mm,
        "is_hot_day": col("temp_c") >= thresholds.hot_from_c,
        "is_cold_day": col("temp_c") <= thresholds.cold_up_to_c,
    }
