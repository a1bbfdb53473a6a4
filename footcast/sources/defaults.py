"""Defaults for the two optional tables, so every job can run with only the four raw tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footcast.schemas import TABLES
from footcast.sources.storage import exists
from footcast.sources.tables import read_table, create_small_dataframe, table_path

logger = logging.getLogger(__name__)

# Default holidays (MM-DD), applied to every city and year.
DEFAULT_HOLIDAYS = ("01-01", "04-23", "07-14", "08-15", "12-25")
_HOLIDAY_YEARS = range(2000, 2100)

# Default demand multipliers by city.
DEFAULT_CITY_FACTORS = {
    "Paris": 1.12,
    "Rome": 1.08,
    "Barcelona": 1.04,
    "London": 1.02,
    "Istanbul": 1.0,
}


def _read_optional(
    spark: SparkSession, data_dir: str, name: str, default_rows: Sequence[tuple]
) -> DataFrame:
    if exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    logger.warning("%s has no table %s; using the default one", data_dir, name)
    return create_small_dataframe(spark, default_rows, TABLES[name])


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``holiday_dates``, falling back to the default holidays for 2000-2099."""
    iso_dates = [
        f"{year}-{month_day}"
        for year in _HOLIDAY_YEARS
        for month_day in DEFAULT_HOLIDAYS
    ]
    holidays = [(date.fromisoformat(iso_date), None) for iso_date in iso_dates]
    return _read_optional(spark, data_dir, "holiday_dates", holidays)


def read_city_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``city_factors``, falling back to the default factors.

    The fallback fails if it matches no city in a non-empty catalogue, as all scores would be null.
    """
    if not exists(spark, table_path(data_dir, "city_factors")):
        catalogue = read_table(spark, data_dir, "landmark_meta")
        matched_landmarks = catalogue.filter(
            catalogue["city"].isin(*DEFAULT_CITY_FACTORS)
        )
        if matched_landmarks.isEmpty() and not catalogue.isEmpty():
            raise ValueError(
                f"no catalogued city is rated; add city_factors to {data_dir}"
            )
    return _read_optional(
        spark, data_dir, "city_factors", list(DEFAULT_CITY_FACTORS.items())
    )
