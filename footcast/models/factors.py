"""Estimating the season, weekend, event and rain demand multipliers from observed visits.

A landmark's expected daily visits are its base rate times one multiplier per factor. The Poisson
maximum-likelihood fit is found by iterative proportional fitting (Deming and Stephan, 1940). The
per-landmark base rates are never stored: given the multipliers they have a closed form, which a
Spark job evaluates on the fly. The driver collects only one total per day type, that is, per
combination of factor levels.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from footcast.columns import CITY_DAY_KEY, SERIES_KEY
from footcast.functions.dates import REPORTING_SPAN, DateSpan, is_weekend
from footcast.functions.nulls import null_to_zero
from footcast.models.errors import ConvergenceError
from footcast.operators.demand_score import (
    TRAVEL_SEASONS,
    build_city_day_conditions,
    travel_season,
)
from footcast.operators.reports import count_visits_per_day
from footcast.schemas import DOUBLE, LONG, STRING, build_schema
from footcast.sources.storage import materialize
from footcast.sources.tables import create_small_dataframe

# The levels of each factor. The first is the reference level, with a multiplier of 1.
FACTORS = {
    "season": tuple(TRAVEL_SEASONS),
    "weekend": ("no", "yes"),
    "event": ("no", "yes"),
    "rain": ("other", "indoor", "outdoor"),
}
# A landmark's setting is fitted as a fifth factor. The base rates absorb it, so results are
# unchanged, but it saves most of the passes needed to separate the indoor rain effect from the
# base rates of indoor landmarks.
_AXES = {**FACTORS, "setting": FACTORS["rain"]}
_SHAPE = tuple(map(len, _AXES.values()))

_RESULT_SCHEMA = build_schema(
    factor=STRING, level=STRING, cells=LONG, visits=LONG, multiplier=DOUBLE
)
_TOLERANCE = 1e-9
_SWEEPS_PER_PASS = 100


def _day_type_index() -> Column:
    """Return the flat index of a day's factor levels in an array with one axis per factor."""
    levels = {
        "season": travel_season("date"),
        "weekend": when(is_weekend("date"), "yes").otherwise("no"),
        "event": when(col("has_event"), "yes").otherwise("no"),
        "rain": when(col("is_rainy"), col("setting")).otherwise("other"),
        "setting": col("setting"),
    }
    index = lit(0)
    for factor, names in _AXES.items():
        index = (
            index * len(names) + array_position(lit(list(names)), levels[factor]) - 1
        )
    return index.alias("kind")


def _aggregate_exposures(
    visits: DataFrame,
    catalogue: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    span: DateSpan,
) -> DataFrame:
    """Aggregate landmark-days (``cells``) and visits by day type for each city and setting.

    Landmarks with the same city and setting share day types, so the fit needs only their totals.
    """
    raw_setting = col("indoor_outdoor")
    setting = when(raw_setting.isin("indoor", "outdoor"), raw_setting).otherwise(
        "other"
    )
    landmarks = catalogue.select(*SERIES_KEY, setting.alias("setting"))
    observed = (
        count_visits_per_day(visits.filter(span.holds("visit_timestamp")), *SERIES_KEY)
        .join(landmarks, list(SERIES_KEY))
        .groupBy(*CITY_DAY_KEY, "setting")
        .agg(F.sum("visits").alias("visits"))
    )
    return (
        build_city_day_conditions(catalogue, weather, events, span)
        .join(landmarks.groupBy("city", "setting").count(), "city")
        .join(observed, [*CITY_DAY_KEY, "setting"], "left")
        .groupBy("city", "setting", _day_type_index())
        .agg(
            F.sum("count").alias("cells"), null_to_zero(F.sum("visits")).alias("visits")
        )
        .groupBy("city", "setting")
        .agg(
            F.sum("visits").alias("total"),
            collect_list(struct("kind", "cells", "visits")).alias("kinds"),
        )
    )


def _sum_by_day_type(exposures: DataFrame, *measures: Column | str) -> np.ndarray:
    """Sum each measure over all landmarks into an array with one axis per factor."""
    totals = (
        exposures.select("*", inline("kinds"))
        .groupBy("kind")
        .agg(*map(F.sum, measures))
    )
    sums = np.zeros((len(measures), np.prod(_SHAPE)))
    for day_type, *values in totals.collect():
        sums[:, day_type] = values
    return sums.reshape(-1, *_SHAPE)


def _level_totals(by_day_type: np.ndarray, axis: int) -> np.ndarray:
    return by_day_type.sum(
        axis=tuple(other for other in range(by_day_type.ndim) if other != axis)
    )


def _combine_multipliers(multipliers: list[np.ndarray]) -> np.ndarray:
    return reduce(np.multiply.outer, multipliers)


def _base_demand(exposures: DataFrame, multipliers: list[np.ndarray]) -> np.ndarray:
    """Fit base rates for the given multipliers and sum them over each day type's landmark-days."""
    multiplier_lookup = lit(_combine_multipliers(multipliers).ravel())
    weighted_cells = aggregate(
        "kinds",
        lit(0.0),
        lambda acc, x: acc + x["cells"] * multiplier_lookup[x["kind"]],
    )
    base_rates = exposures.withColumn(
        "base", null_to_zero(try_divide("total", weighted_cells))
    )
    return _sum_by_day_type(base_rates, col("base") * col("cells"))[0]


def _update_multipliers(
    multipliers: list[np.ndarray], base_demand: np.ndarray, observed: np.ndarray
) -> None:
    """Rescale each factor in turn, in place, so expected visits match observed visits per level."""
    for axis, level_multipliers in enumerate(multipliers):
        expected = _level_totals(base_demand * _combine_multipliers(multipliers), axis)
        level_multipliers *= _level_totals(observed, axis) / np.where(
            expected > 0, expected, 1
        )


def _fit_multipliers(
    exposures: DataFrame, observed: np.ndarray, max_passes: int
) -> list[np.ndarray]:
    """Alternately fit base rates on the cluster and multipliers on the driver until convergence."""
    multipliers = [np.ones(num_levels) for num_levels in _SHAPE]
    for _ in range(max_passes):
        previous = _combine_multipliers(multipliers)
        base_demand = _base_demand(exposures, multipliers)
        for _ in range(_SWEEPS_PER_PASS):
            _update_multipliers(multipliers, base_demand, observed)
        if np.allclose(
            _combine_multipliers(multipliers), previous, rtol=_TOLERANCE, atol=0
        ):
            return multipliers
    raise ConvergenceError(
        f"the demand factors still move after {max_passes} passes; the visits may not determine them"
    )


def fit_demand_factors(
    visits: DataFrame,
    catalogue: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    span: DateSpan = REPORTING_SPAN,
    max_passes: int = 300,
) -> DataFrame:
    """Return one row per factor level that occurs, with its landmark-days, visits and multiplier.

    A level without visits has a multiplier of 0. If it is the reference level, the first level with
    visits replaces it. Raises ``ConvergenceError`` if the fit doesn't converge in ``max_passes``.
    """
    exposures = materialize(
        _aggregate_exposures(visits, catalogue, weather, events, span)
    )
    cells, observed = _sum_by_day_type(exposures, "cells", "visits").astype(int)
    multipliers = _fit_multipliers(exposures, observed, max_passes)

    rows = []
    for axis, (factor, names) in enumerate(FACTORS.items()):
        normalised = multipliers[axis] / next(filter(None, multipliers[axis]), 1.0)
        levels = zip(
            names, _level_totals(cells, axis), _level_totals(observed, axis), normalised
        )
        rows += [
            (factor, name, count, *stats) for name, count, *stats in levels if count
        ]
    return create_small_dataframe(visits.sparkSession, rows, _RESULT_SCHEMA)
