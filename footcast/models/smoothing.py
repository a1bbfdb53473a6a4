"""Simple exponential smoothing per landmark, using built-in Spark array functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
)

from footcast.columns import VISIT_COUNT, SERIES_KEY, WEEK

ALPHAS = tuple(tenths / 10 for tenths in range(1, 11))
MIN_WEEKS = 3
_TIE_TOLERANCE = 1e-9


def _exponential_smoothing(history: Column, alpha: Column) -> Column:
    """Return a struct of ``alpha``, the one-step-ahead forecast SSE and the final level."""

    def build_state(sse: Column, level: Column) -> Column:
        return struct(alpha.alias("alpha"), sse.alias("sse"), level.alias("forecast"))

    def update_state(acc: Column, count: Column) -> Column:
        error = count - acc["forecast"]
        return build_state(acc["sse"] + error * error, acc["forecast"] + alpha * error)

    return aggregate(history, build_state(lit(0.0), history[0]), update_state)


def smoothing_forecast(
    counts_df: DataFrame, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Forecast next week's visits per landmark, using the alpha with the lowest in-sample SSE.

    Ties go to the smallest alpha.
    """
    observations = collect_list(
        struct(WEEK, col(VISIT_COUNT).cast("double").alias("count"))
    )
    series_df = counts_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("weeks"),
        F.max(WEEK).alias("last_week"),
        sort_array(observations)["count"].alias("history"),
    )
    fits = transform(
        lit(sorted(alphas)), lambda alpha: _exponential_smoothing(col("history"), alpha)
    )
    sse_threshold = array_min(col("fits.sse")) * (1 + _TIE_TOLERANCE) + _TIE_TOLERANCE
    return (
        series_df.filter(col("weeks") >= MIN_WEEKS)
        .withColumn("fits", fits)
        .withColumn(
            "best", F.filter("fits", lambda fit: fit["sse"] <= sse_threshold)[0]
        )
        .select(*SERIES_KEY, "weeks", "last_week", "best.*")
    )
