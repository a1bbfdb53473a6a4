"""Permutation importance and what-if analysis, scoring modified copies of each row in one pass."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    lead,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from footcast.columns import PREDICTION, SERIES_KEY, SERIES_WEEK_KEY, TARGET, WEEK
from footcast.models.forest import DemandForest

_RING_ROWS = 1000
_SCENARIO_DESCRIPTION = (
    "the week after the altered one, with observed visits held fixed"
)

# Column overrides for one variant, keyed by column name.
Variant = dict[str, Column]


def _score_variants(
    forest: DemandForest, encoded_df: DataFrame, variants: dict[str, Variant]
) -> DataFrame:
    """Return one row per input row and ``variant``, with its prediction and ``unaltered`` baseline.

    Rows are exploded and scored within their partition, without a shuffle.
    """
    override_exprs: dict[str, Column] = {}
    for variant, overrides in variants.items():
        for column, value in overrides.items():
            fallback = override_exprs.get(column, col(column))
            override_exprs[column] = when(col("variant") == variant, value).otherwise(
                fallback
            )
    baseline_df = forest.predict_encoded(encoded_df, "unaltered")
    exploded_df = baseline_df.withColumn("variant", explode(lit(list(variants))))
    return forest.predict_encoded(exploded_df.withColumns(override_exprs))


def permutation_importance(forest: DemandForest, holdout_df: DataFrame) -> DataFrame:
    """Rank features by the increase in holdout MAE when their values are permuted.

    ``mae_increase`` is the permutation importance (Breiman, 2001), measured in visits.
    ``split_share`` is the feature's share of the total variance reduction from the trees' splits.
    """
    columns = forest.encoder.columns
    # Hash rows into buckets and permute by cyclic shift: each row takes the next row's values.
    row_hash = xxhash64(*SERIES_WEEK_KEY)
    num_buckets = holdout_df.count() // _RING_ROWS + 1
    bucket_window = Window.partitionBy(pmod(row_hash, num_buckets)).orderBy(
        row_hash, *SERIES_WEEK_KEY
    )
    values = struct(*columns.values())
    paired_df = forest.encoder.encode(holdout_df).withColumn(
        "_donor",
        coalesce(lead(values).over(bucket_window), first(values).over(bucket_window)),
    )
    variants = {
        name: {column: col("_donor")[column]} for name, column in columns.items()
    }
    scored_df = _score_variants(forest, paired_df, variants)

    def absolute_error(prediction_col: str) -> Column:
        return F.abs(col(TARGET) - col(prediction_col))

    importances = lit(forest.split_shares())
    return (
        scored_df.groupBy(col("variant").alias("feature"))
        .agg(
            avg(absolute_error(PREDICTION) - absolute_error("unaltered")).alias(
                "mae_increase"
            )
        )
        .select(
            row_number()
            .over(Window.orderBy(desc("mae_increase"), "feature"))
            .alias("importance_rank"),
            "feature",
            "mae_increase",
            map_from_arrays(lit(list(columns)), importances)[col("feature")].alias(
                "split_share"
            ),
        )
    )


@dataclass(frozen=True)
class ScenarioSettings:
    """The size of the feature adjustment in each what-if scenario."""

    price_factor: float = 1.2
    rainy_week_mm: float = 50.0
    added_event_intensity: float = 3.0

    def variants(self) -> dict[str, Variant]:
        """Return column overrides for a higher ticket price, a rainy week and one extra event."""
        return {
            "higher_price": {"ticket_price": col("ticket_price") * self.price_factor},
            "rainy_week": {
                "rainy_days_count": lit(7.0),
                "precipitation_sum": greatest(
                    "precipitation_sum", lit(self.rainy_week_mm)
                ),
            },
            "added_event": {
                "events_count_week": col("events_count_week") + 1,
                "max_event_intensity": greatest(
                    "max_event_intensity", lit(self.added_event_intensity)
                ),
            },
        }


def compute_scenario_effects(
    forest: DemandForest,
    df: DataFrame,
    recent_weeks: int = 4,
    scenarios: ScenarioSettings = ScenarioSettings(),
) -> DataFrame:
    """Compute the mean forecast and its change over the latest weeks, per landmark and scenario.

    A scenario modifies an observed week while holding its visits fixed, so the change is the
    effect on the *following* week, as noted in the ``meaning`` column. For the effect on the
    modified week itself, see ``weather_impact`` and ``price_sensitivity``.
    Rain can even raise the forecast: the same visits despite rain imply higher demand afterwards.
    """
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc(WEEK))
    )
    recent_df = df.withColumn("_age", recency_rank).filter(col("_age") <= recent_weeks)
    change = avg(col(PREDICTION) - col("unaltered"))
    return (
        _score_variants(forest, forest.encoder.encode(recent_df), scenarios.variants())
        .groupBy(*SERIES_KEY, col("variant").alias("scenario"))
        .agg(
            count("*").alias("weeks"),
            F.max(WEEK).alias("last_week"),
            avg("unaltered").alias("base_forecast"),
            avg(PREDICTION).alias("scenario_forecast"),
            change.alias("change"),
            try_divide(change, avg("unaltered")).alias("change_ratio"),
            lit(_SCENARIO_DESCRIPTION).alias("meaning"),
        )
    )
