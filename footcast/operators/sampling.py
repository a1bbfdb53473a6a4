"""Deterministic weighted sampling and labelling, independent of row order and partitioning."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from footcast.functions.arithmetic import deterministic_uniform
from footcast.functions.nulls import present
from footcast.operators.ordering import with_row_number, with_running_total
from footcast.operators.records import deduplicate_visits
from footcast.session import get_shuffle_partitions

Label = str | int | bool
LabelProbabilities = Mapping[Label, float]

# Weights are summed as decimals, then as fixed-point integers, so neither sum depends on row order.
_WEIGHT_DECIMAL_TYPE = "decimal(38,18)"
_FIXED_POINT_SCALE = 2.0**62
_CELLS_PER_BATCH = 1 << 20


def _total_weight(df: DataFrame, weight_column: str) -> float:
    weight = col(weight_column)
    is_invalid = weight.isNull() | (weight < 0) | (weight >= math.inf)
    total, invalid_count = df.agg(
        F.sum(weight.cast(_WEIGHT_DECIMAL_TYPE)), count_if(is_invalid)
    ).first()
    if invalid_count or total == 0:
        raise ValueError(
            f"{weight_column} must be finite, never null or negative, and not always zero"
        )
    return float(total or 1)


def _with_intervals(
    df: DataFrame, keys: Sequence[str], weight_column: str
) -> DataFrame:
    """Assign each row an interval [``_low``, ``_high``) whose width is its normalised weight.

    The intervals partition [0, 1) in key hash order. ``_bucket`` holds the leading bits of the
    hash, so the number of buckets affects parallelism but not ordering.
    """
    scaled_weight = floor(
        col(weight_column) / _total_weight(df, weight_column) * _FIXED_POINT_SCALE
    )
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 4
    hashed = df.withColumn("_hash", xxhash64(*keys))
    bucketed = hashed.withColumn("_bucket", shiftright("_hash", 64 - bucket_bits))
    running_total = col("running_total")
    grand_total = col("grand_total")
    return with_running_total(
        bucketed, scaled_weight, "_bucket", ["_hash", *keys]
    ).select(
        *df.columns,
        "_bucket",
        ((running_total - scaled_weight) / grand_total).alias("_low"),
        (running_total / grand_total).alias("_high"),
    )


def sample_with_replacement(
    df: DataFrame, keys: Sequence[str], weight_column: str, draws: int, seed: int = 42
) -> DataFrame:
    """Take exactly ``draws`` independent weighted samples and add each row's draw count.

    ``keys`` must uniquely identify a row. Each draw is a point in [0, 1) and selects the row whose
    interval contains it. Binning that range into ``draws`` cells turns the range join into an
    equi-join: a row joins only to draws in its cells, and a high-weight row spans many join keys.
    """
    if draws < 1:
        raise ValueError(f"draws must be at least 1, not {draws}")

    def to_cell_index(column: str) -> Column:
        return floor(col(column) * draws)

    points = (
        df.sparkSession.range(draws)
        .select(deterministic_uniform(seed, "draw", "id").alias("_point"))
        .withColumn("_cell", to_cell_index("_point"))
    )
    is_in_interval = (col("_low") <= col("_point")) & (col("_point") < col("_high"))
    batch_starts = sequence(
        to_cell_index("_low"), to_cell_index("_high"), lit(_CELLS_PER_BATCH)
    )
    batches = _with_intervals(df, keys, weight_column).withColumn(
        "_first", explode(batch_starts)
    )
    if draws > _CELLS_PER_BATCH:
        batches = batches.repartition(
            get_shuffle_partitions(df.sparkSession), "_first", *keys
        )
    batch_end = least(col("_first") + _CELLS_PER_BATCH - 1, to_cell_index("_high"))
    return (
        batches.withColumn("_cell", explode(sequence("_first", batch_end)))
        .join(points, "_cell", "left")
        # When the draws are small enough to broadcast, grouping by bucket avoids a shuffle.
        .groupBy("_bucket", *df.columns)
        .agg(count_if(is_in_interval).alias("draws"))
        .drop("_bucket")
    )


def rank_weighted_users(visits: DataFrame, exponent: float = 1.08) -> DataFrame:
    """Rank users by distinct visit count and assign each the weight ``user_rank ** -exponent``."""
    user_visit_counts = (
        deduplicate_visits(visits.filter(present("user_id")), "user_id")
        .groupBy("user_id")
        .agg(count("*").alias("visits"))
    )
    ranked = with_row_number(
        user_visit_counts, [desc("visits"), "user_id"], "user_rank"
    )
    return ranked.withColumn("weight", F.pow("user_rank", -exponent))


def sample_label(uniform_value: Column, probabilities: LabelProbabilities) -> Column:
    """Sample a label from ``probabilities`` using a [0, 1) value from :func:`deterministic_uniform`."""
    if min(probabilities.values(), default=-1) < 0 or not math.isclose(
        sum(probabilities.values()), 1
    ):
        raise ValueError(
            f"chances must not be negative and must sum to 1: {dict(probabilities)}"
        )
    nonzero_probabilities = {
        label: probability
        for label, probability in probabilities.items()
        if probability > 0
    }
    boundaries = list(accumulate(nonzero_probabilities.values()))[:-1]
    label_index = sum(
        ((uniform_value >= boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return lit(list(nonzero_probabilities))[label_index]


def sample_label_by_stratum(
    uniform_value: Column,
    stratum_column: str,
    probabilities: Mapping[Label, LabelProbabilities],
) -> Column:
    """Apply :func:`sample_label` with per-stratum probabilities. Unknown strata yield null."""
    return coalesce(
        *[
            when(
                col(stratum_column) == stratum,
                sample_label(uniform_value, stratum_probabilities),
            )
            for stratum, stratum_probabilities in probabilities.items()
        ]
    )
