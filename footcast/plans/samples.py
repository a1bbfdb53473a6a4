"""Deterministic weighted sampling and label assignment for load tests and planning."""

from pyspark.sql import DataFrame, SparkSession

from footcast.columns import SERIES_KEY
from footcast.functions.arithmetic import deterministic_uniform
from footcast.functions.dates import REPORTING_SPAN, DateSpan
from footcast.functions.nulls import present
from footcast.operators import sampling
from footcast.operators.records import deduplicate_visits
from footcast.plans.demand_index import daily_demand_score
from footcast.sources.storage import materialize
from footcast.sources.tables import read_table

__all__ = [
    "weighted_label_assignment",
    "weighted_site_day_sample",
    "weighted_user_sample",
]

DRAWS = 500_000

# User segment probabilities, and device probabilities conditional on the segment.
SEGMENT_CHANCES = {"budget": 0.5, "comfort": 0.35, "luxury": 0.15}
DEVICE_CHANCES = {
    "budget": {"android": 0.62, "ios": 0.22, "web": 0.16},
    "comfort": {"android": 0.41, "ios": 0.42, "web": 0.17},
    "luxury": {"android": 0.20, "ios": 0.66, "web": 0.14},
}


def weighted_site_day_sample(
    spark: SparkSession,
    data_dir: str,
    draws: int = DRAWS,
    seed: int = 42,
    span: DateSpan = REPORTING_SPAN,
) -> DataFrame:
    """Sample exactly ``draws`` landmark-days with replacement, weighted by demand score."""
    keys = (*SERIES_KEY, "date")
    scored = daily_demand_score(spark, data_dir, span).filter(present("demand_score"))
    candidates = materialize(scored.select(*keys, "demand_score"))
    return sampling.sample_with_replacement(
        candidates, keys, "demand_score", draws, seed
    )


def weighted_user_sample(
    spark: SparkSession, data_dir: str, draws: int = DRAWS, seed: int = 42
) -> DataFrame:
    """Sample exactly ``draws`` users with replacement, weighted towards the most active."""
    users = materialize(
        sampling.rank_weighted_users(read_table(spark, data_dir, "visits"))
    )
    return sampling.sample_with_replacement(users, ["user_id"], "weight", draws, seed)


def _with_segment(visits: DataFrame, seed: int) -> DataFrame:
    """Assign a segment by hashing ``user_id``, keeping it consistent per user without a join."""
    segment = sampling.sample_label(
        deterministic_uniform(seed, "segment", "user_id"), SEGMENT_CHANCES
    )
    return visits.filter(present("user_id")).withColumn("assigned_segment", segment)


def weighted_label_assignment(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Assign each user a random segment and each visit a random device conditional on it."""
    visits = _with_segment(
        deduplicate_visits(read_table(spark, data_dir, "visits"), "user_id"), seed
    )
    device = sampling.sample_label_by_stratum(
        deterministic_uniform(seed, "device", "visit_id"),
        "assigned_segment",
        DEVICE_CHANCES,
    )
    return visits.withColumn("assigned_device", device)
