"""Approximate aggregations with fixed memory and shuffle cost per group, regardless of its size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from footcast.columns import SERIES_KEY
from footcast.functions.dates import month_start, year_month
from footcast.functions.nulls import present
from footcast.operators.levels import aggregate_by_level
from footcast.operators.reports import top_landmarks

VISITOR_LEVELS = {
    "landmark_month": (*SERIES_KEY, "ym"),
    "city_month": ("city", "ym"),
    "city": ("city",),
    "overall": (),
}
DURATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_unique_visitors(visits: DataFrame, log2_registers: int = 13) -> DataFrame:
    """Estimate distinct users per landmark-month, city-month, city and overall.

    HyperLogLog sketches are built once per landmark-month and merged for the coarser levels. The
    default sketch size has a standard error of about 1.2%.
    """
    sketches = (
        visits.filter(present("user_id", *SERIES_KEY, "visit_timestamp"))
        .groupBy(*SERIES_KEY, month_start("visit_timestamp").alias("ym"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("user_id", log2_registers).alias("users"),
        )
    )
    return aggregate_by_level(
        sketches.withColumn("ym", year_month("ym")),
        VISITOR_LEVELS,
        F.sum("rows").alias("visits"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def estimate_session_quantiles(
    visits: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate session duration quantiles per landmark and city. City rows have a null landmark."""
    quantiles = percentile_approx(
        "session_duration_sec", list(DURATION_QUANTILES.values()), round(1 / rank_error)
    )
    return aggregate_by_level(
        visits.filter(present(*SERIES_KEY, "session_duration_sec")),
        {"landmark": SERIES_KEY, "city": ("city",)},
        count("*").alias("sessions"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(DURATION_QUANTILES)
        ],
    ).drop("level")


def find_heavy_hitters(visits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find users with at least ``min_share`` of the visits, without shuffling all users.

    A frequent-items pass yields at most ``2 / min_share`` candidates with no false negatives. A
    second pass counts each candidate and aggregates all other users into one group.
    """
    users = visits.select("user_id").filter(present("user_id"))
    candidates = users.freqItems(["user_id"], min_share / 2).first()[0]
    candidate_id = when(col("user_id").isin(candidates), col("user_id"))
    counts = users.groupBy(candidate_id.alias("user_id")).agg(
        count("*").alias("approx_visits")
    )
    return (
        counts.withColumn("total_visits", counts.agg(F.sum("approx_visits")).scalar())
        .filter(col("approx_visits") / col("total_visits") >= min_share)
        .filter(present("user_id"))
    )


def estimate_audience_overlap(
    visits: DataFrame, top_n: int = 20, log2_entries: int = 14
) -> DataFrame:
    """Estimate visitor union and intersection sizes for pairs of the ``top_n`` most visited landmarks.

    Builds one theta sketch of users per landmark. Only these sketches are paired, which avoids a
    self-join on users or visits.
    """
    valid_visits = visits.filter(present("user_id", *SERIES_KEY))
    top_landmark_counts = broadcast(top_landmarks(valid_visits, top_n))
    sketches = (
        valid_visits.join(top_landmark_counts, list(SERIES_KEY))
        .groupBy((-col("total_visits")).alias("order"), *SERIES_KEY)
        .agg(theta_sketch_agg("user_id", log2_entries).alias("users"))
    )
    ranking = sketches.agg(sort_array(collect_list(struct("*"))).alias("ranking"))
    pairs = ranking.select("ranking", posexplode("ranking").alias("index", "a")).select(
        "a", explode(F.slice("ranking", col("index") + 2, top_n)).alias("b")
    )
    union_size = theta_sketch_estimate(theta_union("a.users", "b.users", log2_entries))
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return pairs.select(
        col("a.city").alias("city_a"),
        col("a.landmark_id").alias("landmark_a"),
        col("b.city").alias("city_b"),
        col("b.landmark_id").alias("landmark_b"),
        union_size.alias("approx_either_users"),
        least(intersection_size, union_size).alias("approx_shared_users"),
    )
