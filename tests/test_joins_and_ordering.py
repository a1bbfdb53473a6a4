"""Tests for operators that distribute skewed joins and global ordering across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import ceil, col, desc, expr, lit, spark_partition_id

from footcast.operators.joins import skew_aware_join
from footcast.operators.ordering import (
    compute_order_statistics,
    with_row_number,
    with_running_total,
)
from footcast.session import session_setting
from tests.support import assert_same_rows


@pytest.fixture
def uncoalesced(spark, no_broadcast):
    """Disable AQE so shuffle partitions are not coalesced, simulating a large dataset."""
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield


def skewed_facts(spark):
    """Build a fact table where a third of the join keys are 0 and another third are null."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END")
    return spark.range(9000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcast, how):
    fact_df = skewed_facts(spark)
    dimension_df = spark.range(400).selectExpr("id % 300 AS key", "id AS value")
    expected_df = fact_df.join(dimension_df, "key", how)
    assert_same_rows(
        skew_aware_join(fact_df, dimension_df, ["key"], ["id"], how), expected_df
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark, uncoalesced):
    joined_df = skew_aware_join(
        skewed_facts(spark), spark.range(500).toDF("key"), ["key"], ["id"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 9000 / 3


def test_running_totals_reset_per_group(spark, uncoalesced):
    df = spark.range(200).selectExpr("id", "id % 2 AS side", "id DIV 17 AS bucket")
    totals_df = with_running_total(df, col("id"), "bucket", ["id"], within=["side"])
    expected = [
        (value, total, sum(values))
        for values in (range(0, 200, 2), range(1, 200, 2))
        for value, total in zip(values, accumulate(values))
    ]
    assert_same_rows(totals_df.select("id", "running_total", "grand_total"), expected)


def test_row_numbers_are_consecutive_across_partitions(spark, uncoalesced):
    df = spark.range(1000).withColumn("size", col("id") % 7)
    numbered_df = with_row_number(df, [desc("size"), "id"], "place")
    sorted_ids = sorted(range(1000), key=lambda value: (-(value % 7), value))
    assert_same_rows(numbered_df.select("place", "id"), list(enumerate(sorted_ids, 1)))


def test_order_statistics_are_exact_for_wide_ranges_and_null_group_keys(spark):
    rng = random.Random(3)
    groups = {
        None: [rng.randrange(-(2**31), 2**31) for _ in range(101)],
        "ties": [rng.randrange(3) for _ in range(50)],
        "single": [7],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    stats_df = compute_order_statistics(
        spark.createDataFrame(rows, "name string, value int"),
        "value",
        {
            "first": lambda n: lit(1),
            "middle": lambda n: ceil(n / 2),
            "last": lambda n: n,
        },
        ["name"],
    )
    expected = [
        (k, min(v), sorted(v)[(len(v) - 1) // 2], max(v)) for k, v in groups.items()
    ]
    assert_same_rows(stats_df, expected)
