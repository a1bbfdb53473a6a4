"""Tests for weighted sampling and labelling: totals, distributions and partition independence."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from footcast.operators.sampling import sample_with_replacement, sample_label
from footcast.plans import samples
from footcast.plans.demand_index_sql import DAILY_DEMAND_SCORE
from footcast.session import session_setting
from tests.support import (
    assert_matches_sql,
    to_sorted_tuples,
    make_visit,
    write_data_dir,
)


def assert_multinomial(pdf, weight_col, *groupings):
    """Assert that draw counts fit a multinomial distribution, without over- or underdispersion."""
    expected = samples.DRAWS * pdf[weight_col] / pdf[weight_col].sum()
    assert pdf.draws.sum() == samples.DRAWS
    for keys in (pdf.index, *groupings):
        group_expected = expected.groupby(keys).sum()
        group_observed = pdf.draws.groupby(keys).sum()
        assert (
            (group_observed - group_expected).abs() <= 6 * np.sqrt(group_expected) + 6
        ).all()
    chi_square = ((pdf.draws - expected) ** 2 / expected).sum()
    assert abs(chi_square - len(pdf)) <= 6 * math.sqrt(
        2 * len(pdf) + (1 / expected).sum()
    )


def test_site_day_sample_is_weighted_by_demand_score(spark, data_dir):
    sample_df = samples.weighted_site_day_sample(spark, data_dir)
    candidates_sql = (
        f"SELECT city, landmark_id, date, demand_score FROM ({DAILY_DEMAND_SCORE})"
    )
    assert_matches_sql(
        sample_df.drop("draws"),
        data_dir,
        f"{candidates_sql} WHERE demand_score NOTNULL",
    )
    pdf = sample_df.toPandas()
    months = pdf.date.astype(str).str[:7]
    assert_multinomial(
        pdf, "demand_score", [pdf.city, pdf.landmark_id], pdf.city, months
    )


def test_user_sample_is_weighted_by_activity_rank(spark, data_dir):
    sample_df = samples.weighted_user_sample(spark, data_dir)
    ranked_users_sql = """
        SELECT user_id, count(DISTINCT visit_id) AS visits,
               row_number() OVER (ORDER BY count(DISTINCT visit_id) DESC, user_id) AS user_rank,
               pow(user_rank, -1.08) AS weight
        FROM visits WHERE user_id NOTNULL GROUP BY user_id
    """
    assert_matches_sql(sample_df.drop("draws"), data_dir, ranked_users_sql)
    pdf = sample_df.toPandas()
    assert_multinomial(pdf, "weight", pdf.user_rank.astype(str).str.len())


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).withColumn("weight", col("id") % 5 / 7)

    def draw_sample(candidates, seed):
        return to_sorted_tuples(
            sample_with_replacement(candidates, ["id"], "weight", 2000, seed)
        )

    baseline = draw_sample(df, 1)
    assert all(draws == 0 for _, weight, draws in baseline if weight == 0)
    assert draw_sample(df, 2) != baseline
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "3"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert (
            draw_sample(df.repartition(5).sortWithinPartitions(desc("id")), 1)
            == baseline
        )


@pytest.mark.parametrize(
    "weights", [[1.0, -1.0], [1.0, None], [1.0, math.nan], [0.0, 0.0]]
)
def test_rejects_invalid_weights(spark, weights):
    df = spark.createDataFrame(enumerate(weights), "id long, weight double")
    with pytest.raises(ValueError, match="weight must"):
        sample_with_replacement(df, ["id"], "weight", 10)


def assert_shares(labels, probabilities):
    counts = Counter(labels)
    assert set(counts) <= set(probabilities)
    for label, probability in probabilities.items():
        expected = len(labels) * probability
        assert (
            abs(counts[label] - expected)
            <= 6 * math.sqrt(expected * (1 - probability)) + 1
        )


def test_label_frequencies_match_probabilities(spark, data_dir):
    labelled_df = samples.weighted_label_assignment(spark, data_dir)
    ids_sql = "SELECT DISTINCT visit_id, user_id FROM visits WHERE user_id NOTNULL"
    assert_matches_sql(labelled_df.select("visit_id", "user_id"), data_dir, ids_sql)

    pdf = labelled_df.toPandas()
    users = pdf[["user_id", "assigned_segment"]].drop_duplicates()
    assert users.user_id.is_unique
    assert_shares(users.assigned_segment, samples.SEGMENT_CHANCES)
    for segment, devices in pdf.groupby("assigned_segment").assigned_device:
        assert_shares(devices, samples.DEVICE_CHANCES[segment])


def test_label_assignment_is_independent_of_other_rows(spark, tmp_path):
    visits = [make_visit(user_id=i % 40) for i in range(200)]
    subset_dir = write_data_dir(tmp_path / "few", visits=visits[:100])
    full_dir = write_data_dir(tmp_path / "many", visits=visits[::-1] * 2)
    subset_labels, full_labels = (
        samples.weighted_label_assignment(spark, path)
        for path in (subset_dir, full_dir)
    )
    assert set(subset_labels.collect()) < set(full_labels.collect())


@pytest.mark.parametrize("chances", [{}, {"a": 0.5}, {"a": 1.5, "b": -0.5}])
def test_rejects_invalid_probabilities(spark, chances):
    with pytest.raises(ValueError, match="chances"):
        sample_label(lit(0.5), chances)
