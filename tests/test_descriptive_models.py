"""Test ridge regression, seasonal clusters and demand factors against dense NumPy solutions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from footcast.columns import (
    NUMERIC_INPUTS,
    PREDICTION,
    SERIES_KEY,
    SERIES_WEEK_KEY,
    TARGET,
)
from footcast.models.clusters import cluster_profiles
from footcast.models.errors import ConvergenceError
from footcast.models.factors import FACTORS, fit_demand_factors
from footcast.models.linear import RidgeModel
from footcast.plans import analysis, backtests, demand_index
from footcast.plans.analysis_sql import LANDMARK_DAY_VISITS
from footcast.plans.features_sql import WEEKLY_FEATURES, with_recency_rank
from footcast.sources.tables import read_catalogue, read_tables
from tests.support import assert_same_rows, run_sql, make_visit, write_data_dir


def test_ridge_matches_closed_form_solution(spark, data_dir):
    features_pdf = (
        run_sql(data_dir, with_recency_rank(WEEKLY_FEATURES))
        .to_pandas()
        .set_index(list(SERIES_WEEK_KEY))
    )
    is_train = features_pdf.age > 12
    inputs = features_pdf[list(NUMERIC_INPUTS)]
    target = features_pdf[TARGET][is_train]
    inputs = inputs.fillna(inputs[is_train].mean())
    scaled = (inputs - inputs[is_train].mean()) / inputs[is_train].std(ddof=0)
    x_train = scaled[is_train].to_numpy()
    gram = x_train.T @ x_train / len(x_train) + 0.01 * np.eye(x_train.shape[1])
    weights = np.linalg.solve(gram, x_train.T @ target / len(x_train))
    expected = target.mean() + scaled[~is_train] @ weights

    predictions_df = backtests.linear_demand_model(spark, data_dir).drop(TARGET)
    assert_same_rows(predictions_df, [(*key, value) for key, value in expected.items()])
    actual_weights = (
        backtests.linear_model_weights(spark, data_dir)
        .select("feature", "weight")
        .collect()
    )
    assert dict(actual_weights) == pytest.approx(
        {"intercept": target.mean(), **dict(zip(inputs, weights))}
    )


def test_ridge_drops_constant_and_all_null_features(spark):
    schema = f"x double, flat double, absent double, {TARGET} double"
    df = spark.createDataFrame([(-1.0, 0.1, None, 3.0), (1.0, 0.1, None, 7.0)], schema)
    model = RidgeModel.fit(df, ["x", "flat", "absent"], penalty=1.0)
    assert [row[PREDICTION] for row in model.predict(df).collect()] == pytest.approx(
        [4, 6]
    )
    assert RidgeModel.fit(df, ["flat", "absent"]) == RidgeModel(5.0, {})


def test_landmarks_are_assigned_to_nearest_centroid(spark, data_dir):
    visits = pd.read_parquet(f"{data_dir}/visits.parquet")
    visits = visits[visits.visit_timestamp.dt.year.isin([2023, 2024])]
    counts = pd.crosstab(
        [visits.city, visits.landmark_id], visits.visit_timestamp.dt.month
    )
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = analysis.seasonal_profile_clusters(spark, data_dir).toPandas()
    result = result.set_index(list(SERIES_KEY)).sort_index()
    assert result.visits.to_dict() == counts.sum(axis=1).to_dict()
    assert result.peak_month.to_dict() == counts.idxmax(axis=1).to_dict()
    assert set(result.cluster) == {0, 1, 2, 3}

    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert distances[np.arange(len(result)), result.cluster] == pytest.approx(
        result.distance.to_numpy()
    )
    assert distances.min(axis=1) == pytest.approx(result.distance.to_numpy())
    assert (result.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("months", [[], [1, 1], [1, 1, 2], [1] * 30 + [2, 3, 4]])
def test_cluster_count_is_limited_by_distinct_profiles(spark, tmp_path, months):
    visits = [
        make_visit(date(2023, month, 1), landmark_id=str(n))
        for n, month in enumerate(months)
    ]
    data_dir = write_data_dir(tmp_path, visits=visits * 50)
    rows = analysis.seasonal_profile_clusters(spark, data_dir).collect()
    assert [row.distance for row in rows] == pytest.approx([0] * len(months))
    assert {row.cluster for row in rows} == set(range(len(set(months))))


FACTOR_CELLS = f"""
SELECT dense_rank() OVER (ORDER BY city, landmark_id) AS landmark, season, weekend, event, rain,
       count(*) AS cells, sum(coalesce(n, 0))::BIGINT AS visits
FROM (
    SELECT city, landmark_id, n,
           CASE WHEN month(date) <= 3 THEN 'low' WHEN month(date) >= 11 THEN 'late'
                WHEN month(date) IN (6, 7, 8) THEN 'peak' ELSE 'shoulder' END AS season,
           if(isodow(date) > 5, 'yes', 'no') AS weekend, if(listed, 'yes', 'no') AS event,
           if(is_rainy AND indoor_outdoor IN ('indoor', 'outdoor'), indoor_outdoor, 'other') AS rain
    FROM (SELECT DISTINCT *, DATE '2023-01-01' + unnest(range(731))::INT AS date FROM landmark_meta)
    LEFT JOIN weather_daily USING (city, date)
    LEFT JOIN (SELECT DISTINCT city, date, true AS listed FROM city_events) USING (city, date)
    LEFT JOIN ({LANDMARK_DAY_VISITS}) USING (city, landmark_id, date)
)
GROUP BY city, landmark_id, season, weekend, event, rain
"""


def test_fitted_factors_match_observed_marginal_totals(spark, data_dir):
    cells = run_sql(data_dir, FACTOR_CELLS).to_pandas()
    fitted = demand_index.demand_factor_fit(spark, data_dir).toPandas()
    fitted = fitted.set_index(["factor", "level"])
    relative_demand = cells.cells * np.prod(
        [cells[f].map(fitted.multiplier[f]) for f in FACTORS], axis=0
    )
    by_landmark = cells.assign(relative=relative_demand).groupby("landmark")
    totals = by_landmark[["visits", "relative"]].transform("sum")
    cells["expected"] = relative_demand * totals.visits / totals.relative

    assert len(fitted) == 11
    for factor, levels in FACTORS.items():
        assert fitted.multiplier[factor, levels[0]] == 1
        for level, group in cells.groupby(factor):
            assert fitted.cells[factor, level] == group.cells.sum()
            assert fitted.visits[factor, level] == group.visits.sum()
            assert group.expected.sum() == pytest.approx(group.visits.sum(), rel=1e-8)


def test_levels_without_visits_have_zero_multiplier(spark, tmp_path):
    catalogue = [
        {"city": "Avon", "landmark_id": name} for name in ("mill", "unvisited")
    ]
    data_dir = write_data_dir(
        tmp_path / "one", visits=[make_visit()], landmark_meta=catalogue
    )
    rows = demand_index.demand_factor_fit(spark, data_dir).collect()
    assert len(rows) == 8
    assert all(row.multiplier == row.visits for row in rows)
    assert (
        demand_index.demand_factor_fit(spark, write_data_dir(tmp_path / "none")).count()
        == 0
    )


def test_factor_fit_raises_when_not_converged(spark, sample_dir):
    visits_df, *context_dfs = read_tables(
        spark, sample_dir, "visits", "weather_daily", "city_events"
    )
    with pytest.raises(ConvergenceError):
        fit_demand_factors(
            visits_df, read_catalogue(spark, sample_dir), *context_dfs, max_passes=1
        )


def test_clustering_raises_when_not_converged(spark):
    profiles = np.random.default_rng(0).random((200, 1, 12)).tolist()
    with pytest.raises(ConvergenceError):
        cluster_profiles(
            spark.createDataFrame(profiles, "profile array<double>"), max_iterations=2
        )
