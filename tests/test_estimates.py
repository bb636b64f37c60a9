"""Test that approximate jobs stay within their error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from scoreloom.plans import baselines, reports
from scoreloom.plans.features_sql import PLAIN_FEATURES
from scoreloom.plans.shared_sql import VIEW_VALUES
from tests.helpers import run_sql, to_pandas


@pytest.fixture(params=["given_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_bin_edges_are_within_rank_tolerance(spark, data_dir):
    cuts = to_pandas(reports.approx_feature_bins(spark, data_dir), "cut_no")
    train = run_sql(
        data_dir, f"SELECT * FROM ({PLAIN_FEATURES}) WHERE split = 'train'"
    ).to_pandas()
    assert cuts.feature_name.nunique() == 13
    for feature_name, feature_cuts in cuts.groupby("feature_name"):
        values = np.sort(train[feature_name][np.isfinite(train[feature_name])])
        quantiles = feature_cuts.cut_no / 500
        tolerance = 0.001 + 1 / len(values)
        assert feature_cuts.cut_no.tolist() == list(range(1, 500)) and set(
            feature_cuts.n_values
        ) == {len(values)}
        assert (
            feature_cuts.cut_value.is_monotonic_increasing
            and feature_cuts.cut_value.isin(values).all()
        )
        assert (
            np.searchsorted(values, feature_cuts.cut_value, "left") / len(values)
            <= quantiles + tolerance
        ).all()
        assert (
            np.searchsorted(values, feature_cuts.cut_value, "right") / len(values)
            >= quantiles - tolerance
        ).all()


def test_approx_view_sizes_are_close_to_exact_counts(spark, data_dir):
    actual = to_pandas(
        reports.approx_view_sizes(spark, data_dir), "view_name"
    ).set_index("view_name")
    exact = run_sql(
        data_dir,
        f"""WITH {VIEW_VALUES}
        SELECT count(*), count(DISTINCT user_id), count(DISTINCT [attr_value]), count(DISTINCT (user_id, attr_value))
        FROM view_values GROUP BY view_name ORDER BY view_name""",
    ).to_pandas()
    assert actual.n_rows.tolist() == exact.iloc[:, 0].tolist()
    assert actual.to_numpy() == pytest.approx(exact.to_numpy(), rel=0.02)


def test_bias_baseline_matches_exact_ridge_solution(spark, data_dir):
    ratings = run_sql(
        data_dir,
        "SELECT * FROM train_ratings WHERE score IS NOT NULL AND anime_id IS NOT NULL",
    ).to_pandas()
    (user_idx, user_ids), (title_idx, title_ids) = (
        pd.factorize(ratings[key], sort=True) for key in ("user_id", "anime_id")
    )
    user_idx = user_idx + len(title_ids)
    n_entities = len(user_ids) + len(title_ids)
    residuals = ratings.score - ratings.score.mean()
    normal_matrix = 10.0 * np.eye(n_entities)
    for indices in (
        (user_idx, user_idx),
        (user_idx, title_idx),
        (title_idx, user_idx),
        (title_idx, title_idx),
    ):
        np.add.at(normal_matrix, indices, 1)
    exact_biases = np.linalg.solve(
        normal_matrix,
        np.bincount(user_idx, residuals, n_entities)
        + np.bincount(title_idx, residuals, n_entities),
    )

    actual = to_pandas(baselines.bias_baseline(spark, data_dir), "side", "entity_id")
    assert actual.entity_id.tolist() == [*title_ids, *user_ids]
    assert actual.n_rows.tolist() == (normal_matrix.diagonal() - 10).tolist()
    assert actual.adjusted_score.to_numpy() == pytest.approx(
        ratings.score.mean() + exact_biases, abs=5e-4
    )
