"""Test that scoring on binned user and title features matches scoring on the fully joined rows."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from scoreloom.operators import design as design_module
from scoreloom.operators.boosting import BoostingSettings
from scoreloom.operators.cross_validation import FoldModels
from scoreloom.operators.design import Design, SideTables, scalar_layout
from scoreloom.operators.folds import FoldScheme


@pytest.fixture(scope="module", params=[5, 1_000], ids=["splits", "no splits"])
def fitted(spark, tmp_path_factory, request):
    """Fit fold models on data whose scores correlate with missing and infinite feature values.

    Some rows have an unknown user, or an unknown or null title.
    """
    users_df = spark.range(18).selectExpr(
        "id AS user_id", "nullif(id % 6, 5) AS u", "1 AS unused"
    )
    titles_df = spark.range(6).selectExpr(
        "id AS anime_id", "double(array('-inf', '1', '2', 'inf', 'nan', '3')[id]) AS t"
    )
    id_exprs = (
        "id AS row_id",
        "id % 20 AS user_id",
        "nullif(id % 9, 8) AS anime_id",
        "int(id % 7 % 2) AS fold",
    )
    ratings_df = spark.range(0, 900, 1, 2).selectExpr(
        *id_exprs, "id % 11 AS x", "id % 20 % 6 + id % 9 + x / 3 AS score"
    )

    def join_side_tables(df):
        return df.join(users_df, "user_id", "left").join(titles_df, "anime_id", "left")

    side_tables = SideTables({"user_id": users_df, "anime_id": titles_df})
    design = Design(
        ratings_df,
        scalar_layout(["unused", "u", "x", "t"]),
        join_side_tables,
        side_tables=side_tables,
    )
    model_dir = str(tmp_path_factory.mktemp("models"))
    settings = BoostingSettings(
        learning_rate=0.8, max_depth=4, max_rounds=2, min_leaf_rows=request.param
    )
    return (
        design,
        FoldModels.fit(design, FoldScheme(n_folds=2), settings, model_dir),
        model_dir,
    )


@pytest.fixture
def designs(fitted, monkeypatch):
    monkeypatch.setattr(design_module, "is_broadcastable", lambda _: False)
    design = fitted[0]
    return replace(design, side_tables=None), replace(
        design, attach=lambda _: pytest.fail("The rows were widened.")
    )


def test_predictions_from_binned_features_match_exactly(fitted, designs):
    expected_df, actual_df = (
        fitted[1].predict_splits(design, expr("row_id % 4 = 0")) for design in designs
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
