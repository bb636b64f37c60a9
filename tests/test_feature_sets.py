from unittest.mock import patch

from pyspark.sql.functions import expr

from scoreloom.operators import training_matrix
from scoreloom.operators.binning import Bins
from scoreloom.operators.boosting import BoostingSettings
from scoreloom.operators.cross_validation import fit_holdout, fit_holdouts
from scoreloom.operators.design import Design, SideTables, scalar_layout


def test_feature_sets_share_binning_and_match_separately_trained_models(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(training_matrix, "MAX_UNPACKED_VALUES", 0)
    users_df = spark.range(20).selectExpr(
        "id AS user_id", "nullif(id % 6, 2) AS u", "id % 5 AS v"
    )
    column_exprs = (
        "id AS row_id",
        "id DIV 30 AS user_id",
        "id AS x",
        "id % 7 AS y",
        "x / 200 + y / 3 + user_id % 6 AS score",
    )
    ratings_df = spark.range(0, 600, 1, 2).selectExpr(*column_exprs)
    side_tables = SideTables({"user_id": users_df})
    design = Design(
        ratings_df,
        scalar_layout("uxvy"),
        lambda df: df.join(users_df, "user_id"),
        side_tables=side_tables,
    )
    # Only x has too many bins to index with a single byte.
    settings = BoostingSettings(
        learning_rate=0.5, max_bins=300, max_depth=2, min_leaf_rows=5, max_rounds=1
    )
    feature_sets = [["v", "u"], ["y", "x"], design.names]
    is_validation = expr("row_id % 5 = 0")

    with patch.object(Bins, "fit", wraps=Bins.fit) as fit_bins_spy:
        with patch.object(
            training_matrix, "pack", wraps=training_matrix.pack
        ) as pack_spy:
            models = fit_holdouts(
                design, feature_sets, is_validation, settings, at_once=3
            )
    assert fit_bins_spy.call_count == pack_spy.call_count == 1
    for feature_names, actual in zip(feature_sets, models, strict=True):
        expected = fit_holdout(design.select(feature_names), is_validation, settings)
        assert (
            actual.columns == expected.columns
            and actual.trees.toDebugString == expected.trees.toDebugString
        )
