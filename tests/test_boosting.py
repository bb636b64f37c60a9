import math
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import array, col, expr, lit

from scoreloom.operators import partitioning
from scoreloom.operators.boosting import (
    BoostedModel,
    BoostingSettings,
    check_early_stopping,
)
from scoreloom.operators.cross_validation import (
    FoldModels,
    fit_holdout,
    checkpoint_store,
)
from scoreloom.operators.design import Design, list_layout, scalar_layout
from scoreloom.operators.evaluation import apply_early_stopping
from scoreloom.operators.folds import FoldScheme
from scoreloom.operators.scoring import plan_scoring_passes, with_predictions
from scoreloom.operators.training_matrix import TreeColumns
from scoreloom.operators.trees import TreeGrower, measure_serialized_bytes
from scoreloom.session import using_settings
from scoreloom.sources.stored import VersionedFolder
from tests.helpers import root_mean_square, to_pandas

SMALL_BOOSTING_SETTINGS = BoostingSettings(
    learning_rate=0.5,
    max_depth=3,
    min_leaf_rows=1,
    max_bins=32,
    l1=0,
    l2=0,
    max_rounds=2,
)
NOISY_DATA_EXPRS = [
    "id AS row_id",
    "hash(id) / 1e9 AS x",
    "hash(id, 1) / 1e9 AS y",
    "int(x * y + id % 3) AS score",
]


def make_single_feature_design(df, *categorical: str) -> Design:
    return Design(
        df.coalesce(1).selectExpr("*", "id AS row_id"),
        scalar_layout(["x"]),
        categorical=categorical,
    )


def fit_on_all_rows(design: Design, settings: BoostingSettings) -> BoostedModel:
    """Fit on all rows, using a copy of the training data as the validation set."""
    duplicated_df = design.rows.selectExpr(
        "*", "explode(array(false, true)) AS is_copy"
    )
    return fit_holdout(design.with_rows(duplicated_df), col("is_copy"), settings)


def predict(model: BoostedModel, design: Design):
    return with_predictions(design, {"raw_pred": model})


def save_and_reload(spark, model: BoostedModel, folder) -> BoostedModel:
    store = VersionedFolder(spark, str(folder))
    model.save(store)
    return BoostedModel.load(store)


def best_stump_error(x: np.ndarray, scores: np.ndarray) -> float:
    """Return the minimum squared error of a single split over all thresholds and both missing-value directions."""
    left_masks = [
        (x <= threshold) | (np.isnan(x) & missing_left)
        for threshold in [math.nan, *x]
        for missing_left in (False, True)
    ]
    return min(
        sum(scores[mask].var() * mask.sum() for mask in (left, ~left) if mask.any())
        for left in left_masks
    )


@pytest.mark.parametrize("patience, best, last", [(2, 2, 4), (3, 5, None), (1, 2, 3)])
def test_early_stopping_is_consistent_for_lists_and_dataframes(
    spark, patience, best, last
):
    errors = [5.0, 4.0, 4.0, 4.2, 3.0]
    assert check_early_stopping(errors, patience) == (best, last)
    curves_df = spark.range(1, 6).selectExpr(
        "0 AS fold", "id AS round_no", f"array{tuple(errors)}[id - 1] AS valid_rmse"
    )
    retained_rounds = sorted(
        (row.round_no, row.is_best)
        for row in apply_early_stopping(curves_df, patience).collect()
    )
    assert retained_rounds == [
        (round_no, round_no == best) for round_no in range(1, (last or 5) + 1)
    ]


def test_features_can_be_selected_in_any_order(spark):
    df = spark.range(2).selectExpr(
        "id", "if(id = 0, array(1L, 2L, 3L), NULL) AS counts"
    )
    design = Design(
        df, {**scalar_layout(["id"]), **list_layout("counts", ["a", "b", "c"])}
    )
    assembled_rows = (
        design.select(["b", "c", "id", "a"]).assemble().orderBy("id").collect()
    )
    assert [row.features for row in assembled_rows] == [
        [2, 3, 0, 1],
        [None, None, 1, None],
    ]
    with pytest.raises(ValueError, match="nowhere"):
        design.select(["a", "nowhere"])
    with pytest.raises(ValueError, match="counts"):
        design.with_rows(df.drop("counts")).assemble()


def test_distinguishes_missing_from_infinite_values(spark, tmp_path):
    values_expr = "array(NULL, double('-inf'), 0D, double('inf'), double('nan'))"
    design = make_single_feature_design(
        spark.range(100).selectExpr(
            "id", f"{values_expr}[id % 5] AS x", "array(9, 2, 7, 4, 9)[id % 5] AS score"
        )
    )
    settings = replace(SMALL_BOOSTING_SETTINGS, learning_rate=1.0)
    model = save_and_reload(spark, fit_on_all_rows(design, settings), tmp_path)
    predictions = to_pandas(predict(model, design))
    assert predictions.raw_pred.to_numpy() == pytest.approx(predictions.score)
    assert model.settings == settings
    mismatched_models = FoldModels(
        {0: model, 1: replace(model, columns=TreeColumns(["y"]))}
    )
    with pytest.raises(ValueError, match="same features"):
        mismatched_models.predict_average(design)


@pytest.mark.parametrize("rounds_per_checkpoint", [1, 2, 500])
def test_boosting_starts_from_mean_and_scales_trees_by_learning_rate(
    spark, rounds_per_checkpoint
):
    design = make_single_feature_design(
        spark.range(40).selectExpr("id", "id % 2 AS x", "if(id % 2 = 0, 2, 8) AS score")
    )
    settings = replace(
        SMALL_BOOSTING_SETTINGS,
        learning_rate=0.1,
        max_rounds=3,
        rounds_per_checkpoint=rounds_per_checkpoint,
    )
    model = fit_on_all_rows(design, settings)
    assert model.base == 5
    assert (
        model.valid_curve
        == model.train_curve
        == pytest.approx([3 * 0.9, 3 * 0.9**2, 3 * 0.9**3])
    )


def test_tree_on_binned_features_matches_mllib_decision_tree(spark):
    df = spark.range(400).selectExpr(
        "id AS row_id", "id % 7 AS x", "id % 11 / 2 AS y", "x * y + hash(id) % 5 score"
    )
    design = Design(df, scalar_layout(["x", "y"]))
    settings = replace(SMALL_BOOSTING_SETTINGS, learning_rate=1.0, max_rounds=1)
    scored_df = predict(
        fit_on_all_rows(design, replace(settings, min_leaf_rows=30)), design
    )
    scored_df = scored_df.withColumn("features", array_to_vector(array("x", "y")))
    mllib_model = DecisionTreeRegressor(
        labelCol="score", maxDepth=3, minInstancesPerNode=30
    ).fit(scored_df)
    predictions = to_pandas(mllib_model.transform(scored_df).drop("features"))
    assert predictions.raw_pred.nunique() > 4 and np.allclose(
        predictions.raw_pred, predictions.prediction, atol=1e-6
    )


@pytest.mark.parametrize(
    "if_missing", [2, 8, 30], ids=["like_low", "like_high", "apart"]
)
def test_stump_learns_split_direction_for_missing_values(spark, tmp_path, if_missing):
    x_expr = "array(double('-inf'), 1D, 2D, 3D, double('inf'), NULL)[id % 6]"
    design = make_single_feature_design(
        spark.range(60).selectExpr(
            "id", f"{x_expr} AS x", f"array(2, 2, 2, 8, 8, {if_missing})[id % 6] score"
        )
    )
    stump_settings = replace(
        SMALL_BOOSTING_SETTINGS, learning_rate=1.0, max_rounds=1, max_depth=1
    )
    model = fit_on_all_rows(design, stump_settings)
    predictions = to_pandas(
        predict(save_and_reload(spark, model, tmp_path), design), "id"
    )
    min_error = best_stump_error(predictions.x.to_numpy(), predictions.score.to_numpy())
    assert ((predictions.score - predictions.raw_pred) ** 2).sum() == pytest.approx(
        min_error, abs=1e-6
    )
    assert predictions.raw_pred.nunique() == 2 and predictions.raw_pred.equals(
        to_pandas(predict(model, design), "id").raw_pred
    )
    if if_missing == 8:
        assert (
            fit_on_all_rows(
                design, replace(stump_settings, learn_missing_sides=False)
            ).best_error
            > 1
        )


def test_interrupted_fold_resumes_from_checkpoint_and_produces_same_model(
    spark, tmp_path
):
    df = spark.range(900).selectExpr(
        *NOISY_DATA_EXPRS, "int(id % 2) AS fold", "string(id % 3) AS kind"
    )
    with_nulls_df = df.withColumn("y", expr("if(y > 1, NULL, y)"))
    design = Design(with_nulls_df, scalar_layout(["x", "y"]), categorical=("kind",))
    settings = replace(
        SMALL_BOOSTING_SETTINGS,
        max_rounds=6,
        rounds_per_checkpoint=2,
        feature_fraction=0.7,
        seed=0,
    )
    seeds = []

    def fit(
        folder: str, stop_at: int | None = None, data: Design = design
    ) -> BoostedModel:
        def grow(grower, training, seed, original_grow=TreeGrower.grow):
            if seed == stop_at:
                raise TimeoutError
            seeds.append(seed)
            return original_grow(grower, training, seed)

        seeds.clear()
        with patch.object(TreeGrower, "grow", grow):
            return FoldModels.fit(
                data, FoldScheme(2), settings, f"{tmp_path}/{folder}", [0]
            ).by_fold[0]

    baseline_model = fit("unbroken")
    with pytest.raises(TimeoutError):
        fit("stopped", stop_at=5)
    assert checkpoint_store(spark, f"{tmp_path}/stopped", 0).versions() == [1, 2]
    resumed_model = fit("stopped")
    assert (
        seeds == [4, 5]
        and resumed_model.trees.toDebugString == baseline_model.trees.toDebugString
    )
    assert [*resumed_model.valid_curve, *resumed_model.train_curve] == pytest.approx(
        [*baseline_model.valid_curve, *baseline_model.train_curve]
    )

    with pytest.raises(TimeoutError):
        fit(
            "stopped",
            0,
            design.with_rows(
                design.rows.withColumn("score", expr("score + int(row_id = 1)"))
            ),
        )


def test_size_bounded_scoring_passes_preserve_predictions(spark, tmp_path):
    design = Design(
        spark.range(900).selectExpr(*NOISY_DATA_EXPRS, "int(id % 2) AS fold"),
        scalar_layout(["x", "y"]),
    )
    settings = replace(
        SMALL_BOOSTING_SETTINGS, learning_rate=0.1, max_depth=6, max_rounds=4
    )
    models = FoldModels.fit(design, FoldScheme(2), settings, str(tmp_path))
    max_bytes = measure_serialized_bytes(spark, models.by_fold[0].trees) * 4 // 5
    passes = plan_scoring_passes(spark, models.by_fold, max_bytes)
    assert (
        len(passes) > 2
        and sum(chunk.getNumTrees for chunks in passes for _, chunk in chunks) == 8
    )
    assert all(
        sum(measure_serialized_bytes(spark, chunk) for _, chunk in chunks) <= max_bytes
        for chunks in passes
    )

    chunked_models = replace(models, max_task_bytes=max_bytes)
    for predict_fn in (FoldModels.predict_average, FoldModels.predict_out_of_fold):
        assert sorted(predict_fn(chunked_models, design).collect()) == sorted(
            predict_fn(models, design).collect()
        )
    with pytest.raises(ValueError, match="cannot be divided"):
        replace(models, max_task_bytes=100).predict_average(design)


def test_model_is_independent_of_cluster_config_and_checkpoint_interval(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "MIN_VALUES_PER_TASK", 100_000)

    def fit_and_predict(
        cores: int, broadcast_threshold: int, rounds_per_checkpoint: int
    ) -> tuple:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        spark_conf = {
            "spark.sql.shuffle.partitions": cores,
            "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
        }
        settings = replace(
            SMALL_BOOSTING_SETTINGS,
            max_rounds=3,
            feature_fraction=0.5,
            rounds_per_checkpoint=rounds_per_checkpoint,
        )
        design = Design(
            spark.range(0, 20_000, 1, cores).selectExpr(*NOISY_DATA_EXPRS),
            scalar_layout(["x", "y"]),
        )
        with using_settings(spark, spark_conf):
            model = fit_holdout(design, expr("row_id % 5 = 0"), settings)
            return model.valid_curve, dict(
                predict(model, design).select("row_id", "raw_pred").collect()
            )

    (curve, predictions), (other_curve, other_predictions) = fit_and_predict(
        2, 10 << 20, 500
    ), fit_and_predict(7, -1, 1)
    assert (
        curve == pytest.approx(other_curve, abs=1e-11)
        and predictions == other_predictions
    )


def test_keeps_highest_gain_splits_and_regularizes_leaf_values(spark):
    design = make_single_feature_design(
        spark.range(50).selectExpr(
            "id", "id % 5 AS x", "array(0, 2, 20, 100, 1000)[id % 5] AS score"
        )
    )
    settings = replace(
        SMALL_BOOSTING_SETTINGS,
        learning_rate=1.0,
        max_rounds=1,
        max_depth=7,
        max_leaves=4,
        l1=30,
        l2=10,
    )
    predictions = dict(
        predict(fit_on_all_rows(design, settings), design)
        .select("x", "raw_pred")
        .collect()
    )
    mean = 224.4
    shared_leaf_pred = mean + (20 * (1 - mean) + 30) / 30
    pure_leaf_preds = [
        mean + (10 * (score - mean) + l1_offset) / 20
        for score, l1_offset in ((20, 30), (100, 30), (1000, -30))
    ]
    assert [predictions[x] for x in range(5)] == pytest.approx(
        [shared_leaf_pred, shared_leaf_pred, *pure_leaf_preds]
    )


def test_stump_splits_arbitrary_category_subsets_and_treats_unseen_as_null(
    spark, tmp_path
):
    kind_expr = "array('a', 'b', 'c', 'd', NULL, 'unseen')[id % 6]"
    score_expr = "array(1, 9, 1, 9, 9, 5)[id % 6]"
    design = make_single_feature_design(
        spark.range(60).selectExpr(
            "id", "0 AS x", f"{kind_expr} AS kind", f"{score_expr} AS score"
        ),
        "kind",
    )
    settings = replace(
        SMALL_BOOSTING_SETTINGS, learning_rate=1.0, max_rounds=1, max_depth=1
    )
    model = save_and_reload(
        spark, fit_holdout(design, expr("id % 6 = 5"), settings), tmp_path
    )
    assert model.columns.categories == {"kind": ["a", "b", "c", "d"]}
    expected = {"a": 1, "b": 9, "c": 1, "d": 9, None: 9, "unseen": 9}
    assert dict(
        predict(model, design).select("kind", "raw_pred").collect()
    ) == pytest.approx(expected)


def test_training_stops_early_and_predicts_with_best_round(spark):
    noise_design = make_single_feature_design(
        spark.range(300).selectExpr("id", "id AS x", "pmod(hash(id), 10) + 1 AS score")
    )
    settings = replace(
        SMALL_BOOSTING_SETTINGS, max_rounds=1_000, patience=4, rounds_per_checkpoint=3
    )
    model = fit_holdout(noise_design, expr("id % 3 = 0"), settings)

    assert len(model.valid_curve) == len(model.train_curve) == model.best_round + 4
    assert (
        model.trees.getNumTrees == model.best_round == np.argmin(model.valid_curve) + 1
    )
    assert (np.diff(model.train_curve) <= 1e-12).all()
    predictions = to_pandas(predict(model, noise_design).where("id % 3 = 0"))
    assert root_mean_square(predictions.score - predictions.raw_pred) == pytest.approx(
        min(model.valid_curve)
    )


def test_keeps_all_rounds_when_validation_set_is_empty(spark):
    design = make_single_feature_design(
        spark.range(40).selectExpr("id", "id AS x", "id % 7 AS score")
    )
    model = fit_holdout(design, lit(False), SMALL_BOOSTING_SETTINGS)
    assert model.best_round == 2 and all(map(math.isnan, model.valid_curve))
    with pytest.raises(ValueError, match="no scored row"):
        fit_holdout(design, lit(True), SMALL_BOOSTING_SETTINGS)
