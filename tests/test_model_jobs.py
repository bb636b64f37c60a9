from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit
from scoreloom.operators.cross_validation import FoldModels, model_store
from scoreloom.operators.features import PlainFeatures
from scoreloom.plans import models as jobs
from scoreloom.plans import quick
from scoreloom.plans.maintenance_sql import CURRENT_CATALOGUE, CURRENT_RATINGS
from scoreloom.plans.presets import QUICK_BOOSTING, QUICK_FEATURES, QUICK_TUNING
from scoreloom.sources.inputs import Inputs
from scoreloom.sources.stored import StaleStateError
from scoreloom.streaming.replay import stream_predictions
from tests.helpers import (
    copy_folder_excluding,
    root_mean_square,
    run_sql,
    to_pandas,
    forbid_training,
)


@pytest.fixture(scope="module")
def train(given_dir):
    ratings = run_sql(
        given_dir, "SELECT * FROM train_ratings ORDER BY row_id"
    ).to_pandas()
    return ratings.assign(
        held_out=(ratings.row_id % 5 == 0) | (ratings.user_id % 18 == 0)
    )


@pytest.fixture(scope="module")
def error_of_the_mean(train):
    return root_mean_square(
        train.score[train.held_out] - train.score[~train.held_out].mean()
    )


@pytest.fixture(scope="module")
def trained(spark, given_dir, tmp_path_factory):
    training_dir = str(tmp_path_factory.mktemp("cross_validation"))
    return training_dir, to_pandas(
        jobs.cv_train(spark, given_dir, training_dir, QUICK_BOOSTING), "row_id"
    )


def test_holdout_model_beats_mean_baseline_and_matches_learning_curve(
    spark, given_dir, train, error_of_the_mean
):
    fit = to_pandas(quick.boosted_fit(spark, given_dir), "row_id")
    assert (
        fit.row_id.tolist()
        == train.row_id[train.held_out & train.score.notna()].tolist()
    )
    assert fit.valid_rmse[0] == pytest.approx(
        root_mean_square(fit.score - fit.raw_pred)
    )
    assert fit.valid_rmse[0] <= 0.95 * error_of_the_mean

    curve = to_pandas(quick.boosted_learning_curve(spark, given_dir), "round_no")
    assert (
        curve.round_no.tolist() == list(range(1, len(curve) + 1))
        and curve.train_rmse.is_monotonic_decreasing
    )
    assert curve.round_no[curve.is_best].tolist() == [fit.best_round[0]]
    assert curve.valid_rmse.min() == pytest.approx(fit.valid_rmse[0])
    assert (curve.n_valid[0], curve.n_train[0]) == (
        len(fit),
        train.score.count() - len(fit),
    )


def test_out_of_fold_rmse_is_pooled_and_beats_mean_baseline(trained, train):
    _, oof = trained
    errors = (oof.score - oof.raw_pred).astype(float)
    assert (
        oof.row_id.tolist() == train.row_id.tolist() and np.isfinite(oof.raw_pred).all()
    )
    assert np.allclose(
        oof.fold_rmse, errors.groupby(oof.fold).transform(root_mean_square)
    )
    assert np.allclose(oof.cv_rmse, root_mean_square(errors))
    assert oof.cv_rmse[0] <= 0.95 * train.score.std(ddof=0)


def test_reloaded_models_reproduce_predictions(spark, given_dir, trained):
    training_dir, original = trained
    reloaded = to_pandas(jobs.cv_revalidate(spark, given_dir, training_dir), "row_id")
    assert reloaded.raw_pred.equals(original.raw_pred) and reloaded.first_pred.equals(
        original.raw_pred
    )
    assert reloaded.cv_rmse[0] == pytest.approx(original.cv_rmse[0])
    assert model_store(spark, f"{training_dir}/models", 0).versions() == [1]


def test_missing_models_and_features_raise_errors(spark, given_dir, trained):
    models_dir = f"{trained[0]}/models"
    inputs = Inputs(spark, given_dir)
    with pytest.raises(FileNotFoundError, match="fold-5"):
        FoldModels.load(spark, models_dir, [5])
    without_genres = PlainFeatures.build(inputs.interactions, inputs.catalogue).design(
        inputs.test
    )
    with pytest.raises(ValueError, match="genre_"):
        FoldModels.load(spark, models_dir, [0]).predict_average(without_genres)


def test_batch_and_stream_predictions_agree(spark, given_dir, trained, train):
    batch = to_pandas(jobs.cv_predict(spark, given_dir, trained[0]))
    assert np.stack(batch.fold_preds).shape == (
        Inputs(spark, given_dir).test.count(),
        5,
    )
    assert np.allclose(batch.pred, np.stack(batch.fold_preds).mean(axis=1).clip(1, 10))
    assert (
        batch.raw_pred.corr(batch.anime_id.map(train.groupby("anime_id").score.mean()))
        > 0.3
    )

    stream = to_pandas(stream_predictions(spark, given_dir, training_dir=trained[0]))
    assert sorted(stream.event_id) == sorted(
        set(to_pandas(Inputs(spark, given_dir).feed).event_id)
    )
    joined = stream.merge(batch, on=["user_id", "anime_id"])
    assert len(joined) and joined.pred_x.equals(joined.pred_y)
    scored = stream[stream.score.astype(float).between(1, 10)]
    assert root_mean_square(scored.score - scored.pred) <= 0.97 * root_mean_square(
        scored.score - train.score.mean()
    )


def assert_top_unseen_recommendations(
    spark, data_dir: str, training_dir: str, actual
) -> None:
    """Check recommendations against MLlib's scores for all unseen titles, for top users and a sample of the rest."""
    inputs = Inputs(spark, data_dir)
    actual = to_pandas(actual, "user_id", "place")
    active = to_pandas(inputs.interactions).user_id.value_counts().index.tolist()
    users = {*active[:10], *active[:: len(active) // 40 + 1]}
    titles = to_pandas(inputs.catalogue).anime_id.tolist()
    pairs = spark.range(1).withColumn("user_id", explode(lit(sorted(users))))
    pairs = pairs.withColumn("anime_id", explode(lit(titles)))
    pairs = pairs.withColumnRenamed("id", "row_id").join(
        inputs.interactions, ["user_id", "anime_id"], "left_anti"
    )
    features = PlainFeatures.build(inputs.interactions, inputs.catalogue, inputs.genres)
    preds = to_pandas(
        jobs.load_fold_models(inputs, training_dir).predict_average(
            features.design(pairs)
        )
    )

    assert not actual.duplicated(["user_id", "anime_id"]).any()
    for user in users:
        ranked = actual[actual.user_id == user]
        scores = preds[preds.user_id == user].set_index("anime_id").raw_pred
        assert ranked.place.tolist() == list(range(1, min(10, len(scores)) + 1))
        expected = (
            scores.sort_index().sort_values(ascending=False, kind="stable").head(10)
        )
        assert (
            ranked.raw_pred.tolist() == expected.tolist()
            and ranked.anime_id.tolist() == expected.index.tolist()
        )


def test_ablation_compares_feature_groups_on_same_rows(
    spark, given_dir, train, error_of_the_mean
):
    feature_settings = replace(QUICK_FEATURES, views=("anime", "source"))
    results = to_pandas(
        jobs.feature_group_ablation(
            spark, given_dir, None, QUICK_BOOSTING, feature_settings
        )
    )
    rmse_by_group = results.groupby("feature_group").valid_rmse.first()
    assert set(rmse_by_group.index) == {"user", "title", "embeddings", "all"}
    assert results.feature_group.value_counts().nunique() == 1
    assert (
        rmse_by_group["all"] <= 0.95 * error_of_the_mean
        and rmse_by_group.max() <= 1.02 * error_of_the_mean
    )
    by_title = (
        results[results.feature_group == "title"]
        .merge(train, on="row_id")
        .groupby("anime_id")
    )
    assert (by_title.raw_pred.nunique() == 1).all()


def test_tuning_ranks_trials_and_saves_best_settings(spark, given_dir, tmp_path):
    settings = replace(QUICK_BOOSTING, max_rounds=2)
    trials = to_pandas(
        jobs.tune_boosting(
            spark, given_dir, str(tmp_path), settings, {"max_depth": (1, 3)}
        ),
        "place",
    )
    assert trials.max_depth.tolist() == [3, 1] and trials.is_best.tolist() == [
        True,
        False,
    ]
    assert trials.cv_rmse.is_monotonic_increasing
    assert not trials.stopped_by_patience.any()
    assert jobs.load_tuned_settings(spark, str(tmp_path)) == replace(
        settings, max_depth=3
    )


def test_tuning_with_high_round_limit_allows_early_stopping(spark, odd_dir):
    settings = replace(QUICK_TUNING, min_leaf_rows=5)
    assert (
        jobs.tune_boosting(spark, odd_dir, None, settings, {"max_depth": (2,)})
        .first()
        .stopped_by_patience
    )


def test_categorical_features_beat_baseline_alone_and_with_other_features(
    spark, given_dir, train, error_of_the_mean
):
    results = to_pandas(quick.categorical_model(spark, given_dir), "row_id")
    titles = run_sql(given_dir, "SELECT * FROM anime").to_pandas()
    expected = train[train.held_out & train.score.notna()].merge(
        titles, "left", "anime_id"
    )
    columns = ["row_id", *jobs.CATEGORICAL_FEATURES]
    assert results[columns].equals(expected[columns])
    assert results.valid_rmse[0] == pytest.approx(
        root_mean_square(results.score - results.raw_pred)
    )
    assert results.category_rmse[0] == pytest.approx(
        root_mean_square(results.score - results.category_pred)
    )
    assert (
        results.valid_rmse[0] <= 0.95 * error_of_the_mean
        and results.category_rmse[0] <= 0.995 * error_of_the_mean
    )
    assert (
        results.groupby(columns[1:], dropna=False).category_pred.nunique() == 1
    ).all()


def test_training_is_skipped_when_models_exist(spark, odd_dir, tmp_path):
    settings = replace(QUICK_BOOSTING, max_rounds=1, max_depth=1)
    for run_settings in (settings, settings, None):
        jobs.ensure_training_run(Inputs(spark, odd_dir), str(tmp_path), run_settings)
        assert model_store(spark, f"{tmp_path}/models", 4).versions() == [1]


@pytest.mark.parametrize(
    "job", [jobs.cv_revalidate, jobs.cv_predict], ids=lambda job: job.__name__
)
def test_incomplete_or_stale_run_is_rejected_without_retraining(
    spark, given_dir, odd_dir, trained, tmp_path, job
):
    with forbid_training():
        with pytest.raises(FileNotFoundError, match="fold-2"):
            job(
                spark,
                given_dir,
                copy_folder_excluding(trained[0], tmp_path / "broken", "fold-2"),
            )
        with pytest.raises(StaleStateError, match="other inputs"):
            job(spark, odd_dir, trained[0])
        with pytest.raises(StaleStateError, match="other settings"):
            job(spark, given_dir, trained[0], replace(QUICK_BOOSTING, seed=1))
