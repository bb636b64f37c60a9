"""All jobs that train a model, configured with the quick presets to test new inputs before a multi-hour run."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scoreloom.plans import (
    binning,
    diagnostics,
    embeddings,
    experiments,
    models,
    retraining,
    serving,
)
from scoreloom.plans.presets import (
    QUICK_BOOSTING,
    QUICK_EMBEDDING_ONLY_EXPERIMENT,
    QUICK_EXPERIMENT,
    QUICK_FEATURES,
    QUICK_NMF,
    QUICK_TUNING,
    QUICK_TUNING_GRID,
    QUICK_TUNING_SCHEME,
    SMOKE_EXPERIMENT,
)
from scoreloom.sources.inputs import InputSource
from scoreloom.streaming import replay


def run_experiment(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return experiments.run_experiment(spark, data_dir, settings=QUICK_EXPERIMENT)


def remake_outputs(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return experiments.remake_outputs(spark, data_dir, settings=QUICK_EXPERIMENT)


def fold_subset_experiment(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return experiments.fold_subset_experiment(
        spark, data_dir, settings=QUICK_EXPERIMENT
    )


def resume_experiment(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return experiments.resume_experiment(spark, data_dir, settings=QUICK_EXPERIMENT)


def smoke_experiment(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return experiments.smoke_experiment(spark, data_dir, settings=SMOKE_EXPERIMENT)


def embedding_only_experiment(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return experiments.embedding_only_experiment(
        spark, data_dir, settings=QUICK_EMBEDDING_ONLY_EXPERIMENT
    )


def experiment_fold_report(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return diagnostics.experiment_fold_report(
        spark, data_dir, settings=QUICK_EXPERIMENT
    )


def feature_importance(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return diagnostics.feature_importance(spark, data_dir, settings=QUICK_EXPERIMENT)


def expected_test_error(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return diagnostics.expected_test_error(spark, data_dir, settings=QUICK_EXPERIMENT)


def prediction_calibration(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return diagnostics.prediction_calibration(
        spark, data_dir, settings=QUICK_EXPERIMENT
    )


def blend_with_means(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return diagnostics.blend_with_means(spark, data_dir, settings=QUICK_EXPERIMENT)


def nmf_user_anime(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return embeddings.nmf_user_anime(
        spark, data_dir, settings=replace(QUICK_NMF, rank=128)
    )


def feature_table_with_embeddings(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    return embeddings.feature_table_with_embeddings(
        spark, data_dir, settings=QUICK_FEATURES
    )


def multi_view_embeddings(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return embeddings.multi_view_embeddings(spark, data_dir, settings=QUICK_NMF)


def nmf_rank_sweep(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return embeddings.nmf_rank_sweep(spark, data_dir, settings=QUICK_NMF)


def embed_new_users(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return embeddings.embed_new_users(spark, data_dir, settings=QUICK_NMF)


def refresh_embeddings(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return embeddings.refresh_embeddings(spark, data_dir, settings=QUICK_NMF)


def similar_users_by_embedding(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return embeddings.similar_users_by_embedding(spark, data_dir, settings=QUICK_NMF)


def embedding_components(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return embeddings.embedding_components(spark, data_dir, settings=QUICK_NMF)


def boosted_fit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return models.boosted_fit(spark, data_dir, settings=QUICK_BOOSTING)


def boosted_learning_curve(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return models.boosted_learning_curve(spark, data_dir, settings=QUICK_BOOSTING)


def categorical_model(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return models.categorical_model(spark, data_dir, settings=QUICK_BOOSTING)


def cv_train(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return models.cv_train(spark, data_dir, settings=QUICK_BOOSTING)


def cv_revalidate(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return models.cv_revalidate(spark, data_dir, settings=QUICK_BOOSTING)


def cv_predict(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return models.cv_predict(spark, data_dir, settings=QUICK_BOOSTING)


def recommend_titles(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return serving.recommend_titles(spark, data_dir, settings=QUICK_BOOSTING)


def backtest_recommendations(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return serving.backtest_recommendations(spark, data_dir, settings=QUICK_BOOSTING)


def score_new_pairs(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return serving.score_new_pairs(spark, data_dir, settings=QUICK_EXPERIMENT)


def binned_feature_table(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return binning.binned_feature_table(spark, data_dir, features=QUICK_FEATURES)


def boosted_fit_from_codes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return binning.boosted_fit_from_codes(
        spark, data_dir, settings=QUICK_BOOSTING, features=QUICK_FEATURES
    )


def current_predictions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return retraining.current_predictions(spark, data_dir, settings=QUICK_BOOSTING)


def feature_group_ablation(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return models.feature_group_ablation(
        spark, data_dir, settings=QUICK_BOOSTING, features=QUICK_FEATURES
    )


def tune_boosting(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return models.tune_boosting(
        spark, data_dir, None, QUICK_TUNING, QUICK_TUNING_GRID, QUICK_TUNING_SCHEME
    )


def retrain_and_promote(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return retraining.retrain_and_promote(spark, data_dir, settings=QUICK_BOOSTING)


def stream_predictions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return replay.stream_predictions(spark, data_dir, settings=QUICK_BOOSTING)
