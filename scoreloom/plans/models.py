"""Jobs that train, load, evaluate and apply gradient-boosted models."""

import itertools
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, get, inline, lit, struct

from scoreloom.functions.numeric import clamp_score, rmse
from scoreloom.operators.boosting import BoostedModel, BoostingSettings
from scoreloom.operators.counts import genre_feature_names
from scoreloom.operators.cross_validation import (
    FoldModels,
    fit_holdout,
    fit_holdouts,
    model_store,
)
from scoreloom.operators.design import Design
from scoreloom.operators.embeddings import factor_layout
from scoreloom.operators.evaluation import compute_pooled_metric
from scoreloom.operators.features import TITLE_FEATURES, USER_FEATURES, PlainFeatures
from scoreloom.operators.folds import FoldScheme
from scoreloom.operators.interactions import split_train_test
from scoreloom.operators.partitioning import fits_one_task, repartition_small_input
from scoreloom.operators.scoring import with_predictions
from scoreloom.preprocessing import FeatureSettings, FeatureStore
from scoreloom.session import map_concurrently
from scoreloom.sources import files
from scoreloom.sources.inputs import InputSource, Inputs
from scoreloom.sources.stored import StoredTable, VersionedFolder
from scoreloom.sources.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

DEFAULT_SCHEME = FoldScheme()

# Single models are validated on the first fold of this scheme: a fifth of the rows, plus all rows of some users.
HOLDOUT_SCHEME = FoldScheme(overlapping=True)

TUNING_GRID = {"max_depth": (5, 7), "learning_rate": (0.01, 0.05)}
CATEGORICAL_FEATURES = ("source", "licensors", "studios")


def is_held_out() -> Column:
    return HOLDOUT_SCHEME.validates(0)


def build_holdout_design(inputs: Inputs) -> Design:
    """Build the train design matrix with plain features and the fold assignments used by :func:`is_held_out`."""
    return _build_plain_design(inputs, HOLDOUT_SCHEME.assign_by_id(inputs.train))


def predict_holdout(model: BoostedModel, design: Design) -> DataFrame:
    """Return the labeled validation rows with ``raw_pred`` and the model's best round and validation RMSE."""
    metric_cols = lit(model.best_round).alias("best_round"), lit(
        model.best_error
    ).alias("valid_rmse")
    predictions_df = with_predictions(
        _filter_validation_rows(design), {"raw_pred": model}
    )
    return predictions_df.select("row_id", "score", "raw_pred", *metric_cols)


def boosted_fit(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save one model on the plain features, and predict its validation rows at the best round."""
    design = build_holdout_design(Inputs.of(spark, data_dir))
    folder = resolve_output_folder(spark, "boosted_fit", output_dir)
    model = fit_holdout(
        design,
        is_held_out(),
        settings,
        VersionedFolder(spark, f"{folder}/model_progress"),
    )
    model.save(VersionedFolder(spark, f"{folder}/model"))
    return predict_holdout(model, design)


def boosted_learning_curve(
    spark: SparkSession,
    data_dir: InputSource,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Report training and validation RMSE per boosting round, flagging the round selected by early stopping."""
    design = build_holdout_design(Inputs.of(spark, data_dir))
    model = fit_holdout(design, is_held_out(), settings)
    split_sizes = [
        df.count() for df in HOLDOUT_SCHEME.split(design.rows.dropna(subset="score"), 0)
    ]
    return spark.createDataFrame(
        [
            (
                round_no,
                *errors,
                round_no == model.best_round,
                settings.max_rounds,
                settings.patience,
                *split_sizes,
            )
            for round_no, errors in enumerate(
                zip(model.train_curve, model.valid_curve), start=1
            )
        ],
        "round_no int, train_rmse double, valid_rmse double, is_best boolean, max_rounds int, patience int, "
        "n_train bigint, n_valid bigint",
    )


def categorical_model(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Fit and save models that use catalogue columns as unordered categories, with and without the plain features."""
    inputs = Inputs.of(spark, data_dir)
    folder = resolve_output_folder(spark, "categorical_model", output_dir)
    design = build_holdout_design(inputs).with_categorical(
        categorical_cols, inputs.catalogue
    )
    model_specs = {
        "with_categories": (design, settings),
        "categories_alone": (design.select([]), settings),
    }
    full_model, category_model = _fit_and_reload(model_specs, folder)
    predictions_df = with_predictions(
        _filter_validation_rows(design),
        {"raw_pred": full_model, "category_pred": category_model},
    )
    rmse_cols = lit(full_model.best_error).alias("valid_rmse"), lit(
        category_model.best_error
    ).alias("category_rmse")
    return predictions_df.select(
        "row_id", "score", *categorical_cols, "raw_pred", "category_pred", *rmse_cols
    )


def fit_missing_direction_models(
    design: Design,
    output_dir: str,
    probe_features: Mapping[str, str],
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save models that learn a default direction for missing values per split, for informative missingness.

    ``design`` has the layout returned by :func:`build_holdout_design`. ``probe_features`` maps additional prediction
    columns to feature names. Each feature gets a decision stump without shrinkage, which shows the signal in that
    feature and its missingness alone. The reloaded models predict all labeled rows.
    """
    settings = replace(settings, learn_missing_sides=True)
    stump_settings = replace(
        settings, max_rounds=1, max_depth=1, learning_rate=1.0, feature_fraction=1.0
    )
    stump_settings = replace(
        stump_settings, max_bins=max(settings.max_bins, BoostingSettings.max_bins)
    )
    model_specs = {"all_features": (design, settings)} | {
        name: (design.select([name]), stump_settings)
        for name in probe_features.values()
    }
    models = dict(
        zip(["raw_pred", *probe_features], _fit_and_reload(model_specs, output_dir))
    )
    predictions_df = with_predictions(
        design.with_rows(design.rows.dropna(subset="score")),
        models,
        show=list(probe_features.values()),
    )
    rmse_col = lit(models["raw_pred"].best_error).alias("valid_rmse")
    return predictions_df.select(
        "row_id",
        "score",
        is_held_out().alias("is_valid"),
        *probe_features.values(),
        *models,
        rmse_col,
    )


def feature_group_ablation(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Compare models on user counts, catalogue features, embeddings and all three to measure each group's effect."""
    inputs = Inputs.of(spark, data_dir)
    store = FeatureStore(
        inputs, resolve_output_folder(spark, "feature_group_ablation", output_dir)
    )
    if not store.is_current(features):
        store.build(features)
    design = store.design()
    design = design.with_rows(
        HOLDOUT_SCHEME.assign_by_id(split_train_test(design.rows)[0])
    )
    groups = {
        "user": [*USER_FEATURES, *genre_feature_names(inputs.genres)],
        "title": TITLE_FEATURES,
        "embeddings": list(factor_layout(features.views, features.nmf.rank)),
        "all": design.names,
    }
    parallelism = len(groups) if fits_one_task(design.rows) else 1
    models = dict(
        zip(
            groups,
            fit_holdouts(
                design, list(groups.values()), is_held_out(), settings, parallelism
            ),
        )
    )
    predictions_df = with_predictions(
        _filter_validation_rows(design),
        {f"pred_{group}": model for group, model in models.items()},
    )
    group_structs = (
        struct(
            lit(group).alias("feature_group"),
            "row_id",
            "score",
            col(f"pred_{group}").alias("raw_pred"),
            lit(model.best_error).alias("valid_rmse"),
        )
        for group, model in models.items()
    )
    return predictions_df.select(inline(array(*group_structs)))


def cv_train(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    assignment: DataFrame | None = None,
    feature_names: Sequence[str] | None = None,
) -> DataFrame:
    """Fit and save one model per fold, and return out-of-fold predictions with per-fold and pooled RMSE.

    ``assignment`` maps ``row_id`` to a ``fold`` from 0 to 4; by default, folds are derived from the ids.
    ``feature_names`` selects a subset of the plain features.
    """
    inputs = Inputs.of(spark, data_dir)
    folder = inputs.work_folder("cross_validation", output_dir)
    if assignment is None:
        train_df = DEFAULT_SCHEME.assign_by_id(inputs.train)
    else:
        train_df = inputs.train.join(
            assignment.select("row_id", "fold"), "row_id", "left"
        )
        DEFAULT_SCHEME.check_coverage(train_df)
    run_metadata = {"inputs": inputs.fingerprint(), "run": uuid.uuid4().hex}
    build_features = partial(
        PlainFeatures.build, inputs.interactions, inputs.catalogue, inputs.genres
    )
    VersionedFolder(spark, f"{folder}/plain_features").add_version(
        build_features, **run_metadata
    )
    design = load_or_build_features(inputs, folder).training_design(
        repartition_small_input(train_df)
    )
    design = design.select(feature_names or design.names)

    models = FoldModels.fit(
        design, DEFAULT_SCHEME, settings, f"{folder}/models", **run_metadata
    )
    predictions_df = models.predict_out_of_fold(design).select(
        *inputs.train.columns, "fold", "raw_pred"
    )
    predictions_df = StoredTable(spark, f"{folder}/out_of_fold").save(
        predictions_df, settings=asdict(settings), **run_metadata
    )
    rmse_by_fold = dict(
        predictions_df.rollup("fold").agg(rmse(col("score"), col("raw_pred"))).collect()
    )
    fold_rmse = get(
        lit([rmse_by_fold.get(fold) for fold in DEFAULT_SCHEME.folds]), "fold"
    )
    return predictions_df.drop("user_id", "anime_id").withColumns(
        {"fold_rmse": fold_rmse, "cv_rmse": lit(rmse_by_fold[None])}
    )


def ensure_training_run(
    inputs: Inputs, output_dir: str | None, settings: BoostingSettings | None = None
) -> str:
    """Return the :func:`cv_train` output folder, first training with ``settings`` if it has no models or predictions.

    Fails if the saved run is missing a model, used different inputs, or doesn't match ``settings`` when given.
    """
    spark = inputs.spark
    folder = inputs.work_folder("cross_validation", output_dir)
    oof_table = StoredTable(spark, f"{folder}/out_of_fold")
    if not (oof_table.exists() or files.exists(spark, f"{folder}/models")):
        cv_train(spark, inputs, folder, settings or BoostingSettings())
    error_hint = "Run cv_train to fit new models."
    oof_table.require(
        error_hint,
        inputs=inputs.fingerprint(),
        **({"settings": asdict(settings)} if settings else {}),
    )
    for fold in DEFAULT_SCHEME.folds:
        model_store(spark, f"{folder}/models", fold).require(
            error_hint, run=oof_table.details()["run"]
        )
    return folder


def load_fold_models(
    inputs: Inputs,
    output_dir: str | None = None,
    settings: BoostingSettings | None = None,
) -> FoldModels:
    """Load the fold models from the folder returned by :func:`ensure_training_run`."""
    return FoldModels.load(
        inputs.spark,
        f"{ensure_training_run(inputs, output_dir, settings)}/models",
        DEFAULT_SCHEME.folds,
    )


def load_or_build_features(inputs: Inputs, folder: str) -> PlainFeatures:
    """Load the plain features that :func:`cv_train` saved in ``folder`` for these inputs, or build them if absent."""
    store = VersionedFolder(inputs.spark, f"{folder}/plain_features")
    if version := store.find(inputs=inputs.fingerprint()):
        return PlainFeatures.load(inputs.spark, store.folder(version), inputs.genres)
    return PlainFeatures.build(inputs.interactions, inputs.catalogue, inputs.genres)


def cv_revalidate(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Recompute out-of-fold predictions and RMSE from the saved fold models, alongside the original predictions."""
    inputs = Inputs.of(spark, data_dir)
    folder = ensure_training_run(inputs, output_dir, settings)
    original_df = (
        StoredTable(spark, f"{folder}/out_of_fold")
        .load()
        .withColumnRenamed("raw_pred", "first_pred")
    )
    recomputed_df = load_fold_models(inputs, folder).predict_out_of_fold(
        _build_plain_design(inputs, original_df)
    )
    recomputed_df = materialize(
        recomputed_df.select("row_id", "score", "fold", "first_pred", "raw_pred")
    )
    return recomputed_df.withColumn(
        "cv_rmse", lit(compute_pooled_metric(recomputed_df))
    )


def cv_predict(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Score every test pair with each saved fold model, then average and clamp the predictions."""
    inputs = Inputs.of(spark, data_dir)
    predictions_df = load_fold_models(inputs, output_dir, settings).predict_average(
        _build_plain_design(inputs, inputs.test)
    )
    return predictions_df.withColumn("pred", clamp_score(col("raw_pred")))


def tune_boosting(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    grid: Mapping[str, Sequence] = TUNING_GRID,
    scheme: FoldScheme = HOLDOUT_SCHEME,
) -> DataFrame:
    """Run a cross-validated grid search over ``grid`` on the cold-start folds and save the best settings.

    Returns one row per combination, ranked by pooled out-of-fold RMSE. Ranks are comparable only among candidates
    that stopped early in every fold (``stopped_by_patience``). Use :func:`load_tuned_settings` to load the best.
    """
    inputs = Inputs.of(spark, data_dir)
    design = _build_plain_design(inputs, materialize(scheme.assign(inputs.train)))
    candidates = [
        replace(settings, **dict(zip(grid, values)))
        for values in itertools.product(*grid.values())
    ]
    models = dict(zip(candidates, FoldModels.try_out(design, scheme, candidates)))
    errors = {
        candidate: compute_pooled_metric(fold_models.predict_out_of_fold(design))
        for candidate, fold_models in models.items()
    }
    ranked = sorted(errors, key=errors.get)

    store = VersionedFolder(
        spark,
        f"{resolve_output_folder(spark, 'tune_boosting', output_dir)}/best_settings",
    )
    store.add_version(settings=asdict(ranked[0]), cv_rmse=errors[ranked[0]])

    def build_result_row(rank: int, candidate: BoostingSettings) -> Row:
        stopped_early = all(
            model.stopped_by_patience for model in models[candidate].by_fold.values()
        )
        if not stopped_early:
            logger.warning(
                "Candidate %d was cut off by max_rounds, and might do better with more.",
                rank,
            )
        return Row(
            place=rank,
            **{name: getattr(candidate, name) for name in grid},
            mean_best_round=fmean(
                model.best_round for model in models[candidate].by_fold.values()
            ),
            stopped_by_patience=stopped_early,
            cv_rmse=errors[candidate],
            is_best=rank == 1,
        )

    return spark.createDataFrame(
        [
            build_result_row(rank, candidate)
            for rank, candidate in enumerate(ranked, start=1)
        ]
    )


def load_tuned_settings(spark: SparkSession, output_dir: str) -> BoostingSettings:
    """Load the best settings from the latest :func:`tune_boosting` run in ``output_dir``."""
    return BoostingSettings(
        **VersionedFolder(spark, f"{output_dir}/best_settings").details()["settings"]
    )


def _build_plain_design(inputs: Inputs, df: DataFrame) -> Design:
    return PlainFeatures.build(
        inputs.interactions, inputs.catalogue, inputs.genres
    ).design(repartition_small_input(df))


def _filter_validation_rows(design: Design) -> Design:
    return design.with_rows(
        design.rows.filter(col("score").isNotNull() & is_held_out())
    )


def _fit_and_reload(
    model_specs: Mapping[str, tuple[Design, BoostingSettings]], folder: str
) -> list[BoostedModel]:
    """Fit one holdout model per spec, save it under its name and reload it. All specs must share the same rows."""
    df = next(iter(model_specs.values()))[0].rows

    def fit(name: str) -> BoostedModel:
        design, settings = model_specs[name]
        store, checkpoint_store = (
            VersionedFolder(df.sparkSession, f"{folder}/{name}{suffix}")
            for suffix in ("", "_progress")
        )
        fit_holdout(design, is_held_out(), settings, checkpoint_store).save(store)
        return BoostedModel.load(store)

    return map_concurrently(
        df.sparkSession, fit, model_specs, len(model_specs) if fits_one_task(df) else 1
    )
