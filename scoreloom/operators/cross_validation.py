"""Per-fold models: training, persistence, out-of-fold prediction and averaging."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import Predictor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when

from scoreloom.functions.numeric import array_mean
from scoreloom.operators.binning import CodedRows
from scoreloom.operators.boosting import BoostedModel, BoostingSettings, fit_boosted
from scoreloom.operators.design import Design
from scoreloom.operators.estimators import EstimatorModel, get_estimator_settings
from scoreloom.operators.folds import FoldScheme
from scoreloom.operators.partitioning import compute_task_count
from scoreloom.operators.scoring import MAX_TASK_BYTES, Model, with_predictions
from scoreloom.operators.training_matrix import (
    MIN_ROW_VALUES,
    TreeColumns,
    training_matrix,
)
from scoreloom.session import MAX_CONCURRENT_JOBS, map_concurrently
from scoreloom.sources.stored import VersionedFolder

Learner = BoostingSettings | Predictor

# Each fit holds its own copy of the rows while training a tree, so cap concurrent fits at this many values per core.
CONCURRENT_VALUES_PER_CORE = 80_000_000
# Number of packed values that fit in the memory used by one value in MLlib's row format.
PACKING_GAIN = 3


def model_store(spark: SparkSession, folder: str, fold: int) -> VersionedFolder:
    return VersionedFolder(spark, f"{folder}/fold-{fold}")


def checkpoint_store(spark: SparkSession, folder: str, fold: int) -> VersionedFolder:
    """Return the store where a fold's in-progress fit checkpoints its trees."""
    return VersionedFolder(spark, f"{folder}/progress/fold-{fold}")


def get_learner_settings(learner: Learner) -> dict:
    """Return the settings saved with models trained by this learner."""
    return (
        asdict(learner)
        if isinstance(learner, BoostingSettings)
        else get_estimator_settings(learner)
    )


def fit_holdout(
    design: Design,
    is_valid: Column,
    settings: BoostingSettings,
    checkpoints: VersionedFolder | None = None,
) -> BoostedModel:
    """Fit one boosted model, deriving bins and categories from the labeled training rows only."""
    labeled = design.with_rows(design.rows.filter(col("score").isNotNull()))
    encoded = CodedRows.fit(labeled, settings.max_bins, ~is_valid)
    with training_matrix(
        encoded, labeled.rows.count(), settings.learn_missing_sides
    ) as matrix:
        return fit_boosted(matrix, is_valid, settings, checkpoints)


def fit_holdouts(
    design: Design,
    feature_sets: Sequence[Sequence[str]],
    is_valid: Column,
    settings: BoostingSettings,
    at_once: int,
) -> list[BoostedModel]:
    """Fit a :func:`fit_holdout` model per feature set. Bins are shared, and a large matrix is encoded only once."""
    labeled = design.with_rows(design.rows.filter(col("score").isNotNull()))
    encoded = CodedRows.fit(labeled, settings.max_bins, ~is_valid)
    matrix_args = labeled.rows.count(), settings.learn_missing_sides, [is_valid]

    def fit_feature_set(names: Sequence[str]) -> BoostedModel:
        if list(names) == design.names:
            return fit_boosted(full_matrix, is_valid, settings)
        with training_matrix(
            encoded.select(names), *matrix_args, part_of=full_matrix
        ) as matrix:
            return fit_boosted(matrix, is_valid, settings)

    with training_matrix(encoded, *matrix_args) as full_matrix:
        return map_concurrently(
            design.rows.sparkSession, fit_feature_set, feature_sets, at_once
        )


@dataclass(frozen=True)
class FoldModels:
    """Models for some or all folds. Each prediction task receives at most ``max_task_bytes`` of model data."""

    by_fold: dict[int, Model]
    max_task_bytes: int = MAX_TASK_BYTES

    @classmethod
    def fit(
        cls,
        design: Design,
        scheme: FoldScheme,
        learner: Learner,
        folder: str,
        folds: Sequence[int] | None = None,
        **metadata,
    ) -> "FoldModels":
        """Fit one model per fold. The training rows must include the scheme's fold columns.

        All folds share the same bins and categories, which do not depend on the labels. Each model is saved with
        ``metadata`` to ``folder`` as ``fold-<k>`` once fitted. Interrupted boosting resumes from its checkpoint there.
        """
        spark, folds = design.rows.sparkSession, sorted(
            scheme.folds if folds is None else folds
        )

        def fit_and_save(fold: int) -> Model:
            model = fit_fn(
                validations[fold], learner, checkpoint_store(spark, folder, fold)
            )
            model.save(model_store(spark, folder, fold), **metadata)
            return model

        validations = {fold: scheme.validates(fold) for fold in folds}
        with _prepare_fit_function(design, learner, list(validations.values())) as (
            fit_fn,
            parallelism,
        ):
            return cls(
                dict(
                    zip(
                        folds, map_concurrently(spark, fit_and_save, folds, parallelism)
                    )
                )
            )

    @classmethod
    def try_out(
        cls, design: Design, scheme: FoldScheme, candidates: Sequence[BoostingSettings]
    ) -> list["FoldModels"]:
        """Fit all folds for each candidate without saving. Candidates with the same encoding share the encoded rows."""

        def encoding_key(settings: BoostingSettings) -> tuple:
            return settings.max_bins, settings.learn_missing_sides

        def fit_trial(trial: tuple[BoostingSettings, int]) -> Model:
            settings, fold = trial
            return fit_fn(validations[fold], settings, None)

        models, validations = {}, {
            fold: scheme.validates(fold) for fold in scheme.folds
        }
        for _, group in itertools.groupby(
            sorted(candidates, key=encoding_key), encoding_key
        ):
            trials = list(itertools.product(group, scheme.folds))
            with _prepare_fit_function(
                design, trials[0][0], list(validations.values())
            ) as (fit_fn, parallelism):
                models |= zip(
                    trials,
                    map_concurrently(
                        design.rows.sparkSession, fit_trial, trials, parallelism
                    ),
                )
        return [
            cls({fold: models[settings, fold] for fold in scheme.folds})
            for settings in candidates
        ]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, folds: Iterable[int]
    ) -> "FoldModels":
        """Load the saved models, failing if any is missing or only partially written."""

        def load_model(fold: int) -> Model:
            store = model_store(spark, folder, fold)
            return (
                EstimatorModel
                if "estimator" in store.details()["settings"]
                else BoostedModel
            ).load(store)

        folds = sorted(folds)
        return cls(dict(zip(folds, map_concurrently(spark, load_model, folds))))

    def predict_out_of_fold(
        self, design: Design, fill_value: float | None = 0.0
    ) -> DataFrame:
        """Add ``raw_pred`` from the model for each row's ``fold``, or ``fill_value`` if that fold has no model."""
        models = self._by_column()
        row_filters = {
            column: col("fold") == fold for column, fold in zip(models, self.by_fold)
        }
        df = with_predictions(design, models, row_filters, self.max_task_bytes)
        return df.withColumn("raw_pred", coalesce(*models, lit(fill_value))).drop(
            *models
        )

    def predict_average(self, design: Design) -> DataFrame:
        """Add ``fold_preds`` (each model's prediction, in fold order) and their mean, ``raw_pred``."""
        models = self._by_column()
        df = with_predictions(design, models, max_task_bytes=self.max_task_bytes)
        df = df.withColumn("fold_preds", array(*models)).drop(*models)
        return df.withColumn("raw_pred", array_mean(col("fold_preds"), len(models)))

    def predict_splits(self, design: Design, is_test: Column) -> DataFrame:
        """Apply :meth:`predict_average` to rows matching ``is_test`` and :meth:`predict_out_of_fold` to the rest.

        Features are attached once for both splits, and only to rows scored by at least one model.
        """
        models = self._by_column()
        row_filters = {
            column: is_test | (col("fold") == fold)
            for column, fold in zip(models, self.by_fold)
        }
        has_model = coalesce(is_test | col("fold").isin(list(self.by_fold)), lit(False))
        df = with_predictions(
            design.with_rows(design.rows.filter(has_model)),
            models,
            row_filters,
            self.max_task_bytes,
        )
        raw_pred = when(is_test, array_mean(col("fold_preds"), len(models))).otherwise(
            coalesce(*models)
        )
        df = df.withColumn("fold_preds", when(is_test, array(*models))).withColumn(
            "raw_pred", raw_pred
        )
        no_model_df = design.rows.filter(~has_model).withColumn("raw_pred", lit(0.0))
        return df.drop(*models).unionByName(no_model_df, allowMissingColumns=True)

    def _by_column(self) -> dict[str, Model]:
        if len({tuple(model.feature_names) for model in self.by_fold.values()}) != 1:
            raise ValueError("The fold models don't all expect the same features.")
        return {f"pred_{fold}": model for fold, model in self.by_fold.items()}


@contextmanager
def _prepare_fit_function(
    design: Design, learner: Learner, validations: Sequence[Column]
) -> Iterator[tuple[Callable, int]]:
    """Yield a function ``(is_valid, learner, checkpoints)`` that fits on cached rows, and its maximum parallelism."""
    n_rows = design.rows.count()
    n_values = n_rows * max(len(design.names), MIN_ROW_VALUES)
    capacity = (
        CONCURRENT_VALUES_PER_CORE
        * design.rows.sparkSession.sparkContext.defaultParallelism
    )
    parallelism = max(1, min(MAX_CONCURRENT_JOBS, capacity // max(n_values, 1)))
    if isinstance(learner, BoostingSettings):
        encoded = CodedRows.fit(design, learner.max_bins)
        with training_matrix(
            encoded, n_rows, learner.learn_missing_sides, validations
        ) as matrix:
            if matrix.is_large and learner.max_rounds <= learner.rounds_per_checkpoint:
                # These fits finish before they would checkpoint their own copy of the blocks.
                parallelism = MAX_CONCURRENT_JOBS
            elif matrix.is_large:
                parallelism = max(
                    1,
                    min(
                        MAX_CONCURRENT_JOBS, PACKING_GAIN * capacity // max(n_values, 1)
                    ),
                )
            yield partial(fit_boosted, matrix), parallelism
        return
    if design.categorical:
        raise ValueError("Only the boosted trees take categorical features.")
    # MLlib samples each partition to choose its bins, so partitioning and row order must depend only on the data.
    # A double uses as much memory as four bin codes.
    columns = TreeColumns(design.names)
    labeled = design.with_rows(design.rows.filter(col("score").isNotNull()))
    partitioned_df = labeled.assemble(finite=True).repartition(
        compute_task_count(4 * n_values), "row_id"
    )
    df = (
        partitioned_df.sortWithinPartitions("row_id")
        .withColumn("features", columns.vector())
        .persist()
    )
    try:
        df.count()
        yield lambda is_valid, estimator, _: EstimatorModel.fit(
            df.filter(~is_valid), columns, estimator
        ), parallelism
    finally:
        df.unpersist()
