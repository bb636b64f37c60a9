"""Jobs that fit the baseline models used to benchmark the learned models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.experiment import publish
from scoreloom.operators.baselines import (
    FoldMeans,
    errors_by_history,
    compute_user_mean_curves,
)
from scoreloom.operators.boosting import BoostingSettings
from scoreloom.operators.evaluation import apply_early_stopping
from scoreloom.operators.folds import FoldScheme
from scoreloom.operators.interactions import (
    ROW_COLUMNS,
    ROW_KEY,
    split_train_test,
    mask_test_scores,
)
from scoreloom.operators.offsets import fit_offsets
from scoreloom.sources.inputs import InputSource, Inputs
from scoreloom.sources.workspace import materialize

BASELINE_FOLDER = "baseline_experiment"


def baseline_experiment(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    scheme: FoldScheme = FoldScheme(),
    version: int = 1,
) -> DataFrame:
    """Cross-validate the mean baseline on ID-based folds and write the out-of-fold and test prediction files."""
    inputs = Inputs.of(spark, data_dir)
    train, test = split_train_test(mask_test_scores(inputs.interactions))
    train = scheme.assign_by_id(train)
    scored_df = FoldMeans.fit(train, scheme.n_folds).predict(
        train.unionByName(test, allowMissingColumns=True)
    )
    # IDs compress better in source file order, both here and in every downstream shuffle.
    sorted_df = scored_df.select(*ROW_COLUMNS, "fold", "raw_pred").sortWithinPartitions(
        *ROW_KEY
    )
    predictions = materialize(sorted_df, compact=True)
    folder = inputs.work_folder(BASELINE_FOLDER, output_dir)
    return publish(predictions, inputs.template, folder, version).table()


def error_by_segment(
    spark: SparkSession, data_dir: InputSource, scheme: FoldScheme = FoldScheme()
) -> DataFrame:
    """Segment the mean baseline's out-of-fold error by the number of training ratings per user and per title."""
    train = scheme.assign_by_id(Inputs.of(spark, data_dir).train)
    return errors_by_history(FoldMeans.fit(train, scheme.n_folds).predict(train))


def early_stopping(
    spark: SparkSession,
    data_dir: InputSource,
    settings: BoostingSettings = BoostingSettings(max_rounds=1_000),
    scheme: FoldScheme = FoldScheme(),
) -> DataFrame:
    """Compute learning curves per row fold for boosting toward user means, stop early and flag the best round."""
    train = scheme.assign_by_id(Inputs.of(spark, data_dir).train).withColumn(
        "fold", col("row_fold")
    )
    curves = compute_user_mean_curves(
        train, scheme.n_folds, settings.learning_rate, settings.max_rounds
    )
    return apply_early_stopping(curves, settings.patience)


def bias_baseline(
    spark: SparkSession, data_dir: InputSource, penalty: float = 10.0
) -> DataFrame:
    """Fit regularized user and title bias terms to the training scores."""
    return fit_offsets(Inputs.of(spark, data_dir).train, penalty)
