"""Jobs that assign and audit cross-validation folds."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.folds import (
    FoldScheme,
    assign_balanced_user_folds,
    compute_leakage_by_fold,
    with_row_folds,
)
from scoreloom.sources.inputs import InputSource, Inputs
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.workspace import resolve_output_folder

COLLAPSED_SCHEME = FoldScheme()
OVERLAPPING_SCHEME = FoldScheme(overlapping=True)


def row_kfold(
    spark: SparkSession, data_dir: InputSource, scheme: FoldScheme = COLLAPSED_SCHEME
) -> DataFrame:
    """Assign the training rows to equal-sized folds using a seeded shuffle."""
    return with_row_folds(
        Inputs.of(spark, data_dir).train.select("row_id"), scheme.n_folds, scheme.seed
    )


def user_group_kfold(
    spark: SparkSession, data_dir: InputSource, scheme: FoldScheme = COLLAPSED_SCHEME
) -> DataFrame:
    """Assign each training user to a single fold (group k-fold), balancing row counts across folds."""
    return assign_balanced_user_folds(
        Inputs.of(spark, data_dir).train, scheme.n_user_folds
    )


def fold_table(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    scheme: FoldScheme = COLLAPSED_SCHEME,
) -> DataFrame:
    """Assign each training row one validation fold based on its row fold and user fold, and save the table."""
    folds = scheme.assign(Inputs.of(spark, data_dir).train).select(
        "row_id", "user_id", "row_fold", "user_fold", "fold"
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, 'fold_table', output_dir)}/folds"
    )
    return table.save(folds, check=scheme.check_coverage, scheme=asdict(scheme))


def cold_start_folds(
    spark: SparkSession, data_dir: InputSource, scheme: FoldScheme = OVERLAPPING_SCHEME
) -> DataFrame:
    """List each fold's training and validation rows, validating on a random sample plus all rows of held-out users."""
    folds = scheme.assign(Inputs.of(spark, data_dir).train)
    scheme.check_coverage(folds)
    return scheme.roles(folds).select(
        "fold", "row_id", "user_id", "row_fold", "user_fold", "fold_role"
    )


def fold_leakage_audit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count validation rows whose user is unseen in training, for overlapping and collapsed ID-based folds."""
    folds = COLLAPSED_SCHEME.assign_by_id(Inputs.of(spark, data_dir).train)
    return compute_leakage_by_fold(
        folds, {"overlapping": OVERLAPPING_SCHEME, "collapsed": COLLAPSED_SCHEME}
    )
