import pandas as pd
import pytest

from scoreloom.operators import evaluation


def table(spark, **columns):
    return spark.createDataFrame(pd.DataFrame(columns))


def test_pooled_error_counts_each_row_once_and_uses_unclamped_predictions(spark):
    predictions_df = table(
        spark,
        row_id=[0, 1, 2, 3, 3],
        fold=[0, 0, 1, 0, 1],
        score=[1, 10, 5, 7, 7],
        raw_pred=[0.0, 12, 5, 9, 5],
    )
    errors = {
        row.fold: tuple(row)[1:]
        for row in evaluation.compute_errors_by_fold(predictions_df, range(3)).collect()
    }
    assert errors[evaluation.POOLED_FOLD] == (4, 1.5, 1.0)
    assert errors[0] == pytest.approx((3, 3**0.5, (4 / 3) ** 0.5))
    assert errors[2] == (0, None, None)


@pytest.mark.parametrize("fill", [0.0, None])
def test_merge_out_of_fold_keeps_last_fold_and_fills_missing_predictions(spark, fill):
    predictions_df = table(spark, row_id=[0, 0], fold=[3, 0], raw_pred=[6.0, 4.0])
    merged_df = evaluation.merge_out_of_fold(
        table(spark, row_id=[0, 1]), predictions_df, fill
    )
    assert sorted(map(tuple, merged_df.collect())) == [
        (0, 3, 2, 6.0),
        (1, None, 0, fill),
    ]


def test_fold_predictions_are_averaged_before_clamping(spark):
    averaged_df = evaluation.average_fold_predictions(
        table(spark, row_id=[0, 0], fold=[0, 1], raw_pred=[12.0, 9.0])
    )
    submission_df = evaluation.build_submission_table(
        table(spark, row_id=[0, 1], score=[0.5, 0.5]), averaged_df
    )
    assert dict(submission_df.collect()) == {0: 10, 1: None}
