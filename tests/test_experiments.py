from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from scoreloom.operators.cross_validation import model_store
from scoreloom.plans import quick
from scoreloom.plans.folds import fold_table
from scoreloom.preprocessing import FeatureSettings
from tests.helpers import root_mean_square, run_sql, to_pandas

NO_EMBEDDING_SETTINGS = FeatureSettings(views=())


def split_train_test(result_df) -> tuple[pd.DataFrame, pd.DataFrame]:
    rows = to_pandas(result_df, "row_id").astype({"score": float})
    return tuple(
        rows[rows.split == split].reset_index(drop=True) for split in ("train", "test")
    )


def read_csv_parts(csv_dir: Path) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(csv_dir.glob("part-*.csv"))), ignore_index=True
    )


def get_saved_versions(spark, output_dir) -> list[list[int]]:
    return [
        model_store(spark, f"{output_dir}/v1/models", fold).versions()
        for fold in range(5)
    ]


def compute_out_of_fold_means(train: pd.DataFrame) -> pd.Series:
    return train.fold.map(
        {fold: train.score[train.fold != fold].mean() for fold in range(5)}
    )


def test_embedding_only_model_outperforms_mean_baseline(spark, given_dir):
    train, test = split_train_test(quick.embedding_only_experiment(spark, given_dir))
    assert root_mean_square(train.score - train.oof_pred) <= 0.98 * train.score.std(
        ddof=0
    )
    assert train.test_preds.isna().all() and test.oof_pred.isna().all()
    assert np.stack(test.test_preds).shape == (len(test), 5)
