import pytest

from scoreloom.operators.baselines import FoldMeans
from tests.helpers import get_shuffle_columns, to_pandas


def test_fold_mean_arrays_are_shuffled_once_not_per_row_block(spark, as_if_large):
    id_exprs = (
        "id AS row_id",
        "id DIV 3 AS user_id",
        "if(id % 5 = 0, 0, nullif(id % 97, 1)) AS anime_id",
    )
    ratings_df = spark.range(600).selectExpr(
        *id_exprs, "int(nullif(id % 4, 3)) AS fold", "pmod(hash(id), 10) AS score"
    )
    predictions_df = FoldMeans.fit(ratings_df.dropna(subset="fold"), 3).predict(
        ratings_df
    )
    assert (
        sum("title_means" in columns for columns in get_shuffle_columns(predictions_df))
        == 1
    )

    actual = to_pandas(predictions_df, "row_id")
    expected = 0
    for fold in range(3):
        train = actual[actual.fold.notna() & (actual.fold != fold)]
        global_mean = train.score.mean()
        means = (
            actual[key].map(train.groupby(key).score.mean()).fillna(global_mean)
            for key in ("user_id", "anime_id")
        )
        expected += (sum(means) - global_mean) * (
            (actual.fold == fold) + actual.fold.isna() / 3
        )
    assert actual.raw_pred.tolist() == pytest.approx(expected.tolist(), abs=1e-12)
