"""Results must not change when executor loss removes cached blocks and shuffle files."""

import pytest
from pyspark.sql.functions import lit

from scoreloom.operators import blocked_matrices, sparse_matrices
from scoreloom.operators.binning import CodedRows
from scoreloom.operators.boosting import BoostingSettings
from scoreloom.operators.cross_validation import fit_holdout
from scoreloom.operators.design import Design, scalar_layout
from scoreloom.operators.factorization import NmfSettings, factorize
from scoreloom.operators.folds import FoldScheme
from scoreloom.operators.training_matrix import training_matrix
from scoreloom.operators.trees import TreeGrower
from tests.helpers import assert_same_rows


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.fixture
def ratings(spark):
    return spark.range(600).selectExpr(
        "id AS row_id", "pmod(hash(id), 40) AS user_id", "id % 9 AS score"
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "blocked"])
def test_factorization_recovers_from_executor_loss_before_each_pass(
    spark, ratings, monkeypatch, broadcast_bytes
):
    cells = ratings.groupBy("user_id", "score").count().toDF("row_key", "col_key", "n")
    settings = NmfSettings(rank=2, max_iterations=2, broadcast_bytes=broadcast_bytes)
    with factorize(cells, 9, settings) as baseline:
        expected = baseline.rows.toArrow()

    def sum_after_executor_loss(*args, original=sparse_matrices.sum_over_partitions):
        simulate_executor_loss(spark)
        return original(*args)

    for module in (sparse_matrices, blocked_matrices):
        monkeypatch.setattr(module, "sum_over_partitions", sum_after_executor_loss)
    with factorize(cells, 9, settings) as recovered:
        simulate_executor_loss(spark)
        assert_same_rows(recovered.rows, expected)


def test_training_rows_are_recomputed_with_same_folds_and_codes(spark, ratings):
    coded_rows = CodedRows.fit(
        Design(FoldScheme().assign(ratings), scalar_layout(["user_id"])), n_bins=8
    )
    with training_matrix(coded_rows, 600) as matrix:
        expected = matrix.rows.collect()
        simulate_executor_loss(spark)
        assert matrix.rows.collect() == expected


def test_boosting_recovers_from_executor_loss_before_each_tree(
    spark, ratings, monkeypatch
):
    settings = BoostingSettings(
        max_rounds=3, max_depth=2, min_leaf_rows=5, rounds_per_checkpoint=2
    )
    fit_args = Design(ratings, scalar_layout(["user_id"])), lit(False), settings
    expected = fit_holdout(*fit_args).trees.toDebugString

    def grow_after_executor_loss(*args, original=TreeGrower.grow):
        simulate_executor_loss(spark)
        return original(*args)

    monkeypatch.setattr(TreeGrower, "grow", grow_after_executor_loss)
    assert fit_holdout(*fit_args).trees.toDebugString == expected
