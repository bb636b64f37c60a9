from contextlib import closing
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.operators import blocked_matrices, least_squares, sparse_matrices
from scoreloom.operators.blocked_matrices import BlockedMatrix, Grid
from scoreloom.operators.factorization import (
    Factorization,
    NmfSettings,
    Problem,
    factorize,
    compute_top_singular_value,
)
from scoreloom.operators.sparse_matrices import MatrixStats
from scoreloom.session import using_settings
from scoreloom.sources.stored import CheckpointStore
from tests import dense_nmf
from tests.helpers import get_query_plan, to_pandas


def make_sparse_matrix_df(spark, x: np.ndarray):
    row_indices, col_indices = np.nonzero(x)
    return spark.createDataFrame(
        pa.table(
            {
                "row_key": row_indices,
                "col_key": col_indices,
                "n": x[row_indices, col_indices],
            }
        )
    )


def fit(
    spark, x: np.ndarray, settings: NmfSettings, *args
) -> tuple[np.ndarray, np.ndarray, Factorization]:
    with factorize(
        make_sparse_matrix_df(spark, x), x.shape[1], settings, *args
    ) as result:
        row_factors = to_pandas(result.rows, "row_key")
        col_factors = to_pandas(result.columns, "col_key")
    return np.stack(row_factors.factors), np.stack(col_factors.factors), result


@pytest.fixture
def counts():
    """Return a random count matrix with one high-count row and one dense column."""
    x = np.random.default_rng(3).poisson(0.4, (60, 14))
    x[0] += 9
    x[:, 0] += 1
    return x


@pytest.mark.parametrize("seed", range(3))
def test_recovers_block_diagonal_matrix_including_zeros(spark, seed):
    x = np.kron(np.eye(2, dtype=int), np.full((20, 15), 5))
    w, h, _ = fit(spark, x, NmfSettings(rank=2, alpha=0.0, seed=seed))
    assert w @ h.T == pytest.approx(x, abs=1e-3)


def test_broadcast_and_blocked_matrices_give_the_same_fit(
    spark, counts, as_if_large, monkeypatch
):
    monkeypatch.setattr(sparse_matrices, "CELLS_PER_BLOCK", 20)
    monkeypatch.setattr(blocked_matrices, "PARCEL_CELLS", 30)
    monkeypatch.setattr(blocked_matrices, "MESSAGE_BYTES", 100)
    settings = NmfSettings(rank=4, max_iterations=3, block_bytes=400)
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        broadcast_fit = fit(spark, counts, settings)
        blocked_fit = fit(spark, counts, replace(settings, broadcast_bytes=0))
    assert np.vstack(broadcast_fit[:2]) == pytest.approx(
        np.vstack(blocked_fit[:2]), abs=1e-8
    )
    for w, h, result in (broadcast_fit, blocked_fit):
        assert result.objective == pytest.approx(
            dense_nmf.objective(counts, w, h, 0.01)
        )


def test_blocks_are_balanced_under_skew_and_not_reshuffled(spark):
    x = np.eye(800, dtype=int)
    x[0], x[:, 0] = 1, 1
    with closing(
        BlockedMatrix(make_sparse_matrix_df(spark, x), 800, rank=1, block_bytes=860)
    ) as matrix:
        for side in (matrix.rows, matrix.columns):
            vector_counts_df = side.halves.selectExpr(
                "block", "coalesce(length(n) / 8, length(keys) / 4) AS n_vectors"
            )
            block_sizes = [
                row[1]
                for row in vector_counts_df.groupBy("block").sum("n_vectors").collect()
            ]
            assert len(block_sizes) == 8 and max(block_sizes) < 1.5 * np.mean(
                block_sizes
            )
        matrix.start(matrix.lengths.selectExpr("col_key", "array(length) AS factors"))
        matrix.solve_rows(0.0)
        plan_lines = get_query_plan(matrix.factors()[0]).splitlines()
    join_to_scan_segments = [
        segment.rpartition("SortMergeJoin")[2]
        for segment in "".join(plan_lines).split("InMemoryTableScan")[:-1]
    ]
    assert len(join_to_scan_segments) == 2 and not any(
        "Exchange" in segment for segment in join_to_scan_segments
    )
    assert not any("ENSURE_REQUIREMENTS" in line for line in plan_lines)


def test_block_count_scales_with_factor_memory_not_cell_count():
    def get_block_counts(n_rows: int, n_columns: int, n_cells: int) -> tuple[int, int]:
        return Grid.of(
            MatrixStats(n_rows, n_columns, n_cells, 0),
            rank=128,
            block_bytes=1 << 27,
            cores=8,
        )[:2]

    assert (
        get_block_counts(60_000, 10_000, 500_000)
        == get_block_counts(600_000, 100_000, 5_000_000)
        == (8, 8)
    )
    assert (
        get_block_counts(1 << 24, 1 << 21, 10**8)
        == get_block_counts(1 << 24, 1 << 21, 10**12)
        == (128, 16)
    )


def test_shuffled_vectors_per_cell_do_not_grow_with_matrix_size(spark):
    def measure_vectors_per_cell(n_cells: int) -> float:
        key_exprs = (
            f"pmod(hash(id), {n_cells // 10}) AS row_key",
            f"pmod(hash(id, 1), {n_cells // 50}) AS col_key",
        )
        cells_df = spark.range(n_cells).selectExpr(*key_exprs, "1 AS n").distinct()
        with closing(
            BlockedMatrix(cells_df, n_cells // 50, 128, NmfSettings.block_bytes)
        ) as matrix:
            keys_only_df = matrix.rows.halves.union(matrix.columns.halves).where(
                "n IS NULL"
            )
            return (
                keys_only_df.selectExpr("sum(length(keys) / 4)").first()[0]
                / matrix.shape.n_cells
            )

    with patch.object(blocked_matrices, "MIN_WORK_PER_BLOCK", 1):
        assert measure_vectors_per_cell(500_000) < 1.1 * measure_vectors_per_cell(
            50_000
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "blocked"])
def test_fit_resumed_from_checkpoint_matches_uninterrupted_fit(
    spark, counts, tmp_path, broadcast_bytes
):
    settings = NmfSettings(
        rank=3,
        max_iterations=3,
        broadcast_bytes=broadcast_bytes,
        iterations_per_checkpoint=1,
    )
    objectives = []

    def compute_objective_or_fail(
        problem, moments, original_objective=Problem.objective
    ):
        objectives.append(original_objective(problem, moments))
        if len(objectives) == 3:
            raise TimeoutError
        return objectives[-1]

    *uninterrupted_factors, _ = fit(spark, counts, settings)
    with patch.object(Problem, "objective", compute_objective_or_fail):
        with pytest.raises(TimeoutError):
            fit(spark, counts, settings, None, CheckpointStore(spark, str(tmp_path)))
        assert len(list(tmp_path.glob("state-*"))) == 1
        *resumed_factors, result = fit(
            spark, counts, settings, None, CheckpointStore(spark, str(tmp_path))
        )
    assert (
        len(objectives) == 4
        and result.iterations == 3
        and all(map(np.array_equal, resumed_factors, uninterrupted_factors))
    )


def test_ignores_checkpoint_from_different_matrix_of_same_shape(
    spark, counts, tmp_path
):
    settings = NmfSettings(rank=3, max_iterations=2, iterations_per_checkpoint=1)
    fit(spark, counts[:, ::-1], settings, None, CheckpointStore(spark, str(tmp_path)))
    _, col_factors, _ = fit(
        spark, counts, settings, None, CheckpointStore(spark, str(tmp_path))
    )
    assert np.array_equal(col_factors, fit(spark, counts, settings)[1])


def test_solvers_raise_when_iteration_limit_is_reached(spark, counts, monkeypatch):
    with pytest.raises(RuntimeError, match="did not settle"):
        compute_top_singular_value(
            make_sparse_matrix_df(spark, counts), counts.shape[1], max_iterations=1
        )
    monkeypatch.setattr(least_squares, "MAX_SWEEPS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        least_squares.solve_non_negative(
            np.array([[1, 0.9], [0.9, 1]]), np.array([[50.0, 50.0]])
        )


def test_objective_decreases_until_convergence(spark, counts):
    fits = [
        fit(spark, counts, NmfSettings(rank=4, max_iterations=n, tolerance=1e-3))
        for n in (1, 2, 1_000)
    ]
    (*_, first), (*_, second), (w, h, last) = fits
    assert first.objective > second.objective > last.objective
    assert last.iterations < 1_000 and last.converged and not second.converged
    dense_nmf.assert_good_fit(counts, w, h)


def test_penalty_above_top_singular_value_shrinks_factors_to_zero(spark, counts):
    alpha = 2 * np.linalg.norm(counts, 2) / np.sqrt(counts.size)
    w, h, _ = fit(spark, counts, NmfSettings(rank=2, alpha=alpha))
    assert np.abs(w @ h.T).max() < 1e-9


def test_discards_all_zero_warm_start(spark, counts):
    initial_factors_df = spark.createDataFrame(
        pa.table({"col_key": [0], "factors": [[0.0, 0.0]]})
    )
    w, h, _ = fit(
        spark, counts, NmfSettings(rank=2, tolerance=1e-3), initial_factors_df
    )
    dense_nmf.assert_good_fit(counts, w, h)


def test_finds_top_singular_value_in_block_without_largest_norm_column(spark):
    x = np.zeros((9, 9), int)
    x[0, 0], x[1:, 1:] = 6, 1
    stats, top_singular_value = compute_top_singular_value(
        make_sparse_matrix_df(spark, x), 9
    )
    assert (stats.n_rows, stats.n_columns, stats.n_cells, stats.sum_squares) == (
        9,
        9,
        65,
        100,
    )
    assert top_singular_value == pytest.approx(8, rel=1e-4)
