"""Distributed non-negative matrix factorization (NMF) of a sparse count matrix.

For an m by n matrix X, find W, H >= 0 that minimize

    J = (|X - WH|^2 + alpha * n * |W|^2 + alpha * m * |H|^2) / 2,

where missing cells are treated as zeros. MLlib's ALS optimizes different objectives: it either ignores missing cells
or converts counts to binary preferences. W and H are updated alternately by coordinate descent (Cichocki and Phan,
2009). Each step needs only sparse products and a rank by rank Gram matrix, so X is never densified.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bit_xor, desc, xxhash64

from scoreloom.operators.blocked_matrices import BlockedMatrix
from scoreloom.operators.least_squares import solve_non_negative
from scoreloom.operators.sparse_matrices import (
    BroadcastMatrix,
    Moments,
    MatrixStats,
    solve_row_factors,
    compute_gram_matrix,
)
from scoreloom.sources.stored import CheckpointStore, compute_digest

logger = logging.getLogger(__name__)

DEFAULT_ALPHA = 0.01
MAX_DEFAULT_SHRINKAGE = 10.0
INIT_NOISE = 0.3

Matrix = BroadcastMatrix | BlockedMatrix


@dataclass(frozen=True)
class NmfSettings:
    """Hyperparameters and execution settings for NMF.

    ``alpha=None`` defaults to 0.01, reduced on large matrices so that regularization cannot zero out the factors.
    Fitting stops when an iteration's relative improvement falls below ``tolerance``.

    H is broadcast if it fits in ``broadcast_bytes``; otherwise it is partitioned, like W, into blocks of up to
    ``block_bytes``. A task needs about three times that much memory. With checkpointing enabled, H is saved every
    ``iterations_per_checkpoint`` iterations.
    """

    rank: int = 128
    alpha: float | None = None
    max_iterations: int = 1_000
    tolerance: float = 1e-4
    seed: int = 1013
    broadcast_bytes: int = 16 << 20
    block_bytes: int = 128 << 20
    iterations_per_checkpoint: int = 25

    def __post_init__(self):
        if (
            min(
                self.rank,
                self.max_iterations,
                self.block_bytes,
                self.iterations_per_checkpoint,
            )
            < 1
        ):
            raise ValueError(
                "The rank, the size of blocks and the numbers of iterations must be positive."
            )
        if (self.alpha or 0) < 0:
            raise ValueError("alpha must not be negative.")


@dataclass(frozen=True)
class Problem:
    """Matrix statistics and regularization strength for a factorization."""

    n_rows: int
    n_columns: int
    n_cells: int
    sum_squares: int
    alpha: float

    @classmethod
    def of(cls, stats: MatrixStats, alpha: float | None) -> "Problem":
        if alpha is None:
            alpha = min(
                DEFAULT_ALPHA,
                MAX_DEFAULT_SHRINKAGE
                / math.sqrt(max(1, stats.n_rows * stats.n_columns)),
            )
        return cls(*stats, alpha)

    @property
    def row_penalty(self) -> float:
        return self.alpha * self.n_columns

    @property
    def column_penalty(self) -> float:
        return self.alpha * self.n_rows

    @property
    def shrinkage(self) -> float:
        """The amount regularization subtracts from each singular value. Components below this shrink to zero."""
        return math.sqrt(self.row_penalty * self.column_penalty)

    def objective(self, moments: Moments) -> float:
        row_gram, column_gram, cross_term = moments
        error = self.sum_squares - 2 * cross_term + np.sum(row_gram * column_gram)
        return (
            float(
                error
                + self.row_penalty * row_gram.trace()
                + self.column_penalty * column_gram.trace()
            )
            / 2
        )

    def better_columns(
        self, moments: Moments, products: np.ndarray, current: np.ndarray
    ) -> np.ndarray:
        """Solve for columns of H from their rows of X'W, after rescaling each component to minimize its penalty."""
        row_cost = self.n_columns * moments.row_gram.diagonal()
        column_cost = self.n_rows * moments.column_gram.diagonal()
        scale = (
            np.divide(
                row_cost,
                column_cost,
                out=np.ones(len(row_cost)),
                where=row_cost * column_cost > 0,
            )
            ** 0.25
        )
        gram = moments.row_gram / np.outer(scale, scale) + self.column_penalty * np.eye(
            len(scale)
        )
        return solve_non_negative(gram, products / scale, current * scale)


@dataclass(frozen=True)
class Factorization:
    """The result of a fit: W as ``rows`` (row_key, factors), H as ``columns`` (col_key, factors), and the objective J.

    ``converged`` is false if the fit reached the iteration limit while it was still improving.
    """

    rows: DataFrame
    columns: DataFrame
    problem: Problem
    objective: float
    iterations: int
    converged: bool


@contextmanager
def factorize(
    cells: DataFrame,
    n_columns: int,
    settings: NmfSettings,
    start: DataFrame | None = None,
    checkpoints: CheckpointStore | None = None,
    packed: DataFrame | None = None,
) -> Iterator[Factorization]:
    """Factorize the cells ``(row_key, col_key, n)``.

    Materialize the factors inside the ``with`` block, while the matrix is still cached.

    ``start`` provides column factors for a warm start. Otherwise each component is initialized from one of the
    largest-norm columns, plus noise to break symmetry between similar components. If the fit explains less than those
    columns do on their own, it is restarted from them without noise.

    W can be derived from H, so ``checkpoints`` only stores H. A fit with the same cells, start and settings resumes
    from the latest checkpoint and produces the same factors as an uninterrupted fit.

    ``packed`` optionally provides the same cells in blocks of complete rows, which avoids a shuffle.
    """
    with closing(_prepare_matrix(cells, n_columns, settings, packed)) as matrix:
        problem = Problem.of(matrix.shape, settings.alpha)
        checkpointer = _FitCheckpointer(
            checkpoints, problem, settings, [cells, start] if start else [cells]
        )
        top_columns = matrix.lengths.orderBy(desc("length"), "col_key").take(
            settings.rank
        )
        saved_factors, state = checkpointer.latest()
        matrix.start(
            saved_factors
            or start
            or _init_column_factors(
                matrix, problem, top_columns, INIT_NOISE, settings.seed
            )
        )
        objective, iterations, converged = _run_alternating_least_squares(
            matrix, problem, settings, state, checkpointer
        )

        active_columns = [
            column for column in top_columns if column.length > problem.shrinkage
        ]
        baseline_gain = sum(
            (column.length - problem.shrinkage) ** 2 for column in active_columns
        )
        if (
            not state.is_repeat
            and problem.sum_squares - 2 * objective
            < (1 - settings.tolerance) * baseline_gain
        ):
            matrix.start(
                _init_column_factors(
                    matrix, problem, active_columns, 0.0, settings.seed
                )
            )
            objective, iterations, converged = _run_alternating_least_squares(
                matrix, problem, settings, _FitState(True), checkpointer
            )
        if not converged:
            logger.warning(
                "The factorization was still improving after its %d iterations.",
                iterations,
            )
        yield Factorization(
            *matrix.factors(), problem, objective, iterations, converged
        )


def compute_top_singular_value(
    cells: DataFrame, n_columns: int, max_iterations: int = 1_000
) -> tuple[Problem, float]:
    """Compute the largest singular value by power iteration (an unregularized rank-1 fit from a positive vector)."""
    settings = NmfSettings(rank=1, tolerance=1e-7, max_iterations=max_iterations)
    with closing(_prepare_matrix(cells, n_columns, settings)) as matrix:
        problem = Problem.of(matrix.shape, alpha=0.0)
        matrix.start(matrix.lengths.selectExpr("col_key", "array(length) AS factors"))
        objective, _, converged = _run_alternating_least_squares(
            matrix, problem, settings
        )
    if not converged:
        raise RuntimeError(
            f"The top singular value did not settle within {max_iterations} iterations."
        )
    return problem, math.sqrt(problem.sum_squares - 2 * objective)


def fold_in(
    cells: DataFrame, column_factors: DataFrame, rank: int, penalty: float
) -> DataFrame:
    """Solve for the non-negative factors of each matrix row in ``cells``, holding ``column_factors`` fixed."""
    return solve_row_factors(
        cells,
        column_factors,
        compute_gram_matrix(column_factors, rank) + penalty * np.eye(rank),
    ).drop("overlap")


def _prepare_matrix(
    cells: DataFrame,
    n_columns: int,
    settings: NmfSettings,
    packed: DataFrame | None = None,
) -> Matrix:
    if n_columns * settings.rank * 8 <= settings.broadcast_bytes:
        return BroadcastMatrix(cells, n_columns, settings.rank, packed)
    return BlockedMatrix(cells, n_columns, settings.rank, settings.block_bytes)


def _init_column_factors(
    matrix: Matrix, problem: Problem, columns: list[Row], noise: float, seed: int
) -> DataFrame:
    """Initialize the column factors with one component for each of ``columns``, scaled to account for the penalty."""
    scale = math.sqrt(problem.n_columns / max(1, problem.n_rows))
    components = [
        (key, math.sqrt(scale * max(norm - problem.shrinkage, norm / 100)))
        for key, norm in columns
    ]
    components += [(-1, 0.0)] * (matrix.rank - len(columns))
    components_sql = ", ".join(
        f"({key}L AS key, {weight}D AS weight)" for key, weight in components
    )
    noise_sql = f"{noise / math.sqrt(max(1, problem.n_columns))}D * pmod(xxhash64({seed}, id, c.key), 1000000) / 1000000"
    factors_sql = f"transform(array({components_sql}), c -> c.weight * if(id = c.key, 1, {noise_sql}))"
    return matrix.lengths.sparkSession.range(problem.n_columns).selectExpr(
        "id AS col_key", f"{factors_sql} AS factors"
    )


class _FitState(NamedTuple):
    """Progress of a fit: whether it is a restart, the number of completed iterations, and the latest objective."""

    is_repeat: bool = False
    iterations: int = 0
    objective: float = math.inf


@dataclass
class _FitCheckpointer:
    """Save and load a fit's checkpoints, keyed by its settings and a content hash of its ``inputs``."""

    checkpoints: CheckpointStore | None
    problem: Problem
    settings: NmfSettings
    inputs: list[DataFrame]

    @cached_property
    def _identity(self) -> str:
        content_hashes = [
            table.agg(bit_xor(xxhash64("*"))).first()[0] for table in self.inputs
        ]
        return compute_digest(
            [asdict(self.problem), asdict(self.settings), content_hashes]
        )

    def latest(self) -> tuple[DataFrame | None, _FitState]:
        checkpoint = (
            self.checkpoints
            and self.checkpoints.exists()
            and self.checkpoints.load(self._identity)
        )
        if not checkpoint:
            return None, _FitState()
        column_factors, state = checkpoint
        logger.info(
            "Continuing after the %d iterations in %s.",
            state["iterations"],
            self.checkpoints.path,
        )
        return column_factors, _FitState(**state)

    def note(self, matrix: Matrix, state: _FitState) -> None:
        if (
            self.checkpoints
            and state.iterations % self.settings.iterations_per_checkpoint == 0
        ):
            self.checkpoints.save(
                self._identity, matrix.column_state(), state._asdict()
            )


def _run_alternating_least_squares(
    matrix: Matrix,
    problem: Problem,
    settings: NmfSettings,
    state: _FitState = _FitState(),
    checkpointer: _FitCheckpointer | None = None,
) -> tuple[float, int, bool]:
    """Alternately solve for W and H, ending with W. Return the objective, iteration count and convergence flag."""
    previous_objective = state.objective
    null_objective = problem.sum_squares / 2
    for iteration in range(state.iterations + 1, settings.max_iterations + 1):
        moments = matrix.solve_rows(problem.row_penalty)
        objective = problem.objective(moments)
        # Scale the tolerance by the smaller of the residual and explained parts, as either can be tiny next to the total.
        threshold = max(
            settings.tolerance * min(objective, null_objective - objective),
            1e-13 * null_objective,
        )
        converged = bool(previous_objective - objective <= threshold)
        if converged or iteration == settings.max_iterations:
            break
        matrix.update_columns(partial(problem.better_columns, moments))
        previous_objective = objective
        if checkpointer:
            checkpointer.note(matrix, _FitState(state.is_repeat, iteration, objective))
    return objective, iteration, converged
