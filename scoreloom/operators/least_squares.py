"""Non-negative least squares by coordinate descent, run inside matrix factorization tasks."""

import numpy as np

MAX_SWEEPS = 100_000
# A row has converged when a sweep's improvement is small relative to its fit, or in absolute terms (squared counts).
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-6

MIN_ROWS_PER_BLOCK = 1_024
VALUES_PER_BLOCK = 65_536
COMPONENTS_PER_BAND = 8


def solve_non_negative(
    gram: np.ndarray, targets: np.ndarray, start: np.ndarray | None = None
) -> np.ndarray:
    """Minimize x'Gx / 2 - b'x subject to x >= 0 for each row b of ``targets``, in cache-sized blocks of rows."""
    diag = gram.diagonal()
    inv_diag = np.divide(1.0, diag, out=np.zeros(len(gram)), where=diag > 0)[:, None]
    coupling = (gram - np.diag(diag)) * inv_diag
    solution = (
        np.zeros(targets.shape, order="F")
        if start is None
        else np.array(start, order="F")
    )
    for block in _make_slices(
        len(targets), max(MIN_ROWS_PER_BLOCK, VALUES_PER_BLOCK // len(gram))
    ):
        x = solution[block].T.copy()
        b = np.ascontiguousarray(targets[block].T * inv_diag)
        row_indices = np.arange(*block.indices(len(targets)))
        active = np.ones(len(row_indices), bool)
        for _ in range(MAX_SWEEPS):
            x_prev = x.copy()
            _coordinate_descent_sweep(x, b, coupling)
            improving = (
                diag @ np.square(x - x_prev)
                > RELATIVE_TOLERANCE * (diag @ np.square(x)) + ABSOLUTE_TOLERANCE
            )
            # Record each row when it first converges, so its result doesn't depend on the other rows in the block.
            converged = np.flatnonzero(active & ~improving)
            solution[row_indices[converged]] = x.take(converged, axis=1).T
            active &= improving
            if not active.any():
                break
            if active.mean() < 0.5:
                x = x.compress(active, axis=1)
                b = b.compress(active, axis=1)
                row_indices = row_indices[active]
                active = active[active]
        else:
            raise RuntimeError(
                f"The factors of {active.sum()} rows did not settle within {MAX_SWEEPS} sweeps."
            )
    return solution


def _coordinate_descent_sweep(
    x: np.ndarray, b: np.ndarray, coupling: np.ndarray
) -> None:
    """Optimize each component of ``x`` in place, using one matrix product per band for the out-of-band terms."""
    for band in _make_slices(len(x), COMPONENTS_PER_BAND):
        x_band = x[band]
        band_coupling = coupling[band, band]
        partial_residual = b[band] - coupling[band] @ x + band_coupling @ x_band
        for j in range(len(x_band)):
            np.maximum(
                partial_residual[j] - band_coupling[j] @ x_band, 0.0, out=x_band[j]
            )


def _make_slices(length: int, step: int) -> list[slice]:
    return [slice(start, start + step) for start in range(0, length, step)]
