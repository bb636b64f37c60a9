"""Dense NumPy reference implementation of the NMF objective, used to validate distributed fits."""

import math

import numpy as np


def default_alpha(x: np.ndarray) -> float:
    return min(0.01, 10 / math.sqrt(x.size))


def objective(x: np.ndarray, w: np.ndarray, h: np.ndarray, alpha: float) -> float:
    """Return the L2-regularized NMF loss. ``h`` has one row per column of ``x``."""
    m, n = x.shape
    return (
        np.sum((x - w @ h.T) ** 2) + alpha * n * np.sum(w**2) + alpha * m * np.sum(h**2)
    ) / 2


def solve_row_factors(
    x: np.ndarray, h: np.ndarray, penalty: float, w_init: np.ndarray
) -> np.ndarray:
    """Solve for non-negative row factors with ``h`` fixed, using accelerated projected gradient descent."""
    gram = h.T @ h + penalty * np.eye(h.shape[1])
    xh = x @ h
    w = w_init
    w_prev = w_init
    step_sizes = 1 / np.abs(gram).sum(axis=0)
    for i in range(500):
        lookahead = w + i / (i + 3) * (w - w_prev)
        w, w_prev = np.maximum(lookahead - (lookahead @ gram - xh) * step_sizes, 0), w
    return w


def penalized_explained_sum_squares(
    norms: np.ndarray, x: np.ndarray, rank: int
) -> float:
    """Return the sum of squares explained by the ``rank`` largest ``norms``, net of the regularization penalty."""
    return np.sum(
        np.maximum(np.sort(norms)[-rank:] - default_alpha(x) * math.sqrt(x.size), 0)
        ** 2
    )


def assert_good_fit(x: np.ndarray, w: np.ndarray, h: np.ndarray) -> None:
    """Assert that the fit is non-negative, at least as good as a baseline, and converged.

    The baseline fits only the largest-norm columns. Re-solving either factor must reduce the loss by less than 1%.
    """
    (m, n), alpha = x.shape, default_alpha(x)
    loss = objective(x, w, h, alpha)
    assert w.min() >= 0 and h.min() >= 0
    assert np.sum(x**2) - 2 * loss >= 0.999 * penalized_explained_sum_squares(
        np.linalg.norm(x, axis=0), x, w.shape[1]
    )
    assert objective(x, solve_row_factors(x, h, alpha * n, w), h, alpha) > 0.99 * loss
    assert objective(x, w, solve_row_factors(x.T, w, alpha * m, h), alpha) > 0.99 * loss
