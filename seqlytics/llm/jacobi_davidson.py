"""Matrix-free Jacobi-Davidson solver for a covariance's leading eigenpairs (Sleijpen and van der Vorst, 1996).

Each matrix product is a full pass over the data and costs about the same for one column as for many. The solver
therefore corrects a whole block of Ritz vectors at once, with the inner solves for all columns sharing each pass.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatVec = Callable[[np.ndarray], np.ndarray]

# Convergence tolerance: a residual this small, relative to the scale of a matrix product, is at double precision.
PRECISION = 64 * np.finfo(float).eps

# Eigenvalues below this fraction of the largest one are treated as rounding noise.
NEGLIGIBLE_MAGNITUDE = 1e-20

_MAX_ITERATIONS = 200


class SolverSettings(NamedTuple):
    """Solver options. Each block has ``guards`` extra vectors, and each correction takes ``inner_steps`` of MINRES.

    The subspace is restarted with its leading half when it would exceed ``max_blocks`` blocks.
    """

    guards: int = 12
    inner_steps: int = 3
    max_blocks: int = 8
    seed: int = 0


class Eigenpairs(NamedTuple):
    """Descending ``values``, unit ``vectors`` as columns, and each pair's residual norm at the time it was locked."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def _column_norms(columns: np.ndarray) -> np.ndarray:
    return np.linalg.norm(columns, axis=0)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the denominator is 0, as when a column's recurrence has terminated."""
    return numerator / np.where(denominator > 0, denominator, np.inf)


def _project_out(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Project the columns onto the orthogonal complement of an orthonormal basis."""
    return columns - basis @ (basis.T @ columns)


def minres(matvec: MatVec, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Run ``steps`` MINRES iterations (Paige and Saunders, 1975), with a separate symmetric matrix per column."""
    residual_norm = _column_norms(rhs)
    lanczos = _safe_divide(rhs, residual_norm)
    beta = 0
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    cosine, prev_cosine, sine, prev_sine = 1, 1, 0, 0
    for _ in range(steps):
        next_lanczos = matvec(lanczos) - beta * prev_lanczos
        alpha = np.vecdot(lanczos, next_lanczos, axis=0)
        next_lanczos -= alpha * lanczos
        next_beta = _column_norms(next_lanczos)

        # Apply the last two Givens rotations to the new tridiagonal column, then zero its subdiagonal with a third.
        epsilon = prev_sine * beta
        delta = sine * alpha + prev_cosine * cosine * beta
        pivot = cosine * alpha - prev_cosine * sine * beta
        gamma = np.hypot(pivot, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(pivot, gamma)
        sine = _safe_divide(next_beta, gamma)

        direction, prev_direction = (
            _safe_divide(lanczos - delta * direction - epsilon * prev_direction, gamma),
            direction,
        )
        solution = solution + cosine * residual_norm * direction
        residual_norm = -sine * residual_norm
        lanczos, prev_lanczos, beta = (
            _safe_divide(next_lanczos, next_beta),
            lanczos,
            next_beta,
        )
    return solution


def _solve_corrections(
    matvec: MatVec,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual`` per column, where P projects out ``deflation_basis``."""

    def projected_matvec(columns: np.ndarray) -> np.ndarray:
        columns = _project_out(deflation_basis, columns)
        return _project_out(deflation_basis, matvec(columns) - shifts * columns)

    return minres(projected_matvec, -_project_out(deflation_basis, residuals), steps)


def _orthonormalize_against(basis: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Orthonormalize the candidates against an orthonormal basis, dropping linearly dependent directions."""
    for _ in range(2):
        projected = _project_out(
            basis, _safe_divide(candidates, _column_norms(candidates))
        )
        directions, singular_values, _ = np.linalg.svd(projected, full_matrices=False)
        candidates = directions[:, singular_values > 1e-8]
    return candidates


def leading_eigenpairs(
    matvec: MatVec, dim: int, k: int, settings: SolverSettings = SolverSettings()
) -> Eigenpairs:
    """Return the ``k`` leading eigenpairs of a positive semi-definite matrix, or fewer if its rank is lower.

    Each iteration recomputes the product for the whole subspace, so residuals are measured rather than extrapolated.
    A pair is locked once its residual reaches double precision, and the search continues orthogonally to it.
    """
    block_size = min(dim, k + settings.guards)
    locked = np.zeros((dim, 0))
    values = []
    residual_norms = []
    basis = np.random.default_rng(settings.seed).standard_normal((dim, block_size))
    for _ in range(_MAX_ITERATIONS):
        if len(values) == min(k, dim):
            break
        basis = np.linalg.qr(np.hstack([locked, basis])).Q[:, len(values) :]
        products = _project_out(locked, matvec(basis))
        ritz_values, rotation = (
            part[..., ::-1] for part in np.linalg.eigh(basis.T @ products)
        )
        max_eigenvalue = values[0] if values else ritz_values[0]
        if ritz_values[0] <= NEGLIGIBLE_MAGNITUDE * max_eigenvalue:
            break
        basis = basis @ rotation
        residuals = products @ rotation - basis * ritz_values

        # A Ritz value far below the subspace's largest is accurate only after the largest has been deflated.
        tolerance = PRECISION * np.sqrt(max_eigenvalue) * np.sqrt(np.abs(ritz_values))
        converged = (_column_norms(residuals) <= tolerance) & (
            ritz_values > 1e-4 * ritz_values[0]
        )
        n_lock = min(int(np.cumprod(converged).sum()), k - len(values))
        locked = np.hstack([locked, basis[:, :n_lock]])
        values = [*values, *ritz_values[:n_lock]]
        residual_norms = [*residual_norms, *_column_norms(residuals[:, :n_lock])]
        basis, shifts, residuals = (
            basis[:, n_lock:],
            ritz_values[n_lock:][:block_size],
            residuals[:, n_lock:][:, :block_size],
        )

        if basis.shape[1] + block_size > settings.max_blocks * block_size:
            basis = basis[:, : max(block_size, basis.shape[1] // 2)]
        full_basis = np.hstack([locked, basis])
        if len(values) < k and full_basis.shape[1] < dim:
            deflation_basis = full_basis[:, : len(values) + block_size]
            corrections = _solve_corrections(
                matvec, deflation_basis, shifts, residuals, settings.inner_steps
            )
            basis = np.hstack([basis, _orthonormalize_against(full_basis, corrections)])
    else:
        raise RuntimeError(
            f"the eigenvectors did not reach double precision within {_MAX_ITERATIONS} rounds"
        )
    order = np.argsort(values, kind="stable")[::-1]
    return Eigenpairs(
        np.array(values)[order], locked[:, order], np.array(residual_norms)[order]
    )
