"""Direct solver for ownership shares in a cyclic component, where nodes own each other.

Iterative propagation takes thousands of iterations when little ownership leaves the component.
Instead, a single task solves the sparse system, using memory linear in the number of terms.
"""

from collections.abc import Callable

import numpy as np

_TOLERANCE = 1e-12
_RESIDUAL_TOLERANCE = 1e-15
_INITIAL_KRYLOV_DIM = 24
_MAX_BASIS_VALUES = 2**24

_LinearOperator = Callable[[np.ndarray], np.ndarray]


def solve_capped_shares(
    known_shares: np.ndarray,
    nodes: np.ndarray,
    parents: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the least fixed point of share = min(1, known share + weighted sum of parent shares).

    Returns the shares and a mask of the nodes reachable from a known share. Reachable nodes start
    at the cap; those that fall below it are uncapped and solved for, until no more fall below it.
    """

    def compute_inflow(shares: np.ndarray) -> np.ndarray:
        return np.bincount(nodes, weights * shares[parents], len(known_shares))

    reachable = known_shares > 0
    while (frontier := ~reachable & (compute_inflow(reachable) > 0)).any():
        reachable |= frontier
    shares, uncapped, is_solved = (
        reachable.astype(float),
        np.zeros(len(known_shares), bool),
        True,
    )
    while True:
        next_shares = np.minimum(known_shares + compute_inflow(shares), 1)
        if (below_cap := reachable & ~uncapped & (next_shares < 1 - _TOLERANCE)).any():
            shares, uncapped, is_solved = next_shares, uncapped | below_cap, False
        elif is_solved:
            return shares, reachable
        else:
            capped = reachable & ~uncapped
            rhs = (known_shares + compute_inflow(capped)) * uncapped
            shares = capped + _solve_fixed_point(
                lambda x: compute_inflow(x) * uncapped, rhs
            )
            is_solved = True


def _solve_fixed_point(matvec: _LinearOperator, rhs: np.ndarray) -> np.ndarray:
    """Solve x = rhs + matvec(x) by restarted GMRES, growing the Krylov subspace on each restart."""
    solution, krylov_dim = rhs, _INITIAL_KRYLOV_DIM
    max_krylov_dim = min(len(rhs), max(krylov_dim, _MAX_BASIS_VALUES // len(rhs)))
    previous_error = np.inf
    while True:
        residual = rhs + matvec(solution) - solution
        error = np.abs(residual).max()
        scale = solution.max()
        is_rounding_noise = previous_error <= error <= _TOLERANCE * scale
        if error <= _RESIDUAL_TOLERANCE * scale or is_rounding_noise:
            return solution
        krylov_dim = min(krylov_dim, max_krylov_dim)
        solution = solution + error * _krylov_step(matvec, residual / error, krylov_dim)
        # Fixed-point iterations always make progress, even when restarted GMRES would stagnate.
        for _ in range(krylov_dim):
            solution = rhs + matvec(solution)
        krylov_dim, previous_error = 2 * krylov_dim, error


def _krylov_step(
    matvec: _LinearOperator, residual: np.ndarray, krylov_dim: int
) -> np.ndarray:
    basis = np.zeros((krylov_dim + 1, len(residual)))
    hessenberg = np.zeros((krylov_dim + 1, krylov_dim))
    rhs = np.zeros(krylov_dim + 1)
    rhs[0] = np.linalg.norm(residual)
    basis[0] = residual / rhs[0]
    for dim in range(1, krylov_dim + 1):
        vector = basis[dim - 1] - matvec(basis[dim - 1])
        # Orthogonalize twice to correct rounding errors from the first pass.
        for _ in range(2):
            projections = basis[:dim] @ vector
            vector -= projections @ basis[:dim]
            hessenberg[:dim, dim - 1] += projections
        hessenberg[dim, dim - 1] = norm = np.linalg.norm(vector)
        if norm <= _TOLERANCE:
            break
        basis[dim] = vector / norm
    return np.linalg.lstsq(hessenberg[: dim + 1, :dim], rhs[: dim + 1])[0] @ basis[:dim]
