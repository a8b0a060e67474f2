"""Truncated SVD of a tall, distributed matrix X using Golub-Kahan-Lanczos bidiagonalisation.

Starting from a unit vector v, the algorithm alternates products with X and its transpose::

    alpha[j] u[j]     = X v[j]  - beta[j - 1] u[j - 1]
    beta[j]  v[j + 1] = X' u[j] - alpha[j] v[j]

This gives X V = U B, where B is a small bidiagonal matrix whose SVD yields that of X. Each new u
and v is fully reorthogonalised against the previous ones.

A vector u has one entry per row of X, so it is never collected to the driver. It is represented by
the short vector w with u = X w, and both products of an iteration are computed in one pass over the
rows. Because w would grow without bound if X were rank-deficient, X is augmented with a multiple of
the identity. This preserves the singular vectors and shifts every squared singular value by a known
amount.
"""

from collections.abc import Callable

import numpy as np

# Maps a vector w to (squared norm of u, X' u), where u = X w.
Products = Callable[[np.ndarray], tuple[float, np.ndarray]]

_TOLERANCE = 8 * np.finfo(float).eps


def leading_singular_pairs(
    products: Products, n_dims: int, squared_norm: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` squared singular values of X and their right singular vectors as rows.

    ``squared_norm`` is the squared Frobenius norm of X and must be positive. A single run finds
    only one vector per repeated singular value, so the algorithm restarts in the orthogonal
    complement until it finds no larger value.
    """
    damping = squared_norm / n_dims

    def compute_damped_products(w: np.ndarray) -> tuple[float, np.ndarray]:
        u_squared_norm, gram_product = products(w)
        return u_squared_norm + damping * (w @ w), gram_product + damping * w

    rng = np.random.default_rng(0)
    values = np.empty(0)
    vectors = np.empty((0, n_dims))
    while len(values) < n_dims:
        initial_vector = rng.normal(size=n_dims)
        n_required = max(k - len(values), 1)
        new_values, new_vectors = _bidiagonalise(
            compute_damped_products, initial_vector, vectors, n_required
        )
        is_complete = np.count_nonzero(values * (1 + _TOLERANCE) >= new_values[0]) >= k
        values = np.append(values, new_values)
        vectors = np.vstack([vectors, new_vectors])
        if is_complete:
            break
    top_indices = np.argsort(-values, kind="stable")[:k]
    return values[top_indices] ** 2 - damping, vectors[top_indices]


def _bidiagonalise(
    products: Products,
    initial_vector: np.ndarray,
    locked_vectors: np.ndarray,
    n_required: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all converged singular pairs orthogonal to ``locked_vectors``.

    Iteration stops once the leading ``n_required`` pairs have converged.
    """
    n_dims = len(initial_vector)
    max_steps = len(initial_vector) - len(locked_vectors)
    right_basis, left_coeffs, gram_products = np.zeros((3, max_steps, n_dims))
    alphas, betas = np.zeros((2, max_steps))
    v = _orthogonalise(initial_vector, locked_vectors)
    for j in range(max_steps):
        right_basis[j] = v / np.linalg.norm(v)
        w = right_basis[j] - betas[j - 1] * left_coeffs[j - 1]
        u_squared_norm, gram_product = products(w)
        projections = left_coeffs[:j] @ gram_product
        alphas[j] = np.sqrt(u_squared_norm - projections @ projections)
        left_coeffs[j] = (w - projections @ left_coeffs[:j]) / alphas[j]
        gram_products[j] = (gram_product - projections @ gram_products[:j]) / alphas[j]
        v = _orthogonalise(
            gram_products[j] - alphas[j] * right_basis[j],
            np.vstack([locked_vectors, right_basis[: j + 1]]),
        )
        betas[j] = np.linalg.norm(v) if j + 1 < max_steps else 0

        p, values, q = np.linalg.svd(np.diag(alphas[: j + 1]) + np.diag(betas[:j], 1))
        converged = betas[j] * np.abs(p[j]) <= _TOLERANCE * values[0]
        if converged[:n_required].all():
            break
    return values[converged], q[converged] @ right_basis[: j + 1]


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Apply Gram-Schmidt twice, making ``vector`` orthogonal to ``basis`` up to rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
