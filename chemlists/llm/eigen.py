"""Leading eigenvalues and eigenvectors of a small symmetric matrix.

Householder reflections turn the matrix into a tridiagonal one. Sturm counts say how many of its eigenvalues
lie below a number, so bisection finds each leading one by itself. Inverse iteration then gives
its vector; vectors of eigenvalues that lie close together are made orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Eigenvalues nearer than this share of the largest one are a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``q.T @ matrix @ q``, and the orthogonal ``q``."""
    a, n = np.array(matrix, float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are smaller than each number in ``at``."""
    least = _EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    below, pivot = np.zeros(len(at), int), np.ones(len(at))
    for d, e in zip(diagonal, np.append(0.0, off)):
        pivot = d - at - e * e / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, each bisected until its bounds are neighbouring numbers."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    rank = len(diagonal) - np.arange(count)  # so many eigenvalues are not above the one sought
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues in falling order, and their unit eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out. The largest entry of each vector is positive.
    """
    diagonal, off, q = tridiagonal(matrix)
    n = len(diagonal)
    values = leading_values(diagonal, off, min(count, n))
    values = values[values > n * _EPS * max(values.max(initial=0), 0)]
    full = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    start, vectors = np.random.default_rng(1), np.empty((n, 0))
    for k, value in enumerate(values):
        near = vectors[:, np.abs(values[:k] - value) <= CLUSTER * values[0]]
        # Equal eigenvalues get shifts that differ slightly; the shift also keeps the system solvable.
        shifted = full - (value + (1 + near.shape[1]) * 4 * _EPS * values[0]) * np.eye(n)
        v = start.standard_normal(n)
        for _ in range(4):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= near @ (near.T @ v)
        vectors = np.column_stack([vectors, v / np.linalg.norm(v)])
    vectors = q @ vectors
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]) if len(values) else vectors
