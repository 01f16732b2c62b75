"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``H - shift * I`` has eigenvalue 1 on the subspace of the
eigenvalues above the shift and -1 on the other, so it gives a projector on
each.  The matrix is split between the two subspaces until only single
eigenvalues, or equal ones, are left.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
SMALLEST = 1e-16  # singular values below this share of the largest count as zero


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix: dynamically weighted Halley steps, by QR."""
    size = len(matrix)
    x, low = matrix / (np.linalg.norm(matrix) or 1.0), SMALLEST
    while abs(low - 1) > 4 * EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
    return x


def _halves(matrix: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces, the larger eigenvalues first."""
    size, diagonal = len(matrix), np.diag(matrix)
    for shift in (np.median(diagonal), diagonal.mean(), *np.quantile(diagonal, [0.25, 0.75, 0.1, 0.9])):
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        # An eigenvalue at the shift belongs to neither side: try another one.
        if 0 < rank < size and np.abs(projector @ projector - projector).max() < 1e-9:
            basis = rng.standard_normal((size, size))
            for _ in range(3):
                upper = projector @ basis[:, :rank]
                lower = basis[:, rank:] - projector @ basis[:, rank:]
                basis, _ = np.linalg.qr(np.hstack([upper, lower]))
            return basis[:, :rank], basis[:, rank:]
    return None


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns."""
    rng, scale = np.random.default_rng(0), np.linalg.norm(matrix)
    parts, done = [np.eye(len(matrix))], []
    while parts:
        basis = parts.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        equal = np.linalg.norm(inner - np.diag(np.full(len(inner), np.trace(inner) / len(inner)))) <= len(matrix) * EPS * scale
        halves = None if len(inner) == 1 or equal else _halves(inner, rng)
        if halves is None:
            done.append(basis)
        else:
            parts += [basis @ half for half in halves]
    vectors = np.hstack(done)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
