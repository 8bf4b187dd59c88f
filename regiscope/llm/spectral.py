"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has the eigenvalues +1 and -1, for eigenvalues above and below the shift,
so half of it plus the identity projects on the upper ones.  Bases of both invariant subspaces make the matrix
block diagonal, and each block is divided again until nothing outside its diagonal is left.  The polar
factor comes from the QR-based dynamically weighted Halley iteration (Nakatsukasa, Bai and Gygi, 2010).
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
SHIFTS = (0.0, 0.11, -0.13, 0.29, -0.31, 0.47, -0.53, 0.71, -0.73)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal factor of a symmetric matrix of full rank, in at most seven or so steps."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = EPS  # least singular value of x; a smaller one leaves the result short of orthogonal
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1)**2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        moved, x = np.linalg.norm(after - x), after
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        if moved < 10 * EPS * size or (1 - low < EPS and moved < EPS**0.5):
            break
    return x


def _halves(block: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift near the mean eigenvalue."""
    size = len(block)
    start = np.random.default_rng(size).standard_normal((size, size))
    for part in SHIFTS:
        shift = np.trace(block) / size + part * spread
        upper = (polar_factor(block - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(upper))
        if not 0 < rank < size or np.linalg.norm(upper @ upper - upper) > 1e-10 * size:
            continue  # the shift hit an eigenvalue or lies beyond them all
        basis = np.hstack([upper @ start[:, :rank], start[:, rank:] - upper @ start[:, rank:]])
        for _ in range(2):  # the second pass removes what a badly conditioned start left over
            q, _ = np.linalg.qr(basis)
            basis = np.hstack([upper @ q[:, :rank], q[:, rank:] - upper @ q[:, rank:]])
        q, _ = np.linalg.qr(basis)
        return q[:, :rank], q[:, rank:]
    return None


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors, as columns."""
    limit = EPS * np.linalg.norm(matrix)
    found, waiting = [], [np.eye(len(matrix))] if len(matrix) else []
    while waiting:
        basis = waiting.pop()
        block = basis.T @ matrix @ basis
        block = (block + block.T) / 2
        # Apart from its mean eigenvalue; nothing left means that any basis is one of eigenvectors.
        spread = np.linalg.norm(block - np.trace(block) / len(block) * np.eye(len(block))) / len(block)**0.5
        halves = _halves(block, spread) if len(block) > 1 and spread > limit else None
        if halves:
            waiting += [basis @ half for half in halves]
        else:
            found.append(basis)
    if not found:
        return np.zeros(0), np.zeros((0, 0))
    vectors = np.hstack(found)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
