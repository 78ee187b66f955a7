"""Eigenvectors of symmetric matrices by spectral divide and conquer.

The orthogonal polar factor of a matrix shifted by s has eigenvalue 1 where the
matrix has eigenvalues above s, and -1 below.  It gives the projector on one of
the two subspaces.  The matrix is cut into its parts on both subspaces, and each
part is split in the same way until single components are left.  The polar
factor comes from the dynamically weighted Halley iteration (QDWH), which takes
at most some six steps of QR and multiplication, whatever the matrix.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Places for the cut, in units of the eigenvalues' standard deviation from their
# mean.  The next one is tried where an eigenvalue lies at the cut itself.
CUTS = (0.0, 0.13, -0.13, 0.29, -0.29, 0.47, -0.47, 0.71, -0.71)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix that is not singular."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    try:
        least = min(1.0, 1 / np.linalg.norm(np.linalg.inv(x)))
    except np.linalg.LinAlgError:
        least = EPS
    least = max(least, EPS)                      # no singular value of x is smaller
    for _ in range(20):
        before, square = x, least * least
        d = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        if np.linalg.norm(x - before) < 10 * EPS ** (1 / 3) and 1 - least < 10 * EPS:
            break
    return x


def _halves(part: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces that together span the whole."""
    size = len(part)
    mean = np.trace(part) / size
    spread = np.linalg.norm(part - mean * np.eye(size)) / np.sqrt(size)
    best = None
    for cut in CUTS:
        projector = (np.eye(size) + polar_factor(part - (mean + cut * spread) * np.eye(size))) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        start = np.random.default_rng(size).standard_normal((size, rank))
        basis, _ = np.linalg.qr(projector @ start)
        basis, _ = np.linalg.qr(projector @ basis, "complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(lower.T @ part @ upper)
        if best is None or left < best[0]:
            best = left, upper, lower
        if left <= 100 * EPS * size * scale:
            break
    if best is None:
        raise ArithmeticError("no cut splits the spectrum")
    return best[1], best[2]


def components_of(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from large to small, and unit eigenvectors as columns."""
    size = len(matrix)
    scale = np.linalg.norm(matrix)
    values, vectors = [], []
    open_parts = [np.eye(size)] if size else []
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ matrix @ basis
        part = (part + part.T) / 2
        mean = np.trace(part) / len(part)
        if len(part) == 1 or np.linalg.norm(part - mean * np.eye(len(part))) <= 10 * EPS * scale:
            values.extend(np.diag(part))
            vectors.append(basis)
        else:
            open_parts.extend(basis @ half for half in _halves(part, scale))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack([np.zeros((size, 0)), *vectors])[:, order]
