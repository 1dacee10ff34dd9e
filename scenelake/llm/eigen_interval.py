"""Eigenvalues of a symmetric matrix within an interval, by contour integration.

A contour around the interval is summed up by quadrature.  Each point of it
solves the shifted matrix for a block of vectors, which together projects the
block onto the eigenvectors inside.  A Rayleigh-Ritz step then separates them,
and inertia counts tell how many eigenvalues there must be.
"""

from __future__ import annotations

import numpy as np

POINTS = 8
_ROUNDS = 40


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``: positive pivots of the shifted matrix."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(rest).max(), np.finfo(float).tiny)
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        one = int(diagonal.argmax())
        off = np.abs(np.tril(rest, -1))
        i, j = np.unravel_index(int(off.argmax()), off.shape)
        pivots = [one] if diagonal[one] >= 0.64 * off[i, j] else [i, j]  # keeps the rest from growing
        block = rest[np.ix_(pivots, pivots)]
        if len(pivots) == 1 and abs(block[0, 0]) <= tiny:
            return above  # all that is left is zero
        above += 1 if len(pivots) == 2 else int(block[0, 0] > 0)
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return above


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenvalues between ``low`` and ``high``, falling, and their unit vectors as columns."""
    size = len(matrix)
    width = min(size, expected + max(4, expected // 2))
    block = np.random.default_rng(5).standard_normal((size, width))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi / 2 * (nodes + 1)  # the upper half of the circle; the lower is its mirror image
    centre, radius = (low + high) / 2, (high - low) / 2
    best, stale = None, 0
    for _ in range(_ROUNDS):
        projected = np.zeros_like(block)
        for angle, weight in zip(angles, weights, strict=True):
            arm = radius * np.exp(1j * angle)
            projected += weight / 2 * (arm * np.linalg.solve((centre + arm) * np.eye(size) - matrix, block)).real
        basis, _ = np.linalg.qr(projected)
        small = basis.T @ matrix @ basis
        values, turned = np.linalg.eigh((small + small.T) / 2)
        block = basis @ turned
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        if len(inside) == expected:
            error = np.abs(matrix @ block[:, inside] - block[:, inside] * values[inside]).max()
            stale = 0 if best is None or error < best[0] / 2 else stale + 1
            if best is None or error < best[0]:
                best = (error, values[inside], block[:, inside])
            if stale == 3:  # as exact as the numbers allow
                break
    if best is None:
        raise ArithmeticError(f"the interval holds {expected} eigenvalues, but the projection found {len(inside)}")
    return best[1], best[2]


def _narrowed(matrix: np.ndarray, low: float, high: float, wanted: int) -> tuple[float, float]:
    """Move two bounds together while at least ``wanted`` eigenvalues lie above ``low`` and fewer above ``high``."""
    while high - low > 1e-3 * high:
        middle = (low * high) ** 0.5
        if count_above(matrix, middle) >= wanted:
            low = middle
        else:
            high = middle
    return low, high


def largest_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semi-definite matrix, falling, at least ``most`` of them or all that aren't zero.

    Bisection on inertia counts finds a narrow interval around them.  Equal
    eigenvalues lie on the same side of its ends, so all or none are returned.
    """
    scale = float(np.trace(matrix))
    if not len(matrix) or scale <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = matrix / scale
    zero = 64 * len(matrix) * np.finfo(float).eps
    wanted = min(most, count_above(matrix, zero))
    low, _ = _narrowed(matrix, zero, 1.0 + zero, wanted)
    _, high = _narrowed(matrix, low, 1.0 + zero, 1)
    values, vectors = eigenpairs_between(matrix, low, high, count_above(matrix, low))
    return values * scale, vectors
