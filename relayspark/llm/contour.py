"""Eigenpairs of a symmetric matrix by contour integration, one interval at a time.

The resolvent integrated around an interval projects onto the eigenvectors whose
eigenvalues lie inside.  A quadrature of complex shifted solves applies that
projection to a block of vectors, Rayleigh-Ritz extracts eigenpairs from the result, and
both repeat until the residuals vanish.  Sylvester's law of inertia counts the
eigenvalues below a shift, so every interval knows how many pairs it must find.
"""

from __future__ import annotations

import numpy as np

# Quadrature points on the upper half of the circle, eigenvalues aimed at per interval, rounds at most.
POINTS = 8
PER_INTERVAL = 8
ROUNDS = 40


def count_below(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of ``matrix`` below ``shift``: the negative pivots of an LDL' factorisation."""
    left = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * max(np.abs(matrix).max(), abs(shift), np.finfo(float).tiny)
    negative = 0
    while len(left):
        # The largest diagonal entry is the pivot, or a block of two rows if it is small against the rest.
        k = np.argmax(np.abs(np.diag(left)))
        rest = np.delete(np.arange(len(left)), k)
        pivot = left[k, k]
        if len(rest) and abs(pivot) < 0.1 * np.abs(left).max():
            i, j = np.unravel_index(np.argmax(np.abs(np.triu(left, 1))), left.shape)
            block = left[np.ix_([i, j], [i, j])]
            negative += int(np.sum(np.linalg.eigvalsh(block) < 0))
            rest = np.delete(np.arange(len(left)), [i, j])
            side = left[np.ix_(rest, [i, j])]
            left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
            continue
        pivot = pivot if abs(pivot) > least else least
        negative += pivot < 0
        left = left[np.ix_(rest, rest)] - np.outer(left[rest, k], left[rest, k]) / pivot
    return negative


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside) from the top down until ``wanted`` eigenvalues are covered.

    An interval is halved while it holds more than PER_INTERVAL of them and is wider than rounding.
    """
    radius = np.abs(matrix).sum(1).max()
    reach = radius * 1.01 + np.finfo(float).tiny
    open_, found, covered = [(-reach, reach, 0, len(matrix))], [], 0
    while open_ and covered < wanted:
        low, high, below_low, below_high = open_.pop()
        inside = below_high - below_low
        if not inside:
            continue
        if inside > PER_INTERVAL and high - low > 1e-10 * reach:
            middle = (low + high) / 2
            below = count_below(matrix, middle)
            open_ += [(low, middle, below_low, below), (middle, high, below, below_high)]
            continue
        found.append((low, high, inside))
        covered += inside
    return found


def _pairs_inside(matrix, low, high, inside, scale):
    """The ``inside`` eigenpairs between ``low`` and ``high``."""
    size = len(matrix)
    block = min(size, 2 * inside + 4)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    centre, radius = (low + high) / 2, (high - low) / 2
    turn = np.exp(1j * np.pi / 2 * (1 - nodes))
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((size, block)))[0]
    for _ in range(ROUNDS):
        moved = np.zeros_like(basis)
        for point, weight in zip(turn, weights):
            solved = np.linalg.solve((centre + radius * point) * np.eye(size) - matrix, basis.astype(complex))
            moved += weight / 2 * (radius * point * solved).real
        basis = np.linalg.svd(moved, full_matrices=False)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        # The pairs inside, and if rounding put one just outside, the nearest to the middle.
        near = np.argsort(np.abs(values - centre))[:inside]
        left = np.linalg.norm(matrix @ basis[:, near] - basis[:, near] * values[near], axis=0).max()
        if left <= 1e-13 * scale:
            break
    margin = 1e-9 * scale
    if left > margin or np.any(values[near] < low - margin) or np.any(values[near] > high + margin):
        raise ArithmeticError(f"fewer than {inside} eigenvalues found between {low} and {high}")
    return values[near], basis[:, near]


def top_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    wanted = min(wanted, len(matrix))
    scale = np.abs(matrix).sum(1).max()
    if not scale:
        return np.zeros(wanted), np.eye(len(matrix))[:, :wanted]
    parts = [_pairs_inside(matrix, low, high, inside, scale) for low, high, inside in intervals(matrix, wanted)]
    values, vectors = np.concatenate([v for v, _ in parts]), np.hstack([v for _, v in parts])
    order = np.argsort(-values, kind="stable")[:wanted]
    # Eigenvectors of different intervals are orthogonal up to rounding; one pass removes the rest.
    vectors, upper = np.linalg.qr(vectors[:, order])
    vectors = vectors * np.sign(np.diag(upper))
    largest = np.abs(vectors).argmax(0)
    return values[order], vectors * np.sign(vectors[largest, np.arange(vectors.shape[1])])
