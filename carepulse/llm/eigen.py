"""Leading eigenvectors of a covariance matrix by spectrum slicing.

The signs of the pivots of a factorised ``matrix - shift`` tell how many
eigenvalues lie above the shift. Halving intervals by these counts isolates one
eigenvalue after the other; Rayleigh quotient iteration then converges to it in
a few steps, and the counts on both sides prove which number it has.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
BLOCK = 64
# Entries that grow by this factor during factorisation cost too many digits.
GROWTH = 1e7


def _positive_pivots(block: np.ndarray) -> tuple[int, float]:
    """Positive pivots of the LDLᵀ factors of a small matrix, and the largest entry met."""
    rest, positive, largest = block.copy(), 0, 0.0
    while len(rest):
        first = int(np.argmax(np.abs(np.diagonal(rest))))
        rest[[0, first]] = rest[[first, 0]]
        rest[:, [0, first]] = rest[:, [first, 0]]
        pivot = rest[0, 0]
        if pivot == 0:
            return positive, np.inf if rest.any() else largest
        positive += int(pivot > 0)
        rest = rest[1:, 1:] - np.outer(rest[1:, 0] / pivot, rest[0, 1:])
        largest = max(largest, np.abs(rest).max(initial=0))
    return positive, largest


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``.

    The factors are made block by block; a shift that meets a near singular
    leading block is moved up by a rounding error and tried again.
    """
    scale = np.abs(matrix).max() or 1.0
    step = len(matrix) * EPS * scale
    while True:
        rest, positive, largest = matrix - shift * np.eye(len(matrix)), 0, 0.0
        while len(rest) and largest <= GROWTH * scale:
            head, side = rest[:BLOCK, :BLOCK], rest[:BLOCK, BLOCK:]
            found, grown = _positive_pivots(head)
            positive, largest = positive + found, max(largest, grown)
            if not side.size or not np.isfinite(grown):
                break
            try:
                rest = rest[BLOCK:, BLOCK:] - side.T @ np.linalg.solve(head, side)
            except np.linalg.LinAlgError:
                largest = np.inf
                break
            largest = max(largest, np.abs(rest).max())
        if largest <= GROWTH * scale:
            return positive
        shift, step = shift + step, 2 * step


def _refine(matrix: np.ndarray, shift: float, known: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit vector near ``shift``, at right angles to the columns of ``known``."""
    size, close = len(matrix), len(matrix) * EPS * np.abs(matrix).max()

    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - known @ (known.T @ v)
            v = v / np.linalg.norm(v)
        return v

    vector, value = unit(np.random.default_rng(seed).standard_normal(size)), shift
    for turn in range(30):
        try:
            solved = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:
            solved = np.linalg.solve(matrix - (value + close) * np.eye(size), vector)
        vector = unit(solved)
        quotient = vector @ matrix @ vector
        if turn < 2:  # the first steps keep the shift, so they head for the nearest eigenvalue
            continue
        settled = abs(quotient - value) <= close
        value = quotient
        if settled and np.linalg.norm(matrix @ vector - value * vector) <= 8 * close:
            break
    return value, vector


def leading_eigenvectors(matrix: np.ndarray, most: int, least: float = 1e-11) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors as columns) of the ``most`` largest eigenvalues, falling.

    Eigenvalues below ``least`` times the trace are rounding noise and left
    out. Each vector's largest entry is positive. Equal eigenvalues get any
    vectors at right angles.
    """
    size, trace = len(matrix), float(np.trace(matrix))
    if not size or trace <= 0:
        return np.zeros(0), np.zeros((size, 0))
    width = size * EPS * trace
    counts = {trace * (1 + 1e-9): 0, least * trace: count_above(matrix, least * trace)}
    values, vectors = np.zeros(0), np.zeros((size, 0))
    while len(values) < min(most, counts[least * trace]):
        number = len(values)
        low = max(s for s, above in counts.items() if above > number)
        high = min(s for s, above in counts.items() if above <= number)
        middle = (low + high) / 2
        alone = counts[low] == number + 1 and counts[high] == number
        if alone or high - low <= 4 * width:
            value, vector = _refine(matrix, middle, vectors, number)
            if low - 4 * width <= value <= high + 4 * width:
                values = np.append(values, value)
                vectors = np.column_stack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
                continue
        if high - low <= width:
            raise ArithmeticError(f"eigenvalue {number + 1} near {middle} was not reached")
        counts[middle] = count_above(matrix, middle)
    return values, vectors
