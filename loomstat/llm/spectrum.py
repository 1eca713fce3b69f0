"""Leading eigenvalues of a symmetric matrix by slicing its spectrum.

The signs of the pivots in a factorisation L D Lᵀ of `matrix - shift` tell how many eigenvalues lie below
the shift (Sylvester's law of inertia).  Such counts close in on each wanted eigenvalue until it is alone
between two shifts, Rayleigh quotient iteration then converges to it cubically, and counts on both sides of
the result prove that it has the number it was sought for.
"""

from __future__ import annotations

import numpy as np

_PIVOT = (1 + 17 ** 0.5) / 8  # keeps the growth of a symmetric elimination small
_ROUNDING = np.finfo(np.float64).eps
_ITERATIONS = 12


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are smaller than `shift`."""
    a = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(a):
        size = 1
        if len(a) > 1:
            column = np.abs(a[1:, 0])
            other = int(column.argmax()) + 1
            high = column[other - 1]
            if abs(a[0, 0]) < _PIVOT * high:
                row = np.abs(a[other])
                row[other] = 0
                widest = row.max()
                if abs(a[0, 0]) * widest < _PIVOT * high ** 2:
                    size = 1 if abs(a[other, other]) >= _PIVOT * widest else 2
                    order = np.arange(len(a))
                    order[[size - 1, other]] = order[[other, size - 1]]
                    a = a[np.ix_(order, order)]
        if size == 2:
            below += 1  # such a pair of pivots has one sign each
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            pivot = a[0, 0]
            below += bool(pivot < 0)
            a = a[1:, 1:] - np.outer(a[1:, 0], a[0, 1:] / pivot) if pivot else a[1:, 1:]
    return below


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float
             ) -> tuple[float, np.ndarray]:
    """An eigenpair near `shift` that is orthogonal to the columns of `found`."""
    def fresh(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
        return vector / np.linalg.norm(vector)

    vector = fresh(np.random.default_rng(found.shape[1]).standard_normal(len(matrix)))
    value, best = shift, np.inf
    for step in range(_ITERATIONS):
        try:
            solved = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            solved = np.linalg.solve(matrix - (value + _ROUNDING * scale) * np.eye(len(matrix)), vector)
        vector = fresh(solved)
        if step:  # the first two steps keep to the wanted shift
            value = float(vector @ matrix @ vector)
        error = np.linalg.norm(matrix @ vector - float(vector @ matrix @ vector) * vector)
        if error >= best / 2 and best <= 1e3 * _ROUNDING * scale:
            break
        best = min(best, error)
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues above rounding error, falling, and their unit vectors (columns).

    The matrix must have no negative eigenvalues, as a covariance has none.  Eigenvalues that are equal
    to double precision share their space: any of its orthogonal bases is right.
    """
    size = len(matrix)
    scale = float(np.trace(matrix)) if size else 0.0
    values, vectors = [], np.zeros((size, 0))
    if not scale > 0:
        return np.array(values), vectors
    close = 4 * size * _ROUNDING * scale
    above = {close: size - count_below(matrix, close), scale * (1 + 1e-9): 0}

    def count_above(shift: float) -> int:
        if shift not in above:
            above[shift] = size - count_below(matrix, shift)
        return above[shift]

    for number in range(1, min(wanted, above[close]) + 1):
        low = max(s for s, n in above.items() if n >= number)
        high = min(s for s, n in above.items() if n < number)
        while True:
            if high - low <= close or (above[low] == number and above[high] == number - 1):
                value, vector = _iterate(matrix, (low + high) / 2, vectors, scale)
                if (low - close <= value <= high + close and count_above(value - close) >= number
                        and count_above(value + close) < number):
                    break
                if high - low <= close:
                    raise ArithmeticError(f"eigenvalue {number} could not be told from its neighbours")
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
