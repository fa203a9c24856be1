"""Singular values and right singular vectors of a small square matrix, by its bidiagonal form.

Householder reflections bring the matrix to an upper bidiagonal ``B``. The dqds
recurrence finds the squared singular values of ``B`` from its squared entries.
It never subtracts numbers of one sign but for the shift, so small values are as
accurate as large ones. A twisted factorisation of ``B'B - value * I``, pieced
together from a factorisation from the top and one from the bottom where they
meet best, then gives each vector in one sweep.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(float).eps)
#: Values closer than this, relative to the larger one, have vectors that must be made orthogonal.
_CLUSTER = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``B`` and the orthogonal ``V`` with ``matrix = U B V'``."""
    a = np.array(matrix, float)
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """Unit vector ``u`` for which ``x - 2 u (u'x)`` is zero below its first entry."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for k in range(n - 1):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        u = reflector(a[k, k + 1 :])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
        right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | float:
    """One dqds transform, or, if the shift was too large, a smaller one to try."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if d < 0:
            return shift / 4
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[-1]
        new_e.append(off * ratio)
        d = d * ratio - shift
    if d < 0:
        return max(0.0, shift + d)  # only the last pivot failed, so it says by how much
    return [*new_q, d], new_e


def _least_guess(q: list[float], e: list[float]) -> float:
    """The smaller eigenvalue of the last two rows of ``BB'``: close to the least one near the end."""
    above, off = q[-2] + e[-1], e[-1] * q[-1]
    half = (above - q[-1]) / 2
    larger = (above + q[-1]) / 2 + np.hypot(half, np.sqrt(off))
    return float(q[-2] * q[-1] / larger) if larger else 0.0


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first."""
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        if q[0] < q[-1]:
            q, e = q[::-1], e[::-1]  # the same values, with the small ones at the end
        while len(q) > 1:
            split = next((i for i, off in enumerate(e) if off <= _EPS**2 * (base + max(q[i], q[i + 1]))), None)
            if split is not None:
                blocks += [(q[: split + 1], e[:split], base), (q[split + 1 :], e[split + 1 :], base)]
                break
            shift = _least_guess(q, e)
            while isinstance(step := _step(q, e, shift), float):
                shift = step if step > _EPS * base else 0.0
            q, e = step
            base += shift
        else:
            found.append(base + q[0])
    return np.sort(found)[::-1]


class _Twisted:
    """``B'B - value * I`` of an unreduced block as ``N G N'``, with the twist where its pivot is smallest."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        n, q, e = len(diagonal), diagonal**2, upper**2
        tiny = _EPS**2 * max(q.max(), value)
        link = upper / diagonal[:-1]  # below the diagonal of L in B'B = L diag(q) L'
        down, up, low, high = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
        s = np.empty(n)
        s[0] = -value
        for i in range(n - 1):
            down[i] = s[i] + q[i] or tiny
            low[i] = link[i] * (q[i] / down[i])
            s[i + 1] = low[i] * link[i] * s[i] - value
        p = np.empty(n)
        p[-1] = q[-1] - value
        for i in range(n - 2, -1, -1):
            up[i + 1] = e[i] + p[i + 1] or tiny
            share = q[i] / up[i + 1]
            high[i] = link[i] * share
            p[i] = p[i + 1] * share - value
        pivots = s + p + value
        self.at = k = int(np.argmin(np.abs(pivots)))
        self.low, self.high = low, high
        self.pivots = np.concatenate((down[:k], [pivots[k]], up[k + 1 :]))
        # A smaller pivot is rounding, and would let one vector of a cluster drown the others.
        least = _EPS * max(q.max(), value)
        self.pivots = np.where(np.abs(self.pivots) < least, least, self.pivots)

    def _spread(self, z: np.ndarray) -> np.ndarray:
        """Solve ``N' x = z`` from the twist outwards."""
        for i in range(self.at - 1, -1, -1):
            z[i] -= self.low[i] * z[i + 1]
        for i in range(self.at, len(z) - 1):
            z[i + 1] -= self.high[i] * z[i]
        return z

    def vector(self) -> np.ndarray:
        z = np.zeros(len(self.pivots))
        z[self.at] = 1.0
        return self._spread(z)

    def solve(self, x: np.ndarray) -> np.ndarray:
        """Solve ``N G N' z = x``: inwards to the twist, then outwards."""
        z = x.copy()
        for i in range(self.at):
            z[i + 1] -= self.low[i] * z[i]
        for i in range(len(z) - 2, self.at - 1, -1):
            z[i] -= self.high[i] * z[i + 1]
        return self._spread(z / self.pivots)


def _block_vectors(diagonal: np.ndarray, upper: np.ndarray, most: int) -> list[tuple[float, np.ndarray]]:
    """The ``most`` largest squared values of a block without zeros, and their unit vectors."""
    found: list[tuple[float, np.ndarray]] = []
    for value in squared_singular_values(diagonal, upper)[:most].tolist():
        twisted = _Twisted(diagonal, upper, value)
        near = [v for other, v in found if other - value <= _CLUSTER * other]
        z = twisted.vector()
        z /= np.linalg.norm(z)
        for turn in range(3 if near else 0):
            for v in near * 2:
                z = z - v * (v @ z)
            if np.linalg.norm(z) < 1e-6:  # the vector of a neighbour again: start anew from a fixed one
                z = np.cos(np.arange(len(z)) * (turn + 1.7))
            z = twisted.solve(z / np.linalg.norm(z))
            z /= np.linalg.norm(z)
        for v in near * 2:
            z = z - v * (v @ z)
        found.append((value, z / np.linalg.norm(z)))
    return found


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values of a square matrix, and their right vectors as columns."""
    diagonal, upper, right = bidiagonalise(matrix)
    n, largest = len(matrix), max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not largest:
        return np.zeros(min(most, n)), np.eye(n)[:, :most]
    # What is below double precision next to the largest entry: not quite zero on the diagonal, zero above it.
    diagonal, upper = diagonal / largest, upper / largest
    diagonal = np.where(np.abs(diagonal) < _EPS, _EPS, diagonal)
    ends = [0, *(np.flatnonzero(np.abs(upper) < _EPS) + 1).tolist(), n]
    pairs = []
    for start, end in zip(ends, ends[1:]):
        for value, z in _block_vectors(diagonal[start:end], upper[start : end - 1], most):
            pairs.append((value, right[:, start:end] @ z))
    pairs = sorted(pairs, key=lambda pair: -pair[0])[:most]
    return np.array([v for v, _ in pairs]) * largest**2, np.column_stack([z for _, z in pairs])
