"""Singular values and right singular vectors of a small dense matrix by way of bidiagonal form.

Householder reflections make the matrix bidiagonal.  Quotient-difference steps
with a shift (dqds) find the squared singular values from the smallest up; they
never subtract but for the shift, so small values keep their relative accuracy.
A twisted factorisation at each value then gives its vector.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
#: Share of a squared value below which a squared off-diagonal entry counts as zero.
NEGLIGIBLE = (4 * EPS) ** 2
#: Times a vector is solved for; each time it turns further towards the right direction.
SOLUTIONS = 4


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection turns ``x`` onto the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper off-diagonal and right factor of a square matrix's bidiagonal form."""
    work, n = np.array(matrix, dtype=float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k < n - 2:
            v = _reflector(work[k, k + 1 :])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _lower_bound(q: list[float], e: list[float]) -> float:
    """Newton's step from 0 towards the smallest squared value, which it never passes."""
    d, inverse = q[0], 0.0
    for i, off in enumerate(e):
        if d == 0:
            return 0.0
        inverse += 1 / d
        d *= q[i + 1] / (d + off)
    return 1 / (inverse + 1 / d) if d > 0 else 0.0


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step, or None if the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        total = d + off
        new_q.append(total)
        ratio = q[i + 1] / total if total else 0.0
        new_e.append(off * ratio)
        d = (d * ratio if total else q[i + 1]) - shift
    return (*map(list, ([*new_q, d], new_e)),) if d >= 0 else None


def squared_values(diagonal: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, from the largest down."""
    found: list[float] = []
    waiting = [((diagonal**2).tolist(), (off**2).tolist(), 0.0)]
    while waiting:
        q, e, passed = waiting.pop()
        while q:
            if not e or e[-1] <= NEGLIGIBLE * (passed + q[-1]):
                found.append(passed + q.pop())
                del e[-1:]
                continue
            cut = next((i for i, x in enumerate(e) if x <= NEGLIGIBLE * (passed + min(q[i], q[i + 1]))), None)
            if cut is not None:
                waiting.append((q[: cut + 1], e[:cut], passed))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            shift = _lower_bound(q, e) * (1 - 8 * EPS * len(q))
            moved = _step(q, e, shift)
            if moved is None:  # only rounding can get here
                shift, moved = 0.0, _step(q, e, 0.0)
            q, e = moved
            passed += shift
    return np.array(sorted(found, reverse=True))


class Twisted:
    """Factorisation of B'B - value for a bidiagonal B, from both ends to where it is most nearly singular."""

    def __init__(self, diagonal: np.ndarray, off: np.ndarray, value: float):
        q, e, n = (diagonal**2).tolist(), (off**2).tolist(), len(diagonal)
        cross = (diagonal[:-1] * off).tolist()
        tiny = EPS**2 * max(value, max(q), 1e-300)
        down, up = [-value] * n, [q[-1] - value] * n
        self.lower, self.upper, self.pivots_down, self.pivots_up = [0.0] * n, [0.0] * n, [1.0] * n, [1.0] * n
        for i in range(n - 1):
            pivot = q[i] + down[i] or tiny
            self.pivots_down[i], self.lower[i] = pivot, cross[i] / pivot
            down[i + 1] = e[i] / pivot * down[i] - value
        for i in range(n - 2, -1, -1):
            pivot = e[i] + up[i + 1] or tiny
            self.pivots_up[i + 1], self.upper[i] = pivot, cross[i] / pivot
            up[i] = up[i + 1] * q[i] / pivot - value
        # The last pivot at each place; ``up`` counts the diagonal entry there, ``down`` doesn't.
        middle = [s + p + value for s, p in zip(down, up, strict=True)]
        self.at = int(np.argmin(np.abs(middle)))
        # A pivot much smaller than rounding errors would drown the other vectors of a repeated value.
        self.pivot = max(middle[self.at], EPS * value, tiny, key=abs)

    def solve(self, wanted: np.ndarray) -> np.ndarray:
        """The unit vector along the solution for a right-hand side."""
        x, n, at = wanted.tolist(), len(wanted), self.at
        for i in range(at):
            x[i + 1] -= self.lower[i] * x[i]
        for i in range(n - 2, at - 1, -1):
            x[i] -= self.upper[i] * x[i + 1]
        pivots = [*self.pivots_down[:at], self.pivot, *self.pivots_up[at + 1 :]]
        x = [v / p for v, p in zip(x, pivots, strict=True)]
        for i in range(at - 1, -1, -1):
            x[i] -= self.lower[i] * x[i + 1]
        for i in range(at, n - 1):
            x[i + 1] -= self.upper[i] * x[i]
        found = np.array(x)
        found /= np.abs(found).max()
        return found / np.linalg.norm(found)


def _vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as rows, of an unreduced bidiagonal matrix for its falling squared ``values``.

    Close values have nearly the same factorisation, so the vectors found before
    are taken out of each solution.
    """
    rows = np.zeros((len(values), len(diagonal)))
    draw = np.random.default_rng(0)
    for i, value in enumerate(values):
        twisted = Twisted(diagonal, off, value)
        vector = draw.standard_normal(len(diagonal))
        for _ in range(SOLUTIONS):
            vector = twisted.solve(vector)
            for _ in range(2):
                vector = vector - rows[:i].T @ (rows[:i] @ vector)
                vector /= np.linalg.norm(vector)
        rows[i] = vector
    return rows


def right_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values of a square matrix and their right vectors as rows.

    Values that are zero to working precision are left out.
    """
    diagonal, off, right = bidiagonalise(matrix)
    joined = off**2 > NEGLIGIBLE * np.minimum(diagonal[:-1] ** 2, diagonal[1:] ** 2)
    blocks = np.split(np.arange(len(diagonal)), np.flatnonzero(~joined) + 1)
    found = [(value, n) for n, block in enumerate(blocks) for value in squared_values(diagonal[block], off[block[:-1]])]
    found = sorted(found, key=lambda f: (-f[0], f[1]))[:most]
    least = found[0][0] * (len(diagonal) * EPS) ** 2 if found else 0.0
    found = [f for f in found if f[0] > least]
    vectors = np.zeros((len(found), len(diagonal)))
    for n, block in enumerate(blocks):
        mine = [i for i, f in enumerate(found) if f[1] == n]
        if mine:
            vectors[np.ix_(mine, block)] = _vectors(
                diagonal[block], off[block[:-1]], np.array([found[i][0] for i in mine])
            )
    return np.array([value for value, _ in found]), vectors @ right.T
