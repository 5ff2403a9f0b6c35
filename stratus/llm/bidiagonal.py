"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, quotient-difference sweeps with shifts
(dqds) find its squared singular values, and twisted factorisations give the vectors. All of
it works on products and quotients of the bidiagonal's entries, which keeps small singular
values accurate; the matrix is never multiplied by its transpose.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and upper diagonal of ``b`` and ``v``, with ``a = u b v.T`` for an orthogonal ``u``."""
    a, size = np.array(a, dtype=float), len(a)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        h = x.copy()
        h[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(h)
        return h / length if length else h

    for k in range(size):
        h = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(h, h @ a[k:, k:])
        if k + 2 < size:
            h = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ h, h)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One dqds step; also the intermediate ``d``. None if ``shift`` exceeds the smallest value."""
    new_q, new_e, steps = [], [], []
    d = q[0] - shift
    for k, ek in enumerate(e):
        if d < 0 or d + ek == 0:
            return None
        steps.append(d)
        new_q.append(d + ek)
        ratio = q[k + 1] / (d + ek)
        new_e.append(ek * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, [*steps, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, largest first."""
    found: list[float] = []
    largest = max(np.max(diagonal**2, initial=0.0), np.max(upper**2, initial=0.0))
    parts = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        if len(q) == 1:
            found.append(q[0] + shifted)
            continue
        # An entry this small separates the matrix without a visible change of any value.
        small = [k for k, ek in enumerate(e) if ek <= EPS**2 * (shifted + min(q[k], q[k + 1])) or ek <= EPS**3 * largest]
        if small:
            k = small[-1]
            parts += [(q[: k + 1], e[:k], shifted), (q[k + 1 :], e[k + 1 :], shifted)]
            continue
        q, e, d = _sweep(q, e, 0.0)
        # The smallest value lies between these two bounds; half way is tried first.
        low = 0.0 if min(d) == 0 else 1 / sum(1 / x for x in d) * (1 - 4 * len(q) * EPS)
        for shift in ((low + min(d)) / 2, low):
            if shift > 0 and (swept := _sweep(q, e, shift)):
                q, e, _ = swept
                shifted += shift
                break
        parts.append((q, e, shifted))
    return np.sort(found)[::-1]


def _twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, value: float):
    """Unit vectors ``z`` for which ``(b.T b - value) z`` is zero but for one entry, and that entry."""
    size, tiny = len(diagonal), 1e-150  # stands for a zero that is divided by
    q, ratio = diagonal**2, upper / diagonal[:-1]
    down, up = np.empty(size - 1), np.empty(size - 1)
    s, p = np.empty(size), np.empty(size)
    s[0] = -value
    for i in range(size - 1):
        pivot = (q[i] + s[i]) or tiny
        down[i] = q[i] * ratio[i] / pivot
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    p[-1] = (q[-1] - value) or tiny
    for i in range(size - 2, -1, -1):
        quotient = q[i] / ((q[i] * ratio[i] ** 2 + p[i + 1]) or tiny)
        up[i] = ratio[i] * quotient
        p[i] = (p[i + 1] * quotient - value) or tiny
    remainder = np.abs(s + p + value)
    for twist in np.argsort(remainder, kind="stable"):
        z = np.zeros(size)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -up[i] * z[i]
        length = np.linalg.norm(z)
        yield z / length, remainder[twist] / length


def leading_right_vectors(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix and, as rows, their
    right singular vectors. Values that are zero but for rounding are left out. Equal values
    get orthogonal vectors."""
    scale = np.max(np.abs(a), initial=0.0)
    if scale == 0:
        return np.empty(0), np.empty((0, len(a)))
    diagonal, upper, v = bidiagonalise(a / scale)
    values = squared_singular_values(diagonal, upper)
    values = values[values > values[0] * (len(a) * EPS) ** 2][:count]
    # The factorisations divide by the diagonal; this changes no value visibly.
    diagonal = np.where(np.abs(diagonal) < EPS**2, EPS**2, diagonal)
    vectors: list[np.ndarray] = []
    for value in values:
        best, error = None, np.inf
        for z, remainder in _twisted_vectors(diagonal, upper, value):
            for _ in range(2):
                for other in vectors:
                    z = z - (other @ z) * other
            length = np.linalg.norm(z)
            if length > EPS and remainder / length < error:
                best, error = z / length, remainder / length
            if error <= 100 * EPS * values[0]:
                break
        vectors.append(best)
    return values * scale**2, np.array(vectors) @ v.T
