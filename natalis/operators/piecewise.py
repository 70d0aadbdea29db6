"""Best cut of a short series into straight pieces."""

from __future__ import annotations

import numpy as np


def fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Least-squares values at both ends and the sum of squared errors."""
    dx, dy = x - x.mean(), y - y.mean()
    slope = dx @ dy / (dx @ dx) if len(x) > 1 else 0.0
    rest = dy - slope * dx
    return float(y.mean() + slope * dx[0]), float(y.mean() + slope * dx[-1]), float(rest @ rest)


def straight_pieces(x: np.ndarray, y: np.ndarray, shortest: int = 10, penalty: float = 3.0) -> list[tuple[int, int]]:
    """First and last index of the pieces with the least ``n ln(E/n + 1e-12) + penalty m ln(n)``.

    ``E`` is the squared error of all ``m`` lines.  Pieces have ``shortest``
    points or more, unless the series is too short to be cut.  Ties go to fewer
    pieces, then to earlier cuts.
    """
    n = len(x)
    if n < 2 * shortest:
        return [(0, n - 1)] if n else []
    # Errors below rounding noise count as none, so that they decide no tie.
    error = {(i, j): round(fit_line(x[i:j], y[i:j])[2], 18)
             for i in range(n) for j in range(i + shortest, n + 1)}
    # Least error of the points from i on, in m pieces, and the end of the first.
    best = {(1, i): (error[i, n], n) for i in range(n - shortest + 1)}
    for m in range(2, n // shortest + 1):
        for i in range(n - m * shortest + 1):
            best[m, i] = min((error[i, j] + best[m - 1, j][0], j)
                             for j in range(i + shortest, n - (m - 1) * shortest + 1))
    cost = {m: n * np.log(best[m, 0][0] / n + 1e-12) + penalty * m * np.log(n) for m in range(1, n // shortest + 1)}
    m, i, pieces = min(cost, key=lambda m: (cost[m], m)), 0, []
    while m:
        end = best[m, i][1]
        pieces.append((i, end - 1))
        m, i = m - 1, end
    return pieces
