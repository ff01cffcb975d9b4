"""Lasting changes in the level of a short series of counts."""

from __future__ import annotations

import numpy as np

# Score that a further stretch must gain.
STRETCH_COST = 15.0
TIE = 1e-9


def best_division(counts: np.ndarray, expected: np.ndarray, shortest: int = 12) -> list[int]:
    """Places at which the stretches of the best division begin, the first being 0.

    A stretch with Y counts where E were expected scores 2 Y ln(Y / E) less its cost, and has
    at least ``shortest`` places.  Of equally good divisions the one with the fewest stretches
    wins, then the one that changes earliest.
    """
    n = len(counts)
    y, e = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, expected))
    most = n // shortest
    # From each place on, the best score with a given number of stretches.
    best = np.full((most + 1, n + 1), -np.inf)
    best[0, n] = 0.0

    def scores(start: int) -> np.ndarray:
        """Scores of the stretches from ``start`` to every possible end."""
        total, normal = y[start + shortest :] - y[start], e[start + shortest :] - e[start]
        gain = np.zeros(len(total))
        seen = total > 0
        gain[seen] = 2 * total[seen] * np.log(total[seen] / normal[seen])
        return gain - STRETCH_COST

    for start in range(n - shortest, -1, -1):
        best[1:, start] = (scores(start) + best[:-1, start + shortest :]).max(axis=1)
    goal = best[:, 0].max() - TIE
    left = int(np.argmax(best[:, 0] >= goal))
    starts, gained = [0], 0.0
    while left > 1:
        start = starts[-1]
        own = scores(start)
        step = int(np.argmax(gained + own + best[left - 1, start + shortest :] >= goal))
        starts.append(start + shortest + step)
        gained += own[step]
        left -= 1
    return starts
