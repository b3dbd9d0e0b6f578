"""Difference covers: few positions that any two alignments share.

Positions are chosen by their remainder modulo a period. For a difference cover, any two
positions i and j reach chosen positions by one common shift below the period. So a match
between two texts always holds a chosen position of both at the same place in the match.
"""

from __future__ import annotations

import numpy as np


class Cover:
    def __init__(self, period: int, remainders: tuple[int, ...]):
        self.period = period
        self.chosen = np.isin(np.arange(period), remainders)
        # shift[a, b]: the smallest s for which a + s and b + s are both chosen.
        self.shift = np.full((period, period), -1, dtype=np.int64)
        for s in reversed(range(period)):
            moved = np.roll(self.chosen, -s)
            self.shift[np.outer(moved, moved)] = s
        if (self.shift < 0).any():
            raise ValueError(f"{remainders} is no difference cover modulo {period}")

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return self.chosen[positions % self.period]


# Perfect difference sets: every difference modulo the period occurs exactly once.
WORD_COVER = Cover(7, (0, 1, 3))
BYTE_COVER = Cover(31, (0, 1, 3, 8, 12, 18))
