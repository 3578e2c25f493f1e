"""Difference covers: sparse positions at which any two long equal passages meet."""

from __future__ import annotations

import numpy as np

#: Perfect difference sets by period: every remainder is a difference of two members.
COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}


def period_for(length: int) -> int:
    """The longest period of at most two thirds of a passage, so that the anchored part stays telling."""
    fitting = [p for p in COVERS if p <= length * 2 // 3]
    return max(fitting, default=0)


def is_anchor(position_in_text: np.ndarray, period: int) -> np.ndarray:
    """Whether a position belongs to the cover; with period 0 every position does."""
    if not period:
        return np.ones(len(position_in_text), bool)
    chosen = np.zeros(period, bool)
    chosen[list(COVERS[period])] = True
    return chosen[position_in_text % period]
