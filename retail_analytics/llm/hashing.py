"""Spreading numbers over 64 bits."""

from __future__ import annotations

import numpy as np

MIXERS = np.random.default_rng(11).integers(1 << 62, size=(64, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray, level: int) -> np.ndarray:
    """``values`` spread over all 64 bits, in another way for each ``level`` from 0 to 63."""
    values = values * MIXERS[level, 0]
    values ^= values >> np.uint64(32)
    values *= MIXERS[level, 1]
    values ^= values >> np.uint64(29)
    return values
