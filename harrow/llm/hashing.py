"""Hashes of words, the same in every Python worker."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

#: Odd multipliers that mix the parts of a hash.
MIX = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64."""
    h = (h ^ (h >> np.uint64(32))) * MIX[0]
    h = (h ^ (h >> np.uint64(29))) * MIX[1]
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: Sequence[str | None], lower: bool = True) -> list[np.ndarray]:
    """A 64-bit hash of each word of each text, in order.

    Words are runs of characters other than ASCII white space; ``lower`` takes A-Z in lower
    case. None counts as empty.
    """
    split = [((t or "").encode().lower() if lower else (t or "").encode()).split() for t in texts]
    column = np.empty(sum(map(len, split)), object)
    column[:] = [w for ws in split for w in ws]
    if not column.size:
        return [np.empty(0, np.uint64)] * len(texts)
    codes, distinct = pd.factorize(column)
    hashes = pd.util.hash_array(distinct, categorize=False)[codes]
    return np.split(hashes, np.cumsum([len(ws) for ws in split])[:-1])


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring elements."""
    n = max(hashes.size - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = mixed(total + hashes[i : i + n] * MIX[2 + i % 60])
    return total
