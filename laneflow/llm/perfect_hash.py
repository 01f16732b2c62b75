"""Minimal perfect hashing of 64-bit keys with numpy.

Keys are placed level by level: a level has two cells for each remaining key,
and a key that has a cell to itself stays there; the others go on to the next
level.  A key's slot is the number of taken cells before its own, so n keys get
the slots 0 to n-1, with under four bits a key.
"""

from __future__ import annotations

import numpy as np

MAX_LEVELS = 100


def mix(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit integers; each seed gives another one."""
    x = np.asarray(keys).astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys, level) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level sizes and the taken cells of all levels, for distinct keys."""
    sizes, taken = [], []
    while len(keys):
        if len(sizes) == MAX_LEVELS:
            raise ValueError(f"{len(keys)} keys are not distinct")
        size = 2 * len(keys)
        cells = _cells(keys, len(sizes), size)
        alone = np.bincount(cells, minlength=size) == 1
        keys = keys[~alone[cells]]
        sizes.append(size)
        taken.append(alone)
    return np.array(sizes, np.int64), np.concatenate(taken) if taken else np.zeros(0, bool)


def slots(keys: np.ndarray, sizes: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Each key's slot; -1 for keys that find no cell.

    A key that was not in the set may get some slot: compare fingerprints.
    """
    found = np.full(len(keys), -1, np.int64)
    before, rank = 0, np.cumsum(taken)
    for level, size in enumerate(sizes):
        open_ = np.flatnonzero(found < 0)
        cells = before + _cells(keys[open_], level, int(size))
        hit = taken[cells]
        found[open_[hit]] = rank[cells[hit]] - 1
        before += size
    return found
