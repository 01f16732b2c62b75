"""Whether texts are a few edits apart.

Many pairs are compared at once by banded bit-parallel edit distance, character
by character.  For a few long pairs it is quicker to jump along equal stretches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

CELLS_AT_ONCE = 1 << 21
STEPS_PER_PAIR = 12  # character steps of the banded search that take as long as one pair by jumps


def _codes(texts: Sequence[str], width: int, filler: int) -> np.ndarray:
    """Code points, one row a text, filled up to ``width``."""
    table = np.full((len(texts), width), filler, np.uint32)
    for row, text in zip(table, texts, strict=True):
        row[: len(text)] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return table


def _within(left: Sequence[str], right: Sequence[str], limit: int) -> np.ndarray:
    """For each pair, a word of 2 * limit + 1 bits holds the reachable diagonals.

    Bit d + limit of ``reached[e]`` says that the characters read so far of the
    left text match, with at most e edits, as many plus d of the right one.
    """
    sizes = np.array([len(t) for t in left])
    ends = np.array([len(t) for t in right]) - sizes + limit
    width = int(sizes.max(initial=0))
    a = _codes(left, width, 0xFFFFFFFE)
    b = _codes(right, int((ends + sizes).max(initial=0)), 0xFFFFFFFF)
    b = np.pad(b, ((0, 0), (limit, max(0, width + limit - b.shape[1]))), constant_values=0xFFFFFFFF)
    equal = np.zeros((width, len(left)), np.uint16)
    for d in range(2 * limit + 1):
        equal |= (a == b[:, d : d + width]).T.astype(np.uint16) << d
    band = np.uint16((1 << (2 * limit + 1)) - 1)
    reached = [np.full(len(left), sum(1 << (limit + d) for d in range(e + 1)), np.uint16) for e in range(limit + 1)]
    for i in range(width):
        open_, before = i < sizes, None
        for e in range(limit + 1):
            now = reached[e] & equal[i]
            if before is not None:  # replace, delete from the left, insert from the right
                now |= before | (before >> 1) | (reached[e - 1] << 1)
            before = reached[e]
            reached[e] = np.where(open_, now & band, before)
    inside = (ends >= 0) & (ends <= 2 * limit)
    return inside & ((reached[limit] >> np.clip(ends, 0, 2 * limit).astype(np.uint16)) & 1).astype(bool)


def _equal_until(a: str, i: int, b: str, j: int) -> int:
    """The place in ``a`` up to which it equals ``b``, read from ``i`` and ``j``."""
    start, step, most = i, 16, min(len(a) - i, len(b) - j)
    while i - start < most and a[i : i + step] == b[j : j + step]:
        i, j, step = i + step, j + step, 2 * step
    while step and i - start < most:
        if i - start + step <= most and a[i : i + step] == b[j : j + step]:
            i, j = i + step, j + step
        step //= 2
    return min(i, start + most)


def _within_by_jumps(a: str, b: str, limit: int) -> bool:
    """Furthest places in ``a`` on each diagonal, for one more edit at a time."""
    reached = {0: _equal_until(a, 0, b, 0)}
    for _ in range(limit):
        if reached.get(len(b) - len(a)) == len(a):
            return True
        following = {}
        for d in range(min(reached) - 1, max(reached) + 2):
            i = max(reached.get(d, -2) + 1, reached.get(d - 1, -2), reached.get(d + 1, -2) + 1)
            i = min(i, len(a), len(b) - d)
            if i >= 0 and i + d >= 0:
                following[d] = _equal_until(a, i, b, i + d)
        reached = following
    return reached.get(len(b) - len(a)) == len(a)


def within_edits(left: Sequence[str], right: Sequence[str], limit: int) -> np.ndarray:
    """Whether each pair of texts is at most ``limit`` (up to 7) edits apart."""
    result = np.zeros(len(left), bool)
    order = np.argsort([len(t) for t in left], kind="stable")[::-1]  # alike in length, so little filling
    first = 0
    while first < len(order):
        some = order[first : first + max(1, CELLS_AT_ONCE // (len(left[order[first]]) + 1))]
        if len(some) * STEPS_PER_PAIR < len(left[some[0]]) * (limit + 1):
            result[some] = [_within_by_jumps(left[i], right[i], limit) for i in some]
        else:
            result[some] = _within([left[i] for i in some], [right[i] for i in some], limit)
        first += len(some)
    return result
