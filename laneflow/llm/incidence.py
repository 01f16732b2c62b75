"""Sparse 0/1 matrices in compressed rows, and their product row by row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Incidence(NamedTuple):
    """Which columns each row touches: ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> Incidence:
        """Row i touches the next ``lengths[i]`` columns."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return cls(starts, np.arange(starts[-1]))

    def transposed(self, n_columns: int) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        lengths = np.bincount(self.columns, minlength=n_columns)
        return Incidence(np.concatenate([[0], np.cumsum(lengths)]), self.rows()[order])

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def expand(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of the given rows, and how many each row has."""
    lengths = starts[rows + 1] - starts[rows]
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts[rows] - offsets, lengths), lengths


def product(left: Incidence, right: Incidence, n_columns: int) -> Incidence:
    """Entries of ``left @ right`` by Gustavson's algorithm, in order.

    Row i of the product joins the rows of ``right`` that row i of ``left``
    names.
    """
    places, lengths = expand(right.starts, left.columns)
    cells = np.repeat(left.rows(), lengths) * n_columns + right.columns[places]
    if len(cells) and (np.diff(cells) < 0).any():
        cells.sort()
    cells = cells[np.diff(cells, prepend=-1) != 0]
    rows = cells // max(n_columns, 1)
    starts = np.searchsorted(rows, np.arange(len(left.starts)))
    return Incidence(starts, cells - rows * n_columns)
