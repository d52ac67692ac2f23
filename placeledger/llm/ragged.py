"""Ragged arrays: variable-length rows in one flat array, to vectorize across documents."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


class Ragged:
    """A ragged array whose row `i` is `values[offsets[i] : offsets[i + 1]]`. Offsets start at 0."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        """Build a ragged array from one or more row arrays."""
        return cls.of_lengths(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Create a view of an Arrow list array, which must not contain nulls."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def to_arrow(self, values: pa.Array | np.ndarray | None = None) -> pa.ListArray:
        """Convert to an Arrow list array, optionally using other `values` with the same offsets."""
        return pa.ListArray.from_arrays(
            self.offsets, self.values if values is None else values
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(self.offsets[-1]) - self.spread(self.offsets[:-1])

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each `per_row` entry once for every value in its row."""
        return np.repeat(per_row, self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given `values`."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged.of_lengths(self.values[mask], self.sums(mask))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        positions = self.positions(row_indices)
        return positions.holding(self.values[positions.values])

    def positions(self, row_indices: np.ndarray) -> "Ragged":
        """Return the flat-array indices of the values in each of the given rows."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        return Ragged(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the row-wise sums of an array aligned with `self.values`."""
        return self.reduce(np.add, values)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Apply a row-wise reduction to an array aligned with `self.values`. Empty rows yield 0."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order and their counts within the row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = np.ones(len(sorted_rows.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        distinct = Ragged(
            sorted_rows.values[starts[:-1]], np.searchsorted(starts, self.offsets)
        )
        return distinct, np.diff(starts)


def chunk_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous chunks, each weighing under `limit` excluding its last item."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    boundaries = np.flatnonzero(np.diff(prefix_sums // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(weights)])
    ]
