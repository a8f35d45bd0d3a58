"""Ragged arrays: variable-length rows stored in one numpy array, so a task can vectorise across documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> Ragged:
        return cls.of_lengths(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def joined(cls, arrays: Iterable[Ragged]) -> Ragged:
        """Concatenate the corresponding rows of all ``arrays``."""
        first, *rest = arrays
        return (
            cls.of_rows([np.concatenate(rows) for rows in zip(first, *rest)])
            if rest
            else first
        )

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> Ragged:
        return cls.of_lengths(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(
            self.offsets[:-1], self.lengths()
        )

    def with_values(self, values: np.ndarray) -> Ragged:
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> Ragged:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def padded(self, fill_value: int, before: int, after: int) -> Ragged:
        """Pad each row with ``before`` leading and ``after`` trailing copies of ``fill_value``."""
        indices = np.concatenate(
            [np.repeat(self.offsets[:-1], before), np.repeat(self.offsets[1:], after)]
        )
        return Ragged.of_lengths(
            np.insert(self.values, indices, fill_value), self.lengths() + before + after
        )

    def followed_by(self, other: Ragged) -> Ragged:
        """Concatenate each row with the corresponding row of ``other``."""
        indices = np.repeat(self.offsets[1:], other.lengths())
        return Ragged(
            np.insert(self.values, indices, other.values), self.offsets + other.offsets
        )

    def tally(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def sums(self) -> np.ndarray:
        """Sum each row using a 64-bit dtype."""
        dtype = np.float64 if self.values.dtype.kind == "f" else np.int64
        non_empty = self.lengths() > 0
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)
