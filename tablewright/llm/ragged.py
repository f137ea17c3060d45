"""Ragged arrays: variable-length sequences stored as a flat values array plus offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, sequence_indices: np.ndarray, n_sequences: int
    ) -> RaggedArray:
        """Build from each value's sequence index. The indices must be sorted in ascending order."""
        return cls(
            values, np.searchsorted(sequence_indices, np.arange(n_sequences + 1))
        )

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Build a zero-copy view of the data in a string or binary array that has no nulls."""
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array) -> RaggedArray:
        return cls.of_lengths(
            array.flatten().to_numpy(), array.value_lengths().to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the sequence index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts`` per sequence. ``amounts`` must have one element per value."""
        totals = np.zeros(
            len(self.offsets) - 1, float if amounts.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            amounts, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of sequences."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select sequences by index, in the given order. Indices may repeat."""
        lengths = self.lengths[indices]
        return RaggedArray.of_lengths(
            self.values[ranges(self.offsets[indices], lengths)], lengths
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_bytes(self, arrow_type: pa.DataType = pa.binary()) -> pa.Array:
        offsets_buffer = pa.py_buffer(
            (self.offsets * self.values.itemsize).astype(np.int32)
        )
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            arrow_type, len(self.offsets) - 1, [None, offsets_buffer, data_buffer]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start
