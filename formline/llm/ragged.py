"""Ragged numeric arrays backed by one flat buffer, for vectorized batch processing and compact shuffles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def stacked(cls, parts: list["Ragged"]) -> "Ragged":
        """Concatenate the rows of all parts in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls.from_lengths(
            np.concatenate([part.values for part in parts]), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self, row_slice: slice) -> "Ragged":
        """Return a contiguous slice of rows."""
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and new values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, table: "Ragged") -> "Ragged":
        """Treat each value as a row index into ``table`` and replace it with that row's values."""
        starts = table.offsets[self.values]
        lengths = table.offsets[1:][self.values] - starts
        expanded_offsets = np.concatenate([[0], np.cumsum(lengths)])
        gather_indices = np.repeat(starts - expanded_offsets[:-1], lengths)
        gather_indices += np.arange(len(gather_indices))
        return Ragged(table.values[gather_indices], expanded_offsets[self.offsets])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0, 1, ... ``length - 1`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct keys in ascending order, each paired with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts)[1:], strict=True)


def to_ragged_bytes(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert a string or binary column to a ragged byte array. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_varints(rows: Ragged) -> pa.Array:
    """Varint-encode each row of unsigned integers as one binary value: 7 bits per byte plus a high continuation bit."""
    remaining = rows.values.astype(np.uint64)
    max_bytes = max(1, -(-int(remaining.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(remaining), max_bytes), np.uint8)
    sizes = np.ones(len(remaining), np.uint8)
    for byte_index in range(max_bytes):
        low_bits = remaining.astype(np.uint8) & 0x7F
        remaining >>= 7
        continuation = (remaining != 0).view(np.uint8)
        encoded[:, byte_index] = low_bits | continuation << 7
        sizes += continuation
    packed = Ragged.from_lengths(
        encoded[np.arange(max_bytes, dtype=np.uint8) < sizes[:, None]], sizes
    )
    return Ragged(packed.values, packed.offsets[rows.offsets]).to_bytes()


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Decode the output of ``pack_varints`` into rows of unsigned 64-bit integers."""
    packed = to_ragged_bytes(column)
    end_indices = np.flatnonzero(packed.values < 0x80)
    sizes = np.diff(end_indices, prepend=-1).astype(np.uint8)
    values = packed.values[end_indices].astype(np.uint64)
    for offset in range(1, int(sizes.max(initial=0))):
        pending = (
            slice(None) if sizes.min() > offset else np.flatnonzero(sizes > offset)
        )
        values[pending] = (
            values[pending] << 7 | packed.values[end_indices[pending] - offset] & 0x7F
        )
    return Ragged(values, np.searchsorted(end_indices, packed.offsets))
