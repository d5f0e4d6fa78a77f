"""Ragged arrays backed by a flat NumPy array, exchanged with Arrow without creating a Python object per value."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: type = np.uint8) -> Self:
        """Build from an Arrow string or binary array, viewing its bytes as ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array, fill_value: int = -1) -> Self:
        """Build from numeric Arrow lists. Null lists become empty rows, and null elements become ``fill_value``."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(
            array.flatten().fill_null(fill_value).to_numpy(),
            lengths_to_offsets(lengths),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:-1])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def spell(self, lookup: pa.Array, dtype: type = np.uint8) -> Self:
        """Map each value ``v`` to the bytes ``lookup[v]``, and view each row's concatenated bytes as ``dtype``."""
        parts = RaggedArray.of_bytes(lookup.take(self.values), dtype)
        return RaggedArray(parts.values, parts.offsets[self.offsets])


def read_unaligned(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a ``dtype`` value at every byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))
