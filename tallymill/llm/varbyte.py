"""Byte-aligned variable-length encoding with separate control bytes (Stream VByte; Lemire, Kurz and Rupp, 2018).

An integer takes one to four little-endian data bytes. One control byte stores ``length - 1`` for four integers, in
two bits each, least significant first. Every row is zero-padded to a whole number of control bytes, so that encoded
rows can be concatenated or split without decoding them.
"""

import numpy as np

from tallymill.llm.ragged import RaggedArray, lengths_to_offsets, read_unaligned

GROUP_SIZE = 4

# Lookup tables indexed by control byte: the byte lengths, offsets within the group and bit masks of its four integers.
_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_GROUP_LENGTHS = _LENGTHS.sum(axis=1)
_USED_BYTES = _MASKS.view(np.uint8) > 0


def control_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes for each row, given the number of integers per row in ``counts``."""
    return (counts.astype(np.int64) + GROUP_SIZE - 1) // GROUP_SIZE


def pack(rows: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Encode each row of unsigned 32-bit integers as control bytes and data bytes."""
    control_offsets = lengths_to_offsets(control_lengths(rows.lengths))
    padded = np.zeros(GROUP_SIZE * control_offsets[-1], "<u4")
    padded[_non_padding_mask(rows.lengths)] = rows.values
    codes = (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (
        codes[0::GROUP_SIZE]
        | codes[1::GROUP_SIZE] << 2
        | codes[2::GROUP_SIZE] << 4
        | codes[3::GROUP_SIZE] << 6
    )
    data = padded.view(np.uint8).compress(_USED_BYTES.take(control, axis=0).ravel())
    return RaggedArray(control, control_offsets), RaggedArray(
        data, lengths_to_offsets(_GROUP_LENGTHS[control])[control_offsets]
    )


def unpack(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> RaggedArray:
    """Decode concatenated control bytes and data bytes into rows of ``counts`` integers."""
    group_offsets = lengths_to_offsets(_GROUP_LENGTHS[control])
    if len(control) != control_lengths(counts).sum() or len(data) != group_offsets[-1]:
        raise ValueError("the control bytes do not fit the counts and the data")
    value_offsets = _STARTS.take(control, axis=0) + group_offsets[:-1, None]
    padded = (
        read_unaligned(data, "<u4")[value_offsets.ravel()]
        & _MASKS.take(control, axis=0).ravel()
    )
    return RaggedArray(padded[_non_padding_mask(counts)], lengths_to_offsets(counts))


def _non_padding_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask over the padded rows that is true for values and false for padding."""
    run_lengths = np.column_stack(
        [counts, GROUP_SIZE * control_lengths(counts) - counts]
    ).ravel()
    return np.repeat(np.tile([True, False], len(counts)), run_lengths)
