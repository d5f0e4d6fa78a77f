"""Vectorised word splitting for batches of UTF-8 texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.ragged import RaggedArray


def byte_set(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for each byte that matches ``pattern`` and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([byte]), re.DOTALL) is not None
        for byte in range(256)
    )


def in_byte_set(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to a ``byte_set``."""
    return np.frombuffer(data.tobytes().translate(table), np.bool_)


NON_WHITESPACE = byte_set(rb"[^\x20\x09-\x0d]")
# Lower-case letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = byte_set(rb"[a-z0-9\x80-\xff]")
UTF8_LEAD_BYTES = byte_set(rb"[^\x80-\xbf]")


class Words(NamedTuple):
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words in ``range(offsets[t], offsets[t + 1])``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def numbered(self) -> tuple[RaggedArray, pa.Array]:
        """Dictionary-encode the words, returning each text's indices and the dictionary of distinct words."""
        bounds = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel(), [len(self.data)]]
        )
        gaps_and_words = RaggedArray(self.data, bounds).to_binary()
        encoded = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        return RaggedArray(encoded.indices.to_numpy(), self.offsets), encoded.dictionary


def find_words(texts: RaggedArray, word_bytes: bytes) -> Words:
    """Find the maximal runs of bytes in the ``byte_set`` ``word_bytes``. Runs never cross a text boundary."""
    is_word_byte = in_byte_set(texts.values, word_bytes)
    continues_word = np.zeros(len(is_word_byte) + 1, np.bool_)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))
