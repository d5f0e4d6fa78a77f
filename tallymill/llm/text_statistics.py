"""Text statistics used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallymill.llm.chunks import apply_chunked_udf
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.words import NON_WHITESPACE, Words, byte_set, find_words

REPEAT_WINDOW = 5

# Byte pattern for each character count. Only the leading byte of a UTF-8 character is counted.
CHARACTER_CLASSES = {
    "word_chars": rb"[^\x20\x09-\x0d\x80-\xbf]",
    "n_symbols": rb"[#*$%&|<>]",
    "n_exclamations": rb"[!?]",
    "n_stops": rb"[.,;:]",
    "n_capitals": rb"[A-Z]",
    "n_digits": rb"[0-9]",
}
COUNTS = (
    "n_words",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)

_BYTE_CLASS_MATRIX = np.array(
    [list(byte_set(pattern)) for pattern in CHARACTER_CLASSES.values()], np.int64
).T
_NOT_LINE_FEED = byte_set(rb"[^\n]")


def text_statistics(text: Column | str) -> Column:
    """Compute a struct of the ``COUNTS`` fields over the full text. All counts are 0 for null or blank text.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. ``n_dup_lines`` counts
    duplicates of an earlier line, ``n_repeat_words`` counts words within a repeated 5-gram, and ``n_echo_words``
    counts words identical to the preceding word.
    """
    return apply_chunked_udf(
        _count, text, ", ".join(f"{name} bigint" for name in COUNTS)
    )


def extract_counts(statistics: pa.StructArray) -> dict[str, np.ndarray]:
    """Return the ``text_statistics`` fields as NumPy arrays, keyed by name."""
    return {name: statistics.field(name).to_numpy() for name in COUNTS}


def compute_ratios(statistics: pa.StructArray, names: tuple[str, ...]) -> np.ndarray:
    """Return one column per named ratio. Ratios are in [0, 1] and smoothed to avoid extreme values for short texts."""
    counts = extract_counts(statistics)
    smoothed_chars = counts["word_chars"] + 20
    smoothed_words = counts["n_words"] + 4
    ratios = {
        "symbols": counts["n_symbols"] / smoothed_chars,
        "exclamations": counts["n_exclamations"] / smoothed_chars,
        "stops": counts["n_stops"] / smoothed_chars,
        "capitals": counts["n_capitals"] / smoothed_chars,
        "digits": counts["n_digits"] / smoothed_chars,
        "short_words": smoothed_words / smoothed_chars,
        "dup_lines": counts["n_dup_lines"] / (counts["n_lines"] + 1),
        "repeats": counts["n_repeat_words"] / smoothed_words,
        "echoes": counts["n_echo_words"] / smoothed_words,
    }
    return np.column_stack([ratios[name] for name in names])


def _count(chunk: pa.Array) -> list[np.ndarray]:
    texts = RaggedArray.of_bytes(chunk)
    char_counts = np.array(
        [np.bincount(row, minlength=256) @ _BYTE_CLASS_MATRIX for row in texts.rows()]
    )
    words = find_words(texts, NON_WHITESPACE)
    word_ids, word_row_indices = _assign_word_ids_per_text(words)

    lines = find_words(texts, _NOT_LINE_FEED)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_ids, line_row_indices = _assign_word_ids_per_text(lines)
    is_first = np.zeros(len(line_ids), np.bool_)
    is_first[np.unique(line_ids, return_index=True)[1]] = True

    rows_per_metric = [
        line_row_indices[has_word],
        line_row_indices[has_word & ~is_first],
        word_row_indices[_in_repeated_window(word_ids, word_row_indices)],
        word_row_indices[1:][word_ids[1:] == word_ids[:-1]],
    ]
    return [
        np.diff(words.offsets),
        *char_counts.T,
        *(np.bincount(rows, minlength=len(chunk)) for rows in rows_per_metric),
    ]


def _assign_word_ids_per_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode (text, word) pairs, returning each word's id and the row index of its text."""
    encoded, vocabulary = words.numbered()
    row_indices = encoded.owners()
    return (
        pa.array(row_indices * len(vocabulary) + encoded.values)
        .dictionary_encode()
        .indices.to_numpy(),
        row_indices,
    )


def _in_repeated_window(word_ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams. Only n-grams whose words all recur can repeat; sort those to find duplicates."""
    is_repeated = np.bincount(word_ids)[word_ids] > 1
    starts = np.flatnonzero(
        row_indices[: 1 - REPEAT_WINDOW] == row_indices[REPEAT_WINDOW - 1 :]
    )
    for offset in range(REPEAT_WINDOW):
        starts = starts[is_repeated[starts + offset]]
    positions = starts + np.arange(REPEAT_WINDOW)[:, None]
    positions = positions[:, np.lexsort(word_ids[positions])]
    equals_next = (np.diff(word_ids[positions]) == 0).all(axis=0)
    mask = np.zeros(len(word_ids), np.bool_)
    mask[positions[:, :-1][:, equals_next]] = mask[positions[:, 1:][:, equals_next]] = (
        True
    )
    return mask
