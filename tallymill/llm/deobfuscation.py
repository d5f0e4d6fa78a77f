"""Restore words obfuscated by leetspeak, spacing or repeated letters, using a noisy channel model.

Each character in a span has candidate decodings, each with a channel cost. Together they form a lattice. The Viterbi
algorithm finds the path that minimises the sum of the channel cost and the character language model cost.
All costs are negative natural log probabilities. The distinct spans in a chunk are decoded in vectorised batches.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from tallymill.llm.chunks import CHUNK_SIZE, apply_chunked_udf, iter_chunks
from tallymill.llm.ragged import RaggedArray, lengths_to_offsets
from tallymill.llm.sums import sum_over_batches
from tallymill.llm.words import (
    UTF8_LEAD_BYTES,
    Words,
    byte_set,
    find_words,
    in_byte_set,
)

# Maps digits and special characters to the letters they commonly replace. An asterisk masks a vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}

SUBSTITUTION_COST = 3.0
# Cost of treating a digit or special character as a literal, which ends the word.
LITERAL_COST = 6.0
# Characters that are often literal when they directly follow a word.
TRAILING_PUNCTUATION = "!*"
# Cost of removing a separator inserted within a word.
SPACING_COST = 0.5
# Cost of removing a repeated letter. Runs of three or more are rarely valid spelling, so they cost much less.
DOUBLING_COST = 8.0
ELONGATION_COST = 1.0

# The model uses three symbols of context. Its alphabet is the word boundary, a to z, and five buckets of other letters.
NGRAM_ORDER = 4
ALPHABET_SIZE = 32
BOUNDARY_SYMBOL = 0
# Longer spans are decoded in consecutive segments of this many characters.
SEGMENT_LENGTH = 256

_NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)
_SPACE, _NOTHING = ord(" "), 0
_WORD_BYTES = byte_set(rb"[a-z0-9@$!|+*\x80-\xff]")
_LETTER_BYTES = byte_set(rb"[a-z\x80-\xff]")
_JOINER_BYTES = byte_set(rb"[._-]")


class CharacterModel(NamedTuple):
    """A character n-gram model, stored as a fixed 4 MB cost table indexed by ``context * ALPHABET_SIZE + symbol``."""

    costs: np.ndarray

    def restore(self, text: Column | str) -> Column:
        """Decode the full text to its most likely words, lowercased and space-separated. Null gives an empty string."""
        return apply_chunked_udf(
            self._restore, make_valid_utf8(text), "string", 2 * CHUNK_SIZE
        )

    def _restore(self, texts: pa.Array) -> pa.Array:
        span_ids, distinct_spans = _merge_word_fragments(
            find_words(RaggedArray.of_bytes(pc.utf8_lower(texts)), _WORD_BYTES)
        ).numbered()
        decoded = _from_code_points(
            _decode_spans(_to_code_points(distinct_spans), self.costs)
        )
        # End each decoded span with a single space, unless it contains no letters.
        decoded = pc.utf8_ltrim(
            pc.binary_join_element_wise(pc.utf8_rtrim(decoded, " "), "", " "), " "
        )
        return pc.utf8_rtrim(
            span_ids.spell(decoded).to_binary().view(pa.large_string()), " "
        )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character n-gram model with Witten-Bell smoothing on all words in ``docs``, without truncation.

    If there are no words, the distribution over symbols is uniform.
    """

    def count_batch_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        return sum(map(_count_ngrams, iter_chunks(batch["text"])))

    counts = sum_over_batches(
        docs.select(make_valid_utf8("text").alias("text")),
        count_batch_ngrams,
        (ALPHABET_SIZE**NGRAM_ORDER,),
    )
    probabilities = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[ALPHABET_SIZE] * order).sum(axis=0)
        n_types = np.maximum(np.count_nonzero(order_counts, axis=-1, keepdims=True), 1)
        probabilities = (order_counts + n_types * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + n_types
        )
    costs = -np.log(probabilities, dtype=np.float32).ravel()
    # Consecutive word boundaries count as one, so repeats add no cost.
    costs[BOUNDARY_SYMBOL] = 0
    return CharacterModel(costs)


def get_candidate_decodings(
    character: str, n_repeats: int, in_long_run: bool
) -> list[tuple[str, float]]:
    """Return a character's possible decodings (a letter, a space or an empty string) with their channel costs.

    ``n_repeats`` counts the identical characters directly before it. ``in_long_run`` marks a run of three or more.
    """
    letters = LEETSPEAK.get(character, "")
    if not letters and not character.isalpha():
        return [(" ", 0.0), ("", SPACING_COST)]
    if letters and n_repeats >= 2:
        # Two characters suffice for a double letter. Branching on the rest of a long divider line would only add time.
        return [("", 0.0)]
    if letters:
        candidates = [
            (letter, SUBSTITUTION_COST + np.log(len(letters))) for letter in letters
        ]
        candidates.append(
            (
                " ",
                (
                    0.0
                    if n_repeats or in_long_run or character in TRAILING_PUNCTUATION
                    else LITERAL_COST
                ),
            )
        )
    else:
        candidates = [(character, 0.0)]
    return candidates + [("", ELONGATION_COST if in_long_run else DOUBLING_COST)] * (
        n_repeats > 0
    )


def to_symbol_ids(code_points: np.ndarray) -> np.ndarray:
    """Map each letter or space to its symbol id in the model's alphabet."""
    is_latin = (code_points >= ord("a")) & (code_points <= ord("z"))
    return np.where(
        is_latin,
        code_points - ord("a") + 1,
        np.where(code_points > 127, 27 + code_points % 5, BOUNDARY_SYMBOL),
    )


class _Lattice(NamedTuple):
    """Character ``i`` has ``n_arcs[i]`` arcs starting at ``first_arcs[i]``. Equivalent characters share their arcs."""

    first_arcs: np.ndarray
    n_arcs: np.ndarray
    outputs: np.ndarray
    costs: np.ndarray


def _merge_word_fragments(words: Words) -> Words:
    """Merge possible word fragments: single characters one byte apart, or words joined by a dot, dash or underscore."""
    is_non_ascii = words.data[words.starts] > 127
    ends_with_exclamation = words.data[words.ends - 1] == ord("!")
    is_single_char = (
        words.ends - words.starts <= 1 + is_non_ascii + ends_with_exclamation
    )
    is_continuation = np.zeros(len(words.starts) + 1, np.bool_)
    has_joiner = in_byte_set(words.data[words.ends[:-1]], _JOINER_BYTES)
    is_continuation[1:-1] = (words.starts[1:] == words.ends[:-1] + 1) & (
        is_single_char[1:] & is_single_char[:-1] | has_joiner
    )
    is_continuation[words.offsets] = False
    offsets = lengths_to_offsets(~is_continuation[:-1])[words.offsets]
    return Words(
        words.data,
        words.starts[~is_continuation[:-1]],
        words.ends[~is_continuation[1:]],
        offsets,
    )


def _decode_spans(spans: RaggedArray, model_costs: np.ndarray) -> RaggedArray:
    """Return the lowest-cost decoding of each span. Spans without letters (numbers or punctuation) become empty."""
    span_ids = spans.owners()
    lattice = _build_lattice(spans)
    has_letter = np.bincount(span_ids, _is_letter(spans.values), len(spans.lengths)) > 0
    is_ambiguous = np.bincount(span_ids, lattice.n_arcs > 1, len(spans.lengths)) > 0
    outputs = np.where(has_letter[span_ids], spans.values, _NOTHING)

    position_in_span = np.arange(len(span_ids)) - spans.offsets[span_ids]
    starts = np.flatnonzero(
        (has_letter & is_ambiguous)[span_ids] & (position_in_span % SEGMENT_LENGTH == 0)
    )
    ends = np.minimum(starts + SEGMENT_LENGTH, spans.offsets[span_ids[starts] + 1])
    # Each character has at most a few hundred states, so batching by character count bounds the trellis size.
    batch_bounds = np.flatnonzero(np.diff(np.cumsum(ends - starts) >> 15)) + 1
    for batch_starts, batch_ends in zip(
        np.split(starts, batch_bounds), np.split(ends, batch_bounds)
    ):
        _viterbi(lattice, batch_starts, batch_ends, model_costs, outputs)

    output_indices = np.flatnonzero(outputs != _NOTHING)
    output_indices = output_indices[
        (outputs[output_indices] != _SPACE)
        | (np.roll(outputs[output_indices], 1) != _SPACE)
    ]
    return RaggedArray(
        outputs[output_indices], np.searchsorted(output_indices, spans.offsets)
    )


def _build_lattice(spans: RaggedArray) -> _Lattice:
    is_repeat = np.zeros(len(spans.values) + 1, np.bool_)
    is_repeat[1:-1] = spans.values[1:] == spans.values[:-1]
    is_repeat[spans.offsets] = False
    run_ids = np.cumsum(~is_repeat[:-1])
    capped_repeats = is_repeat[:-1] * (1 + np.roll(is_repeat[:-1], 1))
    char_keys = pa.array(
        6 * spans.values + 2 * capped_repeats + (np.bincount(run_ids)[run_ids] >= 3)
    ).dictionary_encode()
    arcs = [
        get_candidate_decodings(chr(key // 6), key % 6 // 2, key % 2 == 1)
        for key in char_keys.dictionary.to_pylist()
    ]
    arc_offsets = lengths_to_offsets(list(map(len, arcs)))
    indices = char_keys.indices.to_numpy()
    outputs = np.array(
        [
            ord(output) if output else _NOTHING
            for char_arcs in arcs
            for output, _ in char_arcs
        ],
        np.int64,
    )
    costs = np.array([cost for char_arcs in arcs for _, cost in char_arcs])
    return _Lattice(arc_offsets[indices], np.diff(arc_offsets)[indices], outputs, costs)


def _viterbi(
    lattice: _Lattice,
    starts: np.ndarray,
    ends: np.ndarray,
    model_costs: np.ndarray,
    outputs: np.ndarray,
) -> None:
    """Write the lowest-cost path through each segment to ``outputs``. Paths that reach the same context are merged."""
    symbols = to_symbol_ids(lattice.outputs)
    segment = np.arange(len(starts))
    context = np.zeros(len(starts), np.int64)
    cost = np.zeros(len(starts))
    active, trellis = segment, []
    while len(active):
        position = starts[segment[active]] + len(trellis)
        n_arcs = lattice.n_arcs[position]
        parent = np.repeat(active, n_arcs)
        arc = np.repeat(
            lattice.first_arcs[position] - lengths_to_offsets(n_arcs)[:-1], n_arcs
        ) + np.arange(len(parent))

        is_deletion = lattice.outputs[arc] == _NOTHING
        ngram = context[parent] * ALPHABET_SIZE + symbols[arc]
        segment = segment[parent]
        context = np.where(
            is_deletion,
            context[parent],
            ngram % _NUM_CONTEXTS * (symbols[arc] != BOUNDARY_SYMBOL),
        )
        is_final = starts[segment] + len(trellis) + 1 == ends[segment]
        boundary_cost = (
            is_final * model_costs[context * ALPHABET_SIZE + BOUNDARY_SYMBOL]
        )
        cost = (
            cost[parent]
            + lattice.costs[arc]
            + ~is_deletion * model_costs[ngram]
            + boundary_cost
        )

        state = segment * _NUM_CONTEXTS + context * ~is_final
        sort_order = np.lexsort([cost, state])
        best = sort_order[np.diff(state[sort_order], prepend=-1) != 0]
        segment = segment[best]
        context = context[best]
        cost = cost[best]
        trellis.append(
            (segment, parent[best], arc[best], np.flatnonzero(is_final[best]))
        )
        active = np.flatnonzero(~is_final[best])

    for step, (segment, parent, arc, final_states) in reversed(
        list(enumerate(trellis))
    ):
        active = np.concatenate([active, final_states])
        outputs[starts[segment[active]] + step] = lattice.outputs[arc[active]]
        active = parent[active]


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count each distinct word's n-grams once, weighted by word frequency. Words are padded with boundary symbols."""
    word_ids, distinct_words = find_words(
        RaggedArray.of_bytes(pc.utf8_lower(texts)), _LETTER_BYTES
    ).numbered()
    letters = _to_code_points(distinct_words)
    padded = np.zeros(
        len(letters.values) + NGRAM_ORDER * (len(distinct_words) + 1), np.int32
    )
    positions = (
        np.arange(len(letters.values))
        + NGRAM_ORDER * letters.owners()
        + NGRAM_ORDER
        - 1
    )
    padded[positions] = to_symbol_ids(letters.values) * _is_letter(letters.values)
    ngrams = sum(
        padded[offset : offset - NGRAM_ORDER]
        * ALPHABET_SIZE ** (NGRAM_ORDER - 1 - offset)
        for offset in range(NGRAM_ORDER)
    )
    weights = np.repeat(np.bincount(word_ids.values), letters.lengths + NGRAM_ORDER)
    return np.bincount(
        ngrams, weights * (ngrams % ALPHABET_SIZE**2 > 0), ALPHABET_SIZE**NGRAM_ORDER
    )


def _is_letter(code_points: np.ndarray) -> np.ndarray:
    dict_encoded = pa.array(code_points).dictionary_encode()
    is_alpha = np.array(
        [
            chr(code_point).isalpha()
            for code_point in dict_encoded.dictionary.to_pylist()
        ],
        np.bool_,
    )
    return is_alpha[dict_encoded.indices.to_numpy()]


def _to_code_points(strings: pa.Array) -> RaggedArray:
    data, offsets = RaggedArray.of_bytes(strings)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return RaggedArray(
        code_points, lengths_to_offsets(in_byte_set(data, UTF8_LEAD_BYTES))[offsets]
    )


def _from_code_points(code_points: RaggedArray) -> pa.Array:
    data = np.frombuffer(
        code_points.values.astype("<i4").tobytes().decode("utf-32-le").encode(),
        np.uint8,
    )
    starts = np.append(np.flatnonzero(in_byte_set(data, UTF8_LEAD_BYTES)), len(data))
    return RaggedArray(data, starts[code_points.offsets]).to_binary().cast(pa.string())
