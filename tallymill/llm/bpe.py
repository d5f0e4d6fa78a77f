"""Byte-level BPE encoding and decoding, with optional character offsets.

The vocabulary is loaded on the driver and serialised with the tasks. No shuffle is required. Each task splits its texts
at guaranteed pre-tokenizer boundaries and encodes each distinct piece once with the ``tokenizers`` library.
"""

import base64
import codecs
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from tallymill.llm.chunks import CHUNK_SIZE, apply_chunked_udf
from tallymill.llm.ragged import RaggedArray, lengths_to_offsets
from tallymill.llm.words import UTF8_LEAD_BYTES, byte_set, in_byte_set

# Limits for the per-task token id cache: the number of pieces, and the length of each piece.
MEMO_PIECES = 500_000
MAX_CACHED_PIECE_LENGTH = 64

_MATCH_BATCH_SIZE = 256
_WHITESPACE_BYTES = byte_set(rb"[\x20\x09-\x0d]")
# Lead bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_NON_WHITESPACE_LEAD_BYTES = byte_set(rb"[\x21-\x7e\xc3-\xe0\xe4-\xf4]")
_ASCII_ALPHANUMERIC = byte_set(rb"[0-9A-Za-z]")
_ASCII_OTHER = byte_set(rb"[^0-9A-Za-z\x80-\xff]")


def _build_byte_alphabet() -> str:
    """Map each byte to a printable character: itself if visible, otherwise the next unused code point from 256."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(byte if byte in visible_bytes else next(unused_code_points))
        for byte in range(256)
    )


BYTE_ALPHABET = _build_byte_alphabet()


def to_byte_alphabet(data: bytes) -> str:
    """Convert ``data`` to the printable alphabet used by byte-level vocabularies."""
    return codecs.charmap_decode(data, "strict", BYTE_ALPHABET)[0]


class Vocabulary:
    """A byte-level BPE model with a lookup table from token id to bytes."""

    def __init__(self, model: models.BPE):
        self.merger = Tokenizer(model)
        to_bytes = str.maketrans(BYTE_ALPHABET, "".join(map(chr, range(256))))
        id_to_token = {
            token_id: token for token, token_id in self.merger.get_vocab().items()
        }
        raw_tokens = (
            id_to_token.get(token_id, "").translate(to_bytes)
            for token_id in range(max(id_to_token) + 1)
        )
        self.token_bytes = pa.array(
            [token.encode("latin-1") for token in raw_tokens], pa.large_binary()
        )
        self.token_lengths = RaggedArray.of_bytes(self.token_bytes).lengths

    def __len__(self) -> int:
        return len(self.token_bytes)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to bytes. Unknown ids decode to U+FFFD."""
        lookup = pa.concat_arrays(
            [self.token_bytes, pa.array(["\ufffd".encode()], pa.large_binary())]
        )
        is_known = (ids.values >= 0) & (ids.values < len(self))
        return (
            RaggedArray(np.where(is_known, ids.values, len(self)), ids.offsets)
            .spell(lookup)
            .to_binary()
        )


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` rank file or a ``tokenizers`` JSON file from ``directory`` (default: ``$TOKENIZER_DIR``).

    The vocabulary must be built for the standard split pattern of the library's ``ByteLevel`` pre-tokenizer.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], name)
    if path.suffix == ".tiktoken":
        return Vocabulary(_load_tiktoken_model(path))
    tokenizer = Tokenizer.from_file(str(path))
    splitter = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    if (
        not is_standard
        or tokenizer.normalizer is not None
        or not isinstance(tokenizer.model, models.BPE)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return Vocabulary(tokenizer.model)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, without truncation.

    Null and empty texts produce an empty array. Special tokens are treated as plain text. Invalid UTF-8 is replaced
    with U+FFFD.
    """
    encoder = Encoder(vocabulary)
    return encoder.column(
        lambda texts: encoder.encode(RaggedArray.of_bytes(texts)).to_lists(),
        text,
        "array<int>",
    )


def tokenise(
    text: Column | str,
    vocabulary: Vocabulary,
    offsets: bool = False,
    decoded: bool = False,
) -> Column:
    """Return a struct with ``token_ids`` (see ``encode``) and optional fields computed in the same pass.

    ``offsets`` adds ``char_starts`` and exclusive ``char_ends`` in code points. If a character is split across tokens,
    each token's span includes it. ``decoded`` adds the output of ``decode_bytes`` for round-trip validation.
    """
    encoder = Encoder(vocabulary)

    def tokenise_chunk(chunk: pa.Array) -> list[pa.Array]:
        texts = RaggedArray.of_bytes(chunk)
        ids = encoder.encode(texts)
        arrays = (
            [ids, *_character_offsets(texts, ids, vocabulary)] if offsets else [ids]
        )
        return [values.to_lists() for values in arrays] + (
            [vocabulary.decode(ids)] if decoded else []
        )

    schema = (
        "token_ids array<int>"
        + offsets * ", char_starts array<int>, char_ends array<int>"
    )
    return encoder.column(tokenise_chunk, text, schema + decoded * ", decoded binary")


def decode_bytes(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array decodes to empty bytes, and a null or unknown id to U+FFFD."""
    return apply_chunked_udf(
        lambda chunk: vocabulary.decode(RaggedArray.of_lists(chunk)),
        token_ids,
        "binary",
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text. Characters split across tokens are reassembled; truncated ones become U+FFFD."""
    return make_valid_utf8(decode_bytes(token_ids, vocabulary).cast("string"))


class Encoder:
    """Encodes texts within a task, using a bounded cache of token ids keyed by piece."""

    def __init__(self, vocabulary: Vocabulary, dtype: type = np.int32):
        self._vocabulary = vocabulary
        self._dtype = dtype
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._memo: dict[str, bytes] = {}

    @staticmethod
    def column(func: Callable, text: Column | str, result_type: str) -> Column:
        """Replace invalid UTF-8 and apply ``func`` in chunks large enough for most pieces to repeat within a chunk."""
        return apply_chunked_udf(
            func, make_valid_utf8(text), result_type, 2 * CHUNK_SIZE
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids for each text."""
        split_points = _find_safe_split_points(texts)
        dict_encoded = (
            RaggedArray(texts.values, split_points).to_binary().dictionary_encode()
        )
        pieces = (
            dict_encoded.dictionary.view(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        packed_ids = list(map(self._memo.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        if len(self._memo) + len(cache_misses) > MEMO_PIECES:
            self._memo.clear()
        for index, ids in zip(
            cache_misses, self._merge([pieces[index] for index in cache_misses])
        ):
            packed_ids[index] = ids
            if len(pieces[index]) <= MAX_CACHED_PIECE_LENGTH:
                self._memo[pieces[index]] = ids
        piece_indices = RaggedArray(
            dict_encoded.indices.to_numpy(),
            np.searchsorted(split_points, texts.offsets),
        )
        return piece_indices.spell(pa.array(packed_ids, pa.large_binary()), self._dtype)

    def _merge(self, pieces: list[str]) -> list[bytes]:
        """Apply BPE merges and return the packed token ids for each piece.

        Letters with at most one leading space form a single pre-token, so they skip the expensive split regex.
        """
        pre_tokens, piece_sizes = [], []
        for piece in pieces:
            data = piece.encode()
            piece_sizes.append(len(data))
            if piece.removeprefix(" ").isalpha():
                pre_tokens.append(to_byte_alphabet(data))
            else:
                pre_tokens.extend(
                    pre_token for pre_token, _ in self._splitter.pre_tokenize_str(piece)
                )
        tokenizer, ids = self._vocabulary.merger, []
        for start in range(0, len(pre_tokens), _MATCH_BATCH_SIZE):
            batch = [pre_tokens[start : start + _MATCH_BATCH_SIZE]]
            ids += tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, self._dtype)
        piece_offsets = np.searchsorted(
            lengths_to_offsets(self._vocabulary.token_lengths[ids]),
            lengths_to_offsets(piece_sizes),
        )
        return (
            RaggedArray(ids, piece_offsets)
            .to_binary()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def _character_offsets(
    texts: RaggedArray, ids: RaggedArray, vocabulary: Vocabulary
) -> list[RaggedArray]:
    byte_offsets = lengths_to_offsets(vocabulary.token_lengths[ids.values])
    cumulative_chars = lengths_to_offsets(in_byte_set(texts.values, UTF8_LEAD_BYTES))
    text_starts = np.repeat(cumulative_chars[texts.offsets[:-1]], ids.lengths)
    starts = cumulative_chars[byte_offsets[:-1] + 1] - 1 - text_starts
    ends = cumulative_chars[byte_offsets[1:]] - text_starts
    return [
        RaggedArray(values.astype(np.int32), ids.offsets) for values in (starts, ends)
    ]


def _find_safe_split_points(texts: RaggedArray) -> np.ndarray:
    """Return byte offsets where the texts can be split without changing any match of the split pattern.

    A match never extends from a letter or digit into another character class. The last whitespace character before
    non-whitespace always starts a match, and is the entire match unless it is a space.
    """
    data = texts.values
    is_last_whitespace = in_byte_set(data[:-1], _WHITESPACE_BYTES) & in_byte_set(
        data[1:], _NON_WHITESPACE_LEAD_BYTES
    )
    is_split_point = np.zeros(len(data) + 1, np.bool_)
    is_split_point[1:-1] = in_byte_set(data[:-1], _ASCII_ALPHANUMERIC) & in_byte_set(
        data[1:], _ASCII_OTHER
    )
    is_split_point[texts.offsets] = True
    is_last_whitespace &= ~is_split_point[1:-1]
    is_split_point[:-2] |= is_last_whitespace
    is_split_point[1:-1] |= is_last_whitespace & (data[:-1] != ord(" "))
    return np.flatnonzero(is_split_point)


def _load_tiktoken_model(path: Path) -> models.BPE:
    """Build a BPE model from a tiktoken rank file.

    The file lists no merges, so any two tokens that concatenate to a third may merge, lowest rank first.
    """
    lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
    ranks = {
        to_byte_alphabet(base64.b64decode(token)): int(rank) for token, rank in lines
    }
    merges = [
        (token[:split_point], token[split_point:])
        for token in sorted(ranks, key=ranks.get)
        for split_point in range(1, len(token))
        if token[:split_point] in ranks and token[split_point:] in ranks
    ]
    return models.BPE(ranks, merges, ignore_merges=True)
