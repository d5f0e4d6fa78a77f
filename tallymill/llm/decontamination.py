"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A mismatched word changes
at most ``SHINGLE_WORDS`` shingles, so every match must contain one of the first few, known as the window's prefix. Only
prefixes are joined to the documents. Candidates whose window would fall outside the document are dropped, and the rest
are verified word by word.

The corpus is scanned twice, to count shingles and to probe, and is never shuffled. A Bloom filter of bounded size
prunes shingles that cannot match. The joins run in Spark, so there is no limit on benchmark size.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tallymill.llm.bloom import BloomFilter, build_bloom_filter
from tallymill.llm.chunks import apply_chunked_udf, iter_chunks, with_struct_fields
from tallymill.llm.ragged import RaggedArray, read_unaligned
from tallymill.llm.words import ALPHANUMERIC, Words, find_words
from tallymill.workspace import materialise

SHINGLE_WORDS = 3
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_PROBE_SCHEMA = "n_words bigint, probes array<struct<shingle: bigint, position: int, lead: int, context: binary>>"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _CandidateShingles(NamedTuple):
    """Parallel arrays of shingle hash, first word index and text index within a chunk, sorted by first word index."""

    shingles: np.ndarray
    first_words: np.ndarray
    texts: np.ndarray


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, wrong_words: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is ``window_words``
    consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if it is shorter. A match allows up
    to ``wrong_words`` substitutions, capped so that at least one shingle of the window always remains intact.

    ``hit_words`` holds the zero-based positions of the words within any match, and ``item_ids`` the matched items.
    Both are sorted and may be empty. Texts are not truncated; a null text has no words. Duplicate items count once,
    items with a null id contribute only to ``hit_words``, and other columns are ignored. Rows are keyed by id and text,
    so rows with null or duplicate ids get their own results.
    """
    word_counts, matches = _find_benchmark_matches(
        docs, benchmark, window_words, wrong_words
    )
    spans = transform(
        collect_set(struct("first", "last")),
        lambda span: sequence(span["first"], span["last"]),
    )
    matches_by_doc = matches.groupBy("key").agg(
        array_distinct(flatten(spans)).alias("hit_words"),
        collect_set("item_id").alias("item_ids"),
    )
    array_cols = [
        coalesce(sort_array(name), array()).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return word_counts.join(matches_by_doc, "key", "left").select(
        "key.doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, wrong_words: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``measure_contamination`` finds a match. All columns are preserved."""
    _, matches = _find_benchmark_matches(docs, benchmark, window_words, wrong_words)
    # Materialise the keys so Spark knows their size and, if small enough, broadcasts them to avoid shuffling the texts.
    contaminated_keys = materialise(matches.select("key").distinct())
    return docs.join(
        contaminated_keys, _row_key() == contaminated_keys["key"], "left_anti"
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, wrong_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows and the benchmark matches, both keyed by ``key``.

    Word counts are in ``n_words``. Each match has its ``first`` and ``last`` word position and its ``item_id``.
    """
    if window_words < 1 or wrong_words < 0:
        raise ValueError("window_words must be at least 1, and wrong_words at least 0")
    windows = materialise(_build_benchmark_windows(benchmark, window_words))
    n_windows, widths = windows.agg(F.count("*"), collect_set(_shingle_width())).first()
    prefixes = materialise(
        _build_prefix_index(docs, windows, n_windows, widths, wrong_words)
    )

    probe_col = _probe(
        build_bloom_filter(prefixes, "shingle", n_windows * (1 + wrong_words)),
        widths,
        window_words,
    )
    probed_docs = materialise(
        with_struct_fields(
            docs.select(_row_key().alias("key"), "text"), probe_col
        ).drop("text")
    )
    probes = probed_docs.select("key", "n_words", inline("probes"))
    probes = probes.withColumn("context", _extract_words(col("context").cast("string")))

    size = F.size("words")
    start = col("position") - col("offset")
    doc_words = F.slice("context", col("lead") - col("offset") + 1, size)
    n_mismatches = F.size(
        array_remove(
            zip_with(doc_words, "words", lambda left, right: left == right), True
        )
    )
    # Length and positional filters: the shingle's offset determines where the window must start in the document.
    in_bounds = (size <= col("n_words")) & start.between(0, col("n_words") - size)
    verified = probes.join(prefixes, "shingle").filter(
        when(in_bounds, n_mismatches <= col("tolerance"))
    )
    matches = verified.join(windows.select("words", "item_id").distinct(), "words")
    return probed_docs.drop("probes"), matches.select(
        "key", start.alias("first"), (start + size - 1).alias("last"), "item_id"
    )


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("digest"))


def _extract_words(lowercase_text: Column) -> Column:
    return regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0)


def _shingle_width() -> Column:
    return least(F.size("words"), lit(SHINGLE_WORDS))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the ``words`` and hashed ``shingles`` for every sliding window of each benchmark item."""

    def compute_shingles(texts: pa.Array) -> list[np.ndarray]:
        words = _split_words(texts)
        hashes_by_text = RaggedArray(_hash_words(words), words.offsets).rows()
        return [
            _hash_shingles(hashes, max(min(len(hashes), SHINGLE_WORDS), 1))
            for hashes in hashes_by_text
        ]

    def build_window(start: Column) -> Column:
        words = F.slice("words", start, window_words)
        return struct(words.alias("words"), array_join(words, " ").alias("text"))

    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        "item_id", _extract_words(lowercase_text).alias("words")
    ).filter(F.size("words") > 0)
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    windows = items.select("item_id", inline(transform(starts, build_window)))
    return windows.select(
        "item_id",
        "words",
        apply_chunked_udf(compute_shingles, "text", "array<bigint>").alias("shingles"),
    )


def _build_prefix_index(
    docs: DataFrame,
    windows: DataFrame,
    n_windows: int,
    widths: list[int],
    wrong_words: int,
) -> DataFrame:
    """Return each distinct window's rarest shingles, with their ``offset`` and the window's mismatch ``tolerance``."""
    window_shingles = windows.dropDuplicates(["words"]).select(
        "words", posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = build_bloom_filter(
        windows.select(explode("shingles").alias("shingle")), "shingle", 2 * n_windows
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                shingles, counts = np.unique(
                    _find_candidate_shingles(
                        _split_words(texts), bloom_filter, widths
                    ).shingles,
                    return_counts=True,
                )
                yield pa.record_batch({"shingle": shingles, "n": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle bigint, n bigint"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    rarest_first = Window.partitionBy("words").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    tolerance = least(lit(wrong_words), floor(F.size("words") / _shingle_width()) - 1)
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumns(
            {"rarity": row_number().over(rarest_first), "tolerance": tolerance}
        )
        .filter(col("rarity") <= col("tolerance") * _shingle_width() + 1)
        .select("shingle", "offset", "words", "tolerance")
    )


def _probe(prefix_filter: BloomFilter, widths: list[int], window_words: int) -> Column:
    """Return each text's word count and the shingles that may be in a prefix.

    ``context`` is the surrounding text that a matching window could cover. It starts ``lead`` words before the shingle.
    """

    def probe_chunk(texts: pa.Array) -> list:
        words = _split_words(texts)
        candidates = _find_candidate_shingles(words, prefix_filter, widths)
        positions = candidates.first_words - words.offsets[candidates.texts]
        n_preceding = np.minimum(positions, window_words - 1)
        last_words = (
            np.minimum(
                candidates.first_words + window_words,
                words.offsets[candidates.texts + 1],
            )
            - 1
        )
        spans = zip(
            words.starts[candidates.first_words - n_preceding], words.ends[last_words]
        )
        contexts = pa.array(
            [words.data[start:end].tobytes() for start, end in spans], pa.binary()
        )
        fields = {
            "shingle": candidates.shingles,
            "position": positions,
            "lead": n_preceding,
            "context": contexts,
        }
        probes = RaggedArray(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(candidates.first_words, words.offsets),
        )
        return [np.diff(words.offsets), probes.to_lists()]

    return apply_chunked_udf(probe_chunk, "text", _PROBE_SCHEMA)


def _split_words(texts: pa.Array) -> Words:
    return find_words(RaggedArray.of_bytes(pc.ascii_lower(texts)), ALPHANUMERIC)


def _find_candidate_shingles(
    words: Words, bloom_filter: BloomFilter, widths: list[int]
) -> _CandidateShingles:
    """Return the shingles of the given ``widths`` that pass the Bloom filter and do not cross a text boundary."""
    hashes = _hash_words(words)
    candidates = [np.zeros((3, 0), np.int64)]
    for width in widths:
        shingles = _hash_shingles(hashes, width)
        first_words = bloom_filter.passing(shingles)
        text_indices = np.searchsorted(words.offsets, first_words, side="right") - 1
        in_bounds = first_words + width <= words.offsets[text_indices + 1]
        candidates.append(
            np.stack([shingles[first_words], first_words, text_indices])[:, in_bounds]
        )
    candidates = np.concatenate(candidates, axis=1)
    return _CandidateShingles(*candidates[:, np.argsort(candidates[1], kind="stable")])


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes. A collision only costs an extra verification."""
    lengths = words.ends - words.starts
    n_bytes = np.minimum(lengths, 8)
    blocks = read_unaligned(words.data, "<u8")
    masks = _LOW_BYTE_MASKS.take(n_bytes)
    heads = blocks[words.starts] & masks
    tails = blocks[words.ends - n_bytes] & masks
    return _mix_hashes(_mix_hashes(heads) + tails + lengths.view(np.uint64))


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(len(hashes) - width + 1, 0)
    shingles = hashes[:n_shingles]
    for offset in range(1, width):
        shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + n_shingles]
    return _mix_hashes(shingles).view(np.int64)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> 32
