"""Test the prefix-filtered decontamination join against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tallymill.llm import bloom, queries
from tallymill.llm.decontamination import measure_contamination, drop_contaminated
from tallymill.llm.tables import SCHEMAS, read_corpus_table
from tallymill.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_long_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

PASSAGE = "one two three four five six seven eight nine ten eleven"


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_overlaps_brute_force(text, items, ngram_size, max_mismatches):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        for ngram in (
            item_words[i : i + ngram_size]
            for i in range(max(len(item_words) - ngram_size + 1, 1))
            if item_words
        ):
            allowed_mismatches = min(max_mismatches, max(len(ngram) // 3 - 1, 0))
            for start in range(len(words) - len(ngram) + 1):
                if (
                    sum(a != b for a, b in zip(ngram, words[start:]))
                    <= allowed_mismatches
                ):
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


def make_benchmark(spark, items, ids=None):
    return create_local_df(
        spark, list(zip(ids or range(len(items)), items)), SCHEMAS["benchmark"]
    )


@pytest.mark.parametrize(
    ("size", "wrong_words", "address_bits"), [(10, 0, 28), (6, 0, 6), (10, 2, 28)]
)
def test_contamination_matches_brute_force_on_random_texts(
    spark, monkeypatch, size, wrong_words, address_bits
):
    monkeypatch.setattr(bloom, "MAX_ADDRESS_BITS", address_bits)
    rng = random.Random(size)
    # The two long words differ only in the middle, so their hashes collide.
    vocabulary = ["a", "B", "é", "12345678x12345678", "12345678y12345678"]

    def random_text(word_count):
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(word_count)
        )

    items = [
        *map(random_text, [3, 4, 5, 9, 10, 11, 30, 30]),
        "x",
        "😀 🎉",
        None,
        "",
        "...",
    ]
    contaminated_texts = [
        random_text(5) + item[offset:] + random_text(suffix_length)
        for item in items[:8]
        for offset in (0, 20)
        for suffix_length in (0, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        *contaminated_texts,
        *(random_text(rng.randrange(80)) for _ in range(40)),
    ]
    result_df = measure_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), size, wrong_words
    )
    assert collect_sorted_rows(result_df) == [
        (i, *find_overlaps_brute_force(text, items, size, wrong_words))
        for i, text in enumerate(texts)
    ]


def test_matches_at_end_of_long_text_but_not_across_documents(spark):
    texts = [
        make_long_text() + " " + PASSAGE.upper(),
        "one two three four five",
        "six seven eight nine ten",
    ]
    actual = collect_sorted_rows(
        measure_contamination(
            make_documents(spark, texts, partitions=1), make_benchmark(spark, [PASSAGE])
        )
    )
    word_count = len(words_of(texts[0]))
    assert actual == [
        (0, word_count, list(range(word_count - 11, word_count)), [0]),
        (1, 5, [], []),
        (2, 5, [], []),
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    docs = make_documents(
        spark,
        [PASSAGE, PASSAGE, "clean", PASSAGE, "clean", "zebra"],
        [1, 1, 1, None, None, 2],
    )
    docs = add_conflicting_columns(docs, "key", "words", "n_words", "item_id")
    benchmark_df = add_conflicting_columns(
        make_benchmark(spark, [PASSAGE, PASSAGE, PASSAGE, "zebra"], [7, 7, 10, None]),
        "words",
        "doc_id",
    )
    contaminated = (11, list(range(11)), [7, 10])
    clean = (1, [], [])
    expected = [
        (1, *contaminated),
        (1, *contaminated),
        (1, *clean),
        (None, *contaminated),
        (None, *clean),
        (2, 1, [0], []),
    ]
    assert_same_rows(
        collect_sorted_rows(measure_contamination(docs, benchmark_df)), expected
    )
    filtered_df = drop_contaminated(docs, benchmark_df)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id", "text"
    ) == [(1, "clean"), (None, "clean")]


def test_handles_empty_inputs(spark):
    assert collect_sorted_rows(
        measure_contamination(make_documents(spark, ["a b"]), make_benchmark(spark, []))
    ) == [(0, 2, [], [])]
    assert (
        collect_sorted_rows(
            measure_contamination(
                make_documents(spark, []), make_benchmark(spark, [PASSAGE])
            )
        )
        == []
    )


def test_contamination_query_on_sample_corpus(spark, data_dir):
    ngram_index = defaultdict(set)
    for item_id, text in collect_sorted_rows(
        read_corpus_table(spark, data_dir, "benchmark")
    ):
        item_words = words_of(text)
        for start in range(max(len(item_words) - 9, 1)):
            ngram_index[tuple(item_words[start : start + 10])].add(str(item_id))
    expected = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        words = tuple(words_of(text))
        spans = [
            (i, i + n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        matched_positions = {position for span in spans for position in range(*span)}
        matched_item_ids = sorted(
            {
                matched_id
                for start, end in spans
                for matched_id in ngram_index[words[start:end]]
            }
        )
        digest = hashlib.sha256(",".join(matched_item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(queries.benchmark_contamination(spark, data_dir))
        == expected
    )
