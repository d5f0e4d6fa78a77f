"""Test variable-byte encoding against known bytes, and lossless round trips through token files on disk."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import bpe, queries, varbyte
from tallymill.llm.ragged import RaggedArray, lengths_to_offsets
from tallymill.llm.settings import TOKENIZER_FILE
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_long_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    return lambda text, end_id=0: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def make_ragged(rows):
    return RaggedArray(
        np.array([n for row in rows for n in row], np.uint32),
        lengths_to_offsets([len(row) for row in rows]),
    )


def read_token_rows(spark, path):
    rows = collect_sorted_rows(
        read_token_files(spark, str(path)), "start", "doc_id", "ids"
    )
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in rows
    ]


def test_varbyte_pack_produces_expected_bytes():
    control, data = varbyte.pack(make_ragged([[1, 0x0302, 0x060504, 0x0A090807, 255]]))
    assert control.values.tolist() == [0b11_10_01_00, 0]
    assert data.values.tolist() == [*range(1, 11), 255, 0, 0, 0]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
        ),
        min_size=1,
    )
)
def test_varbyte_round_trips_batch_and_single_row(rows):
    control, data = varbyte.pack(make_ragged(rows))
    assert [
        row.tolist()
        for row in varbyte.unpack(
            control.values, data.values, make_ragged(rows).lengths
        ).rows()
    ] == rows
    assert (
        varbyte.unpack(
            control.rows()[-1], data.rows()[-1], np.array([len(rows[-1])])
        ).values.tolist()
        == rows[-1]
    )


@pytest.mark.usefixtures("many_partitions")
def test_round_trip_preserves_all_token_ids_in_order(
    spark, tmp_path, vocabulary, expected_ids
):
    texts = [*EDGE_CASE_TEXTS * 5, make_long_text()]
    doc_ids = [(37 * i) % 101 - 50 for i in range(len(texts))]
    docs = add_conflicting_columns(
        make_documents(spark, texts, doc_ids), "ids", "data", "start", "n_tokens"
    )
    write_token_files(docs, vocabulary, str(tmp_path))

    expected = sorted(zip(doc_ids, map(expected_ids, texts)))
    offsets = lengths_to_offsets([len(tokens) for _, tokens in expected])
    assert read_token_rows(spark, tmp_path) == [
        (start, *row) for start, row in zip(offsets, expected)
    ]

    files = list((tmp_path / "data").glob("*.svb"))
    assert (
        len(files) > 4
        and sum(file.stat().st_size for file in files) < 1.5 * offsets[-1]
    )
    token_counts = Counter(token for _, tokens in expected for token in tokens)
    tokens_by_frequency = sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/ranks"), "rank", "token_id"
    ) == list(enumerate(tokens_by_frequency))


def test_handles_duplicate_rows_null_ids_and_large_end_id(spark, tmp_path, vocabulary):
    write_token_files(
        make_documents(spark, ["a", "a", "b"], [5, 5, None]),
        vocabulary,
        str(tmp_path),
        end_id=70_000,
    )
    assert read_token_rows(spark, tmp_path) == [
        (0, None, [65, 70_000]),
        (2, 5, [64, 70_000]),
        (4, 5, [64, 70_000]),
    ]


def test_handles_empty_input(spark, tmp_path, vocabulary):
    write_token_files(make_documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_rows(spark, tmp_path) == []


def test_rejects_overwrite_ignores_orphan_files_and_detects_corruption(
    spark, tmp_path, vocabulary
):
    docs = make_documents(spark, ["a"])
    write_token_files(docs, vocabulary, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(docs, vocabulary, str(tmp_path))
    (file,) = (tmp_path / "data").glob("*.svb")
    file.with_name("tokens-00000000-lost.svb").write_bytes(file.read_bytes()[:9])
    assert read_token_rows(spark, tmp_path) == [(0, 0, [64, 0])]
    # Deliberately corrupt the last data byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\x07")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_round_trip_query_on_sample_corpus(spark, data_dir, expected_ids):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        token_ids = np.array(expected_ids(text), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, data_dir)) == expected
    )
