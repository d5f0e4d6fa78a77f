"""Tests for byte-level BPE, using tiktoken and the standard tokenizers pipeline as reference implementations."""

import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import bpe, queries
from tallymill.llm.chunks import with_struct_fields
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.settings import RANK_FILE, TOKENIZER_FILE
from tallymill.llm.tables import read_corpus_table
from tallymill.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_long_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ALPHABET = "  \n\t\r'sltaZ19.,!éß漢か😀\u00a0\u0085\u3000\u2028\u0301\x1c\x00²"
TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "it's  we'll\n\n\nGo 'd 12ab!'s",
    "tail \n",
    "<|endoftext|>",
    "a \u00a0b \u3000",
    "ab" * 5000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=14), min_size=1))
def test_pretokenisation_preserves_token_ids(vocabulary, expected_ids, texts):
    ids = bpe.Encoder(vocabulary).encode(RaggedArray.of_bytes(pa.array(texts)))
    assert [row.tolist() for row in ids.rows()] == list(map(expected_ids, texts))


def test_cache_overflow_preserves_token_ids(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_PIECES", 3)
    encoder = bpe.Encoder(vocabulary)
    for text in ["one two three", "two three four five", "one five"]:
        assert encoder.encode(
            RaggedArray.of_bytes(pa.array([text]))
        ).values.tolist() == expected_ids(text)


def test_round_trips_edge_case_and_long_texts(spark, vocabulary, expected_ids):
    texts = [*TOKENIZER_EDGE_CASES, make_long_text()]
    encoded_df = make_documents(spark, texts).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    rows = collect_by_doc_id(
        encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary))
    )
    for doc_id, text in enumerate(texts):
        assert (rows[doc_id]["ids"], rows[doc_id]["decoded"]) == (
            expected_ids(text),
            text or "",
        )


def test_offsets_match_tokenizers_library(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    tokenizer.encode_special_tokens = True
    docs = add_conflicting_columns(
        make_documents(spark, TOKENIZER_EDGE_CASES), "token_ids", "char_ends"
    )
    tokens = bpe.tokenise(
        "text", bpe.load_vocabulary(TOKENIZER_FILE), offsets=True, decoded=True
    )
    for row in collect_by_doc_id(with_struct_fields(docs, tokens)).values():
        expected = tokenizer.encode(row["text"] or "", add_special_tokens=False)
        assert row["token_ids"] == expected.ids and row["odd.name"] == "mine"
        assert list(zip(row["char_starts"], row["char_ends"])) == expected.offsets
        assert row["decoded"].decode() == (row["text"] or "")


def test_decode_replaces_truncated_characters_and_unknown_ids(
    spark, vocabulary, expected_ids
):
    ids = expected_ids("a漢")
    id_lists = [ids, ids[:-1], None, [], [ids[0], None, -1, 10**6]]
    ids_df = create_local_df(spark, list(enumerate(id_lists)), "n int, ids array<int>")
    decoded_df = ids_df.select("n", bpe.decode("ids", vocabulary))
    assert len(ids) > 2
    assert collect_sorted_rows(decoded_df) == list(
        enumerate(["a漢", "a\ufffd", "", "", "a\ufffd\ufffd\ufffd"])
    )


def test_encode_handles_duplicate_rows_and_empty_input(spark, vocabulary):
    docs = make_documents(spark, ["a", "a", "a"], ids=[1, 1, None])
    assert collect_sorted_rows(
        docs.select("doc_id", bpe.encode("text", vocabulary))
    ) == [(1, [64]), (1, [64]), (None, [64])]
    assert (
        collect_sorted_rows(
            make_documents(spark, []).select(bpe.encode("text", vocabulary))
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary("word_bpe_49k.json")


def test_round_trip_query_on_sample_corpus(spark, data_dir, expected_ids):
    rows = collect_by_doc_id(queries.bpe_round_trip(spark, data_dir))
    docs = collect_by_doc_id(read_corpus_table(spark, data_dir, "documents"))
    assert rows.keys() == docs.keys()
    for doc_id, doc in docs.items():
        ids = expected_ids(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        ]
        assert list(rows[doc_id].values()) == [
            doc_id,
            len(ids),
            *digests,
            len(doc["text"]),
        ]
