"""Test Viterbi decoding against exhaustive search, and the toxicity classifier on held-out data. All toxic texts are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymill.llm import deobfuscation, queries
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    insulting,
    make_labels,
    make_long_text,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l o s e r": "loser",
    "i.d.i.o.t!": "idiot",
    "stuuuupiiid": "stupid",
    "l0000s3r": "loser",
    "id*ot": "idiot",
    "s-t-u-p-1-d": "stupid",
    "lo\u200bser": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where every tenth document is toxic, plus many near-duplicates of one toxic document."""
    rng = random.Random(8)
    texts = [
        (prose if i % 10 else insulting)(rng, rng.randrange(30, 300))
        for i in range(500)
    ]
    near_duplicates = [f"{texts[0]} quuxly {prose(rng, 1)}" for _ in range(60)]
    labels = {i: int(i % 10 == 0 or i >= 500) for i in range(560)}
    docs = add_conflicting_columns(
        make_documents(spark, texts + near_duplicates), "label", "words", "sketch"
    )
    return fit_toxicity_model(docs, make_labels(spark, labels))


def restore_texts(spark, model, texts):
    return [
        text
        for _, text in collect_sorted_rows(
            make_documents(spark, texts), "doc_id", model.characters.restore("text")
        )
    ]


def compute_min_decoding_costs(span, costs):
    """Return the minimum cost of each decoding of ``span`` by enumerating all paths through its lattice."""
    lattice = [
        deobfuscation.get_candidate_decodings(
            char,
            i - len(span[:i].rstrip(char)),
            char * 3 in span[max(i - 2, 0) : i + 3],
        )
        for i, char in enumerate(span)
    ]
    min_costs = {}
    for path in product(*lattice):
        text = "".join(output for output, _ in path)
        total_cost = sum(cost for _, cost in path)
        context = 0
        for symbol in deobfuscation.to_symbol_ids(np.array([*map(ord, text + " ")])):
            total_cost += float(costs[context * 32 + symbol])
            context = (context * 32 + symbol) % 32**3 if symbol else 0
        decoded_text = " ".join(text.split())
        min_costs[decoded_text] = min(total_cost, min_costs.get(decoded_text, np.inf))
    return min_costs


def test_viterbi_finds_minimum_cost_path(spark, model):
    rng = random.Random(9)
    spans = [
        "".join(rng.sample(["o", *rng.choices("aoolté10$!*“", k=size)], size + 1))
        for size in [*range(7)] * 40
    ]
    for span, decoded_text in zip(
        spans, restore_texts(spark, model, spans), strict=True
    ):
        costs = compute_min_decoding_costs(span, model.characters.costs)
        assert costs[decoded_text] == pytest.approx(min(costs.values())), span


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    plain_cases = {
        "Kalo, miren 2024.\nLOSER!! idiot$$$": "kalo miren loser idiot",
        None: "",
        "42 ...": "",
    }
    plain_cases |= {"ka" * 999: "ka" * 999, "idiot" + "*" * 100_000: "idiot"}
    assert restore_texts(spark, model, [*OBFUSCATED_WORDS, *plain_cases]) == [
        *OBFUSCATED_WORDS.values(),
        *plain_cases.values(),
    ]


def test_drops_obfuscated_insults_and_keeps_clean_texts(spark, model):
    rng = random.Random(10)
    toxic_texts = [
        insulting(rng, 150, [obfuscated_word]) for obfuscated_word in OBFUSCATED_WORDS
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, 150) for _ in range(30)),
        "quuxly " * 3,
        "idiom stupor " * 3,
        make_long_text(),
    ]
    doc_ids = [None if i % 2 else 1 for i in range(len(toxic_texts + clean_texts))]
    docs = add_conflicting_columns(
        make_documents(spark, toxic_texts + clean_texts, doc_ids), "score"
    )
    filtered_df = drop_toxic(docs, model, 0.7)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "text"
    ) == collect_sorted_rows(make_documents(spark, clean_texts), "text")


def test_detects_toxicity_at_end_of_long_text(spark, model):
    texts = [make_long_text(), make_long_text() + " 1d10t" * 5000]
    assert collect_sorted_rows(
        make_documents(spark, texts), "doc_id", model.score("text") >= 0.7
    ) == [(0, False), (1, True)]


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], {}), (["", "idiot"], {}), ([None, "a b"], {0: 0, 1: 0, 9: 1})],
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, texts, labels):
    docs = make_documents(spark, texts)
    scores = docs.select(
        fit_toxicity_model(docs, make_labels(spark, labels))
        .score("text")
        .alias("score")
    )
    assert collect_sorted_rows(scores, col("score").between(0, 0.5)) == [(True,)] * len(
        texts
    )


def test_toxicity_query_on_sample_corpus(spark, data_dir):
    labels = collect_by_doc_id(read_corpus_table(spark, data_dir, "labels"))
    scores = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    assert len(scores) == read_corpus_table(spark, data_dir, "documents").count()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in scores.items()
    )
    assert (
        np.mean(
            [
                scores[i]["predicted"] == labels[i]["toxic"]
                for i in labels
                if scores[i]["held_out"]
            ]
        )
        > 0.96
    )
