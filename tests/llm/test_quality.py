"""Test text statistics against brute force, and the quality classifier and rules on held-out data. Junk texts are synthetic."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymill.llm import isolation, quality, queries
from tallymill.llm.labels import Holdout, binary_labels
from tallymill.llm.queries_sql import RULE_STATISTICS_SQL
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.text_statistics import compute_ratios, text_statistics
from tallymill.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    junk,
    make_labels,
    make_long_text,
    prose,
    run_documents_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_statistics(text):
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngram_counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated_positions = {
        i + j
        for i in range(len(words) - 4)
        if ngram_counts[tuple(words[i : i + 5])] > 1
        for j in range(5)
    }
    char_classes = [
        r"[^\x20\x09-\x0d]",
        "[#*$%&|<>]",
        "[!?]",
        "[.,;:]",
        "[A-Z]",
        "[0-9]",
    ]
    char_counts = [len(re.findall(pattern, text)) for pattern in char_classes]
    consecutive_repeats = sum(a == b for a, b in zip(words, words[1:]))
    return (
        len(words),
        *char_counts,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        consecutive_repeats,
    )


def compute_statistics(docs):
    return docs.select("doc_id", text_statistics("text").alias("statistics"))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 400 documents and labels for the first 300. Every fifth document is low quality."""
    rng = random.Random(6)
    texts = [
        (prose if i % 5 else junk)(rng, rng.randrange(40, 400)) for i in range(400)
    ]
    return make_documents(spark, texts), make_labels(
        spark, {i: int(i % 5 > 0) for i in range(300)}
    )


@pytest.fixture(scope="module")
def model(corpus):
    return quality.fit_quality_model(compute_statistics(corpus[0]), corpus[1])


@pytest.fixture(scope="module")
def rules(corpus):
    return isolation.fit_quality_rules(compute_statistics(corpus[0]), corpus[1])


def test_statistics_match_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(7)
    repetitive_texts = [
        "".join(
            rng.choices(["a ", "a ", "b\n", "É|", "\n", " \r"], k=rng.randrange(60))
        )
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a",
        "a a a a a a",
        *repetitive_texts,
        junk(rng, 50),
        make_long_text(),
    ]
    actual = collect_sorted_rows(
        compute_statistics(make_documents(spark, texts)), "doc_id", "statistics.*"
    )
    assert actual == [(i, *reference_statistics(text)) for i, text in enumerate(texts)]


def test_fourier_features_approximate_the_gaussian_kernel(corpus):
    statistics = (
        compute_statistics(corpus[0]).toArrow()["statistics"].combine_chunks()[:40]
    )
    design_matrix = quality.FourierFeatures(
        np.random.default_rng(1).normal(0, 2, (9, 4000))
    ).expand(statistics)
    points = np.sqrt(compute_ratios(statistics, quality.FEATURES))
    kernel = np.exp(-2 * ((points[:, None] - points) ** 2).sum(axis=2))
    np.testing.assert_allclose(design_matrix @ design_matrix.T - 1, kernel, atol=0.05)


def test_aggregated_normal_equations_match_full_ridge_fit(corpus, model):
    rows = compute_statistics(corpus[0]).join(corpus[1], "doc_id").toArrow()
    design_matrix = model.features.expand(rows["statistics"].combine_chunks())
    gradient = (
        design_matrix.T @ (design_matrix @ model.weights - rows["label"].to_numpy())
        + 0.1 * model.weights
    )
    np.testing.assert_allclose(gradient, 0, atol=1e-8)


def test_isotonic_curve_matches_known_values():
    knots, probabilities = quality.fit_isotonic_curve(
        np.array([[4.0, 0], [1, 3], [3, 1], [0, 0], [0, 2]])
    )
    assert knots == pytest.approx([0.1, 0.4, 0.9]) and probabilities == pytest.approx(
        [0, 0.5, 1]
    )


def test_threshold_is_midpoint_of_best_gap():
    assert isolation.find_best_threshold(
        np.array([[1, 9], [0, 0], [0, 0], [5, 1], [2, 0]])
    ) == pytest.approx(0.4)


def test_classifier_and_rules_drop_held_out_low_quality_documents(corpus, model, rules):
    held_out_df = add_conflicting_columns(
        corpus[0].filter("doc_id >= 300"), "statistics", "score", "anomaly", "label"
    )
    for filtered_df in (
        quality.drop_low_quality(held_out_df, model, 0.7),
        isolation.drop_anomalies(held_out_df, rules),
    ):
        assert filtered_df.columns == held_out_df.columns
        assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
            (i, "mine") for i in range(300, 400) if i % 5
        ]


def test_scoring_handles_edge_case_texts_and_null_or_duplicate_ids(spark, model, rules):
    statistics = col("statistics")
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    stats_df = compute_statistics(
        make_documents(spark, texts, [None, None, *[1] * (len(EDGE_CASE_TEXTS) - 2), 2])
    )
    rows = collect_sorted_rows(
        stats_df, "doc_id", model.score(statistics), rules.verdict(statistics)["kept"]
    )
    assert len(rows) == len(texts) and all(
        0 <= score <= 1 and is_kept == (doc_id == 2) for doc_id, score, is_kept in rows
    )
    assert_same_rows(rows[-1:], rows[-2:-1])


@pytest.mark.parametrize(
    ("labels", "score"), [({}, 1.0), ({1: 1}, 1.0), ({0: 0, 1: 0}, 0.0)]
)
def test_missing_class_gives_constant_score_and_infinite_threshold(
    spark, corpus, labels, score
):
    stats_df = compute_statistics(corpus[0].filter("doc_id < 5"))
    statistics = col("statistics")
    scores = stats_df.select(
        quality.fit_quality_model(stats_df, make_labels(spark, labels)).score(
            statistics
        )
    )
    assert collect_sorted_rows(scores) == [(score,)] * 5
    assert (
        isolation.fit_quality_rules(stats_df, make_labels(spark, labels)).threshold
        == np.inf
    )


def test_training_excludes_invalid_conflicting_and_held_out_labels(spark):
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (5, 0)]
    labels = create_local_df(spark, label_rows, "doc_id bigint, quality int")
    assert collect_sorted_rows(binary_labels(labels, "quality")) == [(1, 1), (5, 0)]
    assert collect_sorted_rows(
        Holdout(4, zlib.crc32(b"5") % 4).training_labels(labels, "quality")
    ) == [(1, 1)]


def test_quality_queries_on_sample_corpus(spark, data_dir):
    labels = collect_by_doc_id(read_corpus_table(spark, data_dir, "labels"))
    scores = collect_by_doc_id(queries.quality_scores(spark, data_dir))
    rule_results = collect_by_doc_id(queries.quality_rules(spark, data_dir))
    assert sorted(
        tuple(row.values())[:7] for row in rule_results.values()
    ) == run_documents_sql(RULE_STATISTICS_SQL, data_dir)
    assert all(
        scores[i]["held_out"] == (zlib.crc32(b"%d" % i) % 4 == 2) for i in rule_results
    )

    held_out_ids = [i for i in labels if scores[i]["held_out"]]
    assert (
        np.mean([scores[i]["predicted"] == labels[i]["quality"] for i in held_out_ids])
        > 0.97
    )
    base_passed_ids = [i for i in held_out_ids if not rule_results[i]["base_failed"]]
    assert (
        np.mean(
            [rule_results[i]["kept"] == labels[i]["quality"] for i in base_passed_ids]
        )
        > 0.97
    )
    assert not any(row["kept"] and row["base_failed"] for row in rule_results.values())
