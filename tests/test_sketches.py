"""Tests that approximate results stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallymill.operators.sketches import frequent_items
from tallymill.queries import metrics, metrics_sql, movies, movies_sql, words, words_sql
from tallymill.session import overridden
from tallymill.sources.tables import create_local_df
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_frequent_items_within_bounds(estimated_rows, exact_counts, support, error):
    total = sum(exact_counts.values())
    assert {
        item for item, count in exact_counts.items() if count >= support * total
    } <= {row[0] for row in estimated_rows}
    for item, estimate, reported_total in estimated_rows:
        assert reported_total == total
        assert exact_counts[item] >= (support - error) * total
        assert 0 <= exact_counts[item] - estimate <= error * total


def assert_quantiles_within_bounds(values, estimates, probabilities):
    values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (probability + 0.01) * len(values)
        assert bisect_right(values, estimate) >= (probability - 0.01) * len(values)


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("in_order", [False, True])
def test_frequent_items_within_bounds_on_long_tailed_data(spark, partitions, in_order):
    rng = random.Random(8)
    items = [str(int(rng.paretovariate(0.25))) for _ in range(30_000)]
    df = create_local_df(
        spark,
        [(item,) for item in (sorted(items) if in_order else items)] + [(None,)],
        "item string",
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        estimated_rows = collect_sorted_rows(
            frequent_items(df.coalesce(partitions), "item", support=0.02, error=0.01)
        )
    assert estimated_rows
    assert_frequent_items_within_bounds(estimated_rows, Counter(items), 0.02, 0.01)


def test_approx_frequent_words_within_bounds(spark, tables):
    exact_counts = dict(run_sql(words_sql.WORD_COUNTS, tables)[1])
    assert_frequent_items_within_bounds(
        collect_sorted_rows(words.approx_frequent_words(spark, tables)),
        exact_counts,
        0.001,
        0.0002,
    )


def test_approx_vocabulary_size_within_bounds(spark, tables):
    columns, exact_rows = run_sql(words_sql.EXACT_VOCABULARY_SIZES, tables)
    estimated_df = words.approx_vocabulary_size(spark, tables)
    assert estimated_df.columns == columns
    for actual, expected in zip(
        collect_sorted_rows(estimated_df), exact_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= 0.05 * expected[3]


def test_approx_genre_quantiles_within_bounds(spark, tables):
    values_by_key = {}
    for genre, *_, score, votes in run_sql(movies_sql.GENRE_ROWS, tables)[1]:
        for column, value in (("rating_score", score), ("rating_count", votes)):
            if value is not None:
                values_by_key.setdefault((genre, column), []).append(value)
    estimated_rows = collect_sorted_rows(movies.approx_genre_quantiles(spark, tables))
    assert {row[:3] for row in estimated_rows} == {
        (*key, len(group)) for key, group in values_by_key.items()
    }
    for row in estimated_rows:
        assert_quantiles_within_bounds(
            values_by_key[row[:2]], row[3:], (0.25, 0.5, 0.75)
        )


def test_approx_container_memory_quantiles_within_bounds(spark, tables):
    values_by_key = {}
    samples = run_sql(
        metrics_sql.select_samples(
            metrics_sql.CONTAINER_LABELS, metrics_sql.IS_CONTAINER_MEMORY
        ),
        tables,
    )[1]
    for _, namespace, _, container, _, value in samples:
        values_by_key.setdefault((namespace, container), []).append(value / 2**20)
    estimated_rows = collect_sorted_rows(
        metrics.approx_container_memory_quantiles(spark, tables)
    )
    assert {row[:4] for row in estimated_rows} == {
        (*key, len(group), max(group)) for key, group in values_by_key.items()
    }
    for row in estimated_rows:
        assert_quantiles_within_bounds(
            values_by_key[row[:2]], row[4:], (0.5, 0.9, 0.95)
        )
