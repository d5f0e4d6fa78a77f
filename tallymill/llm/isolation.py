"""Quality rules: two fixed thresholds and an isolation forest (Liu, Ting and Zhou, 2008) over text statistics.

Random splits isolate an outlier in fewer steps than a typical document. The trees are trained on a bounded sample of
the documents labelled good, so even common types of low-quality text score as anomalies. The anomaly threshold is
chosen to minimise classification errors across all labelled documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tallymill.llm.chunks import apply_chunked_udf
from tallymill.llm.labels import join_labels
from tallymill.llm.sums import sum_over_batches
from tallymill.llm.text_statistics import (
    extract_counts,
    compute_ratios,
    text_statistics,
)
from tallymill.workspace import scratch_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Digit and duplicate-line ratios are excluded: their high variance among good documents would add noise to the scores.
FEATURES = ("symbols", "exclamations", "capitals", "short_words", "echoes")
THRESHOLD_BINS = 1000
# How far a split may fall outside a node's value range. Needed to split on ratios that are 0 in all good documents.
SPLIT_MARGIN = 0.1


class IsolationForest(NamedTuple):
    """Complete binary trees, one per array row. The root is node 1; node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    splits: np.ndarray
    # Path length of each leaf node, normalised by the expected path length for the sample size.
    path_lengths: np.ndarray

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. Shorter mean path lengths give higher scores."""
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, splits, path_lengths in zip(*self):
            nodes = np.ones(len(points), np.int64)
            for _ in range(len(features).bit_length() - 1):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] >= splits[nodes]
                )
            total_path_length += path_lengths[nodes - len(features)]
        return 2 ** (-total_path_length / len(self.features))


class QualityRules(NamedTuple):
    """An isolation forest over the ratios in ``features``. Documents scoring at least ``threshold`` are rejected."""

    features: tuple[str, ...]
    forest: IsolationForest
    threshold: float

    def verdict(self, statistics: Column) -> Column:
        """Return a struct of ``base_failed``, the ``anomaly`` score and ``kept`` (true if both checks pass)."""

        def evaluate_chunk(chunk: pa.StructArray) -> list[np.ndarray]:
            base_failed = fails_base_rules(extract_counts(chunk))
            scores = self.forest.anomaly(compute_ratios(chunk, self.features))
            return [base_failed, ~base_failed & (scores < self.threshold), scores]

        return apply_chunked_udf(
            evaluate_chunk,
            statistics,
            "base_failed boolean, kept boolean, anomaly double",
        )


def fails_base_rules(statistics: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
    """Return whether a text is too short or too repetitive. Null and empty texts count as too short."""
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def fit_quality_rules(
    doc_stats: DataFrame,
    labels: DataFrame,
    features: tuple[str, ...] = FEATURES,
    n_trees: int = 200,
    rows_per_tree: int = 256,
    max_sample_size: int = 20_000,
    seed: int = 0,
) -> QualityRules:
    """Fit quality rules on the labelled rows of ``doc_stats`` (``doc_id``, ``statistics``) that pass the base rules.

    ``labels`` is the output of ``binary_labels``. Each tree is trained on ``rows_per_tree`` rows drawn from at most
    ``max_sample_size`` rows with label 1. Rows are not deduplicated. Unless both classes are present, the forest
    rejects nothing.
    """
    eligible = doc_stats.filter(~fails_base_rules(col("statistics")))
    with scratch_table(join_labels(eligible, "statistics", labels)) as examples:
        positives = examples.filter("label = 1").orderBy(
            xxhash64(lit(seed), "doc_id"), "statistics"
        )
        points = compute_ratios(
            positives.limit(max_sample_size).toArrow()["statistics"].combine_chunks(),
            features,
        )
        forest = fit_isolation_forest(
            points, n_trees, rows_per_tree, np.random.default_rng(seed)
        )

        def compute_score_histogram(batch: pa.RecordBatch) -> np.ndarray:
            scores = forest.anomaly(compute_ratios(batch["statistics"], features))
            return np.histogram2d(
                scores, batch["label"].to_numpy(), (THRESHOLD_BINS, 2), ((0, 1), (0, 1))
            )[0]

        threshold = find_best_threshold(
            sum_over_batches(examples, compute_score_histogram, (THRESHOLD_BINS, 2))
        )
    return QualityRules(features, forest, threshold)


def drop_anomalies(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Filter ``docs`` to rows whose full text passes the quality rules. All columns are preserved."""
    return docs.filter(rules.verdict(text_statistics("text"))["kept"])


def fit_isolation_forest(
    points: np.ndarray, n_trees: int, rows_per_tree: int, rng: np.random.Generator
) -> IsolationForest:
    """Build trees on random subsamples of ``points``, splitting randomly until rows are isolated or at max depth."""
    sample_size = min(rows_per_tree, len(points))
    max_depth = max(sample_size - 1, 1).bit_length()
    features = np.zeros((n_trees, 2**max_depth), np.int64)
    splits = np.full((n_trees, 2**max_depth), np.inf)
    path_lengths = np.zeros((n_trees, 2**max_depth))

    def build_subtree(tree: int, node: int, depth: int, rows: np.ndarray) -> None:
        if len(rows) <= 1 or depth == max_depth:
            # All remaining split thresholds are infinite, so every row ends up in this subtree's leftmost leaf.
            path_lengths[tree, (node << max_depth - depth) - 2**max_depth] = (
                depth + _expected_path_length(len(rows))
            )
            return
        feature = features[tree, node] = rng.integers(points.shape[1])
        values = rows[:, feature]
        split = splits[tree, node] = rng.uniform(
            values.min() - SPLIT_MARGIN, values.max() + SPLIT_MARGIN
        )
        build_subtree(tree, 2 * node, depth + 1, rows[values < split])
        build_subtree(tree, 2 * node + 1, depth + 1, rows[values >= split])

    for tree in range(n_trees):
        build_subtree(
            tree, 1, 0, points[rng.choice(len(points), sample_size, replace=False)]
        )
    return IsolationForest(
        features, splits, path_lengths / max(_expected_path_length(sample_size), 1)
    )


def find_best_threshold(histogram: np.ndarray) -> float:
    """Return the score threshold that misclassifies the fewest labelled rows, taking the middle one on ties.

    ``histogram`` holds the counts of labels 0 and 1 in equal-width score bins from 0 to 1.
    """
    if not histogram.any(axis=0).all():
        return np.inf
    false_positives, true_positives = histogram.cumsum(axis=0).T
    costs = false_positives - true_positives
    best_bins = np.flatnonzero(costs == costs.min())
    return float(best_bins[len(best_bins) // 2] + 1) / len(histogram)


def _expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / count for count in range(2, n_rows + 1))
