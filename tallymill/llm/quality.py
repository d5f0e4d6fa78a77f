"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Training then reduces to a fixed-size
linear system whose terms are aggregated per partition, so every labelled document is used. Isotonic regression maps
ridge scores to probabilities. It is fitted on leave-one-out scores, which behave like those of unseen documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallymill.llm.chunks import apply_chunked_udf
from tallymill.llm.labels import join_labels
from tallymill.llm.sums import sum_over_batches
from tallymill.llm.text_statistics import compute_ratios, text_statistics
from tallymill.workspace import scratch_table

FEATURES = (
    "symbols",
    "exclamations",
    "stops",
    "capitals",
    "digits",
    "short_words",
    "dup_lines",
    "repeats",
    "echoes",
)
# Number of calibration bins for ridge scores from 0 to 1. Scores outside that range are clipped.
CALIBRATION_BINS = 1000


class FourierFeatures(NamedTuple):
    """Random Fourier features whose inner products approximate a Gaussian kernel, plus a constant intercept term."""

    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def expand(self, statistics: pa.StructArray) -> np.ndarray:
        """Return each text's feature vector. Square roots stabilise variance across rare and common characters."""
        angles = np.sqrt(compute_ratios(statistics, FEATURES)) @ self.frequencies
        components = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([components, np.ones(len(components))])


class QualityModel(NamedTuple):
    """Ridge ``weights`` and a monotonic calibration curve mapping ridge scores (``knots``) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Predict the probability of label 1 from text statistics. Null and empty texts are scored like any other."""

        def score_chunk(chunk: pa.StructArray) -> np.ndarray:
            return np.interp(
                self.features.expand(chunk) @ self.weights,
                self.knots,
                self.probabilities,
            )

        return apply_chunked_udf(score_chunk, statistics, "double")


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 0.4,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the quality classifier on all labelled rows of ``doc_stats`` (``doc_id``, ``statistics``).

    ``labels`` is the output of ``binary_labels``, and ``bandwidth`` is the kernel's standard deviation. Rows are not
    deduplicated. If only one class is present, every score equals that label. With no labels every score is 1, as
    there is no evidence of low quality.
    """
    features = FourierFeatures(
        np.random.default_rng(seed).normal(
            0, 1 / bandwidth, (len(FEATURES), n_frequencies)
        )
    )

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        design_matrix = features.expand(batch["statistics"])
        return design_matrix.T @ np.column_stack([design_matrix, batch["label"]])

    with scratch_table(join_labels(doc_stats, "statistics", labels)) as examples:
        equations = sum_over_batches(
            examples, compute_normal_equations, (features.size, features.size + 1)
        )
        # Avoid np.linalg.inv: its multithreaded LU can deadlock after a fork, and this process forked to start the JVM.
        inverse = np.linalg.pinv(
            equations[:, :-1] + l2_penalty * np.eye(features.size), hermitian=True
        )
        weights = inverse @ equations[:, -1]

        def compute_score_histogram(batch: pa.RecordBatch) -> np.ndarray:
            design_matrix = features.expand(batch["statistics"])
            targets = batch["label"].to_numpy()
            leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
            leave_one_out_scores = (design_matrix @ weights - leverage * targets) / (
                1 - leverage
            )
            return np.histogram2d(
                leave_one_out_scores.clip(0, 1),
                targets,
                (CALIBRATION_BINS, 2),
                ((0, 1), (0, 1)),
            )[0]

        histogram = sum_over_batches(
            examples, compute_score_histogram, (CALIBRATION_BINS, 2)
        )
    return QualityModel(features, weights, *fit_isotonic_curve(histogram))


def fit_isotonic_curve(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm (PAVA) and return each pool's mean score and fraction of positives.

    ``histogram`` holds the counts of labels 0 and 1 in equal-width score bins from 0 to 1.
    """
    pools: list[np.ndarray] = []
    for bin_index in np.flatnonzero(histogram.any(axis=1)):
        count = histogram[bin_index].sum()
        pool = np.array(
            [count, histogram[bin_index, 1], count * (bin_index + 0.5) / len(histogram)]
        )
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    counts, positive_counts, score_sums = np.transpose(pools or [np.ones(3)])
    return score_sums / counts, positive_counts / counts


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter ``docs`` to rows whose full text scores at least ``min_score``. All columns are preserved."""
    return docs.filter(model.score(text_statistics("text")) >= min_score)
