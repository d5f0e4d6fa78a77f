"""Document label preparation and the train/holdout split."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit


class Holdout(NamedTuple):
    """A hash-based holdout set: documents where the CRC-32 of the id string, modulo ``folds``, equals ``fold``."""

    folds: int
    fold: int

    def contains(self) -> Column:
        """Return whether the row is held out. Rows with a null ``doc_id`` always are, as they cannot be labelled."""
        return coalesce(
            crc32(col("doc_id").cast("string")) % self.folds == self.fold, lit(True)
        )

    def training_labels(self, labels: DataFrame, label_column: str) -> DataFrame:
        """Return the ``binary_labels`` of documents outside the holdout set."""
        return binary_labels(labels.filter(~self.contains()), label_column)


def binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, ignoring other values and documents with conflicting labels."""
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_column).isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label_column).alias("label"), F.max(label_column).alias("highest")
    )
    return label_ranges.filter("label = highest").select(
        "doc_id", col("label").cast("int")
    )


def join_labels(docs: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Inner join ``docs`` with the output of ``binary_labels``, returning ``doc_id``, ``column`` and ``label``."""
    return docs.select("doc_id", column).join(
        labels.select("doc_id", "label"), "doc_id"
    )
