"""Word statistics queries over the ``text_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import words
from tallymill.sources.tables import read_table


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct word with its count and frequency rank."""
    return words.build_vocabulary(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of the text, with bounded-error approximate counts."""
    return words.find_frequent_words(read_table(spark, data_dir, "text_lines"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per file and across all files."""
    return words.estimate_vocabulary_sizes(read_table(spark, data_dir, "text_lines"))
