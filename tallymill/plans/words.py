"""Word statistics over lines of text in the ``line_text`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tallymill.functions.text import words
from tallymill.operators.ranking import SortOrder, with_row_number, top_n
from tallymill.operators.sketches import frequent_items

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def count_words(lines: DataFrame) -> DataFrame:
    """Compute the ``word_count`` of each ``word``. Also supports streaming DataFrames."""
    return _explode_words(lines).groupBy("word").agg(count("*").alias("word_count"))


def get_top_words(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent words without sorting the full vocabulary."""
    return top_n(count_words(lines), _frequency_sort_order(), limit)


def build_vocabulary(lines: DataFrame) -> DataFrame:
    """Return every word with its count and frequency rank (``place``)."""
    return with_row_number(count_words(lines), [], _frequency_sort_order(), "place")


def find_frequent_words(
    lines: DataFrame, support: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find words that meet the ``support`` threshold without shuffling the vocabulary. See ``frequent_items``."""
    return frequent_items(
        _explode_words(lines), "word", support, error
    ).withColumnRenamed("total", "total_words")


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Compute the exact word count and approximate distinct word count, per ``file_name`` and across all files."""
    file_stats = (
        lines.select("file_name", explode_outer(words(col("line_text"))).alias("word"))
        .groupBy("file_name")
        .agg(
            count("word").alias("word_count"),
            hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
        )
    )
    # Merge the per-file sketches for the total, so both sides of the union share one scan and one shuffle.
    overall_stats = file_stats.agg(
        lit("all"),
        lit(""),
        coalesce(F.sum("word_count"), lit(0)),
        hll_union_agg("sketch"),
    )
    combined_stats = file_stats.select(lit("file").alias("scope"), "*").union(
        overall_stats
    )
    return combined_stats.withColumn(
        "distinct_words", hll_sketch_estimate("sketch")
    ).drop("sketch")


def _explode_words(lines: DataFrame) -> DataFrame:
    return lines.select(explode(words(col("line_text"))).alias("word"))


def _frequency_sort_order() -> SortOrder:
    return [desc("word_count"), "word"]
