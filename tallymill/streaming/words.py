"""Streaming word counts over a directory of text files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.words import count_words
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.runner import SNAPSHOT_EVERY, StreamConfig, start


def word_count_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of ``stream_word_counts``."""
    return VersionedTable(
        spark, path, ["word"], SNAPSHOT_EVERY, schema="word string, word_count bigint"
    )


def stream_word_counts(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Update the running count of each word as text files arrive."""
    lines = config.reader(spark).text(config.input_path).toDF("line_text")
    return start(
        count_words(lines), config, word_count_table(spark, config.table_path).write
    )
