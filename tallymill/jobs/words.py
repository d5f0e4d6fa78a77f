"""Word count job for text files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.words import get_top_words


def word_count(
    spark: SparkSession, input_path: str = "data/text", top: int = 10
) -> DataFrame:
    """Report the most frequent words in text files.

    Text is lowercased and split on whitespace. Punctuation is preserved.

    Args:
        input_path: A UTF-8 text file or a directory of such files.
        top: Number of words to report.
    """
    return get_top_words(spark.read.text(input_path).toDF("line_text"), top)
