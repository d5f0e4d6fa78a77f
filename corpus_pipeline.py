"""Corpus preprocessing pipeline: quality and toxicity filtering, near-deduplication, decontamination and tokenisation.

The data directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes the full
output of the previous stage, and the classifiers are trained on the labelled documents in their input. Filtering stages
preserve all input columns, regardless of name. Every stage processes texts without truncation, treats null text as an
empty string, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import bpe, decontamination, quality, simhash, toxicity
from tallymill.llm.chunks import with_struct_fields
from tallymill.llm.queries import (
    read_quality_training_labels,
    token_digests,
    read_toxicity_training_labels,
)
from tallymill.llm.settings import DECISION_THRESHOLD, RANK_FILE
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.text_statistics import text_statistics
from tallymill.session import build_session
from tallymill.workspace import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Rows with null or duplicate ids are scored on their own text."""
    doc_stats = docs.select("doc_id", text_statistics("text").alias("statistics"))
    return quality.drop_low_quality(
        docs,
        quality.fit_quality_model(
            doc_stats, read_quality_training_labels(spark, sf_dir)
        ),
        DECISION_THRESHOLD,
    )


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Rows with null or duplicate ids are scored on their own text."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity_model(docs, read_toxicity_training_labels(spark, sf_dir)),
        DECISION_THRESHOLD,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per group. Rows with a null id are always kept."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item, regardless of id."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``n_tokens``, digests of the ids and decoded text, and ``token_ids``."""
    encoded = with_struct_fields(
        docs, bpe.tokenise("text", bpe.load_vocabulary(RANK_FILE), decoded=True)
    )
    return encoded.select("doc_id", *token_digests("token_ids", "decoded"), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", keep_harmless),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is materialised as Parquet, under the stage name in ``output_dir`` if given, otherwise as a
    scratch table in the shared directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(
            stage(spark, docs, sf_dir), output_dir and f"{output_dir}/{name}"
        )
    return docs


def main() -> None:
    """Run the pipeline in its own Spark session."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds each table as NAME.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    options = parser.parse_args()
    with build_session("tallymill corpus pipeline") as spark:
        run(spark, options.data_dir, options.output_dir)


if __name__ == "__main__":
    main()
