"""Queries that run each operator on the full tables in a data directory and return compact, comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    try_element_at,
)

from tallymill.llm import (
    bpe,
    decontamination,
    interleaving,
    isolation,
    licenses,
    quality,
    simhash,
    token_files,
    toxicity,
)
from tallymill.llm.chunks import with_struct_fields
from tallymill.llm.labels import Holdout
from tallymill.llm.settings import (
    DECISION_THRESHOLD,
    QUALITY_HOLDOUT,
    RANK_FILE,
    NUM_SHARDS,
    TOKENIZER_FILE,
    TOXICITY_HOLDOUT,
)
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.text_statistics import text_statistics
from tallymill.workspace import new_scratch_path, materialise


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best ``license`` and its ``coverage`` (null if none match), plus all ``matches``."""
    doc_matches = _read_documents(spark, data_dir).select(
        "doc_id", licenses.find_licenses("text").alias("matches")
    )
    best_match = get("matches", 0)
    return doc_matches.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        "matches",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the non-holdout labels and predict each document's probability of being high quality."""
    doc_stats = _materialise_text_statistics(spark, data_dir)
    model = quality.fit_quality_model(
        doc_stats, read_quality_training_labels(spark, data_dir)
    )
    return _build_predictions(
        doc_stats, model.score(col("statistics")), QUALITY_HOLDOUT
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and the results of the base rule and isolation forest checks."""
    doc_stats = _materialise_text_statistics(spark, data_dir)
    rules = isolation.fit_quality_rules(
        doc_stats, read_quality_training_labels(spark, data_dir)
    )
    count_columns = [
        f"statistics.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return doc_stats.withColumn("verdict", rules.verdict(col("statistics"))).select(
        "doc_id", *count_columns, "verdict.*"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the non-holdout labels and predict each document's probability of being toxic."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, read_toxicity_training_labels(spark, data_dir)
    )
    return _build_predictions(docs, model.score("text"), TOXICITY_HOLDOUT)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and covered character count."""
    tokens = bpe.tokenise(
        "text", bpe.load_vocabulary(RANK_FILE), offsets=True, decoded=True
    )
    n_covered_chars = coalesce(try_element_at("char_ends", lit(-1)), lit(0)).alias(
        "n_covered_chars"
    )
    encoded = with_struct_fields(_read_documents(spark, data_dir), tokens)
    return encoded.select(
        "doc_id", *token_digests("token_ids", "decoded"), n_covered_chars
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir), bpe.load_vocabulary(TOKENIZER_FILE), path
    )
    stored_tokens = token_files.read_token_files(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark n-grams, and the count and digest of matched items."""
    contamination = decontamination.measure_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by row count, so ``grown_shard`` is always null."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = (length(text_bytes).cast("bigint") + 1).alias("size")
    checksum = crc32(text_bytes).alias("text_crc32")
    sharded = interleaving.assign_shards(
        _read_documents(spark, data_dir).select("doc_id", size, checksum, "source"),
        NUM_SHARDS,
    )
    balancing_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balancing_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def token_digests(token_ids_column: str, decoded_column: str) -> list[Column]:
    """Return the token count and the SHA-256 digests of the space-separated decimal ids and of the decoded bytes."""
    return [
        F.size(token_ids_column).cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col(token_ids_column).cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(decoded_column, 256).alias("decoded_sha256"),
    ]


def read_quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the holdout set."""
    return QUALITY_HOLDOUT.training_labels(
        read_corpus_table(spark, data_dir, "labels"), "quality"
    )


def read_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, excluding the holdout set."""
    return TOXICITY_HOLDOUT.training_labels(
        read_corpus_table(spark, data_dir, "labels"), "toxic"
    )


def _materialise_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise text statistics for both training and scoring, so the texts are scanned only once."""
    return materialise(
        _read_documents(spark, data_dir).select(
            "doc_id", text_statistics("text").alias("statistics")
        )
    )


def _build_predictions(docs: DataFrame, score: Column, holdout: Holdout) -> DataFrame:
    scored = docs.select(
        "doc_id", holdout.contains().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
