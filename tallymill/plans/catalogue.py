"""Cleaning rules and data quality checks for the movie catalogue."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    sha2,
    size,
    when,
)

from tallymill.functions.numbers import safe_divide
from tallymill.functions.text import split_delimited
from tallymill.operators.cleaning import CleaningRules
from tallymill.sources import csv_records
from tallymill.sources.tables import MOVIE_COLUMNS
from tallymill.workspace import checkpoint

REQUIRED_COLUMNS = ("genres", "rating_score", "year")
NUMERIC_SUMMARY_COLUMNS = ("year", "rating_score", "rating_count", "collect_count")
# Raw string columns in which NaN is treated as a missing value.
FLOAT_COLUMNS = ("rating_score",)

# Default rules: keep records even if the year or score cannot be parsed.
LENIENT_RULES = CleaningRules(
    required=REQUIRED_COLUMNS,
    numbers={
        "movie_id": "bigint",
        "rating_score": "double",
        "year": "int",
        "rating_count": "bigint",
        "collect_count": "bigint",
    },
    # "Unknown director", "unknown region" and "no summary yet".
    defaults={"directors": "未知导演", "countries": "未知地区", "summary": "暂无简介"},
)

# For director and summary reports, where default values would be counted as real names or words.
NO_FILL_RULES = replace(LENIENT_RULES, defaults={})

# Rules from an analyst's notebook: treat placeholders as null and require a parseable year and score.
STRICT_RULES = CleaningRules(
    required=REQUIRED_COLUMNS,
    numbers={"rating_score": "double", "year": "double", "rating_count": "double"},
    null_tokens=("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"),
    convert_first=True,
)


def explode_genres(movies: DataFrame, unicode_trim: bool = False) -> DataFrame:
    """Explode the genre list into one row per movie and ``genre``, preserving duplicates."""
    return movies.withColumn(
        "genre", explode(split_delimited(col("genres"), unicode_trim=unicode_trim))
    )


def compare_rules(raw_movies: DataFrame) -> DataFrame:
    """Compare movie counts per genre under the lenient and strict rules in a single scan."""

    def split_genres_if(condition: Column, unicode_trim: bool) -> Column:
        return when(
            condition, split_delimited(col("genres"), unicode_trim=unicode_trim)
        )

    genres_by_rule = raw_movies.select(
        split_genres_if(LENIENT_RULES.keeps_row(), unicode_trim=False).alias("lenient"),
        split_genres_if(
            STRICT_RULES.keeps_row() & STRICT_RULES.has_value("movie_id"),
            unicode_trim=True,
        ).alias("strict"),
    )
    return (
        genres_by_rule.unpivot([], ["lenient", "strict"], "rule", "genres")
        .select("rule", explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(
            *[
                count_if(col("rule") == rule).alias(f"{rule}_count")
                for rule in genres_by_rule.columns
            ]
        )
        .withColumn("difference", col("lenient_count") - col("strict_count"))
    )


def file_quality(files: DataFrame) -> DataFrame:
    """Return record counts for each archived file (``file_id``, ``content``) and the earlier file it duplicates, if any."""
    hashed_files = files.select(
        "file_id", "content", sha2("content", 256).alias("digest")
    )
    records = csv_records.with_fields(
        csv_records.split_files(hashed_files, keep_empty=True)
    )
    # Parse and hash the contents once; only one small row per file is checkpointed and shuffled.
    file_counts = checkpoint(
        records.select("*", *csv_records.get_fields_by_name(REQUIRED_COLUMNS))
        .groupBy("file_id", "digest")
        .agg(
            count("record").alias("record_count"),
            count_if(~csv_records.is_well_formed()).alias("malformed_count"),
            count_if(LENIENT_RULES.keeps_row()).alias("kept_count"),
        )
    )
    # Heavily duplicated files skew the join. Spark only optimises skewed joins if neither side ends in an aggregation.
    original_files = checkpoint(
        file_counts.groupBy("digest").agg(F.min("file_id").alias("original_id"))
    )
    return file_counts.join(original_files, "digest").select(
        "file_id",
        "record_count",
        "malformed_count",
        "kept_count",
        safe_divide(col("kept_count"), col("record_count")).alias("kept_ratio"),
        nullif("original_id", "file_id").alias("copy_of"),
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Validate the header of each archived file (``file_id``, ``content``) against the catalogue schema.

    ``status`` is 'empty' if there is no header, 'refused' if a required column is missing, 'standard' if the column
    names and order match exactly, and 'mapped' otherwise. Only the header is parsed.
    """
    header = col("header")
    expected_cols = lit(list(MOVIE_COLUMNS))
    actual_cols = coalesce(header, array())
    status = (
        when(header.isNull(), "empty")
        .when(size(csv_records.find_missing_columns(REQUIRED_COLUMNS)) > 0, "refused")
        .when(header == expected_cols, "standard")
        .otherwise("mapped")
    )
    return files.withColumn("header", csv_records.parse_header(col("content"))).select(
        "file_id",
        status.alias("status"),
        csv_records.find_missing_columns(MOVIE_COLUMNS).alias("missing_columns"),
        array_except(actual_cols, expected_cols).alias("extra_columns"),
        (
            array_intersect(actual_cols, expected_cols)
            != array_intersect(expected_cols, actual_cols)
        ).alias("reordered"),
    )
