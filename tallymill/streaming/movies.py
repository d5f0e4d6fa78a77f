"""Streaming jobs for the movie catalogue."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.cleaning import clean
from tallymill.plans.catalogue import LENIENT_RULES
from tallymill.plans.movies import compute_genre_stats
from tallymill.reporting import log_values
from tallymill.sources.csv_files import stream_file_paths, open_csv_batch
from tallymill.sources.movies import parse_movie_records
from tallymill.sources.tables import MOVIE_COLUMNS
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.runner import SNAPSHOT_EVERY, StreamConfig, start


def cleaned_movie_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the append-only output table of ``stream_movie_clean``."""
    columns = [
        f"{name} {LENIENT_RULES.numbers.get(name, 'string')}" for name in MOVIE_COLUMNS
    ]
    return VersionedTable(spark, path, schema=", ".join(["file_id bigint", *columns]))


def stream_movie_clean(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Clean catalogue CSV files as they arrive, and append the valid records to a table exactly once."""
    table = cleaned_movie_table(spark, config.table_path)

    def append_batch(files_df: DataFrame, batch_id: int) -> None:
        records = parse_movie_records(open_csv_batch(files_df)).select(
            "file_id", *MOVIE_COLUMNS
        )
        observation = Observation()
        observed_df = records.observe(
            observation,
            count("*").alias("before"),
            count_if(LENIENT_RULES.keeps_row()).alias("after"),
        )
        table.write(clean(observed_df, LENIENT_RULES), batch_id)
        rows_before = observation.get["before"]
        rows_after = observation.get["after"]
        log_values(
            "Cleaned",
            batch=batch_id,
            rows_before=rows_before,
            rows_after=rows_after,
            rows_removed=rows_before - rows_after,
        )

    return start(
        stream_file_paths(config.reader(spark), config.input_path),
        config,
        append_batch,
        output_mode="append",
    )


def genre_stats_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of ``stream_genre_stats``."""
    schema = (
        "genre string, movie_count bigint, avg_rating double, avg_rating_count double"
    )
    return VersionedTable(spark, path, ["genre"], SNAPSHOT_EVERY, schema=schema)


def stream_genre_stats(spark: SparkSession, config: StreamConfig) -> StreamingQuery:
    """Update each genre's movie count and rating averages as raw catalogue rows arrive."""
    movies = clean(config.arriving(spark, "movies_raw"), LENIENT_RULES)
    return start(
        compute_genre_stats(movies),
        config,
        genre_stats_table(spark, config.table_path).write,
    )
