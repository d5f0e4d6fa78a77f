"""Reporting jobs that read directly from catalogue CSV files."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, median, min_by

from tallymill.functions.numbers import safe_divide
from tallymill.operators.cleaning import clean
from tallymill.plans import movies
from tallymill.plans.catalogue import LENIENT_RULES, STRICT_RULES, explode_genres
from tallymill.reporting import log_values
from tallymill.sources.movies import DEFAULT_INPUT, read_movies
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialise

TIMINGS_SCHEMA = "executor_count int, seconds double"

# Pairs are generated within each movie, and the global sort handles only one row per genre pair.
GENRE_PAIRS_SQL = """
WITH listed AS (SELECT movie_id, collect_set(genre) AS genres FROM genre_movies WHERE movie_id IS NOT NULL GROUP BY 1),
shared AS (
    SELECT genre_a, genre_b, count(*) AS movie_count
    FROM listed LATERAL VIEW explode(genres) AS genre_a LATERAL VIEW explode(genres) AS genre_b
    WHERE genre_a < genre_b
    GROUP BY genre_a, genre_b
),
sizes AS (SELECT genre, double(count(*)) AS size FROM listed LATERAL VIEW explode(genres) AS genre GROUP BY genre)
SELECT
    row_number() OVER (ORDER BY movie_count DESC, genre_a, genre_b) AS place,
    genre_a,
    genre_b,
    movie_count,
    movie_count * (SELECT double(count(DISTINCT movie_id)) FROM movies) / (a.size * b.size) AS lift
FROM shared JOIN sizes a ON a.genre = genre_a JOIN sizes b ON b.genre = genre_b
"""


def analyse_movies(spark: SparkSession, input_path: str = DEFAULT_INPUT) -> DataFrame:
    """Report the largest genres, the top-rated movies, the yearly trend and the top-rated movies per genre.

    The files are parsed once, and only the columns the reports need are materialised. The full cleaned rows and their
    exploded genres remain available to SQL queries as the views ``movies`` and ``genre_movies``.

    Args:
        input_path: A catalogue CSV file or a directory of CSV files.
    """
    cleaned = clean(read_movies(spark, input_path), LENIENT_RULES)
    _create_views(cleaned)
    report_input = materialise(cleaned.select(*movies.ANALYSED_COLUMNS))
    log_values("Analysing", cleaned_rows=report_input.count())
    return movies.build_analysis_report(report_input)


def movie_sql(
    spark: SparkSession,
    sql: str,
    input_path: str = DEFAULT_INPUT,
    by_header: bool = False,
) -> DataFrame:
    """Run a Spark SQL query on the cleaned records from catalogue CSV files.

    Args:
        sql: A query on the views movies (one row per record) and genre_movies (one row per listed genre).
        input_path: A catalogue CSV file or a directory of CSV files.
        by_header: Also expose any extra columns listed in the headers.
    """
    _create_views(clean(read_movies(spark, input_path, by_header), LENIENT_RULES))
    return spark.sql(sql)


def genre_pairs(spark: SparkSession, input_path: str = DEFAULT_INPUT) -> DataFrame:
    """Report genre co-occurrence counts and lift (the observed count divided by the count expected by chance).

    Records are grouped by movie id, using the union of their genres. The report queries the same views as movie-sql.

    Args:
        input_path: A catalogue CSV file or a directory of CSV files.
    """
    report = materialise(movie_sql(spark, GENRE_PAIRS_SQL, input_path))
    for pair in report.orderBy("place").toLocalIterator():
        log_values("Genre pair", **pair.asDict())
    return report


def genre_report(
    spark: SparkSession,
    input_path: str = DEFAULT_INPUT,
    executors: int | None = None,
    timings_path: str | None = None,
) -> DataFrame:
    """Report the fifteen largest genres with their mean rating and vote count, and log the run time.

    Args:
        input_path: A catalogue CSV file or a directory of CSV files.
        executors: Executor count to record with the run time. Defaults to spark.executor.instances, or 1 if unset.
        timings_path: Table to which the run time is appended, for comparison by executor-scaling.
    """
    executors = executors or int(spark.conf.get("spark.executor.instances", "1"))
    report, seconds = _run_timed_report(
        lambda: _largest_genres_lenient(read_movies(spark, input_path))
    )
    log_values("Genre report", executors=executors, seconds=seconds)
    if timings_path:
        create_local_df(spark, [(executors, seconds)], TIMINGS_SCHEMA).write.mode(
            "append"
        ).parquet(timings_path)
    return report


def strict_genre_report(
    spark: SparkSession, input_path: str = DEFAULT_INPUT
) -> DataFrame:
    """Report the largest genres under the strict cleaning rules, and log the run time.

    Placeholders such as NA are treated as null, records must have a parseable year and score, genres are trimmed of
    all whitespace, and only movies with an id are counted.

    Args:
        input_path: A catalogue CSV file or a directory of CSV files.
    """
    report, seconds = _run_timed_report(
        lambda: _largest_genres_strict(read_movies(spark, input_path))
    )
    log_values("Strict genre report", seconds=seconds)
    return report


def executor_scaling(spark: SparkSession, timings_path: str) -> DataFrame:
    """Report the median genre-report run time per executor count, and the speedup relative to the lowest count.

    Args:
        timings_path: Table of run times recorded by genre-report on clusters of different sizes.
    """
    timings = spark.read.schema(TIMINGS_SCHEMA).parquet(timings_path)
    medians = timings.groupBy("executor_count").agg(
        count("*").alias("runs"), median("seconds").alias("seconds")
    )
    baseline = medians.agg(min_by("seconds", "executor_count")).scalar()
    return medians.withColumn("speedup", safe_divide(baseline, col("seconds")))


def _create_views(cleaned: DataFrame) -> None:
    cleaned.createOrReplaceTempView("movies")
    explode_genres(cleaned).createOrReplaceTempView("genre_movies")


def _largest_genres_lenient(raw: DataFrame) -> DataFrame:
    return movies.get_largest_genres(
        movies.compute_genre_stats(clean(raw, LENIENT_RULES))
    )


def _largest_genres_strict(raw: DataFrame) -> DataFrame:
    return movies.get_largest_genres(
        movies.compute_strict_genre_stats(clean(raw, STRICT_RULES))
    )


def _run_timed_report(build_report: Callable[[], DataFrame]) -> tuple[DataFrame, float]:
    """Run a top-N report. Return it as a local DataFrame to avoid recomputation, with the total elapsed seconds."""
    start_time = time.perf_counter()
    report = build_report()
    rows = report.collect()
    seconds = time.perf_counter() - start_time
    return create_local_df(report.sparkSession, rows, report.schema), seconds
