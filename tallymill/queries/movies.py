"""Data quality checks and reports on the stored movie catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.catalogue import export_movies
from tallymill.operators import cleaning, profiling
from tallymill.plans import catalogue, movies
from tallymill.sources.tables import read_table, table_path
from tallymill.workspace import new_scratch_path


def movie_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type and count its values by type."""
    return profiling.infer_types(_read_raw_movies(spark, data_dir))


def movie_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and blank values in each raw column. NaN scores also count as missing."""
    return profiling.profile_missing_values(
        _read_raw_movies(spark, data_dir), catalogue.FLOAT_COLUMNS
    )


def movie_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by cleaning, in total and by missing required column."""
    counts = cleaning.count_dropped_rows(
        _read_raw_movies(spark, data_dir), catalogue.LENIENT_RULES
    )
    return counts.withColumnRenamed("no_rating_score", "no_score")


def movie_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalogue: drop incomplete rows, cast numeric columns and fill missing text with defaults."""
    return cleaning.clean(_read_raw_movies(spark, data_dir), catalogue.LENIENT_RULES)


def movie_nonnull_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column after cleaning."""
    return profiling.nonnull_counts(movie_clean_rows(spark, data_dir))


def movie_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of the cleaned year, score and count columns."""
    return profiling.numeric_summary(
        movie_clean_rows(spark, data_dir), catalogue.NUMERIC_SUMMARY_COLUMNS
    )


def movie_conversion_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that cleaning silently nulls or truncates, so they can be fixed at the source."""
    return cleaning.count_conversion_errors(
        _read_raw_movies(spark, data_dir), catalogue.LENIENT_RULES
    )


def movie_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, malformed and retained records per input file, and flag duplicate files."""
    return catalogue.file_quality(read_table(spark, data_dir, "movie_files"))


def movie_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export can be loaded, and report missing, extra or reordered header columns."""
    return catalogue.validate_headers(read_table(spark, data_dir, "movie_exports"))


def movie_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw catalogue to CSV in the shared directory and read it back."""
    return export_movies(
        spark, table_path(data_dir, "movies_raw"), new_scratch_path(spark, "export")
    )


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cleaned movie and listed genre."""
    exploded = catalogue.explode_genres(movie_clean_rows(spark, data_dir))
    return exploded.select(
        "genre", "movie_id", "title", "year", "rating_score", "rating_count"
    )


def largest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest genres with at least 100 movies, with their mean rating and mean vote count."""
    return movies.get_largest_genres(
        movies.compute_genre_stats(movie_clean_rows(spark, data_dir))
    )


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies with at least 5,000 votes."""
    return movies.get_top_rated_movies(movie_clean_rows(spark, data_dir))


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, mean rating and mean vote count for each year from 2000 to 2021."""
    return movies.compute_yearly_trend(movie_clean_rows(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated movies per genre."""
    return movies.get_top_movies_per_genre(movie_clean_rows(spark, data_dir))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie counts, co-production counts and ratings by production country."""
    return movies.compute_country_stats(movie_clean_rows(spark, data_dir))


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's movie count, share and mean rating by year."""
    return movies.compute_genre_year_trend(movie_clean_rows(spark, data_dir))


def top_directors_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three directors per genre by total votes."""
    return movies.get_top_directors(
        cleaning.clean(_read_raw_movies(spark, data_dir), catalogue.NO_FILL_RULES)
    )


def genre_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each genre's movie summaries."""
    return movies.get_top_summary_words(
        cleaning.clean(_read_raw_movies(spark, data_dir), catalogue.NO_FILL_RULES)
    )


def genre_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's movie count under the lenient and strict cleaning rules."""
    return catalogue.compare_rules(_read_raw_movies(spark, data_dir))


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of ratings and vote counts per genre."""
    return movies.estimate_genre_quartiles(movie_clean_rows(spark, data_dir))


def _read_raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies_raw")
