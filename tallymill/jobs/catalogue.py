"""Jobs for loading, cleaning, merging and exporting the movie catalogue."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count, lit, size, when

from tallymill.operators import profiling
from tallymill.operators.cleaning import clean
from tallymill.plans.catalogue import (
    FLOAT_COLUMNS,
    LENIENT_RULES,
    NUMERIC_SUMMARY_COLUMNS,
    REQUIRED_COLUMNS,
)
from tallymill.plans.catalogue_merge import (
    deduplicate_movies,
    compute_upserts,
    with_delivery_times,
    with_null_lineage,
)
from tallymill.reporting import log_table, log_values
from tallymill.sources.csv_files import open_csv, write_csv
from tallymill.sources.csv_records import is_well_formed, find_missing_columns
from tallymill.sources.filesystem import check_safe_to_overwrite
from tallymill.sources.movies import (
    DEFAULT_INPUT,
    file_id,
    get_extra_fields,
    parse_movie_records,
    read_movies,
)
from tallymill.sources.tables import MOVIE_COLUMNS, read_with_schema
from tallymill.sources.versioned import VersionedTable
from tallymill.workspace import cached, force_evaluation, materialise

PREVIEW_ROWS = 5
MERGES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned rows (read back from the output, if written) and their data quality metrics."""

    movies: DataFrame
    rows_before: int
    rows_after: int
    missing: list[Row]
    numeric: list[Row]
    nonnull: Row


@dataclass(frozen=True)
class Loaded:
    """Result of a load: the target table and the quarantined records."""

    table: DataFrame
    quarantine: DataFrame


def clean_movies(
    spark: SparkSession,
    input_path: str = DEFAULT_INPUT,
    output_path: str | None = None,
    by_header: bool = False,
) -> CleaningResult:
    """Profile and clean catalogue CSV files, and write the cleaned rows as CSV.

    Records missing genres, year or score are dropped, numeric columns are cast, and missing directors, countries and
    summaries are filled with defaults. All metrics are collected in the same pass that produces the output, so the
    files are parsed once.

    Args:
        input_path: A CSV file or a directory of CSV files.
        output_path: Output directory to overwrite with the cleaned rows. If omitted, nothing is written.
        by_header: Keep any extra columns listed in the headers.
    """
    if output_path:
        check_safe_to_overwrite(spark, output_path, input_path)
    raw = read_movies(spark, input_path, by_header)
    movies = clean(raw, LENIENT_RULES)
    for stage, df in (("Raw", raw), ("Cleaned", movies)):
        log_table(f"{stage} schema", profiling.describe_schema(df.schema))
        log_table(f"{stage} preview", df.take(PREVIEW_ROWS))

    raw_obs = Observation()
    cleaned_obs = Observation()
    row_count = count("*").alias("rows")
    profiled = raw.observe(
        raw_obs,
        row_count,
        profiling.missing_stats_expr(raw.schema, FLOAT_COLUMNS).alias("missing"),
    )
    observed = clean(profiled, LENIENT_RULES).observe(
        cleaned_obs,
        row_count,
        profiling.numeric_stats_expr(NUMERIC_SUMMARY_COLUMNS).alias("numeric"),
        profiling.nonnull_counts_expr(movies.columns).alias("nonnull"),
    )
    if output_path:
        movies = write_csv(observed, output_path)
    else:
        force_evaluation(observed)

    before, after = raw_obs.get, cleaned_obs.get
    result = CleaningResult(
        movies,
        before["rows"],
        after["rows"],
        before["missing"],
        after["numeric"],
        after["nonnull"],
    )
    _log_cleaning_result(result)
    return result


def ingest_movies(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> Loaded:
    """Load catalogue CSV files into a Parquet table without cleaning, and quarantine malformed records.

    Args:
        input_path: A CSV file or a directory of CSV files.
        table_path: Output table for records with exactly the eleven expected columns. Overwritten on each run.
        quarantine_path: Output table for malformed records, with their raw text and source file. Also overwritten.
    """
    check_safe_to_overwrite(spark, table_path, input_path, quarantine_path)
    check_safe_to_overwrite(spark, quarantine_path, input_path)
    has_valid_header = (size("header") == len(MOVIE_COLUMNS)) & (
        size(find_missing_columns(MOVIE_COLUMNS)) == 0
    )
    raw_record = when(~(has_valid_header & is_well_formed()), col("record")).alias(
        "raw_record"
    )
    parsed = parse_movie_records(open_csv(spark, input_path)).select(
        "file_id", *MOVIE_COLUMNS, "source_file", raw_record
    )
    with cached(parsed) as records:
        valid = records.filter(col("raw_record").isNull()).select(
            "file_id", *MOVIE_COLUMNS
        )
        malformed = records.filter(col("raw_record").isNotNull())
        loaded = Loaded(
            materialise(valid, table_path, replace=True),
            materialise(malformed, quarantine_path, replace=True),
        )
    log_values(
        "Loaded", stored=loaded.table.count(), quarantined=loaded.quarantine.count()
    )
    return loaded


def load_exports(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> Loaded:
    """Clean and load exports with differing headers into one table, and quarantine files missing a required column.

    Columns are matched by name. Non-null values from extra columns are stored in extra_values, aligned with the
    sorted column names in extra_names.

    Args:
        input_path: A CSV file or a directory of CSV files.
        table_path: Output table for the cleaned rows. Overwritten on each run.
        quarantine_path: Output table listing the rejected files and their missing columns. Also overwritten.
    """
    check_safe_to_overwrite(spark, table_path, input_path, quarantine_path)
    check_safe_to_overwrite(spark, quarantine_path, input_path)
    files = open_csv(spark, input_path)
    raw_obs = Observation()
    header_checks = files.headers.select(
        file_id(),
        "source_file",
        find_missing_columns(REQUIRED_COLUMNS).alias("lacking_columns"),
    )
    rejected = materialise(
        header_checks.filter(size("lacking_columns") > 0), quarantine_path, replace=True
    )
    # Records from rejected files are null in a required column, so cleaning drops them.
    records = parse_movie_records(files).observe(raw_obs, count("*").alias("rows"))
    cleaned = clean(records, LENIENT_RULES).select(
        "file_id", *MOVIE_COLUMNS, get_extra_fields().alias("further")
    )
    extra_columns = {
        "extra_names": col("further.name"),
        "extra_values": col("further.value"),
    }
    table = materialise(
        cleaned.withColumns(extra_columns).drop("further"), table_path, replace=True
    )
    before, after = raw_obs.get["rows"], table.count()
    log_values(
        "Loaded",
        rows_before=before,
        rows_after=after,
        rows_removed=before - after,
        refused=rejected.count(),
    )
    return Loaded(table, rejected)


def export_movies(spark: SparkSession, table_path: str, output_path: str) -> DataFrame:
    """Export the raw catalogue as CSV files, and return the rows read back from them.

    Args:
        table_path: Parquet table containing the raw catalogue.
        output_path: Output directory to overwrite with the CSV files.
    """
    check_safe_to_overwrite(spark, output_path, table_path)
    return write_csv(read_with_schema(spark, table_path, "movies_raw"), output_path)


def catalogue_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by ``merge_movies``: one row per movie, with its merge ``outcome``."""
    return VersionedTable(spark, path, ["movie_id"], MERGES_PER_SNAPSHOT)


def merge_movies(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    base_path: str | None = None,
    deliveries_path: str | None = None,
) -> Loaded:
    """Upsert catalogue exports into the cleaned catalogue table, which stores one current row per movie.

    The latest export wins, so replayed or late-arriving files never revert newer data. Only changed rows are written.

    Args:
        input_path: The exports to merge, as a CSV file or a directory of CSV files.
        table_path: Target catalogue table.
        quarantine_path: Table to which cleaned records without a valid id are appended, once per delivered file.
        base_path: Raw catalogue used to initialise the table if it does not exist yet.
        deliveries_path: Log of when each file was received. If omitted, file modification times are used.
    """
    table = catalogue_table(spark, table_path)
    quarantine = VersionedTable(spark, quarantine_path)
    has_null_id = col("movie_id").isNull()
    version = table.latest_version()
    if version is None:
        if not base_path:
            raise ValueError(
                f"{table_path} holds no catalogue yet, so a base path is needed"
            )
        version = 0
        base = with_null_lineage(
            clean(read_with_schema(spark, base_path, "movies_raw"), LENIENT_RULES)
        )
        quarantine.write(base.filter(has_null_id), version)
        table.write(
            deduplicate_movies(base).withColumn("outcome", lit("kept")), version
        )

    deliveries = (
        read_with_schema(spark, deliveries_path, "movie_files")
        if deliveries_path
        else None
    )
    records = parse_movie_records(open_csv(spark, input_path)).select(
        *MOVIE_COLUMNS, "file_id", "modified_at"
    )
    with cached(clean(records, LENIENT_RULES)) as cleaned:
        incoming = with_delivery_times(cleaned, deliveries)
        not_yet_quarantined = incoming.filter(has_null_id).exceptAll(quarantine.read())
        quarantine.write(not_yet_quarantined, quarantine.latest_version() + 1)
        table.write(compute_upserts(table.read(version), incoming), version + 1)
    return Loaded(table.read(), quarantine.read())


def _log_cleaning_result(result: CleaningResult) -> None:
    log_table(
        "Missing values before cleaning",
        sorted(result.missing, key=lambda row: -row.missing_count),
    )
    rows_removed = result.rows_before - result.rows_after
    log_values(
        "Cleaned",
        rows_before=result.rows_before,
        rows_after=result.rows_after,
        rows_removed=rows_removed,
    )
    log_table("Numbers after cleaning", result.numeric)
    log_table("Non-null values after cleaning", [result.nonnull])
