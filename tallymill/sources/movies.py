"""Read movie catalogue CSV exports. Headers may list the eleven movie columns in any order; all are read as strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array, struct, zip_with

from tallymill.sources.csv_files import CsvFiles, extract_file_id, open_csv
from tallymill.sources.csv_records import get_fields_by_name
from tallymill.sources.tables import MOVIE_COLUMNS

DEFAULT_INPUT = "data/movies"


def read_movies(
    spark: SparkSession, path: str, include_extra_columns: bool = False
) -> DataFrame:
    """Read raw movie records from ``path``. Columns missing from a file are null in its rows.

    If ``include_extra_columns`` is set, any additional columns in the headers are also returned.
    """
    csv_files = open_csv(spark, path)
    return csv_files.table(
        list(dict.fromkeys([*csv_files.column_names(), *MOVIE_COLUMNS]))
        if include_extra_columns
        else MOVIE_COLUMNS
    )


def parse_movie_records(csv_files: CsvFiles) -> DataFrame:
    """Return the CSV ``records`` with the raw movie columns and ``file_id`` added."""
    return csv_files.records.select("*", *get_fields_by_name(MOVIE_COLUMNS), file_id())


def file_id() -> Column:
    """Extract ``file_id`` from the numeric suffix of the ``source_file`` name."""
    return extract_file_id(col("source_file")).alias("file_id")


def get_extra_fields() -> Column:
    """Return a record's non-null fields outside ``MOVIE_COLUMNS`` as (``name``, ``value``) structs, sorted by name."""
    fields = zip_with(
        "header",
        "fields",
        lambda name, value: struct(name.alias("name"), value.alias("value")),
    )
    extra_fields = F.filter(
        fields,
        lambda field: ~field["name"].isin(*MOVIE_COLUMNS) & field["value"].isNotNull(),
    )
    return sort_array(extra_fields)
