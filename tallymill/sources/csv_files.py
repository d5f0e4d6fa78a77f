"""Read multi-line CSV files with per-file headers and write them losslessly. See ``csv_records`` for the dialect."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallymill.functions.names import quoted_col
from tallymill.operators.partitioning import partition_count
from tallymill.sources.csv_records import (
    parse_fields,
    parse_header,
    get_fields_by_name,
    split_files,
    with_fields,
)
from tallymill.sources.csv_splitting import FILE_COLUMNS, assemble_records
from tallymill.workspace import materialise

# Files up to this size are split into records in memory, which can take 20x the file size. Larger files are split
# across tasks, at the cost of a shuffle. Raise the threshold via the setting if executors have ample memory per core.
SMALL_FILE_BYTES = 8 * 1024 * 1024
SMALL_FILE_SETTING = "spark.tallymill.smallCsvBytes"
# Compressed file extensions, and the ratio assumed when estimating the uncompressed size.
COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
COMPRESSION_RATIO = 10
# Keeps output files small for typical record sizes.
RECORDS_PER_FILE = 20_000
# Matches the numeric suffix of a file name, as in catalog-000042.csv.
FILE_ID_PATTERN = r"[-_/](-?[0-9]+)(?:\.[A-Za-z][A-Za-z0-9]*)*\z"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # The default is NUL, which would cause NUL characters to be doubled inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CsvFiles:
    """Header and record DataFrames for a set of CSV files.

    Attributes:
        headers: The ``source_file`` and ``header`` of each file that has a header.
        records: One row per data record, with the raw ``record`` text, its parsed ``fields``, and the file's
            ``header``, ``source_file`` and ``modified_at``.
    """

    headers: DataFrame
    records: DataFrame

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, in order of first occurrence."""
        names_df = self.headers.select(
            "source_file", posexplode("header").alias("position", "name")
        ).dropna()
        first_occurrences = (
            names_df.groupBy("name")
            .agg(F.min(struct("source_file", "position")).alias("first"))
            .collect()
        )
        return [
            row.name for row in sorted(first_occurrences, key=lambda row: row.first)
        ]

    def table(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Select ``columns`` (all by default) as strings. Columns missing from a file are null in its rows."""
        columns = columns or self.column_names()
        if not columns:
            raise ValueError("no file has a header")
        return self.records.select(*get_fields_by_name(columns))


def open_csv(spark: SparkSession, path: str | list[str]) -> CsvFiles:
    """Read CSV files or directories. File size selects the splitting strategy but never affects the result."""
    size_multiplier = when(
        col("_metadata.file_name").rlike(COMPRESSED_SUFFIX_PATTERN), COMPRESSION_RATIO
    ).otherwise(1)
    threshold_bytes = int(spark.conf.get(SMALL_FILE_SETTING, None) or SMALL_FILE_BYTES)
    is_large = col("_metadata.file_size") * size_multiplier > threshold_bytes
    # Filters on file size and name are evaluated against the file listing, so pruned files are never read.
    files_df = spark.read.text(path, wholetext=True)
    small_files_df = files_df.filter(~is_large).select(
        "_metadata.file_path", "_metadata.file_modification_time", "value"
    )
    small_files_df = small_files_df.toDF(*FILE_COLUMNS, "content")
    headers_df = small_files_df.select(
        "source_file", parse_header(col("content")).alias("header")
    )
    records_df = split_files(small_files_df)

    if partition_count(files_df.filter(is_large)):
        assembled_df = assemble_records(
            spark.read.text(path, lineSep="\n").filter(is_large)
        )
        # Materialising the headers provides size statistics, so Spark broadcasts them if and only if they are small.
        large_file_headers_df = materialise(
            assembled_df.filter("is_header").select(
                "source_file", parse_fields(col("record")).alias("header")
            )
        )
        headers_df = headers_df.unionByName(large_file_headers_df)
        records_df = records_df.unionByName(
            assembled_df.filter("NOT is_header")
            .drop("is_header")
            .join(large_file_headers_df, "source_file")
        )
    return CsvFiles(headers_df.dropna(), with_fields(records_df))


def stream_file_paths(reader: DataStreamReader, input_dir: str) -> DataFrame:
    """Stream the ``path`` of each new file in ``input_dir`` without opening the files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.format("binaryFile").schema(schema).load(input_dir).select("path")


def open_csv_batch(paths_df: DataFrame) -> CsvFiles:
    """Read a micro-batch from ``stream_file_paths``, splitting large files across tasks as a batch job does."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in paths_df.collect()
    ]
    return open_csv(paths_df.sparkSession, escaped_paths)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV, and return the output read back with the original column types."""
    df.write.mode("overwrite").options(
        maxRecordsPerFile=RECORDS_PER_FILE, **WRITE_OPTIONS
    ).csv(path)
    written_df = open_csv(df.sparkSession, path).table(df.columns)
    return written_df.select(
        *[quoted_col(field.name).cast(field.dataType) for field in df.schema]
    )


def extract_file_id(path: Column) -> Column:
    """Extract the numeric ID from the end of a file name, or return null if there is none."""
    file_name = concat(lit("/"), substring_index(path, "/", -1))
    return nullif(regexp_extract(file_name, FILE_ID_PATTERN, 1), lit("")).try_cast(
        "bigint"
    )
