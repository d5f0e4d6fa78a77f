"""Path utilities for any Hadoop-compatible filesystem configured in the session."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is missing or is an empty directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        not fs.exists(hadoop_path) or not fs.listStatusIterator(hadoop_path).hasNext()
    )


def check_paths_empty(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``FileExistsError`` if any of ``paths`` already contains data. ``None`` entries are skipped."""
    for path in filter(None, paths):
        if not is_missing_or_empty(spark, path):
            raise FileExistsError(f"{path} already holds data")


def check_safe_to_overwrite(
    spark: SparkSession, output_path: str, *other_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting ``output_path`` could delete anything other than previous Spark output.

    ``other_paths`` are the job's inputs and other outputs, which must not overlap ``output_path``.
    """
    output_uri = qualify_path(spark, output_path).rstrip("/") + "/"
    for path in other_paths:
        other_uri = qualify_path(spark, path).rstrip("/") + "/"
        if other_uri.startswith(output_uri) or output_uri.startswith(other_uri):
            raise ValueError(f"the output {output_path} overlaps {path}")
    if not is_missing_or_empty(spark, output_path) and not glob_paths(
        spark, f"{output_path}/{{_SUCCESS,_temporary}}"
    ):
        raise ValueError(
            f"{output_path} is not the output of an earlier run, so it will not be replaced"
        )
