"""Jobs for running named queries over a data directory and reading tables maintained by other jobs."""

from collections.abc import Callable, Mapping
from inspect import getdoc, getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.catalogue import catalogue_table
from tallymill.queries import digits, metrics, movies, runs, visits, words
from tallymill.streaming.metrics import (
    cpu_point_table,
    gauge_window_table,
    memory_point_table,
    top_pod_table,
)
from tallymill.streaming.movies import cleaned_movie_table, genre_stats_table
from tallymill.streaming.visits import counter_table, numbered_visit_table
from tallymill.streaming.words import word_count_table
from tallymill.workspace import materialise

QUERIES = {
    name: function
    for module in (movies, words, metrics, visits, digits, runs)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

TABLE_BY_JOB = {
    "merge-movies": catalogue_table,
    "stream-word-counts": word_count_table,
    "stream-movie-clean": cleaned_movie_table,
    "stream-genre-stats": genre_stats_table,
    "stream-gauge-windows": gauge_window_table,
    "stream-cpu-utilisation": cpu_point_table,
    "stream-memory-utilisation": memory_point_table,
    "stream-top-pods": top_pod_table,
    "stream-visit-counters": counter_table,
    "stream-visit-numbers": numbered_visit_table,
}


def list_queries() -> str:
    """List the named queries and their descriptions."""
    width = max(map(len, QUERIES))
    return "\n".join(
        f"{name:{width}}  {getdoc(function)}" for name, function in QUERIES.items()
    )


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a named query over a directory of Parquet tables.

    Args:
        name: Query name, as shown by list-queries.
        data_dir: Directory containing each table as NAME.parquet.
        output_path: New directory in which to save the result as Parquet.
    """
    result = _look_up(QUERIES, name)(spark, data_dir)
    return materialise(result, output_path) if output_path else result


def show_table(
    spark: SparkSession, kept_by: str, table_path: str, as_of: int | None = None
) -> DataFrame:
    """Read a table maintained by a merge or streaming job.

    Args:
        kept_by: Name of the job that maintains the table.
        table_path: Path to the table.
        as_of: Table version to read. Defaults to the latest.
    """
    return _look_up(TABLE_BY_JOB, kept_by)(spark, table_path).read(as_of)


def _look_up(registry: Mapping[str, Callable], name: str) -> Callable:
    if name not in registry:
        raise ValueError(f"unknown name {name!r}; choose from {', '.join(registry)}")
    return registry[name]
