"""Merge newer exports into the stored catalogue, keeping the latest record for each movie.

Rows contain the cleaned catalogue columns plus the lineage columns ``source_file_id`` and ``received_at``.
Both are null for rows from the original catalogue, so any export takes precedence over them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from tallymill.operators.ranking import top_k_per_group
from tallymill.sources.tables import MOVIE_COLUMNS

LINEAGE_COLUMNS = ("received_at", "source_file_id")


def with_null_lineage(movies: DataFrame) -> DataFrame:
    """Add null lineage columns to cleaned rows from the original catalogue so they can be merged."""
    null_lineage = {
        "received_at": lit(None).cast("timestamp"),
        "source_file_id": lit(None).cast("bigint"),
    }
    return movies.withColumns(null_lineage)


def with_delivery_times(records: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    """Derive lineage columns from ``file_id`` and ``modified_at``. Timestamps in ``deliveries`` take precedence."""
    received_at = col("modified_at")
    if deliveries is not None:
        records = records.join(
            deliveries.select("file_id", "received_at"), "file_id", "left"
        )
        received_at = coalesce("received_at", received_at)
    return records.select(
        *MOVIE_COLUMNS,
        received_at.alias("received_at"),
        col("file_id").alias("source_file_id")
    )


def deduplicate_movies(candidates: DataFrame) -> DataFrame:
    """Keep the most recently delivered row per ``movie_id``, breaking ties by most votes, then the other columns."""
    tiebreak_cols = [
        name for name in MOVIE_COLUMNS if name not in ("movie_id", "rating_count")
    ]
    sort_order = [
        *map(desc_nulls_last, (*LINEAGE_COLUMNS, "rating_count")),
        *map(asc_nulls_last, tiebreak_cols),
    ]
    movies_with_id = candidates.filter(col("movie_id").isNotNull()).select(
        *MOVIE_COLUMNS, *LINEAGE_COLUMNS
    )
    return top_k_per_group(movies_with_id, ["movie_id"], sort_order, 1).drop("place")


def compute_upserts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the ``source`` rows to upsert into ``target``, with ``outcome`` set to 'inserted' or 'updated'.

    Only rows from older deliveries are updated, so the merge is idempotent and late exports never overwrite newer data.
    """
    target_lineage = target.select(
        "movie_id", struct(*LINEAGE_COLUMNS).alias("held_origin")
    )
    is_new = col("held_origin").isNull()
    return (
        deduplicate_movies(source)
        .join(target_lineage, "movie_id", "left")
        .filter(is_new | (struct(*LINEAGE_COLUMNS) > col("held_origin")))
        .select(
            *MOVIE_COLUMNS,
            *LINEAGE_COLUMNS,
            when(is_new, "inserted").otherwise("updated").alias("outcome")
        )
    )
