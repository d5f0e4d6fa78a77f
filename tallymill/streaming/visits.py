"""Durable visit counters over a request stream with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.ranking import with_row_number
from tallymill.plans.visits import drop_null_counter_keys
from tallymill.sources.tables import SCHEMAS, create_local_df, read_with_schema
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.runner import (
    BEFORE_FIRST_BATCH,
    SNAPSHOT_EVERY,
    StreamConfig,
    start,
)
from tallymill.workspace import cached


def counter_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of ``stream_visit_counters``."""
    schema = "counter_key string, new_visits bigint, visit_count bigint"
    return VersionedTable(spark, path, ["counter_key"], SNAPSHOT_EVERY, schema=schema)


def stream_visit_counters(
    spark: SparkSession, config: StreamConfig, saved_path: str | None = None
) -> StreamingQuery:
    """Update visit counters as requests arrive, in any order.

    Duplicates are dropped however late they arrive, so visit ids stay in the state store indefinitely. The saved
    counters are copied once, on the first run; after that, each micro-batch writes only the counters it changes.

    Args:
        config: The input path (Parquet files of visits), counter table path and checkpoint location.
        saved_path: The path of the initial counter values. Other counters start from 0.
    """
    table = counter_table(spark, config.table_path)
    saved_counts = _seed_counters(
        VersionedTable(spark, f"{config.progress_path}/saved"), saved_path
    ).read()
    if table.latest_version() is None:
        seed_df = saved_counts.select(
            "counter_key", lit(0).cast("bigint").alias("new_visits"), "visit_count"
        )
        table.replace(seed_df, BEFORE_FIRST_BATCH)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        visit_count = coalesce("visit_count", lit(0)) + col("new_visits")
        table.write(
            batch_df.join(saved_counts, "counter_key", "left").withColumn(
                "visit_count", visit_count
            ),
            batch_id,
        )

    counts = (
        _read_deduplicated_visits(spark, config)
        .groupBy("counter_key")
        .agg(count("*").alias("new_visits"))
    )
    return start(counts, config, upsert_batch)


def numbered_visit_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the append-only output table of ``stream_visit_numbers``."""
    return VersionedTable(
        spark, path, schema="visit_id bigint, counter_key string, visit_count bigint"
    )


def stream_visit_numbers(
    spark: SparkSession, config: StreamConfig, saved_path: str | None = None
) -> StreamingQuery:
    """Assign each request the running count for its counter key, including the request itself.

    Each micro-batch is numbered in ``received_at`` order. A delayed request gets its counter's next number, however
    late it arrives, so visit ids stay in the state store indefinitely. A hot key is numbered by many tasks in parallel,
    continuing from the previous batch's count, which is stored in a side table.

    Args:
        config: The input path (Parquet files of visits), output table path and checkpoint location.
        saved_path: The path of the initial counter values. Other counters start from 0.
    """
    output_table = numbered_visit_table(spark, config.table_path)
    state_table = VersionedTable(
        spark, f"{config.progress_path}/counters", ["counter_key"], SNAPSHOT_EVERY
    )
    _seed_counters(state_table, saved_path)

    def append_batch(visits: DataFrame, batch_id: int) -> None:
        with cached(visits):
            previous_counts = state_table.read(batch_id - 1).join(
                visits.select("counter_key").distinct(), "counter_key", "semi"
            )
            numbered_visits = with_row_number(
                visits,
                ["counter_key"],
                ["received_at", "visit_id"],
                "visit_count",
                after=previous_counts,
            )
            output_table.write(
                numbered_visits.select("visit_id", "counter_key", "visit_count"),
                batch_id,
            )
        updated_counts = (
            output_table.changes(batch_id)
            .groupBy("counter_key")
            .agg(F.max("visit_count").alias("visit_count"))
        )
        state_table.write(updated_counts, batch_id)

    return start(
        _read_deduplicated_visits(spark, config),
        config,
        append_batch,
        output_mode="append",
    )


def _read_deduplicated_visits(spark: SparkSession, config: StreamConfig) -> DataFrame:
    return (
        drop_null_counter_keys(config.arriving(spark, "visits"))
        .drop("ts")
        .dropDuplicates(["visit_id"])
    )


def _seed_counters(table: VersionedTable, saved_path: str | None) -> VersionedTable:
    """Seed ``table`` from the saved counters if it is new. Later changes to the saved counters are ignored."""
    if table.latest_version() is None:
        empty_df = create_local_df(table.spark, [], SCHEMAS["visit_counters"])
        saved_counts = (
            read_with_schema(table.spark, saved_path, "visit_counters")
            if saved_path
            else empty_df
        )
        table.replace(
            saved_counts.withColumnRenamed("saved_count", "visit_count"),
            BEFORE_FIRST_BATCH,
        )
    return table
