"""Streaming jobs for cluster metrics.

The windowed jobs expect samples ordered by ``received_at`` and drop those that exceed the allowed lateness. They emit
a point as soon as it has data and update it when a late sample arrives, so results are never held back.

Their state is a side table of recent samples, over which the batch plans recompute only the points affected by each
micro-batch. Spark's watermark could not evict this state: it would have to be defined on ``ts``, so one node with a
fast clock would make every other node's samples look late.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import EPOCH, in_time_range
from tallymill.operators import timeseries
from tallymill.plans import nodes, pods
from tallymill.plans.feed import DEFAULT_GRID, MAX_LATENESS, is_late
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.points import PointTable
from tallymill.streaming.runner import SNAPSHOT_EVERY, StreamConfig, start

log = logging.getLogger(__name__)

_LATEST_SAMPLE_SCHEMA = "instance string, namespace string, pod string, container string, ts timestamp, value double"


def gauge_window_table(spark: SparkSession, path: str) -> PointTable:
    """Return the output table of ``stream_gauge_windows``."""
    schema = (
        "instance string, namespace string, pod string, container string, eval_ts timestamp, "
        "sample_count bigint, min_mib double, max_mib double, mean_mib double"
    )
    return PointTable(spark, path, pods.CONTAINER_LABELS, "eval_ts", schema)


def stream_gauge_windows(
    spark: SparkSession, config: StreamConfig, lateness: timedelta = MAX_LATENESS
) -> StreamingQuery:
    """Aggregate each container's memory usage over five-minute windows that slide every 30 seconds.

    Args:
        config: The input path (Parquet files of metric samples), output table path and checkpoint location.
        lateness: The maximum delay between a sample's event time and its arrival. Later samples are dropped.
    """
    samples = _read_on_time_samples(
        spark, config, lateness, pods.is_container_memory(), pods.CONTAINER_LABELS
    )
    table = gauge_window_table(spark, config.table_path)
    return _maintain_point_table(
        samples,
        config,
        lateness,
        table,
        pods.container_windows,
        DEFAULT_GRID.points_seeing(col("ts")),
    )


def cpu_point_table(spark: SparkSession, path: str) -> PointTable:
    """Return the output table of ``stream_cpu_utilisation``."""
    schema = "instance string, eval_ts timestamp, cpu_count bigint, cpu_pct double, band string"
    return PointTable(spark, path, ["instance"], "eval_ts", schema)


def stream_cpu_utilisation(
    spark: SparkSession, config: StreamConfig, lateness: timedelta = MAX_LATENESS
) -> StreamingQuery:
    """Compute each node's CPU utilisation every 30 seconds from its idle counters, handling counter resets.

    Args:
        config: The input path (Parquet files of metric samples), output table path and checkpoint location.
        lateness: The maximum delay between a sample's event time and its arrival. Later samples are dropped.
    """
    samples = _read_on_time_samples(
        spark, config, lateness, nodes.is_idle_counter(), nodes.CPU_MODE_LABELS
    )
    table = cpu_point_table(spark, config.table_path)
    return _maintain_point_table(
        samples,
        config,
        lateness,
        table,
        nodes.cpu_utilisation,
        DEFAULT_GRID.points_seeing(col("ts")),
    )


def memory_point_table(spark: SparkSession, path: str) -> PointTable:
    """Return the output table of ``stream_memory_utilisation``."""
    schema = "instance string, ts timestamp, available_bytes double, total_bytes double, memory_pct double, band string"
    return PointTable(spark, path, ["instance"], "ts", schema)


def stream_memory_utilisation(
    spark: SparkSession, config: StreamConfig, lateness: timedelta = MAX_LATENESS
) -> StreamingQuery:
    """Compute each node's memory utilisation by matching its two memory gauges, even across micro-batches.

    Args:
        config: The input path (Parquet files of metric samples), output table path and checkpoint location.
        lateness: The maximum delay between a sample's event time and its arrival. Later samples are dropped.
    """
    samples = _read_on_time_samples(
        spark, config, lateness, nodes.is_memory_gauge(), ["instance"]
    )
    table = memory_point_table(spark, config.table_path)
    return _maintain_point_table(
        samples, config, lateness, table, nodes.memory_utilisation, array("ts")
    )


def top_pod_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ranking table that ``stream_top_pods`` overwrites after each micro-batch."""
    return VersionedTable(
        spark,
        path,
        schema="place int, namespace string, pod string, memory_mib double, band string",
    )


def open_latest_sample_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of each container's latest sample, which ``stream_top_pods`` stores alongside its ranking."""
    table_path = f"{path}/latest_samples"
    return VersionedTable(
        spark,
        table_path,
        pods.CONTAINER_LABELS,
        SNAPSHOT_EVERY,
        schema=_LATEST_SAMPLE_SCHEMA,
    )


def stream_top_pods(
    spark: SparkSession, config: StreamConfig, top: int = pods.TOP_PODS
) -> StreamingQuery:
    """Track each container's latest sample, regardless of arrival order, and rank the top pods by memory usage.

    Args:
        config: The input path (Parquet files of metric samples), output path for both tables and checkpoint location.
        top: The number of pods in the ranking.
    """
    latest_table = open_latest_sample_table(spark, config.table_path)
    ranking_table = top_pod_table(spark, config.table_path)
    # Carry over only the containers seen within the lookback window, so this state stays bounded as containers churn.
    active_table = VersionedTable(
        spark, f"{config.progress_path}/live_samples", schema=_LATEST_SAMPLE_SCHEMA
    )

    def refresh_ranking(batch_df: DataFrame, batch_id: int) -> None:
        latest_table.write(batch_df, batch_id)
        combined_df = active_table.read(batch_id - 1).unionByName(
            latest_table.changes(batch_id)
        )
        active_df = combined_df.filter(
            in_time_range(
                col("ts"),
                DEFAULT_GRID.lookback,
                timeseries.get_latest_timestamp(combined_df),
            )
        )
        active_table.replace(
            timeseries.get_latest_samples(active_df, pods.CONTAINER_LABELS), batch_id
        )
        ranking_table.replace(
            pods.rank_pods_by_memory(active_table.read(batch_id), top), batch_id
        )

    samples = config.arriving(spark, "metric_samples").filter(
        pods.is_container_memory()
    )
    return start(
        timeseries.get_latest_samples(samples, pods.CONTAINER_LABELS),
        config,
        refresh_ranking,
    )


def _read_on_time_samples(
    spark: SparkSession,
    config: StreamConfig,
    lateness: timedelta,
    is_wanted: Column,
    labels: Sequence[str],
) -> DataFrame:
    on_time_df = config.arriving(spark, "metric_samples").filter(
        is_wanted & ~is_late(lateness)
    )
    return timeseries.filter_valid_rows(on_time_df, labels).select(
        "metric", *labels, "ts", "value", "received_at"
    )


def _maintain_point_table(
    samples: DataFrame,
    config: StreamConfig,
    lateness: timedelta,
    table: PointTable,
    plan: Callable[[DataFrame], DataFrame],
    affected_timestamps: Column,
) -> StreamingQuery:
    """Incrementally maintain ``table`` as ``plan(samples)``, given the point timestamps that each sample can affect.

    No on-time sample is older than the latest arrival time minus ``lateness``, so points before that cutoff are closed.
    If out-of-order files still deliver older samples, those samples are dropped with a warning.
    """
    spark = samples.sparkSession
    join_keys = [*table.labels, table.time]
    state_table = VersionedTable(
        spark, f"{config.progress_path}/recent_samples", schema=samples.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_samples = state_table.read(batch_id - 1)
        is_open = lit(True)
        if (
            max_received_micros := previous_samples.agg(
                unix_micros(F.max("received_at"))
            ).first()[0]
        ) is not None:
            cutoff = EPOCH + timedelta(microseconds=max_received_micros) - lateness
            is_open = col("ts") >= cutoff
            if batch_id % SNAPSHOT_EVERY == 0:
                table.close(cutoff, batch_id - 1)
                state_table.replace(
                    previous_samples.filter(col("ts") > cutoff - DEFAULT_GRID.lookback),
                    batch_id - 1,
                )

        observation = Observation()
        state_table.write(
            batch_df.observe(observation, count_if(~is_open).alias("rows")).filter(
                is_open
            ),
            batch_id,
        )
        if dropped_count := observation.get["rows"]:
            log.warning(
                "Batch %d: %d samples came out of order, after their points closed",
                batch_id,
                dropped_count,
            )

        new_samples = state_table.changes(batch_id)
        lookback_bounds = new_samples.groupBy(*table.labels).agg(
            (F.min("ts") - DEFAULT_GRID.lookback).alias("needed_from")
        )
        input_samples = (
            state_table.read(batch_id)
            .join(lookback_bounds, list(table.labels))
            .filter("ts > needed_from")
            .drop("needed_from")
        )
        affected_points = new_samples.select(
            *table.labels, explode(affected_timestamps).alias(table.time)
        ).distinct()
        table.write(
            plan(input_samples).join(affected_points, join_keys, "left_semi"), batch_id
        )

    return start(samples, config, upsert_batch, output_mode="append")
