"""Metric definitions, summary statistics and data quality checks for the metric feed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    lag,
    max_by,
    unix_micros,
    when,
)

from tallymill.functions.numbers import is_finite
from tallymill.functions.times import floor_time, to_micros, in_time_range
from tallymill.operators.partitioning import detect_key_skew, partitions_for_rows
from tallymill.operators.timeseries import EvaluationGrid, deduplicate_samples

# Metric names exported by nodes and containers.
CPU_SECONDS = "node_cpu_seconds_total"
MEMORY_AVAILABLE = "node_memory_MemAvailable_bytes"
MEMORY_TOTAL = "node_memory_MemTotal_bytes"
WORKING_SET = "container_memory_working_set_bytes"

LABELS = ("instance", "cpu", "mode", "namespace", "pod", "container")
SERIES_KEYS = ("metric", *LABELS)
_TIME_BUCKET_KEYS = (*SERIES_KEYS, "stretch")

DEFAULT_GRID = EvaluationGrid()
DASHBOARD_RANGE = timedelta(minutes=30)
MAX_LATENESS = timedelta(minutes=10)

HEALTH_COUNTS = (
    "row_count",
    "unusable_rows",
    "late_rows",
    "series_count",
    "sample_count",
    "conflict_count",
    "gap_count",
)


def is_late(max_lateness: timedelta = MAX_LATENESS) -> Column:
    """Check whether a row was received more than ``max_lateness`` after its event time."""
    return unix_micros("received_at") - unix_micros("ts") > to_micros(max_lateness)


def last_and_mean(
    feed: DataFrame, now: datetime, duration: timedelta = DASHBOARD_RANGE
) -> DataFrame:
    """Compute the latest and mean value of each series over the ``duration`` ending at ``now``."""
    samples = deduplicate_samples(
        feed.filter(in_time_range(col("ts"), duration, now)), SERIES_KEYS
    )
    return samples.groupBy(*SERIES_KEYS).agg(
        count("*").alias("sample_count"),
        F.max("ts").alias("latest_ts"),
        max_by("value", "ts").alias("latest_value"),
        avg("value").alias("mean_value"),
    )


def feed_health(
    feed: DataFrame,
    max_lateness: timedelta = MAX_LATENESS,
    max_gap: timedelta = DEFAULT_GRID.lookback,
) -> DataFrame:
    """Count invalid rows, late rows, series, samples, conflicting samples and long gaps per instance.

    A single scan is aggregated by timestamp, then rolled up into time buckets of length ``max_gap``. A longer gap
    cannot occur within a bucket, so only each bucket's first and last timestamps need to be sorted.

    Rows are nearly unique by series and timestamp, so map-side aggregation would hold an entire input split in memory.
    Rows are therefore repartitioned by bucket first. A pass over the labels and timestamps detects skewed buckets;
    only those are aggregated map-side and then shuffled by timestamp.
    """
    bucketed = feed.fillna("", list(LABELS)).withColumns(
        {"stretch": floor_time(col("ts"), max_gap), "late": is_late(max_lateness)}
    )
    row_count, is_hot_key = detect_key_skew(bucketed, _TIME_BUCKET_KEYS, sketched=True)
    non_skewed = bucketed.filter(~is_hot_key).repartition(
        partitions_for_rows(feed.sparkSession, row_count), *_TIME_BUCKET_KEYS
    )
    previous_last_ts = lag("closed").over(
        Window.partitionBy(*SERIES_KEYS).orderBy(asc_nulls_first("opened"))
    )
    return (
        _count_per_time_bucket(non_skewed)
        .unionByName(_count_per_time_bucket(bucketed.filter(is_hot_key)))
        .withColumn("previous", previous_last_ts)
        .groupBy("instance")
        .agg(
            *_sum_count_exprs(),
            count_if(col("opened").isNotNull() & col("previous").isNull()).alias(
                "series_count"
            ),
            count_if(col("opened") - col("previous") > to_micros(max_gap)).alias(
                "gap_count"
            ),
        )
        .select("instance", *HEALTH_COUNTS)
    )


def _count_per_time_bucket(df: DataFrame) -> DataFrame:
    """Compute counts and the first (``opened``) and last (``closed``) sample times per series and time bucket."""
    finite_value = when(is_finite(col("value")), col("value"))
    sampled_at = when(col("sample_count") > 0, unix_micros("ts"))
    return (
        df.groupBy(*_TIME_BUCKET_KEYS, "ts")
        .agg(
            count("*").alias("row_count"),
            count_if(finite_value.isNull()).alias("unusable_rows"),
            count_if("late").alias("late_rows"),
            F.max(finite_value).isNotNull().cast("int").alias("sample_count"),
            (~F.min(finite_value).eqNullSafe(F.max(finite_value)))
            .cast("int")
            .alias("conflict_count"),
        )
        .groupBy(*_TIME_BUCKET_KEYS)
        .agg(
            *_sum_count_exprs(),
            F.min(sampled_at).alias("opened"),
            F.max(sampled_at).alias("closed"),
        )
    )


def _sum_count_exprs() -> list[Column]:
    count_cols = (
        "row_count",
        "unusable_rows",
        "late_rows",
        "sample_count",
        "conflict_count",
    )
    return [F.sum(name).alias(name) for name in count_cols]
