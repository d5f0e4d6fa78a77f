"""CPU and memory utilisation of cluster nodes, computed from the metric feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from tallymill.functions.numbers import Thresholds, classify_severity, safe_divide
from tallymill.functions.times import HOUR, floor_time
from tallymill.operators import timeseries
from tallymill.operators.timeseries import EvaluationGrid
from tallymill.plans.feed import (
    CPU_SECONDS,
    DEFAULT_GRID,
    MEMORY_AVAILABLE,
    MEMORY_TOTAL,
)

CPU_LABELS = ("instance", "cpu")
CPU_MODE_LABELS = (*CPU_LABELS, "mode")
PERCENT_BANDS = Thresholds(orange=70, red=90, decimals=6)
# Hourly counter increases are summed from shorter time buckets to distribute a dense series across tasks.
SLICES_PER_HOUR = 4


def is_idle_counter() -> Column:
    """Check whether a row is a sample of a CPU's idle seconds counter."""
    return (col("metric") == CPU_SECONDS) & (col("mode") == "idle")


def is_memory_gauge() -> Column:
    """Check whether a row is a sample of a node's available or total memory gauge."""
    return col("metric").isin(MEMORY_AVAILABLE, MEMORY_TOTAL)


def used_percent(free_fraction: Column) -> Column:
    """Convert the free fraction of a resource to a utilisation percentage. The result is not clamped."""
    return 100 * (1 - free_fraction)


def max_gauge_value(metric: str) -> Column:
    """Return the maximum value of ``metric``. Use several in one aggregation to pivot gauges without a join."""
    return F.max(when(col("metric") == metric, col("value")))


def memory_percent(available: Column, total: Column) -> Column:
    """Return the percentage of memory in use, or null if ``total`` is 0."""
    return used_percent(try_divide(available, total))


def compute_cpu_rates(
    feed: DataFrame, grid: EvaluationGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute the per-second rate of CPU time for each CPU and mode at every grid point."""
    counters = feed.filter(col("metric") == CPU_SECONDS)
    blocks = timeseries.assign_samples_to_blocks(
        counters, CPU_MODE_LABELS, grid, shuffle_once=True
    )
    return timeseries.sliding_rate(blocks, CPU_MODE_LABELS, grid)


def cpu_utilisation(
    feed: DataFrame,
    grid: EvaluationGrid = DEFAULT_GRID,
    labels: Sequence[str] = CPU_LABELS,
) -> DataFrame:
    """Compute each node's CPU utilisation at every grid point. ``labels`` identify its idle counter series."""
    blocks = timeseries.assign_samples_to_blocks(
        feed.filter(is_idle_counter()), labels, grid
    )
    return compute_utilisation_from_idle_rates(
        timeseries.sliding_rate(blocks, labels, grid)
    )


def compute_utilisation_from_idle_rates(idle_rates: DataFrame) -> DataFrame:
    """Compute ``cpu_pct`` and severity ``band`` per node and ``eval_ts`` from the mean idle ``rate`` of its CPUs."""
    return (
        idle_rates.groupBy("instance", "eval_ts")
        .agg(count("*").alias("cpu_count"), used_percent(avg("rate")).alias("cpu_pct"))
        .withColumn("band", classify_severity(col("cpu_pct"), PERCENT_BANDS))
    )


def memory_utilisation(feed: DataFrame) -> DataFrame:
    """Compute each node's memory utilisation at timestamps where it reported both gauges. Supports streaming input."""
    return (
        timeseries.filter_valid_rows(feed.filter(is_memory_gauge()), ["instance"])
        .groupBy("instance", "ts")
        .agg(
            max_gauge_value(MEMORY_AVAILABLE).alias("available_bytes"),
            max_gauge_value(MEMORY_TOTAL).alias("total_bytes"),
        )
        .dropna(subset=["available_bytes", "total_bytes"])
        .withColumn(
            "memory_pct", memory_percent(col("available_bytes"), col("total_bytes"))
        )
        .withColumn("band", classify_severity(col("memory_pct"), PERCENT_BANDS))
    )


def compute_cpu_mode_breakdown(feed: DataFrame) -> DataFrame:
    """Compute CPU seconds, share of the hourly total and counter resets per node, UTC hour and mode."""
    counters = feed.filter(col("metric") == CPU_SECONDS)
    hourly_total = F.sum("cpu_seconds").over(
        Window.partitionBy("instance", "hour_start")
    )
    return (
        timeseries.increase_per_period(
            counters, CPU_MODE_LABELS, HOUR / SLICES_PER_HOUR
        )
        .groupBy(
            "instance",
            floor_time(col("period_start"), HOUR).alias("hour_start"),
            "mode",
        )
        .agg(
            F.sum("increase").alias("cpu_seconds"),
            F.sum("reset_count").alias("reset_count"),
        )
        .withColumn("mode_share", safe_divide(col("cpu_seconds"), hourly_total))
    )


def find_cpu_pressure_episodes(
    feed: DataFrame, grid: EvaluationGrid = DEFAULT_GRID
) -> DataFrame:
    """Find contiguous periods in which a node's CPU utilisation stayed in the orange or red severity band."""
    return timeseries.find_consecutive_runs(
        cpu_utilisation(feed, grid).filter(col("band") != "green"),
        ["instance"],
        grid,
        count("*").alias("point_count"),
        count_if(col("band") == "red").alias("red_points"),
        F.round(F.max("cpu_pct"), PERCENT_BANDS.decimals).alias("peak_pct"),
    )
