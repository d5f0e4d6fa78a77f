"""Point-in-time queries for the cluster dashboard. Each reads metric values only from a recent time range."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_distinct,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from tallymill.functions.numbers import classify_severity
from tallymill.functions.times import in_time_range
from tallymill.operators import timeseries
from tallymill.operators.ranking import top_n
from tallymill.operators.timeseries import EvaluationGrid
from tallymill.plans import nodes, pods
from tallymill.plans.feed import (
    DASHBOARD_RANGE,
    DEFAULT_GRID,
    LABELS,
    MEMORY_AVAILABLE,
    MEMORY_TOTAL,
    SERIES_KEYS,
)

POD_PANEL_THRESHOLDS = pods.MIB_BANDS._replace(decimals=nodes.PERCENT_BANDS.decimals)


def node_points(
    feed: DataFrame,
    now: datetime,
    duration: timedelta = DASHBOARD_RANGE,
    grid: EvaluationGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return the 'cpu' and 'memory' panel time series as ``panel``, ``legend`` (node), ``eval_ts`` and ``value``."""
    recent_rows = feed.filter(in_time_range(col("ts"), duration + grid.lookback, now))
    cpu = nodes.cpu_utilisation(recent_rows, grid, LABELS)

    gauge_keys = ("metric", "instance")
    blocks = timeseries.assign_samples_to_blocks(
        recent_rows.filter(nodes.is_memory_gauge()), gauge_keys, grid
    )
    memory = (
        timeseries.sliding_latest(blocks, gauge_keys, grid)
        .groupBy("instance", "eval_ts")
        .agg(
            nodes.memory_percent(
                nodes.max_gauge_value(MEMORY_AVAILABLE),
                nodes.max_gauge_value(MEMORY_TOTAL),
            ).alias("memory_pct")
        )
    )

    def to_panel_series(panel: str, points: DataFrame, value_col: str) -> DataFrame:
        return points.select(lit(panel), "instance", "eval_ts", value_col).toDF(
            "panel", "legend", "eval_ts", "value"
        )

    panel_series = to_panel_series("cpu", cpu, "cpu_pct").unionByName(
        to_panel_series("memory", memory, "memory_pct")
    )
    return panel_series.filter(
        in_time_range(col("eval_ts"), duration, now) & col("value").isNotNull()
    )


def node_legends(points: DataFrame) -> DataFrame:
    """Compute the latest value, mean and severity band for each series from ``node_points``."""
    return (
        points.groupBy("panel", "legend")
        .agg(
            max_by("value", "eval_ts").alias("latest_value"),
            avg("value").alias("mean_value"),
        )
        .withColumn("band", classify_severity(col("latest_value"), nodes.PERCENT_BANDS))
    )


def pod_legends(
    feed: DataFrame,
    now: datetime,
    limit: int = pods.TOP_PODS,
    grid: EvaluationGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return the top pods by memory usage for the 'pods' panel, with the same schema as ``node_legends``."""
    recent_rows = feed.filter(
        pods.is_container_memory() & in_time_range(col("ts"), grid.lookback, now)
    )
    pod_usage = (
        timeseries.get_latest_samples(recent_rows, LABELS)
        .groupBy(concat_ws("/", *pods.POD_LABELS).alias("legend"))
        .agg(pods.bytes_to_mib(F.sum("value")).alias("latest_value"))
    )
    return top_n(pod_usage, [desc("latest_value"), "legend"], limit).select(
        lit("pods").alias("panel"),
        "legend",
        "latest_value",
        lit(None).cast("double").alias("mean_value"),
        classify_severity(col("latest_value"), POD_PANEL_THRESHOLDS).alias("band"),
    )


def node_overview(
    feed: DataFrame, now: datetime, grid: EvaluationGrid = DEFAULT_GRID
) -> DataFrame:
    """Return CPU, memory and pod memory usage per node at ``now``, including nodes with no recent samples."""

    def get_latest_value(metric: str) -> Column:
        return F.max(when(col("metric") == metric, struct("ts", "value")))["value"]

    is_container = pods.is_container_memory()
    current_usage = (
        timeseries.evaluate_instant(
            feed.filter(in_time_range(col("ts"), grid.lookback, now)), SERIES_KEYS
        )
        .groupBy("instance")
        .agg(
            nodes.used_percent(avg(when(nodes.is_idle_counter(), col("rate")))).alias(
                "cpu_pct"
            ),
            nodes.memory_percent(
                get_latest_value(MEMORY_AVAILABLE), get_latest_value(MEMORY_TOTAL)
            ).alias("memory_pct"),
            count_distinct(when(is_container, struct(*pods.POD_LABELS))).alias(
                "pod_count"
            ),
            pods.bytes_to_mib(F.sum(when(is_container, col("value")))).alias(
                "pod_memory_mib"
            ),
        )
    )
    all_nodes = feed.select("instance").distinct()
    return all_nodes.join(current_usage, "instance", "left").fillna(
        0, ["pod_count", "pod_memory_mib"]
    )
