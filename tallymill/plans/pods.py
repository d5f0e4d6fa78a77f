"""Memory usage of pods and containers, computed from the metric feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from tallymill.functions.numbers import Thresholds, classify_severity
from tallymill.functions.times import in_time_range
from tallymill.operators import timeseries
from tallymill.operators.ranking import SortOrder, top_k_per_group, top_n
from tallymill.operators.sketches import group_quantiles
from tallymill.operators.timeseries import EvaluationGrid
from tallymill.plans.feed import DEFAULT_GRID, WORKING_SET
from tallymill.workspace import materialise

POD_LABELS = ("namespace", "pod")
CONTAINER_LABELS = ("instance", *POD_LABELS, "container")
MIB_BANDS = Thresholds(orange=300, red=600)
BYTES_PER_MIB = 1024 * 1024
TOP_PODS = 20


def is_container_memory() -> Column:
    """Check whether a row is a container memory sample. Rows missing a pod or container label are node or pod totals."""
    return (
        (col("metric") == WORKING_SET) & (col("pod") != "") & (col("container") != "")
    )


def bytes_to_mib(byte_count: Column) -> Column:
    """Convert bytes to MiB."""
    return byte_count / BYTES_PER_MIB


def get_top_pods(
    feed: DataFrame,
    now: datetime,
    limit: int = TOP_PODS,
    grid: EvaluationGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return the pods with the largest working set at ``now``."""
    recent_rows = feed.filter(
        is_container_memory() & in_time_range(col("ts"), grid.lookback, now)
    )
    return rank_pods_by_memory(
        timeseries.get_latest_samples(recent_rows, CONTAINER_LABELS), limit
    )


def rank_pods_by_memory(samples: DataFrame, limit: int = TOP_PODS) -> DataFrame:
    """Return the top pods by total memory usage, given one ``value`` per container."""
    pod_usage = samples.groupBy(*POD_LABELS).agg(
        bytes_to_mib(F.sum("value")).alias("memory_mib")
    )
    return top_n(pod_usage, _memory_sort_order(), limit).withColumn(
        "band", classify_severity(col("memory_mib"), MIB_BANDS)
    )


def compute_pod_memory_history(
    feed: DataFrame, limit: int = TOP_PODS, grid: EvaluationGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute each pod's working set at every grid point, with a rank (``top_place``) for the top ``limit`` pods."""
    blocks = timeseries.assign_samples_to_blocks(
        feed.filter(is_container_memory()), CONTAINER_LABELS, grid
    )
    pod_usage = materialise(
        timeseries.sliding_latest(blocks, CONTAINER_LABELS, grid)
        .groupBy(*POD_LABELS, "eval_ts")
        .agg(
            count("*").alias("series_count"),
            bytes_to_mib(F.sum("value")).alias("memory_mib"),
        )
    )
    # Ranking all pods for a timestamp would put them in one task, so compute the top k separately and join them back.
    # Materialising the result gives Spark its size, so it is broadcast only when small enough.
    ranked = top_k_per_group(
        pod_usage, ["eval_ts"], _memory_sort_order(), limit, "top_place"
    )
    top_pods = materialise(ranked.select(*POD_LABELS, "eval_ts", "top_place"))
    return pod_usage.withColumn(
        "band", classify_severity(col("memory_mib"), MIB_BANDS)
    ).join(top_pods, [*POD_LABELS, "eval_ts"], "left")


def container_windows(
    feed: DataFrame, grid: EvaluationGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute each container's minimum, maximum and mean working set over every grid point's lookback window."""
    blocks = timeseries.assign_samples_to_blocks(
        feed.filter(is_container_memory()), CONTAINER_LABELS, grid
    )
    return timeseries.sliding_aggregate(
        blocks.withColumn("value", bytes_to_mib(col("value"))),
        CONTAINER_LABELS,
        grid,
        sample_count=count("value"),
        min_mib=F.min("value"),
        max_mib=F.max("value"),
        mean_mib=avg("value"),
    ).drop("latest")


def estimate_container_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate memory quantiles per namespace and container name, across pods and time, for sizing memory limits."""
    return group_quantiles(
        timeseries.deduplicate_samples(
            feed.filter(is_container_memory()), CONTAINER_LABELS
        ),
        ["namespace", "container"],
        bytes_to_mib(col("value")),
        {"p50_mib": 0.5, "p90_mib": 0.9, "p95_mib": 0.95},
        count("*").alias("sample_count"),
        bytes_to_mib(F.max("value")).alias("max_mib"),
    )


def _memory_sort_order() -> SortOrder:
    return [desc("memory_mib"), *POD_LABELS]
