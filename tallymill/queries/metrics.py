"""Reports on the stored metric samples. The latest sample timestamp is always used as the current time."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.dashboard import refresh_dashboard
from tallymill.operators.profiling import profile_missing_values
from tallymill.operators.timeseries import get_latest_timestamp
from tallymill.plans import dashboard, feed, nodes, pods
from tallymill.sources.tables import read_table, table_path


def metric_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each column using type-specific rules."""
    return profile_missing_values(_read_samples(spark, data_dir))


def metric_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, duplicate, conflicting and late rows and long gaps in each node's feed."""
    return feed.feed_health(_read_samples(spark, data_dir))


def series_last_and_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest value and mean of each series over the last 30 minutes."""
    samples = _read_samples(spark, data_dir)
    return feed.last_and_mean(samples, get_latest_timestamp(samples))


def cpu_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CPU counter's rate over a five-minute sliding window, accounting for counter resets."""
    return nodes.compute_cpu_rates(_read_samples(spark, data_dir))


def node_cpu_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's CPU utilisation and threshold band at 30-second intervals."""
    return nodes.cpu_utilisation(_read_samples(spark, data_dir))


def node_memory_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's memory utilisation and threshold band at timestamps where it reported both gauges."""
    return nodes.memory_utilisation(_read_samples(spark, data_dir))


def cpu_mode_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU seconds per node, mode and hour."""
    return nodes.compute_cpu_mode_breakdown(_read_samples(spark, data_dir))


def cpu_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a node's CPU utilisation was at least 70%."""
    return nodes.find_cpu_pressure_episodes(_read_samples(spark, data_dir))


def top_pods_by_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pods by current working set size."""
    samples = _read_samples(spark, data_dir)
    return pods.get_top_pods(samples, get_latest_timestamp(samples))


def pod_memory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pod's working set at 30-second intervals, with its rank when it is in the top 20."""
    return pods.compute_pod_memory_history(_read_samples(spark, data_dir))


def container_memory_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each container's min, max and mean memory over a five-minute sliding window, including late samples."""
    return pods.container_windows(_read_samples(spark, data_dir))


def approx_container_memory_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of memory usage per container type."""
    return pods.estimate_container_quantiles(_read_samples(spark, data_dir))


def node_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each node's current CPU and memory utilisation and pod memory, including nodes with no recent samples."""
    samples = _read_samples(spark, data_dir)
    return dashboard.node_overview(samples, get_latest_timestamp(samples))


def dashboard_node_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's CPU and memory time series for the last 30 minutes."""
    samples = _read_samples(spark, data_dir)
    return dashboard.node_points(samples, get_latest_timestamp(samples))


def dashboard_legends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard and return the legends of its three panels."""
    return refresh_dashboard(spark, table_path(data_dir, "metric_samples"))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
