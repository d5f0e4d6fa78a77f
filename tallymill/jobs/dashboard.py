"""Cluster dashboard refresh job."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.timeseries import get_latest_timestamp
from tallymill.plans import dashboard
from tallymill.plans.feed import DASHBOARD_RANGE
from tallymill.reporting import log_values
from tallymill.sources.filesystem import check_safe_to_overwrite
from tallymill.sources.tables import read_with_schema
from tallymill.workspace import new_scratch_path, materialise


def refresh_dashboard(
    spark: SparkSession,
    samples_path: str,
    now: datetime | None = None,
    time_range: timedelta = DASHBOARD_RANGE,
    points_path: str | None = None,
) -> DataFrame:
    """Write CPU and memory time series for all nodes, and return the legends for those panels and the top pods.

    Args:
        samples_path: Input table of metric samples.
        now: End of the time range. Defaults to the latest sample time, not the wall clock, for reproducibility.
        time_range: Lookback window, such as 30m or 6h.
        points_path: Parquet table to overwrite with the data points. Defaults to a table in the shared directory.
    """
    samples = read_with_schema(spark, samples_path, "metric_samples")
    now = now or get_latest_timestamp(samples)
    points_path = points_path or new_scratch_path(spark, "dashboard-points")
    check_safe_to_overwrite(spark, points_path, samples_path)
    points = materialise(
        dashboard.node_points(samples, now, time_range), points_path, replace=True
    )
    log_values(
        "Dashboard refreshed", now=now.isoformat(), range=time_range, points=points_path
    )
    return dashboard.node_legends(points).unionByName(
        dashboard.pod_legends(samples, now)
    )
