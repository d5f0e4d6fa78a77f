"""Visit counter history queries over the stored request log."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import visits
from tallymill.sources.tables import read_table


def visit_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the running count for its counter."""
    return visits.compute_running_counts(read_table(spark, data_dir, "visits"))


def visit_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly visit count and end-of-hour total for each counter."""
    return visits.compute_hourly_counts(
        read_table(spark, data_dir, "visits"),
        read_table(spark, data_dir, "visit_counters"),
    )
