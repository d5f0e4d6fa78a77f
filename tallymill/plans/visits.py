"""Visit counters rebuilt from the request log, which may contain duplicate requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallymill.functions.times import HOUR, floor_time
from tallymill.operators.ranking import with_row_number


def drop_null_counter_keys(visits: DataFrame) -> DataFrame:
    """Drop visits with a null ``counter_key``."""
    return visits.filter(col("counter_key").isNotNull())


def compute_running_counts(visits: DataFrame) -> DataFrame:
    """Compute each counter's running count at every visit. Hot keys are split across multiple tasks."""
    return with_row_number(
        _deduplicate_visits(visits),
        ["counter_key"],
        ["ts", "visit_id"],
        "running_count",
    )


def compute_hourly_counts(visits: DataFrame, saved_counts: DataFrame) -> DataFrame:
    """Count visits per counter and UTC hour, with an end-of-hour running total that starts from ``saved_count``."""
    hourly = (
        _deduplicate_visits(visits)
        .groupBy("counter_key", floor_time(col("ts"), HOUR).alias("hour_start"))
        .agg(count("*").alias("new_visits"))
    )
    running_total = F.sum("new_visits").over(
        Window.partitionBy("counter_key").orderBy("hour_start")
    )
    closing_count = coalesce("saved_count", lit(0)) + running_total
    return hourly.join(saved_counts, "counter_key", "left").select(
        *hourly.columns, closing_count.alias("closing_count")
    )


def _deduplicate_visits(visits: DataFrame) -> DataFrame:
    # Rows with the same visit_id are exact duplicates.
    return (
        drop_null_counter_keys(visits)
        .select("visit_id", "counter_key", "ts")
        .distinct()
    )
