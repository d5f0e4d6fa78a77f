"""Partitioning helpers for work that costs far more than reading its input."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod

# Aggregating this many rows with all-distinct keys takes about 100 MB, at 400 bytes per group.
ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 3 * ROWS_PER_TASK

_KEY_BUCKETS = 4096
# Bucket sizes vary randomly in small tables, and an excess this small does not overload a task.
_MIN_SKEW_ROWS = 1000


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in ``df``. This executes any upstream shuffles."""
    return df.rdd.getNumPartitions()


def partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a shuffle partition count targeting ``ROWS_PER_TASK`` rows each, no lower than the session setting.

    Above Spark's bypass merge threshold a task buffers its shuffle output instead of writing it directly, so
    partitions grow to ``MAX_ROWS_PER_TASK`` before their count exceeds that threshold.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        configured,
        min(ceil(n_rows / ROWS_PER_TASK), bypass_threshold),
        ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def detect_key_skew(
    df: DataFrame, keys: Sequence[str], sketched: bool = False
) -> tuple[int, Column]:
    """Return the row count and a predicate matching skewed ``keys``, plus any other keys in the same hash buckets.

    One pass over the keys counts the rows in a fixed number of hash buckets, so neither task memory nor the collected
    result grows with the table. A bucket is hot if it has over twice its expected share of rows.

    ``sketched`` counts with a sketch, which is exact because it has capacity for every bucket. That costs more CPU
    than a ``groupBy``, but the scan reserves no execution memory.
    """
    bucket = pmod(F.hash(*keys), _KEY_BUCKETS)
    if sketched:
        capacity = lit(_KEY_BUCKETS)
        sizes = dict(
            df.agg(call_function("approx_top_k", bucket, capacity, capacity)).first()[0]
        )
    else:
        sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(sizes.values())
    hot_buckets = [
        bucket_id
        for bucket_id, size in sizes.items()
        if size > 2 * n_rows / _KEY_BUCKETS + _MIN_SKEW_ROWS
    ]
    return n_rows, bucket.isin(hot_buckets) if hot_buckets else lit(False)


def repartition_small_scan(scan: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan that has splits for at most half of the cluster's cores. Larger scans are not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, unique_key)
        if 2 * partition_count(scan) <= cores
        else scan
    )
