"""Operators for labelled time series: DataFrames with label columns, ``ts`` and ``value``.

No operator sorts an entire series in a single task. Series are partitioned into time blocks first, so long or
high-frequency series are distributed across the cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
    window,
)

from tallymill.functions.numbers import is_finite
from tallymill.functions.times import (
    EPOCH,
    floor_time,
    to_interval_string,
    to_micros,
    seconds_between,
)
from tallymill.operators.partitioning import detect_key_skew, partitions_for_rows


@dataclass(frozen=True)
class EvaluationGrid:
    """The evenly spaced timestamps (grid points) at which series are evaluated.

    Attributes:
        step: The evaluation interval. Grid points are aligned to multiples of it.
        lookback: The window length. The window for grid point ``t`` covers ``(t - lookback, t]``.
        block: The time range that one task evaluates for a series. It does not affect results. Shorter blocks
            increase parallelism for dense series, but each block also reads the preceding lookback window.
    """

    step: timedelta = timedelta(seconds=30)
    lookback: timedelta = timedelta(minutes=5)
    block: timedelta = timedelta(minutes=30)

    def __post_init__(self) -> None:
        if min(self.step, self.lookback, self.block) <= timedelta(0):
            raise ValueError("step, lookback and block must be positive")
        if self.lookback % self.step or self.block % self.step:
            raise ValueError("lookback and block must be multiples of the step")

    def first_point(self, ts: Column) -> Column:
        """Return the first grid point at or after ``ts``, in epoch microseconds."""
        return unix_micros(ts) + pmod(-unix_micros(ts), to_micros(self.step))

    def points_seeing(self, ts: Column) -> Column:
        """Return the timestamps of all grid points whose lookback window contains ``ts``."""
        offsets = sequence(
            lit(0), lit(to_micros(self.lookback) - 1), lit(to_micros(self.step))
        )
        return transform(
            offsets, lambda offset: timestamp_micros(self.first_point(ts) + offset)
        )

    def block_window(self) -> Column:
        """Return overlapping windows on ``ts``, each covering one block plus the preceding lookback."""
        # Spark windows are [start, end); a one-microsecond offset makes them (start, end].
        return window(
            "ts",
            to_interval_string(self.block + self.lookback),
            to_interval_string(self.block),
            "1 microsecond",
        )


def get_latest_timestamp(feed: DataFrame) -> datetime:
    """Return the maximum ``ts``, used in place of wall-clock time, or the epoch if the feed is empty."""
    return EPOCH + timedelta(
        microseconds=feed.agg(unix_micros(F.max("ts"))).first()[0] or 0
    )


def filter_valid_rows(feed: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Keep rows with a finite value and replace null labels with ``''``."""
    return feed.filter(is_finite(col("value"))).fillna("", list(labels))


def deduplicate_samples(
    feed: DataFrame, labels: Sequence[str], bucket_col: str | None = None
) -> DataFrame:
    """Deduplicate samples by series and ``ts``, keeping the maximum finite value.

    ``bucket_col`` names a column that splits each series into time buckets. If given, duplicates are dropped while
    the buckets are sorted, and downstream windows over the buckets reuse that shuffle and sort. An initial pass over
    the keys detects skewed buckets; only those are pre-aggregated in a separate shuffle.
    """
    if bucket_col is None:
        return _max_value_per_timestamp(filter_valid_rows(feed, labels), labels)
    keys = [*labels, bucket_col]
    valid_rows = filter_valid_rows(feed, labels).select(*keys, "ts", "value")
    # Count invalid rows too, so skew detection can skip the value column, which makes up most of the table.
    row_count, is_hot_key = detect_key_skew(feed.fillna("", list(labels)), keys)
    pre_aggregated = valid_rows.filter(~is_hot_key).unionByName(
        _max_value_per_timestamp(valid_rows.filter(is_hot_key), keys)
    )
    # Spark would coalesce partitions by compressed size, and samples compress so well that tasks would be oversized.
    partitioned = pre_aggregated.repartition(
        partitions_for_rows(feed.sparkSession, row_count), *keys
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "ts").orderBy(desc("value"))
    )
    return (
        partitioned.withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place")
    )


def get_latest_samples(feed: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the latest sample for each series. Supports streaming input."""
    latest = (
        filter_valid_rows(feed, labels)
        .groupBy(*labels)
        .agg(F.max(struct("ts", "value")).alias("newest"))
    )
    return latest.select(*labels, "newest.*")


def assign_samples_to_blocks(
    feed: DataFrame,
    labels: Sequence[str],
    grid: EvaluationGrid,
    shuffle_once: bool = False,
) -> DataFrame:
    """Deduplicate samples and assign each to every block that needs it, as input for the sliding operators.

    ``shuffle_once`` avoids one of the two shuffles at the cost of a second pass over the labels and timestamps. Use it
    when the feed is cheap to rescan, such as a large fraction of a stored table.
    """

    def assign_blocks(df: DataFrame) -> DataFrame:
        windowed = df.withColumn("window", grid.block_window())
        return windowed.select(
            *labels, (unix_micros("window.end") - 1).alias("block_end"), "ts", "value"
        )

    if shuffle_once:
        return deduplicate_samples(assign_blocks(feed), labels, "block_end")
    return assign_blocks(deduplicate_samples(feed, labels))


def sliding_aggregate(
    blocks: DataFrame, labels: Sequence[str], grid: EvaluationGrid, **aggs: Column
) -> DataFrame:
    """Compute ``aggs`` and the ``latest`` sample for each series and ``eval_ts`` with a non-empty lookback window.

    Each aggregation must be a single aggregate function that ignores nulls, such as ``count("value")``. It runs over
    a sliding window frame, which avoids replicating a sample for every window that contains it.
    """
    sample_cols = [
        name for name in blocks.columns if name not in (*labels, "block_end")
    ]
    null_if_filled = {name: when(col("repeat") == 0, col(name)) for name in sample_cols}
    lookback_window = (
        Window.partitionBy(*labels, "block_end")
        .orderBy("point")
        .rangeBetween(to_micros(grid.step - grid.lookback), 0)
    )
    return (
        _forward_fill_to_grid(blocks, labels, grid)
        .withColumns({"latest": struct(*sample_cols), **null_if_filled})
        .withColumns({name: agg.over(lookback_window) for name, agg in aggs.items()})
        .filter("stands_for_point")
        .select(*labels, timestamp_micros("point").alias("eval_ts"), *aggs, "latest")
    )


def sliding_latest(
    blocks: DataFrame, labels: Sequence[str], grid: EvaluationGrid
) -> DataFrame:
    """Return the latest ``value`` in each grid point's lookback window."""
    return sliding_aggregate(blocks, labels, grid).select(
        *labels, "eval_ts", "latest.value"
    )


def sliding_rate(
    blocks: DataFrame, labels: Sequence[str], grid: EvaluationGrid
) -> DataFrame:
    """Compute a counter's ``sample_count`` and per-second ``rate`` for each lookback window with at least two samples.

    The rate is the sum of the increases between consecutive samples divided by the time from the first to the last,
    without extrapolation to the window boundaries. Running totals are never subtracted, so a very large value cannot
    cause small increases to be lost to floating-point cancellation.
    """
    series_window = _time_ordered_window(*labels, "block_end")
    increase = coalesce(
        _counter_increase(col("value"), lead("value").over(series_window)), lit(0.0)
    )
    is_same_point = grid.first_point(lead("ts").over(series_window)).eqNullSafe(
        grid.first_point(col("ts"))
    )
    window_stats = sliding_aggregate(
        blocks.withColumns(
            {
                "inner_rise": when(is_same_point, increase),
                "onward_rise": when(~is_same_point, increase),
            }
        ),
        labels,
        grid,
        sample_count=count("ts"),
        first_ts=F.min("ts"),
        inner_rises=F.sum("inner_rise"),
        # At most one entry per grid point in the lookback, in time order. The last extends past the window end.
        onward_rises=collect_list("onward_rise"),
    )
    in_window_increases = F.slice("onward_rises", 1, size("onward_rises") - 1)
    total_increase = aggregate(
        in_window_increases, coalesce("inner_rises", lit(0.0)), lambda acc, x: acc + x
    )
    rate = total_increase / seconds_between(col("first_ts"), col("latest.ts"))
    return window_stats.filter(col("sample_count") >= 2).select(
        *labels, "eval_ts", "sample_count", rate.alias("rate")
    )


def evaluate_instant(
    recent_rows: DataFrame,
    labels: Sequence[str],
    bucket_duration: timedelta = EvaluationGrid.step,
) -> DataFrame:
    """Return the latest ``ts``, latest ``value`` and ``rate`` per series, given the rows of one lookback window.

    Each series is sorted in time buckets to bound the work per task. ``bucket_duration`` does not affect the result.
    """
    rate = try_divide(
        F.sum("increase"), seconds_between(F.min("first_ts"), F.max("last_ts"))
    )
    bucket_stats = _summarise_periods(
        _with_period_start(deduplicate_samples(recent_rows, labels), bucket_duration),
        labels,
    )
    return bucket_stats.groupBy(*labels).agg(
        F.max("last_ts").alias("ts"),
        max_by("closing", "last_ts").alias("value"),
        rate.alias("rate"),
    )


def increase_per_period(
    feed: DataFrame, labels: Sequence[str], period: timedelta
) -> DataFrame:
    """Compute a counter's ``increase`` and ``reset_count`` per ``period_start``, omitting periods with a null increase.

    Increases are computed between consecutive deduplicated samples and attributed to the later sample's period,
    regardless of the age of the earlier sample.
    """
    samples = deduplicate_samples(
        _with_period_start(feed, period), labels, "period_start"
    )
    period_stats = _summarise_periods(samples, labels).filter(
        col("increase").isNotNull()
    )
    return period_stats.select(*labels, "period_start", "increase", "reset_count")


def find_consecutive_runs(
    points: DataFrame, labels: Sequence[str], grid: EvaluationGrid, *aggs: Column
) -> DataFrame:
    """Sessionise consecutive grid points into runs and return ``start_ts``, ``end_ts`` and ``aggs`` for each run."""
    session_window = F.session_window("eval_ts", to_interval_string(grid.step * 1.5))
    bounds = F.min("eval_ts").alias("start_ts"), F.max("eval_ts").alias("end_ts")
    return (
        points.groupBy(*labels, session_window)
        .agg(*bounds, *aggs)
        .drop("session_window")
    )


def _max_value_per_timestamp(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "ts").agg(F.max("value").alias("value"))


def _with_period_start(df: DataFrame, period: timedelta) -> DataFrame:
    return df.withColumn("period_start", floor_time(col("ts"), period))


def _summarise_periods(samples: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute ``first_ts``, ``last_ts``, ``closing`` value, ``increase`` and ``reset_count`` per series and period.

    Samples are compared within each period first. The increase across period boundaries is then added from the
    aggregated rows, one per series and ``period_start``.
    """
    value = col("value")
    previous = col("previous")
    period_stats = (
        samples.withColumn(
            "previous", lag("value").over(_time_ordered_window(*labels, "period_start"))
        )
        .groupBy(*labels, "period_start")
        .agg(
            F.sum(_counter_increase(previous, value)).alias("inner_rise"),
            count_if(value < previous).alias("inner_resets"),
            min_by("value", "ts").alias("opening"),
            max_by("value", "ts").alias("closing"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    previous_closing = lag("closing").over(
        Window.partitionBy(*labels).orderBy("period_start")
    )
    inner_increase = col("inner_rise")
    boundary_increase = _counter_increase(previous_closing, col("opening"))
    reset_count = col("inner_resets") + when(
        col("opening") < previous_closing, 1
    ).otherwise(0)
    return period_stats.withColumns(
        {
            "increase": coalesce(
                inner_increase + boundary_increase, inner_increase, boundary_increase
            ),
            "reset_count": reset_count,
        }
    )


def _forward_fill_to_grid(
    blocks: DataFrame, labels: Sequence[str], grid: EvaluationGrid
) -> DataFrame:
    """Align each sample to its first grid ``point`` and forward-fill it until it is superseded or becomes stale.

    Filled rows have ``repeat`` > 0. Each grid point in the block with a non-empty lookback window has exactly one row
    flagged ``stands_for_point``, which holds its latest sample.
    """
    step_micros = to_micros(grid.step)
    ts_micros = unix_micros("ts")
    next_ts_micros = unix_micros(
        lead("ts").over(_time_ordered_window(*labels, "block_end"))
    )
    stale_from = least(
        next_ts_micros, ts_micros + to_micros(grid.lookback), col("block_end") + 1
    )
    first_point = grid.first_point(col("ts"))
    points = sequence(
        first_point, greatest(first_point, col("stale_from") - 1), lit(step_micros)
    )
    is_in_block = col("point") > col("block_end") - to_micros(grid.block)
    return (
        blocks.withColumn("stale_from", stale_from)
        .select("*", posexplode(points).alias("repeat", "point"))
        .withColumn(
            "stands_for_point", is_in_block & (col("point") < col("stale_from"))
        )
    )


def _time_ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ts")


def _counter_increase(previous: Column, value: Column) -> Column:
    """Return the counter increase between two samples, treating a decrease as a reset to zero."""
    return when(value < previous, value).otherwise(value - previous)
