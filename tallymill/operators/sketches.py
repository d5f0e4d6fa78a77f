"""Sketches with bounded size and error, for queries whose exact answer would shuffle every value."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from tallymill.workspace import checkpoint


def frequent_items(
    df: DataFrame, column: str, support: float, error: float
) -> DataFrame:
    """Find, in one pass, the values that make up at least a ``support`` fraction of a string column's N non-null rows.

    Returns ``column``, ``estimated_count`` and ``total`` (exactly N). Estimates never overcount, and undercount by
    less than ``error * N``. Every value with at least ``support * N`` rows is reported, and none with fewer than
    ``(support - error) * N``. Each task emits a Misra-Gries summary of at most ``1 / error`` values.
    """
    if not 0 < error <= support <= 1:
        raise ValueError("0 < error <= support <= 1 is required")
    capacity = math.ceil(1 / error)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, n_rows = _build_weight_table([], []), 0
        for batch in batches:
            n_rows += batch.num_rows
            summary = _merge(
                summary,
                _build_weight_table(*batch.column(0).value_counts().flatten()),
                capacity,
            )
        yield from summary.to_batches()
        # Emit the row count under a null sentinel item, so the total needs no second pass.
        yield from _build_weight_table([None], [n_rows]).to_batches()

    summaries = (
        df.select(column)
        .filter(col(column).isNotNull())
        .mapInArrow(summarise_partition, "item string, weight bigint")
    )
    merged = checkpoint(
        summaries.groupBy("item").agg(F.sum("weight").alias("estimated_count"))
    )
    total = (
        merged.filter(col("item").isNull()).agg(F.sum("estimated_count")).first()[0]
        or 0
    )
    return merged.filter(
        col("item").isNotNull() & (col("estimated_count") >= (support - error) * total)
    ).select(
        col("item").alias(column),
        "estimated_count",
        lit(total).cast("bigint").alias("total"),
    )


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    *agg_exprs: Column,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact ``agg_exprs`` and an approximation of each of the named ``quantiles`` per group.

    Every estimate is one of the group's values, with a rank within ``rank_error`` of the requested quantile.
    """
    sketch = percentile_approx(
        value, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    grouped = df.groupBy(*keys).agg(*agg_exprs, sketch.alias("_quantiles"))
    return grouped.withColumns(
        {name: col("_quantiles")[i] for i, name in enumerate(quantiles)}
    ).drop("_quantiles")


def _build_weight_table(items: Sequence, weights: Sequence) -> pa.Table:
    return pa.table(
        [items, weights],
        schema=pa.schema([("item", pa.string()), ("weight", pa.int64())]),
    )


def _merge(left: pa.Table, right: pa.Table, capacity: int) -> pa.Table:
    """Merge two Misra-Gries summaries, decrementing all weights equally until at most ``capacity`` remain positive."""
    totals = (
        pa.concat_tables([left, right])
        .group_by("item", use_threads=False)
        .aggregate([("weight", "sum")])
    )
    weights = totals["weight_sum"].to_numpy()
    decrement = (
        np.partition(weights, -capacity - 1)[-capacity - 1]
        if len(weights) > capacity
        else 0
    )
    return _build_weight_table(totals["item"], weights - decrement).filter(
        weights > decrement
    )
