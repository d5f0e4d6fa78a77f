"""Skew-resistant ranking and row numbering that avoid sending a whole group to one task.

For deterministic results, every ``order`` should be a total order, or tie only on interchangeable rows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tallymill.workspace import checkpoint

SortOrder = Sequence[Column | str]

# The low bits of monotonically_increasing_id hold the row index within a partition.
_PARTITION_ROW_MASK = 2**33 - 1


def top_n(
    df: DataFrame, order: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based 32-bit ``rank_col`` first. Each task emits only its local top ``n``."""
    return top_k_per_group(
        df.orderBy(*order).limit(n) if n <= _get_window_group_limit(df) else df,
        [],
        order,
        n,
        rank_col,
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with the keys and a 1-based 32-bit ``rank_col`` as the first columns.

    For a small ``k`` Spark limits every group to ``k`` rows per task before the shuffle. Above its window group limit
    threshold, the groups are numbered across many tasks instead. Rows and types are the same either way.
    """
    if k <= _get_window_group_limit(df):
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_row_number(df, keys, order, rank_col)
    non_key_columns = [name for name in df.columns if name not in keys]
    return ranked.filter(col(rank_col) <= k).select(
        *keys, col(rank_col).cast("int"), *non_key_columns
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    after: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, a 1-based 64-bit row number within each group, or over all rows if ``keys`` is empty.

    The rows are sorted once into evenly sized range partitions, so a huge group spans many tasks, and are numbered
    within each partition. Only a partition's first group can have earlier rows, so one offset per partition is
    broadcast. The sort runs eagerly.

    ``after`` continues an earlier numbering: it has one row per group, with the keys and the last ``output_col`` value.
    """
    rows = df.withColumns({"_is_row": lit(True), "_weight": lit(1).cast("bigint")})
    if after is not None:
        seed_rows = after.select(
            *keys, lit(False).alias("_is_row"), col(output_col).alias("_weight")
        )
        rows = rows.unionByName(seed_rows, allowMissingColumns=True)
        order = ["_is_row", *order]
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    local_index = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    partitioned = partitioned.withColumns(
        {"_range": spark_partition_id(), "_index": local_index}
    )
    local_count = (
        _running_sum_in_group("_weight", keys)
        if keys or after is not None
        else col("_index") + 1
    )
    # Range bounds are sampled. Checkpoint so that all uses below see the same partitioning.
    partitioned = checkpoint(partitioned.withColumn("_count", local_count))

    # There is one first group per partition, so neither broadcast exceeds spark.sql.shuffle.partitions rows.
    first_group_keys = broadcast(partitioned.filter("_index = 0").select(*keys))
    boundary_groups = (
        _null_safe_join(partitioned, first_group_keys, keys, "semi")
        if keys
        else partitioned
    )
    size = F.sum("_weight")
    offset = F.sum(size).over(Window.partitionBy(*keys).orderBy("_range")) - size
    offsets = broadcast(
        boundary_groups.groupBy("_range", *keys)
        .agg(offset.alias("_carry"))
        .filter("_carry != 0")
    )

    numbered = _null_safe_join(
        partitioned.filter("_is_row"), offsets, ["_range", *keys], "left"
    )
    return numbered.select(
        *df.columns, (col("_count") + coalesce("_carry", lit(0))).alias(output_col)
    )


def _running_sum_in_group(weight_col: str, keys: Sequence[str]) -> Column:
    """Return the running sum of ``weight_col`` within a partition, resetting whenever the keys change.

    A window would shuffle and sort the rows again, because Spark cannot know that they are already grouped.
    """

    @arrow_udf("bigint")
    def running_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_row, last_sum = None, 0
        for batch in batches:
            rows = pa.concat_arrays(
                [batch[:1] if last_row is None else last_row, batch]
            )
            is_group_start = np.zeros(len(rows), np.bool_)
            for key in rows.flatten()[1:]:
                is_group_start[1:] |= (
                    np.diff(key.dictionary_encode(null_encoding="encode").indices) != 0
                )
            weights = np.append(last_sum, batch.field(0))
            totals = np.cumsum(weights)
            group_start_indices = np.maximum.accumulate(
                np.arange(len(rows)) * is_group_start
            )
            sums = totals - (totals - weights)[group_start_indices]
            last_row, last_sum = batch[-1:], sums[-1]
            yield pa.array(sums[1:])

    return coalesce(running_sum.asNondeterministic()(struct(weight_col, *keys)), lit(0))


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _get_window_group_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
