"""Element-wise summation of fixed-size arrays using per-partition partial sums."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.chunks import configure_arrow_batch_size


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn(batch)`` over all Arrow batches of ``df`` and return a float array.

    Each task computes a partial sum, and Spark aggregates the non-zero elements. Only one array of ``shape`` is
    collected to the driver, regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.flat[nonzero_indices]}
        )

    configure_arrow_batch_size(df.sparkSession)
    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total
