"""Apply vectorised functions to a column in chunks of bounded size."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Temporary arrays use tens of bytes per byte of text, so this size bounds worker memory and is CPU cache-friendly.
CHUNK_SIZE = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a limit. Results are unaffected.

    The JVM and the Python worker each hold off-heap copies of a batch, and text batches reach 64 MB by default.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * CHUNK_SIZE)


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about ``chunk_size`` bytes (for strings) or elements (for lists). Rows are never split."""
    if pa.types.is_list(values.type):
        lengths = values.value_lengths()
    elif values.type in (
        pa.string(),
        pa.large_string(),
        pa.binary(),
        pa.large_binary(),
    ):
        lengths = pc.binary_length(values)
    else:
        lengths = pa.repeat(1, len(values))
    chunk_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // chunk_size
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(values)]
    return (values[start:stop] for start, stop in zip(bounds, bounds[1:]))


def apply_chunked_udf(
    func: Callable, column: Column | str, result_type: str, chunk_size: int = CHUNK_SIZE
) -> Column:
    """Apply ``func`` to chunks of ``column`` as an Arrow UDF. Only that column is sent to Python.

    ``func`` takes an Arrow array and returns one value per row, or one array per field for a struct result.
    Directly chained calls share one Python worker. See also ``configure_arrow_batch_size``.
    """
    configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_size):
                yield _as_arrow(func(chunk), arrow_type)
        # Workers are reused across tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on its result.
    return arrow_udf(run, spark_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct)
    return temp_df.withColumns(
        {name: col(temp_col)[name] for name in temp_df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def _as_arrow(result: Sequence, arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_struct(arrow_type):
        fields = [
            _as_arrow(values, field.type)
            for values, field in zip(result, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))
    return (
        result.cast(arrow_type)
        if isinstance(result, pa.Array)
        else pa.array(result, arrow_type)
    )
