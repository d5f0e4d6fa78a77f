"""Parquet table schemas and readers. Explicit schemas avoid a schema inference job on each read."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MOVIE_COLUMNS = (
    "movie_id",
    "title",
    "original_title",
    "genres",
    "rating_score",
    "year",
    "rating_count",
    "collect_count",
    "directors",
    "countries",
    "summary",
)

SCHEMAS = {
    "movie_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "movie_exports": "file_id bigint, file_name string, received_at timestamp, content string",
    "movies_raw": ", ".join(f"{name} string" for name in MOVIE_COLUMNS),
    "text_lines": "line_id bigint, file_name string, line_text string",
    "metric_samples": (
        "metric string, instance string, cpu string, mode string, namespace string, pod string, container string, "
        "ts timestamp, value double, received_at timestamp"
    ),
    "visits": "visit_id bigint, counter_key string, ts timestamp, received_at timestamp",
    "visit_counters": "counter_key string, saved_count bigint",
    "digit_images": "image_id bigint, split_name string, pixels array<smallint>, label int",
    "model_weights": "layer_name string, unit_no int, bias float, weights array<float>",
    "training_runs": "run_id bigint, run_mode string, world_size int, epochs int, batch_size int, learning_rate double",
    "batch_losses": (
        "run_id bigint, epoch_no int, worker_rank int, batch_no int, sample_count int, loss double, step_seconds double"
    ),
    "digit_scores": "run_id bigint, image_id bigint, scores array<float>",
}


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` using the schema for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that scanning it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)
