"""Test helpers for building small tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.tables import MOVIE_COLUMNS, SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<smallint>": pa.list_(pa.int16()),
    "array<float>": pa.list_(pa.float32()),
}
ARROW_SCHEMAS = {
    table: pa.schema(
        [
            (name, ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, columns.split(","))
        ]
    )
    for table, columns in SCHEMAS.items()
}
MOVIE_HEADER = ",".join(MOVIE_COLUMNS)
NOON = datetime(2026, 3, 14, 12, tzinfo=UTC)


def seconds_after_noon(seconds):
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(table, rows):
    """Build an Arrow table with ``table``'s schema from dicts or column-ordered tuples. Omitted columns are null."""
    schema = ARROW_SCHEMAS[table]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_files(directory, contents):
    """Write a mapping of file names to text into ``directory``, without newline translation."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _normalise_and_sort(zip(*[column.to_pylist() for column in table.columns]))


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if Path(data_dir, f"{table}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        result = connection.sql(sql)
        return result.columns, _normalise_and_sort(result.fetchall())


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _normalise_and_sort(actual)
    expected = _normalise_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_task_shuffle_rows(spark, action):
    """Run ``action`` and return the maximum number of shuffle records read by a single task."""
    return max(
        (
            task.shuffleReadMetrics().recordsRead()
            for task in collect_task_metrics(spark, action)
        ),
        default=0,
    )


def collect_task_metrics(spark, action):
    """Run ``action`` and return the metrics for each of its tasks."""
    context = spark.sparkContext
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    context._jsc.sc().listenerBus().waitUntilEmpty()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    action()
    context._jsc.sc().listenerBus().waitUntilEmpty()
    metrics = []
    for job_id in set(tracker.getJobIdsForGroup()) - existing_job_ids:
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = status_store.taskList(stage_id, 0, 1000)
            metrics += [
                tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
            ]
    return metrics


def simulate_executor_loss(spark):
    """Simulate losing every executor by discarding all shuffle output and cached blocks."""
    context = spark.sparkContext._jsc.sc()
    block_manager = context.env().blockManager()
    context.env().mapOutputTracker().removeOutputsOnExecutor(block_manager.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)


def _approx_equal(left, right):
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def _normalise_and_sort(rows):
    def to_utc(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted((tuple(map(to_utc, row)) for row in rows), key=sort_key)
