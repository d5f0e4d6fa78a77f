"""Storage for intermediate results that must survive executor loss.

Results are stored in the shared directory set by ``spark.checkpoint.dir``. Only a local session may omit that setting,
in which case a temporary directory is used. Anything the library writes there is deleted when the process exits.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tallymill.session import is_local
from tallymill.sources.filesystem import check_paths_empty, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PROCESS_FOLDER_NAME = f"scratch-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory that all executors can read and write."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallymill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. It is deleted when this process exits."""
    return f"{_get_process_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it when the context exits."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_table(df: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialise ``df`` as a Parquet table with the given write ``options``, and delete it when the context exits."""
    with scratch_folder(df.sparkSession, "table") as path:
        df.write.options(**options).parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so its rows and partitioning stay fixed."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise(
    df: DataFrame, path: str | None = None, replace: bool = False
) -> DataFrame:
    """Write ``df`` as a Parquet table, by default in the shared directory, and return a scan of that table.

    Raises an error if ``path`` already contains data, unless ``replace`` is set.
    """
    if not replace:
        check_paths_empty(df.sparkSession, path)
    path = path or new_scratch_path(df.sparkSession, "table")
    df.write.mode("overwrite" if replace else "append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def force_evaluation(df: DataFrame) -> None:
    """Fully evaluate ``df`` with a no-op write to trigger side effects, such as observed metrics or saved data."""
    df.write.format("noop").mode("append").save()


@contextmanager
def broadcast_value(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size, and destroy the broadcast variable when the context exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lost blocks are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _get_process_folder(spark: SparkSession) -> str:
    """Return this process's scratch directory under the shared directory, creating it if needed."""
    process_dir = f"{get_shared_folder(spark)}/{_PROCESS_FOLDER_NAME}"
    fs, hadoop_path = resolve_hadoop_path(spark, process_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return process_dir
