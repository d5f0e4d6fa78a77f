"""Configure and start file-source streaming queries that write to versioned tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallymill.session import overridden
from tallymill.sources.filesystem import glob_paths, qualify_path
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.versioned import VersionedTable

# Number of writes between snapshots of a frequently updated table.
SNAPSHOT_EVERY = 24
# Version assigned to a table's seed rows.
BEFORE_FIRST_BATCH = -1

# Applied unless already set on the session.
STREAM_DEFAULTS = {
    # Vocabulary and deduplication state outgrows the heap; RocksDB keeps it on disk and uploads only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Also applied for checkpoints on a mounted disk, where the default file manager spawns a process for every rename.
MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop already writes its own checksum alongside every file on a mounted disk.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Input, output, checkpoint, trigger and rate limit settings for a streaming job.

    Attributes:
        input_path: The directory monitored for new files.
        table_path: The path of the output table.
        progress_path: The checkpoint location, on shared storage. A restarted job resumes from it.
        every: The trigger interval, such as '30 seconds'. If unset, the job processes all available data, then stops.
        files_per_batch: The maximum number of files per micro-batch; the rest are deferred to later batches.
        state_partitions: The number of state store partitions, fixed on the first run. Defaults to the session's
            shuffle partitions.
    """

    input_path: str
    table_path: str
    progress_path: str
    every: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return an optionally rate-limited stream reader that picks up new files regardless of modification time."""
        reader = spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def arriving(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the Parquet files in ``input_path`` as a stream, using the schema of ``table_name``."""
        return self.reader(spark).schema(SCHEMAS[table_name]).parquet(self.input_path)


def start(
    stream_df: DataFrame,
    config: StreamConfig,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query on ``stream_df`` that passes each micro-batch and its id to ``write_batch``."""
    spark = stream_df.sparkSession
    offset_files = glob_paths(spark, f"{config.progress_path}/offsets/*")
    if not offset_files and VersionedTable(
        spark, config.table_path
    ).latest_version() not in (None, BEFORE_FIRST_BATCH):
        # Batch ids would restart at 0 and be mistaken for replays.
        raise ValueError(
            f"{config.table_path} was not written with the progress in {config.progress_path}"
        )

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # A query copies the session config when it starts, so the caller's settings can be restored immediately.
    with overridden(spark, _build_stream_settings(spark, config)):
        return writer.option("checkpointLocation", config.progress_path).start()


def _build_stream_settings(spark: SparkSession, config: StreamConfig) -> dict[str, str]:
    """Return the Spark SQL settings for a streaming query."""
    is_mounted = qualify_path(spark, config.progress_path).startswith("file:")
    defaults = STREAM_DEFAULTS | (MOUNTED_DISK_DEFAULTS if is_mounted else {})
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    return settings
