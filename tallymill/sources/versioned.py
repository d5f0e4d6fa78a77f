"""Versioned Parquet tables with exactly-once appends and upserts.

Each write goes to its own ``version=N`` directory and is committed once Spark writes the ``_SUCCESS`` marker. Streams
use the batch ID as the version, so replaying a batch after a crash is idempotent and readers never see a partial
batch. Write cost scales with the rows written, not with the table size.

A table supports one writer at a time. This module never deletes committed data; directories older than the latest
snapshot are needed only for time travel reads and can be expired externally.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from tallymill.sources.filesystem import glob_paths
from tallymill.sources.tables import create_local_df
from tallymill.workspace import force_evaluation


class VersionedTable:
    """A table stored as a sequence of versioned writes.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        key_columns: Upsert keys. The latest write for a key replaces earlier ones. If empty, writes are appended.
        snapshot_interval: Number of writes between snapshots. Readers skip all versions covered by the latest
            snapshot. Omit for an append-only table that retains all rows.
        retain: Selects the rows to keep in a snapshot. Defaults to all rows.
        schema: If provided, reading the table before its first write returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_columns: Sequence[str] = (),
        snapshot_interval: int | None = None,
        retain: Callable[[DataFrame], DataFrame] = lambda df: df,
        schema: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = key_columns
        self.snapshot_every = snapshot_interval
        self.retain = retain
        self._schema = schema
        self._writes = _VersionDirectories(spark, self.path)
        self._snapshots = _VersionDirectories(spark, f"{self.path}/_snapshots")

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self._writes.versions() + self._snapshots.versions(), default=None)

    def write(self, df: DataFrame, version: int) -> None:
        """Append or upsert ``df`` unless ``version`` is already committed. ``df`` must have at most one row per key."""
        self._become_writer(df.schema)
        self._writes.write_once(df, version)
        if self.snapshot_every and version > 0 and version % self.snapshot_every == 0:
            # Snapshot the previous version, so ``retain`` cannot drop rows that the writer has yet to read.
            self.replace(self.retain(self.read(version - 1)), version - 1)

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a snapshot that replaces the table's contents as of ``version``."""
        self._become_writer(df.schema)
        self._snapshots.write_once(df, version)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of`` (latest by default). Filters on key columns are pushed down."""
        return self.read_from(self.latest_snapshot(as_of), as_of)

    def latest_snapshot(self, as_of: int | None = None) -> int | None:
        """Return the latest committed snapshot version at or before ``as_of``, or ``None`` if there is none."""
        return max(self._snapshots.versions(as_of), default=None)

    def read_from(
        self, snapshot_version: int | None, as_of: int | None = None
    ) -> DataFrame:
        """Read the given snapshot, if any, and merge in subsequent writes up to and including ``as_of``."""
        snapshot_versions = [] if snapshot_version is None else [snapshot_version]
        write_versions = [
            version
            for version in self._writes.versions(as_of)
            if not snapshot_versions or version > snapshot_versions[0]
        ]
        sources = ((self._snapshots, snapshot_versions), (self._writes, write_versions))
        dfs = [
            directories.scan(versions, self._schema)
            for directories, versions in sources
            if versions
        ]
        if not dfs:
            if self._schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return create_local_df(self.spark, [], self._schema)
        df = dfs[0].unionByName(dfs[1]) if len(dfs) == 2 else dfs[0]
        if self.keys and len(snapshot_versions) + len(write_versions) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("version"))
            )
            df = (
                df.withColumn("_age", version_rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return df.drop("version")

    def changes(self, version: int) -> DataFrame:
        """Return the rows written in ``version``."""
        return self._writes.scan([version], self._schema).drop("version")

    def _become_writer(self, schema: StructType) -> None:
        """Set the schema and cache the committed versions.

        With a single writer the cache stays current, so a long-running stream need not list versions for each batch.
        """
        self._schema = schema
        self._writes.remember()
        self._snapshots.remember()


class _VersionDirectories:
    """The committed ``version=N`` directories under a root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._remembered: set[int] | None = None

    def remember(self) -> None:
        if self._remembered is None:
            self._remembered = self._list()

    def versions(self, as_of: int | None = None) -> list[int]:
        committed_versions = (
            self._list() if self._remembered is None else self._remembered
        )
        return sorted(
            version
            for version in committed_versions
            if as_of is None or version <= as_of
        )

    def write_once(self, df: DataFrame, version: int) -> None:
        if version in self._remembered:
            # A replayed micro-batch must still be evaluated, or the streaming query would not commit its state.
            force_evaluation(df)
            return
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        df.write.mode("overwrite").options(**write_options).parquet(
            self._folder(version)
        )
        self._remembered.add(version)

    def scan(
        self, versions: Sequence[int], schema: StructType | str | None
    ) -> DataFrame:
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.option("basePath", self._root).parquet(
            *map(self._folder, versions)
        )

    def _folder(self, version: int | str) -> str:
        return f"{self._root}/version={version}"

    def _list(self) -> set[int]:
        success_markers = glob_paths(self._spark, f"{self._folder('*')}/_SUCCESS")
        return {
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker)[1])
            for marker in success_markers
        }
