"""A table of time series points that accept updates while open and are immutable once closed."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.times import EPOCH, to_micros
from tallymill.sources.filesystem import glob_paths
from tallymill.sources.versioned import VersionedTable


class PointTable:
    """Upserts open points into a versioned table and archives closed ones once, to folders that need no deduplication.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        labels: The columns that identify a series.
        time_col: The timestamp column.
        schema: The full table schema, as a DDL string.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels: Sequence[str],
        time_col: str,
        schema: str,
    ) -> None:
        self.labels, self.time = labels, time_col
        self._spark = spark
        self._schema = schema
        self._closed_root = f"{path}/closed"
        self._open = VersionedTable(spark, path, [*labels, time_col], schema=schema)

    def write(self, points: DataFrame, version: int) -> None:
        """Upsert open points, unless this version has been written already."""
        self._open.write(points, version)

    def close(self, cutoff: datetime, version: int) -> None:
        """Archive the points before ``cutoff``. Writing the snapshot of the remaining open points commits the move."""
        points = self._open.read(version)
        is_closed = col(self.time) < cutoff
        if self._open.latest_snapshot() != version:
            closed_path = f"{self._closed_root}/version{version}_before{to_micros(cutoff - EPOCH)}"
            points.filter(is_closed).write.mode("overwrite").parquet(closed_path)
            self._open.replace(points.filter(~is_closed), version)

    def read(
        self, as_of: int | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Read the table as of version ``as_of``. ``since`` filters out older points and prunes their directories."""
        snapshot_version = self._open.latest_snapshot(as_of)
        points = self._open.read_from(snapshot_version, as_of)
        closed_paths = []
        for path in (
            glob_paths(self._spark, f"{self._closed_root}/*")
            if snapshot_version is not None
            else ()
        ):
            version, cutoff_micros = map(
                int, re.search(r"/version(\d+)_before(-?\d+)$", path).groups()
            )
            if version <= snapshot_version and (
                since is None or to_micros(since - EPOCH) < cutoff_micros
            ):
                closed_paths.append(path)
        if closed_paths:
            points = points.unionByName(
                self._spark.read.schema(self._schema).parquet(*closed_paths)
            )
        return points.filter(col(self.time) >= since) if since else points
