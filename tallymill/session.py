"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Applied only to keys not already set by spark-submit or spark-defaults.conf.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the submitted configuration, which overrides the defaults."""
    settings = list((settings or {}).items())
    # SparkConf only loads the submitted configuration once the JVM gateway is initialised.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(settings))
    conf = SparkConf().setAppName(app_name).setAll(settings)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    for key, value in get_local_settings(spark).items():
        if not conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return SQL settings tuned for local mode (few cores, small files), or an empty dict on a cluster."""
    if not is_local(spark):
        return {}
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": parallelism,
        # By default, a stream launches one listing task per file in a micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # This is also the minimum split size. At the 4 MB default, a highly compressed table is read by one core.
        "spark.sql.files.openCostInBytes": "256k",
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
