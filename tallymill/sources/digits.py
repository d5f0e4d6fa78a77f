"""Load digit images from the stored table, with an optional synthetic fallback."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tallymill.operators.ranking import with_row_number, top_n
from tallymill.workspace import force_evaluation

log = logging.getLogger(__name__)

IMAGE_SIDE = 28
PIXEL_COUNT = IMAGE_SIDE * IMAGE_SIDE
CLASS_COUNT = 10
SPLITS = ("train", "test")
DEFAULT_SEED = 2026
FALLBACK_SIZES = {"train": 60_000, "test": 10_000}
# About 100 MB of features per task.
SYNTHETIC_ROWS_PER_TASK = 32_768


@dataclass(frozen=True)
class DigitDataset:
    """Both splits from one ``source``, 'stored' or 'synthetic-fallback'.

    ``images`` has ``image_id``, ``split_name`` and ``label``, and either raw ``pixels`` or standardised ``features``.
    """

    images: DataFrame
    source: str


def load_digits(
    spark: SparkSession,
    path: str,
    limit_train: int = 0,
    limit_test: int = 0,
    allow_fallback: bool = False,
    seed: int = DEFAULT_SEED,
) -> DigitDataset:
    """Load the images at ``path``, applying each split's row limit if it is positive.

    An unreadable source raises unless ``allow_fallback`` is set, in which case both splits use synthetic noise images.
    """
    limits = {"train": limit_train, "test": limit_test}
    try:
        images_df = spark.read.parquet(path).select(
            "image_id", "split_name", "pixels", "label"
        )
        if allow_fallback:
            # Any Parquet page could be corrupt, so read everything now while falling back is still possible.
            force_evaluation(images_df)
    except (PySparkException, Py4JJavaError) as error:
        if not allow_fallback:
            raise
        log.warning(
            "Cannot read %s, falling back to synthetic digits: %s",
            path,
            " ".join(str(error).splitlines()[:2]),
        )
        split_sizes = {
            split: limit if limit > 0 else FALLBACK_SIZES[split]
            for split, limit in limits.items()
        }
        synthetic_df = generate_synthetic_digits(
            spark, split_sizes, seed
        ).withColumnRenamed("sample_no", "image_id")
        return DigitDataset(synthetic_df, "synthetic-fallback")
    for split, limit in limits.items():
        if limit > 0:
            images_df = images_df.filter(
                (col("split_name") != split) | _is_within_limit(images_df, split, limit)
            )
    return DigitDataset(images_df, "stored")


def limit_images_per_split(
    images_df: DataFrame, limits: Mapping[str, int]
) -> DataFrame:
    """Return the first images by ``image_id`` for each split in ``limits``, with a zero-based ``sample_no``.

    A non-positive limit keeps the entire split.
    """

    def limit_split(split: str, limit: int) -> DataFrame:
        split_df = images_df.filter(col("split_name") == split)
        if limit > 0:
            return top_n(
                split_df.filter(_is_within_limit(split_df, split, limit)),
                ["image_id"],
                limit,
                "sample_no",
            )
        return with_row_number(split_df, [], ["image_id"], "sample_no")

    numbered_df = reduce(
        DataFrame.unionByName,
        [limit_split(split, limit) for split, limit in limits.items()],
    )
    return numbered_df.withColumn("sample_no", col("sample_no").cast("bigint") - 1)


def generate_synthetic_digits(
    spark: SparkSession, split_sizes: Mapping[str, int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate standard normal ``features`` and uniform labels, using ``seed`` for 'train' and ``seed + 1`` for 'test'.

    Each row depends only on its seed and ``sample_no``, so task retries produce identical rows.
    """
    split_dfs = [
        _generate_synthetic_split(
            spark, split, split_sizes.get(split, 0), seed + offset
        )
        for offset, split in enumerate(SPLITS)
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def _is_within_limit(images_df: DataFrame, split: str, limit: int) -> Column:
    """Return a predicate for a split's first ``limit`` images. Only IDs are ranked, to avoid sorting image data."""
    ids_df = top_n(
        images_df.filter(col("split_name") == split).select("image_id"),
        ["image_id"],
        limit,
    )
    return col("image_id") <= ids_df.agg(F.max("image_id")).first()[0]


def _standard_normal(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` standard normal values per seed using SplitMix64 and Box-Muller. ``count`` must be even."""
    bits = seeds.view(np.uint64)[:, None] + np.arange(
        count // 2, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    u1, u2 = (
        (bits ^ bits >> 31).view(np.uint32).reshape(-1, 2).T.astype(np.float32) + 0.5
    ) / 2**32
    radius = np.sqrt(-2 * np.log(u1))
    angle = 2 * np.pi * u2
    return np.column_stack([radius * np.cos(angle), radius * np.sin(angle)]).ravel()


def _generate_synthetic_split(
    spark: SparkSession, split: str, num_rows: int, seed: int
) -> DataFrame:
    @arrow_udf("array<float>")
    def generate_features(row_seeds: pa.Array) -> pa.Array:
        values = _standard_normal(row_seeds.to_numpy(), PIXEL_COUNT)
        return pa.FixedSizeListArray.from_arrays(values, PIXEL_COUNT).cast(
            pa.list_(pa.float32())
        )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // SYNTHETIC_ROWS_PER_TASK
    )
    return spark.range(num_rows, numPartitions=num_partitions).select(
        lit(split).alias("split_name"),
        col("id").alias("sample_no"),
        generate_features(xxhash64(lit(seed), "id", lit("features"))).alias("features"),
        pmod(xxhash64(lit(seed), "id"), CLASS_COUNT).cast("int").alias("label"),
    )
