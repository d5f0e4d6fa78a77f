"""Tests for digit image split limits, synthetic data generation and the synthetic fallback."""

import numpy as np
import pytest
from tallymill.sources.digits import (
    limit_images_per_split,
    load_digits,
    generate_synthetic_digits,
)
from tests.support import make_df, collect_sorted_rows, write_files, write_table


def make_blank_images(ids, split="train"):
    return [(image_id, split, [0] * 784, image_id % 3) for image_id in ids]


def test_non_positive_limit_keeps_all_images(spark):
    images_df = make_df(
        spark,
        "digit_images",
        make_blank_images([7, 2, 5]) + make_blank_images([9, 1], "test"),
    )
    actual = collect_sorted_rows(
        limit_images_per_split(images_df, {"train": 2, "test": 0}),
        "split_name",
        "sample_no",
        "image_id",
    )
    assert actual == [("test", 0, 1), ("test", 1, 9), ("train", 0, 2), ("train", 1, 5)]


def test_synthetic_rows_are_independent_of_dataset_size(spark):
    small_df, large_df = (
        generate_synthetic_digits(spark, {"train": size, "test": size})
        for size in (3, 50)
    )
    assert collect_sorted_rows(small_df) == collect_sorted_rows(
        large_df.filter("sample_no < 3")
    )


def test_corrupt_file_after_valid_file_triggers_fallback(spark, tmp_path):
    write_table(tmp_path / "a.parquet", "digit_images", make_blank_images(range(5)))
    # Simulate a corrupt Parquet file.
    write_files(tmp_path, {"b.parquet": "not a Parquet file"})
    assert (
        load_digits(spark, str(tmp_path), allow_fallback=True).source
        == "synthetic-fallback"
    )
