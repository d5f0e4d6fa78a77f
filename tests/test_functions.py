"""Tests for column expressions against hand-computed values and plain Python equivalents."""

import math
import sys
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from tallymill.functions import numbers, text, times
from tallymill.session import overridden
from tallymill.sources.tables import create_local_df
from tests.support import seconds_after_noon, collect_sorted_rows


def apply(spark, column_fn, values, sql_type="string"):
    """Evaluate ``column_fn`` on each value and return the results in input order."""
    df = create_local_df(spark, [(value,) for value in values], f"x {sql_type}")
    return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()


# Each case is (input text, int value, double value, int conversion error, narrowest type).
NUMBER_CASES = [
    ("2001", 2001, 2001.0, None, "int"),
    ("  +007 ", 7, 7.0, None, "int"),
    ("2001.0", 2001, 2001.0, None, "double"),
    ("-1.90", -1, -1.9, "truncated", "double"),
    ("2147483647.5", 2147483647, 2147483647.5, "truncated", "double"),
    ("2147483648", None, 2147483648.0, "overflow", "bigint"),
    ("9223372036854775808", None, 2.0**63, "overflow", "double"),
    ("NaN", None, None, "not_a_number", "double"),
    *[
        (invalid, None, None, "not_a_number", "text")
        for invalid in ("", " ", "7,5", "1e3", "5.", ".5", "7\n", "7d", "７")
    ],
    (None, None, None, None, "null"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers_from_dirty_text(spark, ansi):
    texts, ints, doubles, errors, types = map(list, zip(*NUMBER_CASES))
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, lambda x: numbers.to_number(x, "int"), texts) == ints
        assert apply(spark, lambda x: numbers.to_number(x, "double"), texts) == doubles
        assert (
            apply(spark, lambda x: numbers.classify_conversion_error(x, "int"), texts)
            == errors
        )
        assert apply(spark, numbers.narrowest_type, texts) == types


def test_bigint_conversion_preserves_precision(spark):
    texts = ["9223372036854775807.9", "-9223372036854775808", "9007199254740993.0"]
    assert apply(spark, lambda x: numbers.to_number(x, "bigint"), texts) == [
        2**63 - 1,
        -(2**63),
        2**53 + 1,
    ]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_rounded_mean_breaks_ties_by_rounding_mode(spark, partitions):
    ratings_df = create_local_df(
        spark, [(x,) for x in (6.1, 6.7, 7.3, 6.9, 7.1, 6.3, 7.7, 6.4)], "x double"
    )
    means = [
        numbers.rounded_mean(col("x"), 3, half_even) for half_even in (False, True)
    ]
    assert collect_sorted_rows(ratings_df.repartition(partitions).agg(*means)) == [
        (6.813, 6.812)
    ]


def test_severity_thresholds_are_inclusive(spark):
    readings = [None, -5.0, 69.99999, 69.9999999, 70.0, 89.9, 90.0]
    severities = apply(
        spark,
        lambda x: numbers.classify_severity(x, numbers.Thresholds(70, 90, decimals=6)),
        readings,
        "double",
    )
    assert severities == [None, "green", "green", "orange", "orange", "orange", "red"]


def test_word_boundaries_match_python_whitespace(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if code < 0x3100 or chr(code).isspace()
    ]
    word_counts = apply(
        spark,
        lambda x: size(text.words(x)),
        [f"a{character}b" for character in characters],
    )
    assert word_counts == [2 if character.isspace() else 1 for character in characters]


@settings(max_examples=15, deadline=None)
@given(
    lines=st.lists(st.text("aZÉßİΣσЖ山😀.,' \t\n\x1c\x85\xa0\u200b\u3000"), min_size=10)
)
def test_words_match_python(spark, lines):
    assert apply(spark, text.words, lines) == [
        [word.lower() for word in line.split()] for line in lines
    ]


@settings(max_examples=15, deadline=None)
@given(
    cells=st.lists(st.text("ab/|. \n\xa0　"), min_size=10),
    delimiter=st.sampled_from("/|. "),
    wide=st.booleans(),
)
def test_split_delimited_matches_python(spark, cells, delimiter, wide):
    trimmed = [
        [item.strip(None if wide else " ") for item in cell.split(delimiter)]
        for cell in cells
    ]
    expected = [[item for item in items if item] for items in trimmed]
    assert (
        apply(spark, lambda x: text.split_delimited(x, delimiter, wide), cells)
        == expected
    )


def test_floor_time_uses_utc_regardless_of_session_time_zone(spark):
    before_epoch = times.EPOCH - timedelta(seconds=1)
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        hours = apply(
            spark,
            lambda x: times.floor_time(x, times.HOUR),
            [seconds_after_noon(3599), seconds_after_noon(3600), before_epoch],
            "timestamp",
        )
    assert hours == [
        seconds_after_noon(0),
        seconds_after_noon(3600),
        times.EPOCH - times.HOUR,
    ]


@pytest.mark.parametrize(
    "end", [seconds_after_noon(60), seconds_after_noon(60).replace(tzinfo=None)]
)
def test_lookback_window_excludes_start_and_includes_end(spark, end):
    timestamps = [
        seconds_after_noon(0),
        seconds_after_noon(1e-6),
        seconds_after_noon(60),
        seconds_after_noon(60.000001),
    ]
    in_range = apply(
        spark,
        lambda x: times.in_time_range(x, timedelta(minutes=1), end),
        timestamps,
        "timestamp",
    )
    assert in_range == [False, True, True, False]
