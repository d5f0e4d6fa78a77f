"""Tests for the lenient and strict cleaning rules and column profiling. All dirty rows are synthetic."""

import io
import random
from math import inf, nan

import pandas as pd
import pytest

from tallymill.operators import profiling
from tallymill.operators.cleaning import clean, count_dropped_rows
from tallymill.plans import movies
from tallymill.plans.catalogue import LENIENT_RULES, STRICT_RULES, explode_genres
from tallymill.sources.tables import create_local_df
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def make_raw_movies(spark, *overrides):
    """Build one movie row per dict of column overrides, starting from valid defaults."""
    defaults = {
        "movie_id": "1",
        "genres": "drama",
        "rating_score": "7.5",
        "year": "2001",
    }
    return make_df(
        spark, "movies_raw", [{**defaults, **override} for override in overrides]
    )


@pytest.mark.parametrize(
    ("change", "lenient_keeps", "strict_keeps"),
    [
        ({}, True, True),
        ({"genres": None}, False, False),
        ({"genres": " "}, True, True),
        ({"genres": "NA"}, True, False),
        ({"year": "abc"}, True, False),
        ({"year": "NaN"}, True, False),
        ({"year": "99999999999"}, True, True),
        ({"rating_score": "NaN"}, False, False),
        ({"rating_score": "7,5"}, True, False),
        ({"movie_id": None}, True, True),
    ],
)
def test_lenient_and_strict_rules_filter_invalid_rows(
    spark, change, lenient_keeps, strict_keeps
):
    raw_df = make_raw_movies(spark, change)
    assert (
        clean(raw_df, LENIENT_RULES).count(),
        clean(raw_df, STRICT_RULES).count(),
    ) == (lenient_keeps, strict_keeps)


def test_defaults_replace_only_null(spark):
    cleaned_df = clean(
        make_raw_movies(
            spark, {}, {"directors": " ", "countries": "", "summary": "NA"}
        ),
        LENIENT_RULES,
    )
    assert collect_sorted_rows(cleaned_df, "directors", "countries", "summary") == [
        (" ", "", "NA"),
        ("未知导演", "未知地区", "暂无简介"),
    ]


def test_dropped_row_counts_include_every_failing_column(spark):
    raw_df = make_raw_movies(
        spark, {}, {"genres": None, "year": None}, {"rating_score": "NaN"}
    )
    assert collect_sorted_rows(count_dropped_rows(raw_df, LENIENT_RULES)) == [
        (3, 1, 2, 1, 1, 1)
    ]


def test_explode_genres_keeps_duplicates_and_optionally_trims_unicode_whitespace(spark):
    raw_df = make_raw_movies(spark, {"genres": "a//a/ b /\u3000c"}, {"genres": "  "})
    assert collect_sorted_rows(explode_genres(raw_df), "genre") == [
        ("a",),
        ("a",),
        ("b",),
        ("\u3000c",),
    ]
    assert collect_sorted_rows(explode_genres(raw_df, unicode_trim=True), "genre") == [
        ("a",),
        ("a",),
        ("b",),
        ("c",),
    ]


def test_strict_rules_match_pandas(spark):
    rng = random.Random(2)
    choices = {
        "movie_id": ["1", "x", "NA", None],
        "genres": ["a", "a/b", "\u3000b/ c /", "a//a", "null", " ", None],
        "rating_score": ["7.5", "8.25", "3", "7,5", "NaN", "n/a", None],
        "year": ["2001", "2001.5", "99999999999", "199?", None],
        "rating_count": ["10", "7.5", "1,234", "None", None],
    }
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(1500)
    ]

    pdf = pd.read_csv(io.StringIO(pd.DataFrame(rows).to_csv(index=False)))
    numeric_pdf = pdf[["rating_score", "rating_count", "year"]].apply(
        pd.to_numeric, errors="coerce"
    )
    indices_by_genre = {}
    for index in pdf.index[
        pdf.genres.notna() & numeric_pdf.rating_score.notna() & numeric_pdf.year.notna()
    ]:
        for genre in filter(None, map(str.strip, pdf.genres[index].split("/"))):
            indices_by_genre.setdefault(genre, []).append(index)
    expected = [
        (
            genre,
            pdf.movie_id[indices].count(),
            *map(round, numeric_pdf.loc[indices].mean().to_numpy(), (3, 1)),
        )
        for genre, indices in indices_by_genre.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            movies.compute_strict_genre_stats(
                clean(make_df(spark, "movies_raw", rows), STRICT_RULES)
            )
        ),
        expected,
    )


def test_missing_value_detection_uses_column_type_not_name(spark):
    rows = [(" ", nan, 0), ("NaN", inf, None), ("\t", None, 1)]
    df = create_local_df(spark, rows, "`a.b` string, value float, n int")
    missing = collect_sorted_rows(profiling.profile_missing_values(df))
    assert missing == [
        ("a.b", 1, 0.3333, 2),
        ("n", 1, 0.3333, 3),
        ("value", 2, 0.6667, 1),
    ]
    assert collect_sorted_rows(profiling.nonnull_counts(df)) == [(3, 2, 2)]
    assert [tuple(row)[:2] for row in profiling.describe_schema(df.schema)] == df.dtypes


def test_numeric_summary_skips_nan_and_keeps_mean_in_range(spark):
    rows = [(0.1, nan, None), (0.1, 4.0, None), (0.1, None, None)]
    df = create_local_df(spark, rows, "same double, one double, none int")
    assert collect_sorted_rows(
        profiling.numeric_summary(df.coalesce(1), df.columns)
    ) == [
        ("none", 0, None, None, None, None),
        ("one", 1, 4.0, None, 4.0, 4.0),
        ("same", 3, 0.1, 0.0, 0.1, 0.1),
    ]
