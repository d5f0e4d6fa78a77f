"""Reports on the cleaned movie catalogue.

The data is skewed: one genre covers over half of all movies, so every report aggregates or limits its groups before
shuffling.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    size,
    sort_array,
    try_sum,
    when,
)

from tallymill.functions.numbers import rounded_mean
from tallymill.functions.text import split_delimited, words
from tallymill.operators.ranking import top_k_per_group, top_n
from tallymill.operators.sketches import group_quantiles
from tallymill.plans.catalogue import explode_genres

FIRST_YEAR, LAST_YEAR = 2000, 2021
RANKED_COLUMNS = (
    "movie_id",
    "title",
    "original_title",
    "year",
    "rating_score",
    "rating_count",
)
ANALYSED_COLUMNS = (*RANKED_COLUMNS, "collect_count", "genres")
ANALYSIS_COLUMNS = (
    "report",
    "place",
    "genre",
    "rank_in_genre",
    "year",
    "movie_count",
    "avg_rating",
    "avg_rating_count",
    "movie_id",
    "title",
    "original_title",
    "rating_score",
    "rating_count",
    "collect_count",
)


def compute_genre_stats(movies: DataFrame) -> DataFrame:
    """Compute the movie count, mean rating and mean vote count per genre. Supports streaming input."""
    return explode_genres(movies).groupBy("genre").agg(*_count_and_mean_aggs())


def compute_strict_genre_stats(movies: DataFrame) -> DataFrame:
    """Like ``compute_genre_stats``, but trim Unicode whitespace, count only non-null IDs and round half to even."""
    return (
        explode_genres(movies, unicode_trim=True)
        .groupBy("genre")
        .agg(*_count_and_mean_aggs("movie_id", half_even=True))
    )


def get_largest_genres(
    genre_stats: DataFrame, min_movies: int = 100, limit: int = 15
) -> DataFrame:
    """Return the top ``limit`` genres by movie count among those with at least ``min_movies`` movies."""
    return top_n(
        genre_stats.filter(col("movie_count") >= min_movies),
        [desc("movie_count"), "genre"],
        limit,
    )


def get_top_rated_movies(
    movies: DataFrame, min_votes: int = 5000, limit: int = 10
) -> DataFrame:
    """Return the highest-rated movies with at least ``min_votes`` votes."""
    popular_movies = movies.filter(col("rating_count") >= min_votes).select(
        *RANKED_COLUMNS, "collect_count"
    )
    return top_n(popular_movies, _rating_sort_order(popular_movies), limit)


def compute_yearly_trend(
    movies: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute the movie count, mean rating and mean vote count for each year in the inclusive range."""
    return (
        movies.filter(col("year").between(first_year, last_year))
        .groupBy("year")
        .agg(*_count_and_mean_aggs())
    )


def get_top_movies_per_genre(movies: DataFrame, limit: int = 3) -> DataFrame:
    """Return the highest-rated movies in each genre."""
    movie_genres = explode_genres(movies).select("genre", *RANKED_COLUMNS)
    return top_k_per_group(
        movie_genres,
        ["genre"],
        _rating_sort_order(movie_genres.drop("genre")),
        limit,
        "rank_in_genre",
    )


def build_analysis_report(movies: DataFrame) -> DataFrame:
    """Union the 'genres', 'top', 'years' and 'genre_top' reports, filling missing columns with null."""
    reports = {
        "genres": get_largest_genres(compute_genre_stats(movies)),
        "top": get_top_rated_movies(movies),
        "years": top_n(
            compute_yearly_trend(movies), ["year"], LAST_YEAR - FIRST_YEAR + 1
        ),
        "genre_top": _rank_top_movies_per_genre(movies),
    }
    tagged_reports = [
        df.withColumn("report", lit(name)) for name, df in reports.items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_reports,
    )
    return combined.withColumn("place", col("place").cast("int")).select(
        *ANALYSIS_COLUMNS
    )


def compute_country_stats(movies: DataFrame) -> DataFrame:
    """Compute the movie count, co-production count, mean rating and vote-weighted rating per production country."""
    score = col("rating_score")
    votes = when(
        score.isNotNull() & (col("rating_count") > 0),
        col("rating_count").cast("double"),
    )
    return (
        movies.withColumn("countries", _distinct_items("countries"))
        .withColumn("country", explode_outer("countries"))
        .filter(col("country").isNotNull())
        .groupBy("country")
        .agg(
            count("*").alias("movie_count"),
            count_if(size("countries") > 1).alias("joint_count"),
            avg(score).alias("avg_rating"),
            (F.sum(score * votes) / F.sum(votes)).alias("weighted_rating"),
        )
    )


def compute_genre_year_trend(movies: DataFrame) -> DataFrame:
    """Compute the movie count, yearly share, mean rating and year-over-year count change per genre and year."""
    movie_count = col("movie_count")
    genre_year_stats = (
        explode_genres(movies.filter(col("year").isNotNull()))
        .groupBy("genre", "year")
        .agg(count("*").alias("movie_count"), avg("rating_score").alias("avg_rating"))
    )
    previous_year_window = (
        Window.partitionBy("genre")
        .orderBy(col("year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return genre_year_stats.select(
        "genre",
        "year",
        "movie_count",
        (movie_count / F.sum(movie_count).over(Window.partitionBy("year"))).alias(
            "year_share"
        ),
        "avg_rating",
        (
            movie_count
            - coalesce(F.sum(movie_count).over(previous_year_window), lit(0))
        ).alias("count_change"),
    )


def get_top_directors(movies: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top directors by total votes in each genre. Totals that overflow 64 bits are null and rank first."""
    director_stats = (
        movies.withColumn("director", explode(_distinct_items("directors")))
        .withColumn("genre", explode(_distinct_items("genres")))
        .groupBy("genre", "director")
        .agg(
            count("*").alias("movie_count"),
            try_sum(greatest("rating_count", lit(0))).alias("total_votes"),
            avg("rating_score").alias("avg_rating"),
        )
    )
    sort_order = [desc_nulls_first("total_votes"), desc("movie_count"), "director"]
    return top_k_per_group(
        director_stats, ["genre"], sort_order, limit, "rank_in_genre"
    )


def get_top_summary_words(movies: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent summary words per genre, with the number of movies containing each word."""
    # Sorting exposes each word's first occurrence in a summary, so movies can be counted without a shuffle by movie.
    is_first_occurrence = ~col("word").eqNullSafe(get("words", col("position") - 1))
    word_counts = (
        movies.select(
            _distinct_items("genres").alias("genres"),
            sort_array(words(col("summary"))).alias("words"),
        )
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select(
            "word",
            is_first_occurrence.alias("opens_run"),
            explode_outer("genres").alias("genre"),
        )
        .dropna(subset=["genre", "word"])
        .groupBy("genre", "word")
        .agg(count("*").alias("word_count"), count_if("opens_run").alias("movie_count"))
    )
    return top_k_per_group(word_counts, ["genre"], [desc("word_count"), "word"], limit)


def estimate_genre_quartiles(movies: DataFrame) -> DataFrame:
    """Estimate rating and vote count quartiles per genre to show the skew that means would hide."""
    unpivoted = explode_genres(movies).unpivot(
        "genre", ["rating_score", "rating_count"], "column_name", "value"
    )
    return group_quantiles(
        unpivoted.filter(col("value").isNotNull()),
        ["genre", "column_name"],
        col("value"),
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        count("*").alias("value_count"),
    )


def _count_and_mean_aggs(count_col: str = "*", half_even: bool = False) -> list[Column]:
    return [
        count(count_col).alias("movie_count"),
        rounded_mean(col("rating_score"), 3, half_even).alias("avg_rating"),
        rounded_mean(col("rating_count"), 1, half_even).alias("avg_rating_count"),
    ]


def _rating_sort_order(movies: DataFrame) -> list[Column]:
    """Return a sort order by rating, then votes, then all other columns, so that only identical rows tie."""
    rating_cols = ("rating_score", "rating_count")
    return [
        *map(desc_nulls_last, rating_cols),
        *[asc_nulls_last(name) for name in movies.columns if name not in rating_cols],
    ]


def _distinct_items(column: str) -> Column:
    return array_distinct(split_delimited(col(column)))


def _rank_top_movies_per_genre(movies: DataFrame, limit: int = 3) -> DataFrame:
    """Add a global row number (``place``) to ``get_top_movies_per_genre``, ordered by genre and rank.

    Only the per-genre counts are sorted globally.
    """
    capped_count = least(count("*"), lit(limit))
    genre_offset = (
        F.sum(capped_count).over(Window.orderBy("genre")) - capped_count
    ).alias("before")
    ranked = get_top_movies_per_genre(movies, limit).join(
        explode_genres(movies).groupBy("genre").agg(genre_offset), "genre"
    )
    return ranked.withColumn("place", col("before") + col("rank_in_genre")).drop(
        "before"
    )
