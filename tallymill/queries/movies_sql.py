"""DuckDB reference SQL for the catalogue checks and movie reports."""

from tallymill.queries.words_sql import WHITESPACE_CHARS, tokenize
from tallymill.sources.tables import MOVIE_COLUMNS

HAS_REQUIRED_FIELDS = "genres IS NOT NULL AND year IS NOT NULL AND rating_score IS NOT NULL AND rating_score <> 'NaN'"
NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"
RATING_SORT_ORDER = "rating_score DESC NULLS LAST, rating_count DESC NULLS LAST, movie_id, title, original_title, year"


def is_decimal(column: str) -> str:
    """Build a predicate that checks whether ``column`` is a plain decimal number."""
    return rf"regexp_full_match(trim({column}, ' '), '[+-]?[0-9]+(\.[0-9]+)?')"


def try_cast_number(column: str, sql_type: str) -> str:
    """Build an expression that casts ``column`` to the numeric ``sql_type``, or yields null on failure."""
    digits = (
        f"trim({column}, ' ')"
        if sql_type == "DOUBLE"
        else f"split_part(trim({column}, ' '), '.', 1)"
    )
    return f"CASE WHEN {is_decimal(column)} THEN TRY_CAST({digits} AS {sql_type}) END"


def items(column: str, trim_chars: str = " ") -> str:
    """Build an expression that splits ``column`` into non-empty items trimmed of the character class ``trim_chars``."""
    trimmed = f"regexp_replace(item, '^[{trim_chars}]+|[{trim_chars}]+$', '', 'g')"
    return f"list_filter(list_transform(string_split({column}, '/'), lambda item: {trimmed}), lambda item: item <> '')"


def mean_half_up(column: str, decimals: int) -> str:
    """Build an aggregate for the mean of ``column``, rounded half up using decimal arithmetic."""
    return f"round(avg({column})::DECIMAL(38, 9), {decimals})::DOUBLE"


COUNT_AND_MEAN_AGGS = f"""
count(*) AS movie_count,
{mean_half_up("rating_score", 3)} AS avg_rating,
{mean_half_up("rating_count", 1)} AS avg_rating_count
"""

COLUMN_NAMES = " UNION ALL ".join(
    f"SELECT {position} AS column_no, '{name}' AS column_name"
    for position, name in enumerate(MOVIE_COLUMNS, 1)
)

UNPIVOTED_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS cell, {HAS_REQUIRED_FIELDS} AS kept FROM movies_raw"
    for name in MOVIE_COLUMNS
)

CSV_RECORDS = rf"""
WITH texts AS (
    SELECT file_id, unnest(list_filter(
        regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\n])+'), lambda line: line <> chr(13)
    )[2:]) AS line
    FROM movie_files
), split AS (
    SELECT file_id, list_transform(
        regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?:"[^"]*")+|[^,]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM texts
)
SELECT file_id, len(fields) = 11 AS well_formed,
    {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(MOVIE_COLUMNS, 1))}
FROM split
"""

CLEANED_ROWS = f"""
SELECT * REPLACE (
    {try_cast_number("movie_id", "BIGINT")} AS movie_id,
    {try_cast_number("rating_score", "DOUBLE")} AS rating_score,
    {try_cast_number("year", "INTEGER")} AS year,
    {try_cast_number("rating_count", "BIGINT")} AS rating_count,
    {try_cast_number("collect_count", "BIGINT")} AS collect_count,
    coalesce(directors, '未知导演') AS directors,
    coalesce(countries, '未知地区') AS countries,
    coalesce(summary, '暂无简介') AS summary
)
FROM movies_raw
WHERE {HAS_REQUIRED_FIELDS}
"""

EXPLODED_GENRES = f"SELECT unnest({items('genres')}) AS genre, * FROM ({CLEANED_ROWS})"

GENRE_ROWS = f"SELECT genre, movie_id, title, year, rating_score, rating_count FROM ({EXPLODED_GENRES})"

SCHEMA_REPORT = f"""
WITH classes AS (
    SELECT column_name, CASE
        WHEN cell IS NULL THEN 0
        WHEN cell NOT LIKE '%.%' AND {try_cast_number("cell", "INTEGER")} IS NOT NULL THEN 1
        WHEN cell NOT LIKE '%.%' AND {try_cast_number("cell", "BIGINT")} IS NOT NULL THEN 2
        WHEN {is_decimal("cell")} OR trim(cell, ' ') = 'NaN' THEN 3
        ELSE 4
    END AS width
    FROM ({UNPIVOTED_CELLS})
)
SELECT column_no, column_name,
    CASE max(width) WHEN 1 THEN 'int' WHEN 2 THEN 'bigint' WHEN 3 THEN 'double' ELSE 'string' END AS inferred_type,
    count(*) FILTER (width = 0) AS null_count,
    count(*) FILTER (width = 1) AS int_count,
    count(*) FILTER (width = 2) AS bigint_count,
    count(*) FILTER (width = 3) AS double_count,
    count(*) FILTER (width = 4) AS text_count
FROM ({COLUMN_NAMES}) LEFT JOIN classes USING (column_name)
GROUP BY column_no, column_name
"""

MISSING_PROFILE = f"""
WITH counts AS (
    SELECT column_name, count(*) AS row_count, count(kept) FILTER (
        cell IS NULL OR trim(cell, ' ') = '' OR (column_name = 'rating_score' AND cell = 'NaN')
    ) AS missing_count
    FROM ({COLUMN_NAMES}) LEFT JOIN ({UNPIVOTED_CELLS}) USING (column_name)
    GROUP BY column_name
)
SELECT column_name, missing_count,
    ((20000 * missing_count + row_count) // (2 * row_count)) / 10000 AS missing_ratio,
    row_number() OVER (ORDER BY missing_count DESC, column_name)::INTEGER AS place
FROM counts
"""

CLEAN_COUNTS = f"""
SELECT count(*) AS rows_before,
    count(*) FILTER ({HAS_REQUIRED_FIELDS}) AS rows_after,
    count(*) FILTER (NOT ({HAS_REQUIRED_FIELDS})) AS rows_removed,
    count(*) FILTER (genres IS NULL) AS no_genres,
    count(*) FILTER (rating_score IS NULL OR rating_score = 'NaN') AS no_score,
    count(*) FILTER (year IS NULL) AS no_year
FROM movies_raw
"""

NONNULL_COUNTS = f"SELECT {', '.join(f'count({name}) AS {name}' for name in MOVIE_COLUMNS)} FROM ({CLEANED_ROWS})"

NUMERIC_SUMMARY = f"WITH movies AS ({CLEANED_ROWS})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean_value,
        stddev_samp({name}) AS stddev_value, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
    FROM movies
    """ for name in ("year", "rating_score", "rating_count", "collect_count"))

CONVERSION_ERRORS = f"""
WITH checked AS (
    SELECT column_name, cell AS raw_value, CASE
        WHEN NOT {is_decimal("cell")} THEN 'not_a_number'
        WHEN column_name = 'rating_score' THEN NULL
        WHEN {try_cast_number("cell", "BIGINT")} IS NULL THEN 'overflow'
        WHEN column_name = 'year' AND {try_cast_number("cell", "INTEGER")} IS NULL THEN 'overflow'
        WHEN trim(split_part(cell, '.', 2), '0 ') <> '' THEN 'truncated'
    END AS fault
    FROM ({UNPIVOTED_CELLS})
    WHERE kept AND cell IS NOT NULL
        AND column_name IN ('movie_id', 'rating_score', 'year', 'rating_count', 'collect_count')
)
SELECT column_name, raw_value, fault, count(*) AS row_count FROM checked WHERE fault IS NOT NULL GROUP BY ALL
"""

FILE_QUALITY = f"""
WITH files AS (SELECT file_id, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of FROM movie_files)
SELECT file_id,
    count(well_formed) AS record_count,
    count(*) FILTER (NOT well_formed) AS malformed_count,
    count(*) FILTER ({HAS_REQUIRED_FIELDS}) AS kept_count,
    count(*) FILTER ({HAS_REQUIRED_FIELDS}) / count(*) AS kept_ratio,
    copy_of
FROM files LEFT JOIN ({CSV_RECORDS}) USING (file_id)
GROUP BY file_id, copy_of
"""

EXPORTED_ROWS = (
    "SELECT "
    + ", ".join(f"nullif({name}, '') AS {name}" for name in MOVIE_COLUMNS)
    + " FROM movies_raw"
)

GENRE_STATS = (
    f"SELECT genre, {COUNT_AND_MEAN_AGGS} FROM ({EXPLODED_GENRES}) GROUP BY genre"
)

LARGEST_GENRES = f"""
SELECT row_number() OVER (ORDER BY movie_count DESC, genre)::INTEGER AS place, *
FROM ({GENRE_STATS})
WHERE movie_count >= 100
QUALIFY place <= 15
"""

TOP_RATED = f"""
SELECT row_number() OVER (ORDER BY {RATING_SORT_ORDER}, collect_count)::INTEGER AS place,
    movie_id, title, original_title, year, rating_score, rating_count, collect_count
FROM ({CLEANED_ROWS})
WHERE rating_count >= 5000
QUALIFY place <= 10
"""

YEARLY_TREND = f"SELECT year, {COUNT_AND_MEAN_AGGS} FROM ({CLEANED_ROWS}) WHERE year BETWEEN 2000 AND 2021 GROUP BY year"

TOP_PER_GENRE = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY {RATING_SORT_ORDER})::INTEGER AS rank_in_genre,
    movie_id, title, original_title, year, rating_score, rating_count
FROM ({EXPLODED_GENRES})
QUALIFY rank_in_genre <= 3
"""

COUNTRY_STATS = f"""
WITH lists AS (SELECT *, list_distinct({items("countries")}) AS names FROM ({CLEANED_ROWS}))
SELECT country, count(*) AS movie_count, count(*) FILTER (len(names) > 1) AS joint_count,
    avg(rating_score) AS avg_rating,
    sum(rating_score * rating_count) FILTER (rating_count > 0)
        / sum(rating_count) FILTER (rating_count > 0 AND rating_score IS NOT NULL) AS weighted_rating
FROM (SELECT *, unnest(names) AS country FROM lists)
GROUP BY country
"""

GENRE_YEAR_TREND = f"""
WITH cells AS (
    SELECT genre, year, count(*) AS movie_count, avg(rating_score) AS avg_rating
    FROM ({EXPLODED_GENRES})
    WHERE year IS NOT NULL
    GROUP BY genre, year
)
SELECT this.genre, this.year, this.movie_count,
    this.movie_count / sum(this.movie_count) OVER (PARTITION BY this.year) AS year_share,
    this.avg_rating,
    this.movie_count - coalesce(earlier.movie_count, 0) AS count_change
FROM cells AS this LEFT JOIN cells AS earlier ON earlier.genre = this.genre AND earlier.year = this.year::BIGINT - 1
"""

TOP_DIRECTORS = f"""
WITH by_genre AS (
    SELECT unnest(list_distinct({items("genres")})) AS genre, directors,
        {try_cast_number("rating_score", "DOUBLE")} AS score, {try_cast_number("rating_count", "BIGINT")} AS votes
    FROM movies_raw
    WHERE {HAS_REQUIRED_FIELDS}
), totals AS (
    SELECT genre, director, count(*) AS movie_count, coalesce(sum(votes) FILTER (votes > 0), 0) AS votes,
        avg(score) AS avg_rating
    FROM (SELECT *, unnest(list_distinct({items("directors")})) AS director FROM by_genre)
    GROUP BY genre, director
)
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY votes DESC, movie_count DESC, director)::INTEGER AS rank_in_genre,
    director, movie_count, TRY_CAST(votes AS BIGINT) AS total_votes, avg_rating
FROM totals
QUALIFY rank_in_genre <= 3
"""

TOP_SUMMARY_WORDS = f"""
WITH movies AS (
    SELECT row_number() OVER () AS row_no, genres, summary FROM movies_raw WHERE {HAS_REQUIRED_FIELDS}
), by_genre AS (
    SELECT row_no, summary, unnest(list_distinct({items("genres")})) AS genre FROM movies
), counts AS (
    SELECT genre, word, count(*) AS word_count, count(DISTINCT row_no) AS movie_count
    FROM (SELECT row_no, genre, unnest({tokenize("summary")}) AS word FROM by_genre)
    GROUP BY genre, word
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY word_count DESC, word)::INTEGER AS place,
    word, word_count, movie_count
FROM counts
QUALIFY place <= 10
"""

RULE_COMPARISON = f"""
WITH pieces AS (
    SELECT unnest({items("genres")}) AS genre, 1 AS lenient FROM movies_raw WHERE {HAS_REQUIRED_FIELDS}
    UNION ALL
    SELECT unnest({items("genres", WHITESPACE_CHARS)}), 0
    FROM movies_raw
    WHERE movie_id NOT IN {NULL_TOKENS} AND genres NOT IN {NULL_TOKENS}
        AND {is_decimal("year")} AND {is_decimal("rating_score")}
)
SELECT genre, sum(lenient)::BIGINT AS lenient_count, sum(1 - lenient)::BIGINT AS strict_count,
    sum(2 * lenient - 1)::BIGINT AS difference
FROM pieces
GROUP BY genre
"""
