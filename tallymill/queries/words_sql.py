"""DuckDB SQL queries for word statistics."""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def tokenize(text_expr: str) -> str:
    """Return a SQL expression that splits ``text_expr`` into a list of lowercase words."""
    return rf"list_filter(regexp_split_to_array(lower({text_expr}), '[{WHITESPACE_CHARS}\x1c-\x1f]'), lambda w: w <> '')"


WORD_COUNTS = f"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest({tokenize("line_text")}) AS word FROM text_lines)
GROUP BY word
"""

WORD_FREQUENCIES = f"""
SELECT word, word_count, row_number() OVER (ORDER BY word_count DESC, word) AS place FROM ({WORD_COUNTS})
"""

EXACT_VOCABULARY_SIZES = f"""
WITH occurrences AS (SELECT file_name, unnest({tokenize("line_text")}) AS word FROM text_lines)
SELECT 'file' AS scope, file_name, count(word) AS word_count, count(DISTINCT word) AS distinct_words
FROM (SELECT DISTINCT file_name FROM text_lines) LEFT JOIN occurrences USING (file_name)
GROUP BY file_name
UNION ALL
SELECT 'all', '', count(word), count(DISTINCT word) FROM occurrences
"""
