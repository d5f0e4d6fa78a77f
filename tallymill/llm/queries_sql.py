"""DuckDB SQL for the model-independent part of the ``quality_rules`` query."""

RULE_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) AS steps(back)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - list_unique(lines) AS n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM (SELECT *, regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM texts)
LEFT JOIN repeats USING (doc_id)
"""
