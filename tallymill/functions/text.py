"""Column expressions for tokenising text and splitting delimited strings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

WHITE_SPACE = r"\p{IsWhite_Space}"
# Words are delimited by Unicode whitespace and the four ASCII separator control characters.
WORD_PATTERN = rf"[^{WHITE_SPACE}\x1C-\x1F]+"


def words(text: Column) -> Column:
    """Split ``text`` into lowercase words, preserving order and punctuation."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def split_delimited(
    text: Column, delimiter: str = "/", unicode_trim: bool = False
) -> Column:
    """Split a delimited string into its non-empty items, keeping duplicates.

    Items are trimmed of U+0020, or of all whitespace with ``unicode_trim``. The delimiter is one literal character.
    """
    separator = rf"\x{{{ord(delimiter):X}}}"
    boundary_char = f"[^{separator}{WHITE_SPACE if unicode_trim else ' '}]"
    return regexp_extract_all(
        text, lit(f"{boundary_char}(?:[^{separator}]*{boundary_char})?"), 0
    )
