"""CSV dialect and parser shared by all readers.

Fields are comma-delimited and records end with LF or CRLF. Fields containing commas, line breaks or escaped (doubled)
quotes are enclosed in double quotes. Backslashes and spaces are literal characters. Empty fields are parsed as null.
A byte order mark and empty lines are skipped. The first record of each file is its header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rtrim,
    size,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
QUOTED_PARTS = r'(?:"[^"]*+(?:"|\z))*+'
NON_EMPTY_RECORD = rf"(?!\A{BYTE_ORDER_MARK}|\r?(?:\n|\z)){QUOTED_PARTS}[^,\n]*+(?:,{QUOTED_PARTS}[^,\n]*+)*+"
# An unquoted carriage return at the end of a record is part of the line terminator.
ANY_FIELD = rf"(?<=,){QUOTED_PARTS}[^,\r]*+(?:\r(?!\z)[^,\r]*+)*+"
# Most quoted fields have no embedded quotes. Capturing only their content avoids the unquoting step.
PLAIN_QUOTED_CONTENT = r'(?<=")[^"]*+(?="(?:,|\r?\z))'
FIELD_OF_RECORD = rf',"?({PLAIN_QUOTED_CONTENT}|{ANY_FIELD})'
# After an opening quote, matches an escaped quote, or the closing quote and any trailing text.
QUOTE_MARK = r'(?s)"(?:(")|(.*))'


def parse_header(content: Column) -> Column:
    """Parse the column names from a file's full ``content``, or return null if it has no records."""
    return parse_fields(regexp_substr(content, lit(NON_EMPTY_RECORD)))


def split_files(files_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each file into one row per data record, replacing ``content`` with ``header`` and raw ``record`` text.

    If ``keep_empty`` is set, a file with no data records produces one row with a null ``record``.
    """
    raw_records = regexp_extract_all("content", lit(NON_EMPTY_RECORD), 0)
    split_df = _with_column_evaluated_once(files_df, "texts", raw_records).withColumn(
        "header", parse_fields(get("texts", 0))
    )
    explode_fn = explode_outer if keep_empty else explode
    return split_df.withColumn(
        "record", explode_fn(F.slice("texts", 2, size("texts")))
    ).drop("content", "texts")


def with_fields(records_df: DataFrame) -> DataFrame:
    """Add a ``fields`` column parsed from ``record``."""
    return _with_column_evaluated_once(
        records_df, "fields", parse_fields(col("record"))
    )


def parse_fields(record: Column) -> Column:
    """Parse a record's text, excluding its terminating LF, into an array of fields."""

    def unquote(field: Column) -> Column:
        unescaped = regexp_replace(substr(field, lit(2)), QUOTE_MARK, "$1$2")
        return (
            when(field.isin("", '"'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    # A record can only include the file's trailing line feeds if it has an unclosed quote.
    matched_fields = regexp_extract_all(
        concat(lit(","), rtrim(record, lit("\n"))), lit(FIELD_OF_RECORD), 1
    )
    # Fast path: without quotes every comma is a delimiter, and splitting is much cheaper than regex extraction.
    line = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return transform(
        when(record.contains('"'), matched_fields).otherwise(split(line, ",")), unquote
    )


def get_fields_by_name(columns: Sequence[str]) -> list[Column]:
    """Look up ``columns`` in ``fields`` by ``header`` position. Those missing from the header or record are null."""
    return [
        get("fields", array_position("header", name).cast("int") - 1).alias(name)
        for name in columns
    ]


def is_well_formed() -> Column:
    """Return whether a record's ``fields`` and ``header`` have the same length."""
    return array_size("fields") == array_size("header")


def find_missing_columns(columns: Sequence[str]) -> Column:
    """Return the ``columns`` missing from ``header``, preserving their order."""
    return array_except(lit(list(columns)), coalesce("header", array()))


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via ``explode`` so the optimiser cannot inline ``value`` into every filter that uses it."""
    return df.withColumn(name, explode(array(value)))
