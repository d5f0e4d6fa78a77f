"""Quoting helpers for column names that come from the data and may contain dots or backticks."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Return ``name`` as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the top-level column ``name``, treating dots and backticks literally."""
    return col(quote_identifier(name))
