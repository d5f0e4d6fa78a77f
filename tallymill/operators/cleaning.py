"""Rule-driven cleaning of a table whose columns were all read as strings."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallymill.functions.names import quoted_col
from tallymill.functions.numbers import classify_conversion_error, to_number


@dataclass(frozen=True)
class CleaningRules:
    """Rules for filtering rows and converting their columns.

    Attributes:
        required: Rows with a missing value in any of these columns are dropped.
        numbers: The SQL type of each numeric column.
        defaults: The string that replaces null, by column.
        null_tokens: Strings treated as null in any column.
        convert_first: Whether a required numeric value must also parse. Otherwise an unparseable value becomes null
            and the row is kept, except that ``NaN`` in a ``double`` column counts as missing.
    """

    required: tuple[str, ...] = ()
    numbers: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    null_tokens: tuple[str, ...] = ()
    convert_first: bool = False

    def has_value(self, name: str) -> Column:
        """Return a predicate for whether a raw column passes the required-value check. Never evaluates to null."""
        if self.convert_first:
            return self._converted(name).isNotNull()
        text = self._text(name)
        return (
            text.isNotNull() & (text != "NaN")
            if self.numbers.get(name) == "double"
            else text.isNotNull()
        )

    def keeps_row(self) -> Column:
        """Return the filter for raw rows to keep. Unlike ``dropna``, it is pushed down to a Parquet scan."""
        return reduce(and_, map(self.has_value, self.required), lit(True))

    def changes(self, name: str) -> bool:
        """Return whether cleaning can alter the values of a raw column."""
        return bool(self.null_tokens) or name in self.numbers or name in self.defaults

    def cleaned(self, name: str) -> Column:
        """Return the cleaned value of a raw column."""
        value = self._converted(name)
        return (
            coalesce(value, lit(self.defaults[name]))
            if name in self.defaults
            else value
        )

    def _converted(self, name: str) -> Column:
        return (
            to_number(self._text(name), self.numbers[name])
            if name in self.numbers
            else self._text(name)
        )

    def _text(self, name: str) -> Column:
        text = quoted_col(name)
        return when(~text.isin(*self.null_tokens), text) if self.null_tokens else text


def clean(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Drop incomplete rows, convert numeric columns and fill defaults. Non-string columns pass through."""
    columns_to_clean = [
        name
        for name, sql_type in raw.dtypes
        if sql_type == "string" and rules.changes(name)
    ]
    return raw.filter(rules.keeps_row()).withColumns(
        {name: rules.cleaned(name) for name in columns_to_clean}
    )


def count_dropped_rows(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return one row with ``rows_before``, ``rows_after``, ``rows_removed`` and ``no_<column>`` per required column."""
    is_valid = rules.keeps_row()
    return raw.agg(
        count("*").alias("rows_before"),
        count_if(is_valid).alias("rows_after"),
        count_if(~is_valid).alias("rows_removed"),
        *[
            count_if(~rules.has_value(name)).alias(f"no_{name}")
            for name in rules.required
        ],
    )


def count_conversion_errors(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count the retained rows for each raw value that numeric conversion truncates or turns into null."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            classify_conversion_error(col(name), sql_type).alias("fault"),
        )
        for name, sql_type in rules.numbers.items()
    ]
    return (
        raw.filter(rules.keeps_row())
        .select(inline(array(*checks)))
        .filter(col("fault").isNotNull())
        .groupBy("column_name", "raw_value", "fault")
        .agg(count("*").alias("row_count"))
    )
