"""Numeric parsing for dirty strings, and arithmetic that never raises under ANSI mode."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    lit,
    substring_index,
    trim,
    try_divide,
    when,
)

# Optional sign, integer part and optional fractional part. Only U+0020 is allowed as padding.
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"

# Beyond this many decimal places, a floating-point mean depends on summation order.
STABLE_DECIMALS = 10


def to_number(text: Column, sql_type: str) -> Column:
    """Parse a plain decimal string as ``int``, ``bigint`` or ``double``.

    Integer types truncate the fraction. Other formats (``7,5``, ``1e3``, ``NaN``) and integer overflow return null.
    """
    numeric_text = text if sql_type == "double" else substring_index(text, ".", 1)
    return when(text.rlike(DECIMAL_PATTERN), numeric_text.try_cast(sql_type))


def classify_conversion_error(text: Column, sql_type: str) -> Column:
    """Classify a ``to_number`` error as 'not_a_number', 'overflow' or 'truncated'. Return null if there is none."""
    error_type = when(~text.rlike(DECIMAL_PATTERN), "not_a_number")
    if sql_type == "double":
        return error_type
    overflows = text.isNotNull() & to_number(text, sql_type).isNull()
    return error_type.when(overflows, "overflow").when(
        text.rlike(r"\.0*[1-9]"), "truncated"
    )


def narrowest_type(text: Column) -> Column:
    """Infer the narrowest lossless type for a value: 'null', 'int', 'bigint', 'double' or 'text', in that order."""
    integer_type = (
        when(text.try_cast("int").isNotNull(), "int")
        .when(text.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        when(text.isNull(), "null")
        .when(text.rlike(INTEGER_PATTERN), integer_type)
        .when(text.rlike(DECIMAL_PATTERN) | (trim(text) == "NaN"), "double")
        .otherwise("text")
    )


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN (which Spark orders above infinity). Nulls propagate."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_mean(value: Column, decimals: int, half_even: bool = False) -> Column:
    """Compute a rounded mean. Ties round consistently regardless of how the rows are partitioned."""
    mean = F.round(avg(value), STABLE_DECIMALS)
    return bround(mean, decimals) if half_even else F.round(mean, decimals)


class Thresholds(NamedTuple):
    """Inclusive lower bounds for orange and red severity. Values are first rounded to ``decimals`` places, if set."""

    orange: float
    red: float
    decimals: int | None = None


def classify_severity(value: Column, thresholds: Thresholds) -> Column:
    """Classify ``value`` as 'green', 'orange' or 'red'. Nulls propagate."""
    if thresholds.decimals is not None:
        value = F.round(value, thresholds.decimals)
    return (
        when(value < thresholds.orange, "green")
        .when(value < thresholds.red, "orange")
        .when(value.isNotNull(), "red")
    )
