"""Column profiles for any table, each computed in a single pass.

The ``*_expr`` functions return the profile as a single aggregate expression. A job can pass several of them to ``agg``
or ``observe`` and get all its profiles from one scan.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline_outer,
    isnan,
    least,
    lit,
    nanvl,
    stddev_samp,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tallymill.functions.names import quoted_col
from tallymill.functions.numbers import narrowest_type, safe_divide
from tallymill.operators.ranking import top_n

VALUE_CLASSES = ("null", "int", "bigint", "double", "text")


def describe_schema(schema: StructType) -> list[Row]:
    """Return the name, type and nullability of every column."""
    return [
        Row(
            column_name=f.name, data_type=f.dataType.simpleString(), nullable=f.nullable
        )
        for f in schema
    ]


def is_missing(field: StructField, nan_as_text: bool = False) -> Column:
    """Return a predicate matching nulls, blank strings and, in floating-point columns, NaN.

    ``nan_as_text`` also matches ``"NaN"`` in a string column that holds unconverted floating-point numbers.
    """
    value = quoted_col(field.name)
    missing = value.isNull()
    if isinstance(field.dataType, StringType):
        missing |= trim(value) == ""
        if nan_as_text:
            missing |= value == "NaN"
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        missing |= isnan(value)
    return missing


def missing_stats_expr(schema: StructType, nan_as_text: Collection[str] = ()) -> Column:
    """Return an array expression with the ``missing_count`` and ``missing_ratio`` of every column."""

    def column_stats(field: StructField) -> Column:
        missing_count = count_if(is_missing(field, field.name in nan_as_text))
        return struct(
            lit(field.name).alias("column_name"),
            missing_count.alias("missing_count"),
            F.round(safe_divide(missing_count, count("*")), 4).alias("missing_ratio"),
        )

    return array(*map(column_stats, schema))


def profile_missing_values(
    df: DataFrame, nan_as_text: Collection[str] = ()
) -> DataFrame:
    """Return one row of missing-value statistics per column. ``place`` 1 has the most missing values."""
    profile = _aggregate_to_rows(df, missing_stats_expr(df.schema, nan_as_text))
    return top_n(
        profile, [desc("missing_count"), "column_name"], len(df.columns)
    ).select(*profile.columns, "place")


def nonnull_counts_expr(columns: Sequence[str]) -> Column:
    """Return a struct expression of non-null counts, with one field named after each column."""
    return struct(*[count(quoted_col(name)).alias(name) for name in columns])


def nonnull_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the non-null count of every column."""
    return df.agg(nonnull_counts_expr(df.columns).alias("counts")).select("counts.*")


def numeric_stats_expr(columns: Sequence[str]) -> Column:
    """Return an array expression with each column's count, mean, sample stddev, min and max. NaN is ignored."""

    def column_stats(name: str) -> Column:
        value = nanvl(quoted_col(name).cast("double"), lit(None))
        min_value, max_value = F.min(value), F.max(value)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            # Clamp the mean: floating-point error can push the mean of equal values just outside their range.
            least(greatest(avg(value), min_value), max_value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
        )

    return array(*map(column_stats, columns))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of typed summary statistics for each of ``columns``."""
    return _aggregate_to_rows(df, numeric_stats_expr(columns))


def infer_types(raw: DataFrame) -> DataFrame:
    """Count each string column's values by type, and infer the narrowest type that fits them all."""
    value_types = raw.select(
        *[narrowest_type(quoted_col(name)).alias(name) for name in raw.columns]
    )
    type_counts = [
        struct(
            lit(position).alias("column_no"),
            lit(name).alias("column_name"),
            *[
                count_if(quoted_col(name) == kind).alias(f"{kind}_count")
                for kind in VALUE_CLASSES
            ],
        )
        for position, name in enumerate(raw.columns, 1)
    ]
    inferred_type = (
        when(col("text_count") > 0, "string")
        .when(col("double_count") > 0, "double")
        .when(col("bigint_count") > 0, "bigint")
        .when(col("int_count") > 0, "int")
        .otherwise("string")
    )
    return _aggregate_to_rows(value_types, array(*type_counts)).select(
        "column_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        *[f"{kind}_count" for kind in VALUE_CLASSES],
    )


def with_inferred_types(raw: DataFrame) -> DataFrame:
    """Cast every string column to the type inferred by ``infer_types``. Type inference runs eagerly."""
    columns = infer_types(raw).collect()
    return raw.select(
        *[
            quoted_col(column.column_name).cast(column.inferred_type)
            for column in sorted(columns)
        ]
    )


def _aggregate_to_rows(df: DataFrame, agg_expr: Column) -> DataFrame:
    return df.agg(agg_expr.alias("entries")).select(inline_outer("entries"))
