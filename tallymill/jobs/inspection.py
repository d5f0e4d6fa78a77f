"""Profiling job for CSV files with an unknown schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from tallymill.operators import profiling
from tallymill.sources.csv_files import open_csv
from tallymill.workspace import materialise


def profile_csv(
    spark: SparkSession, input_path: str, table_path: str | None = None
) -> DataFrame:
    """Infer the schema of CSV files and report missing values per column.

    Args:
        input_path: A CSV file or a directory of CSV files. Columns absent from a file count as missing in its rows.
        table_path: New directory in which to save the rows as Parquet, using the inferred schema.
    """
    typed_df = profiling.with_inferred_types(open_csv(spark, input_path).table())
    if table_path:
        typed_df = materialise(typed_df, table_path)
    type_by_column = create_map(
        *[lit(item) for name_and_type in typed_df.dtypes for item in name_and_type]
    )
    return profiling.profile_missing_values(typed_df).withColumn(
        "data_type", type_by_column[col("column_name")]
    )
