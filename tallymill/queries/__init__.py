"""Named reports over a data directory that stores each table as ``<name>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_sql`` modules provide reference implementations
in plain DuckDB SQL, written for clarity rather than speed; the tests compare the two.
"""
