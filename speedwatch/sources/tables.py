"""Table access by name inside a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_pattern(tables_dir: str, name: str) -> str:
    """A path pattern that matches just ``<tables_dir>/<name>.parquet``, be it one file or a folder of files.

    File streams follow a folder or a pattern, but no path of a single file.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
