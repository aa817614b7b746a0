"""Idempotent per-micro-batch table writes shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "micro_batch"


def stream_source(spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files in ``folder`` whose names match ``file_glob``."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while it holds no file. Other read errors propagate."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from the table at ``path``; no rows while it holds no file."""
    found = read_if_present(spark, path)
    empty = spark.createDataFrame([], schema)
    return empty if found is None else found.select(*empty.columns)


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a day-valued column in one micro-batch; bounded by the calendar."""
    return [r[0] for r in df.select(column).distinct().collect()]


def in_values(column: str, values: list):
    """A partition filter on ``column`` that also matches null when the list holds None."""
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    return cond | F.col(column).isNull() if len(known) < len(values) else cond


def earlier_batches(
    spark: SparkSession, table: str, batch_id: int, column: str | None = None, values: list | None = None
) -> DataFrame | None:
    """Rows written by micro-batches other than ``batch_id`` (a replay must not see itself).

    With ``column`` and ``values`` only those partitions are read: a static filter on a
    partition column, so the scan prunes every other folder.
    """
    existing = read_if_present(spark, table)
    if existing is None:
        return None
    out = existing.where(F.col(BATCH_COLUMN) != batch_id)
    if column is not None:
        out = out.where(in_values(column, values or []))
    return out


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: str = "date") -> None:
    """Replace the folder of micro-batch ``batch_id`` with ``df``, partitioned by ``partition_by``.

    A write error propagates, failing the micro-batch so that Spark replays it.
    """
    df.write.mode("overwrite").partitionBy(partition_by).parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def overwrite_partitions(df: DataFrame, table: str, partition_by: str) -> None:
    """Rewrite only the ``partition_by`` values present in ``df`` (dynamic partition overwrite).

    ``df`` must not read ``table`` lazily; checkpoint it first when it does.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(table)
    )
