"""Helpers for streaming from a landing folder and writing with a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trendspark.schemas import TABLES, to_ddl


def read_parquet_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, with the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def build_checkpointed_writer(
    df: DataFrame, output_path: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints under ``output_path``, so that a restarted query resumes where it stopped.

    With a ``trigger_interval`` such as ``"1 minute"``, the query keeps running. Otherwise it stops after processing
    all available data.
    """
    writer = df.writeStream.option("checkpointLocation", f"{output_path}/_checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
