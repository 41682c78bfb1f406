"""Readers for the input tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trendspark.errors import MissingInputError
from trendspark.session import run_concurrently
from trendspark.sources.stored import StoredTable


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet, or the latest version of a :class:`StoredTable`."""
    table = StoredTable(spark, path)
    try:
        return table.read() if table.exists() else spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"There is no table at {path}") from error
        raise


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``."""
    return open_table(spark, table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir`` up front, so that the job fails fast if one is missing."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )
