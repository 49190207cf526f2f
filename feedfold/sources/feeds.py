"""Reading the landed tables of a source folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MISSING_PATH_CONDITIONS = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed Parquet table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def is_missing_path(err: Exception) -> bool:
    """True when a read failed because the path does not exist or holds no data files."""
    return isinstance(err, AnalysisException) and err.getCondition() in MISSING_PATH_CONDITIONS


def read_table_if_present(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The landed table, or None when it does not exist."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise
