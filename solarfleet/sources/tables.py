"""Read landed tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from solarfleet.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, with the declared schema so a drifting file fails early."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, folder).weather_hourly``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def append_rows(rows: DataFrame, path: str) -> None:
    """Add rows to the table at ``path``; nothing there is rewritten.

    Files appear when the whole write is done. If it is stopped while they do, some rows are
    there and others not, but none in part: callers add what is missing, by key.
    """
    rows.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "1").parquet(path)


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``; without rows before the first were added."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
