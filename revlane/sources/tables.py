"""Typed access to the stored input tables of a folder (one Parquet per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlane.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy loader: ``Tables(spark, folder).contracts`` reads ``contracts.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
