"""Reads of the stored text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitparade.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))

