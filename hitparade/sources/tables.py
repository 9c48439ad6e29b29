"""Typed reads of the stored tables.

A data folder holds one Parquet dataset per table (``<name>.parquet``), either
a single file or a folder of part files, possibly partitioned. Reads always
pass the declared schema so that partition values such as ``basedt`` keep their
declared type.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitparade.schemas import (
    ALL_SOURCES, CHART_TABLES, ENTRY_COLUMNS, MARKET_SOURCE, PAGE_SCHEMA, RULE_SCHEMA,
    STAGED_SCHEMA, table_schema,
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset with a fixed schema (no inference)."""
    return spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])


def read_chart(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """One raw chart table with its declared columns."""
    return read_typed(spark, table_path(data_dir, CHART_TABLES[source]), table_schema(source))


def tag_source(chart: DataFrame, source: str) -> DataFrame:
    """Tag a chart table's rows with their source; single-market charts get a NULL market."""
    country = F.col("country_code") if source == MARKET_SOURCE else F.lit(None).cast("string")
    return chart.select(
        F.lit(source).alias("source"), country.alias("country_code"), "basedt", "music_id",
        "music_name", "music_rank", "artist_name")


def union_sources(*charts: DataFrame) -> DataFrame:
    """UNION ALL of entry frames by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), charts)


def scan_charts_from(spark: SparkSession, data_dir: str, sources=ALL_SOURCES) -> DataFrame:
    """The long ``entries`` table: every stored row of the chart tables, tagged by source."""
    return union_sources(*[tag_source(read_chart(spark, data_dir, s), s) for s in sources]).select(ENTRY_COLUMNS)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "alias_rules"), RULE_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The stored pages, or those filed under the weeks from ``first`` to ``last`` (``yyyyMMdd``, both included)."""
    pages = read_typed(spark, table_path(data_dir, "chart_pages"), PAGE_SCHEMA)
    if first:
        pages = pages.filter(F.col("basedt") >= first)
    return pages.filter(F.col("basedt") <= last) if last else pages


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "staged_rows"), STAGED_SCHEMA)


def scan_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed read of the four raw chart tables into one long table of tagged entries."""
    return scan_charts_from(spark, data_dir)


__all__ = [
    "ALL_SOURCES", "read_chart", "read_pages", "read_rules", "read_staged", "read_typed",
    "scan_charts", "scan_charts_from", "table_path", "tag_source", "union_sources",
]
