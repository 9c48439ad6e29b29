"""Declared schemas of the stored tables and of the long ``entries`` table.

Every read uses these schemas; nothing is inferred, so ``basedt`` always stays
text even when a folder layout would make it look like an integer.
"""

from __future__ import annotations

from pyspark.sql import types as T

SINGLE_MARKET_SOURCES = ("billboard", "bugs", "genie")
MARKET_SOURCE = "spotify"
ALL_SOURCES = SINGLE_MARKET_SOURCES + (MARKET_SOURCE,)
HOME_MARKET = "KR"

CHART_SCHEMA = T.StructType([
    T.StructField("basedt", T.StringType()),
    T.StructField("music_id", T.StringType()),
    T.StructField("music_name", T.StringType()),
    T.StructField("music_rank", T.IntegerType()),
    T.StructField("artist_name", T.StringType()),
])

MARKET_CHART_SCHEMA = T.StructType([
    T.StructField("basedt", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("music_id", T.StringType()),
    T.StructField("music_name", T.StringType()),
    T.StructField("music_rank", T.IntegerType()),
    T.StructField("artist_name", T.StringType()),
])

ENTRY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("basedt", T.StringType()),
    T.StructField("music_id", T.StringType()),
    T.StructField("music_name", T.StringType()),
    T.StructField("music_rank", T.IntegerType()),
    T.StructField("artist_name", T.StringType()),
])

ENTRY_COLUMNS = [f.name for f in ENTRY_SCHEMA.fields]
CHART_COLUMNS = [f.name for f in CHART_SCHEMA.fields]
MARKET_CHART_COLUMNS = [f.name for f in MARKET_CHART_SCHEMA.fields]

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("basedt", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])
PAGE_COLUMNS = [f.name for f in PAGE_SCHEMA.fields]

STAGED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("basedt", T.StringType()),
    T.StructField("music_id", T.StringType()),
    T.StructField("music_name", T.StringType()),
    T.StructField("music_rank", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("staged_at", T.TimestampType()),
])

RULE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("match_value", T.StringType()),
    T.StructField("match_title", T.StringType()),
    T.StructField("replacement", T.StringType()),
])

# Declared column widths of the stored chart tables (characters).
MAX_LENGTHS = {
    "billboard": {"music_id": 50, "music_name": 200, "artist_name": 200},
    "bugs": {"music_id": 50, "music_name": 100, "artist_name": 100},
    "genie": {"music_id": 50, "music_name": 100, "artist_name": 200},
    "spotify": {"music_id": 50, "music_name": 100, "artist_name": 100, "country_code": 10},
}

CHART_TABLES = {source: f"{source}_chart" for source in ALL_SOURCES}


def table_schema(source: str) -> T.StructType:
    return MARKET_CHART_SCHEMA if source == MARKET_SOURCE else CHART_SCHEMA
