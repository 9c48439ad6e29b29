"""The landing area of stored pages: no-data pages and the pages every chart week should have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.dates import format_key, parse_basedt, week_start

# Texts a service shows instead of a chart when it has no data for the request.
NO_DATA_MARKERS = ("No data available", "데이터를 사용할 수 없습니다")

PAGE_KEY = ["source", "country_code", "basedt", "page_no"]

# Pages every chart week should have: (source, page numbers). The market source
# has one page per market, taken from the stored market chart.
SINGLE_MARKET_PAGES = (("billboard", 1), ("bugs", 1), ("genie", 1), ("genie", 2))


def has_no_data_marker(html) -> F.Column:
    html = F.col(html) if isinstance(html, str) else html
    cond = F.lit(False)
    for marker in NO_DATA_MARKERS:
        cond = cond | html.contains(marker)
    return cond


def drop_no_data_pages(pages: DataFrame) -> DataFrame:
    """Pages that were fetched and carry no service no-data message (copies kept)."""
    return pages.filter(F.col("html").isNotNull() & ~has_no_data_marker("html"))


def week_range_of(pages: DataFrame) -> DataFrame:
    """One row with the first and last Monday of the weeks the pages are filed under."""
    d = parse_basedt("basedt")
    return pages.agg(week_start(F.min(d)).alias("first_week"), week_start(F.max(d)).alias("last_week"))


def page_kinds(markets: DataFrame) -> DataFrame:
    """The pages every chart week should have: ``(source, country_code, page_no)``, for the given markets."""
    fixed = markets.sparkSession.createDataFrame(
        [(s, None, p) for s, p in SINGLE_MARKET_PAGES], "source string, country_code string, page_no int")
    return fixed.unionByName(markets.select(F.lit("spotify").alias("source"), "country_code", F.lit(1).alias("page_no")))


def expected_pages(bounds: DataFrame, markets: DataFrame) -> DataFrame:
    """Every page key that should have landed for the weeks between ``bounds``.

    ``bounds`` is one row with ``first_week`` and ``last_week`` (dates, any
    weekday; each is snapped to its Monday); ``markets`` has a
    ``country_code`` column. Each page kind explodes its own list of weeks, so
    no join multiplies two data-sized inputs.
    """
    weeks = F.sequence(week_start("first_week"), week_start("last_week"), F.expr("interval 7 days"))
    one_row = bounds.select("first_week", "last_week")
    expanded = page_kinds(markets).crossJoin(F.broadcast(one_row)).filter(
        F.col("first_week").isNotNull() & (F.col("first_week") <= F.col("last_week")))
    return expanded.select("source", "country_code", F.explode(weeks).alias("week"), "page_no").select(
        "source", "country_code", format_key("week").alias("basedt"), "page_no")
