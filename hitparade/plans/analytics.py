"""The seven chart analytics and the canonical composite chart.

Each analytic has a pure form that takes DataFrames (``entries`` is the long
table from :func:`hitparade.sources.tables.scan_charts`) and a job form that
takes ``(spark, data_dir)`` and reads the stored tables itself. The views
select *different* inputs on purpose (rank cut, markets, raw or canonical
names); they do not share one filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions.dates import (
    add_months, as_date, format_month, month_distance, month_start, monday_on_or_before,
    parse_basedt,
)
from hitparade.functions.labels import rank_label
from hitparade.functions.scoring import hundredths_to_double, rank_points, rounded_mean_hundredths
from hitparade.operators.calendar import week_calendar
from hitparade.operators.canonical import canonicalize
from hitparade.operators.credits import artist_key, credit_pieces
from hitparade.operators.ranking import rank_within, top_k_with_ties, winners_with_ties
from hitparade.schemas import HOME_MARKET, MARKET_SOURCE
from hitparade.session import dealt
from hitparade.sources.tables import read_chart, read_rules, scan_charts_from, tag_source, union_sources

# The date the published analytics are pinned to unless a caller passes one.
REPORT_DATE = dt.date(2025, 12, 31)

CHART_DEPTH = 100


def home_chart_rows(entries: DataFrame, max_rank: int | None = CHART_DEPTH, home: str = HOME_MARKET,
                    exact_rank: int | None = None) -> DataFrame:
    """Rows of the home-market charts: single-market sources plus the home market of the market source."""
    cond = (F.col("source") != MARKET_SOURCE) | (F.col("country_code") == home)
    if exact_rank is not None:
        cond = cond & (F.col("music_rank") == exact_rank)
    elif max_rank is not None:
        cond = cond & (F.col("music_rank") <= max_rank)
    return entries.filter(cond)


def composite_chart(rows: DataFrame) -> DataFrame:
    """Mean points per week and song, rounded half up to hundredths, ranked within the week.

    ``rows`` carries ``basedt`` (text), ``music_name``, ``artist_name`` and
    ``music_rank``. A chart the song is absent from adds nothing to its mean.
    """
    scored = rows.select(parse_basedt("basedt").alias("basedt"), "music_name", "artist_name",
                         rank_points("music_rank").alias("score"))
    means = scored.groupBy("basedt", "music_name", "artist_name").agg(
        rounded_mean_hundredths(F.sum("score"), F.count("score")).alias("score_h"))
    # A week holds at most (charts x depth) songs, so one window per week is bounded.
    ranked = rank_within(means, ["basedt"], "score_h", out="integrated_rank", bounded_groups=True)
    return ranked.select("basedt", "music_name", "artist_name",
                         hundredths_to_double(F.col("score_h")).alias("avg_score"),
                         F.col("integrated_rank").cast("int"))


def weekly_composite_chart_of(entries: DataFrame) -> DataFrame:
    return composite_chart(home_chart_rows(entries))


def unified_rows(entries: DataFrame) -> DataFrame:
    """Every single-market row plus the home market's top 100."""
    return entries.filter((F.col("source") != MARKET_SOURCE) | (
        (F.col("country_code") == HOME_MARKET) & (F.col("music_rank") <= CHART_DEPTH)))


def unified_chart_of(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of :func:`unified_rows` with canonical names and points."""
    rows = canonicalize(unified_rows(entries), rules)
    return rows.select(parse_basedt("basedt").alias("basedt"), "music_name", "music_rank", "artist_name",
                       rank_points("music_rank").alias("score"), F.lower("source").alias("site_name"))


def all_time_leaderboard_of(unified: DataFrame, materialized: bool = False) -> DataFrame:
    """Total points per canonical song, ranked globally; a NULL total ranks first.

    ``materialized`` writes the totals once instead of reading the charts for each side of the ranking;
    a view must not, or it would keep showing the tables as they were.
    """
    totals = unified.groupBy("music_name", "artist_name").agg(F.sum("score").cast("long").alias("total_score"))
    ranked = rank_within(totals, [], "total_score", out="total_rank", nulls_first=True, materialized=materialized)
    return ranked.select("music_name", "artist_name", "total_score", F.col("total_rank").cast("int"))


def canonical_composite_chart_of(entries: DataFrame, rules: DataFrame) -> DataFrame:
    return composite_chart(canonicalize(home_chart_rows(entries), rules))


def home_artist_set(market_chart: DataFrame, as_of, home: str = HOME_MARKET, max_rank: int = 200,
                    years: int = 2) -> DataFrame:
    """Upper-cased credit pieces of the home market's top ``max_rank`` within ``years`` before ``as_of``."""
    as_of = as_date(as_of)
    start = add_months(as_of, -12 * years)
    lo, hi = start.strftime("%Y%m%d"), as_of.strftime("%Y%m%d")
    d = parse_basedt("basedt")
    rows = market_chart.filter(
        (F.col("country_code") == home) & (F.col("music_rank") <= max_rank)
        # yyyyMMdd text sorts like the date, so this range prunes the scan; the date test is exact.
        & F.col("basedt").between(lo, hi) & d.between(F.lit(start), F.lit(as_of)))
    return rows.select(F.explode(credit_pieces("artist_name")).alias("piece")).select(
        artist_key("piece").alias("artist_key")).distinct()


def credits_home_artist(candidates: DataFrame, home_set: DataFrame) -> DataFrame:
    """Rows of ``candidates`` with a credit piece in ``home_set``, once for each such piece.

    A home set holds at most the artists of some hundred weekly charts, whatever the number of markets, so it is sent
    to the rows. Dealing the rows by credit instead would bring all rows of a hot artist into one task.
    """
    pieces = candidates.withColumn("artist_key", F.explode(F.transform(credit_pieces("artist_name"), artist_key)))
    return pieces.join(F.broadcast(home_set), "artist_key", "left_semi").drop("artist_key")


def home_artists_abroad_of(market_chart: DataFrame, as_of, home: str = HOME_MARKET) -> DataFrame:
    home_set = home_artist_set(market_chart, as_of, home)
    candidates = market_chart.filter(
        (F.col("country_code") != home) & F.col("artist_name").isNotNull() & (F.col("artist_name") != "")
        & F.col("music_id").isNotNull())
    matched = credits_home_artist(candidates, home_set)
    cols = ["basedt", "country_code", "music_id", "music_name", "music_rank", "artist_name"]
    # Hardly any rows are equal: dealing them first saves each scanning task a table of all its rows.
    return dealt(matched.select(*cols), cols, market_chart.count()).distinct().withColumnRenamed("artist_name", "original_artist_name")


def recent_rank_history_of(entries: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Home-market top-100 rows on the calendar Mondays of the last ``months`` months, labelled."""
    spark = entries.sparkSession
    cal = week_calendar(spark, as_of, months)
    first = monday_on_or_before(add_months(as_date(as_of), -months))
    last = monday_on_or_before(as_date(as_of))
    rows = home_chart_rows(entries).filter(
        F.col("basedt").between(first.strftime("%Y%m%d"), last.strftime("%Y%m%d")))
    joined = rows.join(F.broadcast(cal.select("basedt", "base_dt_str")), "basedt", "inner")
    return joined.select(
        F.upper("source").alias("data_source"), "basedt", "base_dt_str", "music_name", "artist_name",
        "music_rank", rank_points("music_rank").alias("music_rank_point"),
        rank_label("music_rank").alias("music_rank_str"))


def monthly_champions_of(entries: DataFrame, as_of) -> DataFrame:
    """Songs with the most composite-week wins per month, with six-month buckets.

    Every market of the market source counts here, not only the home market.
    """
    as_of = as_date(as_of)
    rows = entries.filter(F.col("music_rank") <= CHART_DEPTH)
    scored = rows.select(parse_basedt("basedt").alias("week"), "music_name", "artist_name",
                         rank_points("music_rank").alias("score"))
    means = scored.groupBy("week", "music_name", "artist_name").agg(
        rounded_mean_hundredths(F.sum("score"), F.count("score")).alias("score_h"))
    # Every market counts here, so a week's songs grow with the markets: the
    # winners come from a per-week maximum joined back; both sides share one exchange.
    winners = winners_with_ties(means, ["week"], "score_h")
    wins = winners.groupBy(format_month("week").alias("month"), "music_name", "artist_name").agg(
        F.count(F.lit(1)).alias("top1_count"), month_start(F.min("week")).alias("month_date"))
    # One-row anchor: the first month with a winner. A single row is safe to broadcast.
    anchor = winners.agg(month_start(F.min("week")).alias("anchor"))
    labeled = wins.crossJoin(F.broadcast(anchor))
    idx = F.floor(month_distance(F.col("anchor"), F.col("month_date")) / F.lit(6)).cast("int")
    labeled = labeled.withColumn("bucket", idx).withColumn(
        "period_start", F.add_months(F.col("anchor"), F.col("bucket") * 6)).withColumn(
        "month6", F.concat(format_month(F.col("period_start")), F.lit("~"),
                           format_month(F.add_months(F.col("anchor"), F.col("bucket") * 6 + 5))))
    buckets = labeled.select("period_start", "month6").filter(F.col("period_start").isNotNull()).distinct()
    diff = F.abs(F.datediff(F.lit(as_of), F.add_months(F.col("period_start"), 3)))
    nearest = buckets.select("month6", F.struct(diff.alias("d"), F.col("period_start").alias("p"),
                                                F.col("month6").alias("m")).alias("k"))
    recent = nearest.agg(F.min("k").alias("k")).select(F.col("k.m").alias("recent_month6"))
    best = winners_with_ties(labeled, ["month"], "top1_count")
    out = best.crossJoin(F.broadcast(recent))
    return out.select("month", "music_name", "artist_name", F.col("top1_count").cast("long"), "month6",
                      "recent_month6").orderBy("month", "music_name", "artist_name")


def monthly_top_by_site_of(entries: DataFrame, k: int = 5) -> DataFrame:
    rows = home_chart_rows(entries, exact_rank=1)
    counted = rows.groupBy(F.upper("source").alias("site"), format_month(parse_basedt("basedt")).alias("month"),
                           "music_name", "artist_name").agg(F.count(F.lit(1)).alias("top1_count"))
    # A service-month has at most five number-one weeks, so its group is tiny.
    top = top_k_with_ties(counted, ["site", "month"], "top1_count", k, bounded_groups=True)
    return top.select("site", "month", "music_name", "artist_name", F.col("top1_count").cast("long"))


# ---------------------------------------------------------------- job forms

def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_charts_from(spark, data_dir)


def weekly_composite_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite weekly chart over the home-market charts (mean points, ranked per week)."""
    return weekly_composite_chart_of(_entries(spark, data_dir))


def unified_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sources in one table with canonical names, points and a lower-case site name."""
    return unified_chart_of(_entries(spark, data_dir), read_rules(spark, data_dir))


def all_time_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total points per canonical song over the unified chart, ranked globally."""
    return all_time_leaderboard_of(unified_chart(spark, data_dir), materialized=True)


def canonical_composite_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The composite weekly chart computed on canonical names."""
    return canonical_composite_chart_of(_entries(spark, data_dir), read_rules(spark, data_dir))


def home_artists_abroad(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, home: str = HOME_MARKET) -> DataFrame:
    """Foreign-market entries crediting an artist from the home top 200 of the last two years."""
    return home_artists_abroad_of(read_chart(spark, data_dir, MARKET_SOURCE), as_of, home)


def recent_rank_history(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, months: int = 6) -> DataFrame:
    """Home-market top-100 rows on the Mondays of the last ``months`` months, with Korean labels."""
    return recent_rank_history_of(_entries(spark, data_dir), as_of, months)


def monthly_champions(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Monthly most-frequent composite-week winners with six-month buckets."""
    return monthly_champions_of(_entries(spark, data_dir), as_of)


def monthly_top_by_site(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per service and month, the ``k`` songs with the most weeks at number one (ties kept)."""
    return monthly_top_by_site_of(_entries(spark, data_dir), k)


ANALYTIC_VIEWS = (
    "all_chart_byperiod", "integrated_chart", "integrated_chart_summary", "kpop_in_foreign_chart",
    "rank_summary", "top1_monthly_chart", "top5_monthly_chart_by_site",
)


def all_analytics(entries: DataFrame, rules: DataFrame, as_of=REPORT_DATE) -> dict[str, DataFrame]:
    """The seven analytics by their published names, lazy over ``entries``."""
    market = entries.filter(F.col("source") == MARKET_SOURCE).select(
        "basedt", "country_code", "music_id", "music_name", "music_rank", "artist_name")
    unified = unified_chart_of(entries, rules)
    return {
        "all_chart_byperiod": weekly_composite_chart_of(entries),
        "integrated_chart": unified,
        "integrated_chart_summary": all_time_leaderboard_of(unified),
        "kpop_in_foreign_chart": home_artists_abroad_of(market, as_of),
        "rank_summary": recent_rank_history_of(entries, as_of),
        "top1_monthly_chart": monthly_champions_of(entries, as_of),
        "top5_monthly_chart_by_site": monthly_top_by_site_of(entries),
    }


def publish_views(spark: SparkSession, entries: DataFrame, rules: DataFrame, as_of=REPORT_DATE) -> list[str]:
    """Register the seven analytics as temporary views; they stay lazy over the stored tables."""
    views = all_analytics(entries, rules, as_of)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_analytics_views(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Register the seven analytic views and report how many rows each returns."""
    names = publish_views(spark, _entries(spark, data_dir), read_rules(spark, data_dir), as_of)
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("view_name"), "row_count") for n in names]
    return union_sources(*counts)


__all__ = [
    "REPORT_DATE", "all_time_leaderboard", "canonical_composite_chart", "composite_chart",
    "home_artists_abroad", "monthly_champions", "monthly_top_by_site", "publish_analytics_views",
    "recent_rank_history", "unified_chart", "weekly_composite_chart", "tag_source",
]


def year_end_chart_of(entries: DataFrame, depth: int = CHART_DEPTH) -> DataFrame:
    """Per chart and calendar year: songs ranked by points summed over the year's weekly top ``depth``."""
    week = parse_basedt("basedt")
    rows = entries.filter(F.col("music_rank").between(1, depth) & week.isNotNull())
    totals = rows.groupBy("source", "country_code", F.year(week).alias("year"), "music_name", "artist_name").agg(
        F.sum(rank_points("music_rank")).cast("long").alias("points"))
    # One chart-year holds at most (weeks x depth) songs: a bounded window.
    top = top_k_with_ties(totals, ["source", "country_code", "year"], "points", depth, out="year_rank",
                          bounded_groups=True)
    return top.select("source", "country_code", "year", "music_name", "artist_name", "points",
                      F.col("year_rank").cast("int"))


def yearly_leaderboard_of(unified: DataFrame) -> DataFrame:
    """The all-time leaderboard per calendar year of the unified chart (NULL totals rank first)."""
    totals = unified.groupBy(F.year("basedt").alias("year"), "music_name", "artist_name").agg(
        F.sum("score").cast("long").alias("total_score"))
    # A year of home charts holds at most (weeks x depth x charts) songs: a bounded window.
    ranked = rank_within(totals, ["year"], "total_score", out="total_rank", nulls_first=True, bounded_groups=True)
    return ranked.select("year", "music_name", "artist_name", "total_score", F.col("total_rank").cast("int"))


def year_end_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end top 100 of every chart (each market separately) by points summed over the year."""
    return year_end_chart_of(_entries(spark, data_dir))


def yearly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total points per canonical song within each calendar year of the unified chart, ranked."""
    return yearly_leaderboard_of(unified_chart(spark, data_dir))
