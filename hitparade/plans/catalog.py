"""Health and history of the stored charts: completeness, conflicts, copies, song careers.

Counts of distinct rows treat NULL as a value: rows are first grouped by all
their columns (which keeps NULL groups) and the groups are then counted, since
``count(DISTINCT ...)`` would skip rows holding a NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitparade.functions.dates import format_key, parse_basedt
from hitparade.operators.canonical import matching_rules, prepare_rules
from hitparade.operators.credits import split_artist_credits as split_credits
from hitparade.operators.merge import null_safe_join
from hitparade.operators.runs import CHART, SONG, movements, runs, song_weeks
from hitparade.plans.analytics import unified_chart_of, unified_rows
from hitparade.schemas import MARKET_SOURCE, SINGLE_MARKET_SOURCES
from hitparade.sources.tables import read_chart, read_rules, scan_charts_from

WEEK = ["source", "country_code", "basedt"]
HOME_SITES = ("billboard", "bugs", "genie", "spotify")


def scan_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed read of the four chart tables into one long table tagged by source."""
    return scan_charts_from(spark, data_dir)


def split_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per credited artist of every market chart row."""
    return split_credits(read_chart(spark, data_dir, MARKET_SOURCE))


def dedupe_rerun_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored row of the single-market tables once, with its number of copies."""
    entries = scan_charts_from(spark, data_dir, SINGLE_MARKET_SOURCES)
    cols = ["source", "basedt", "music_id", "music_name", "music_rank", "artist_name"]
    return entries.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def _content(*columns: str) -> F.Column:
    """A number for the values of ``columns``; NULL counts as a value of its own."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns]).alias("content")


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared keys of the market table held by more than one row.

    Only rows of one key are compared, so a number can stand for their texts, which are then never moved.
    """
    key = ["basedt", "country_code", "music_rank"]
    rows = read_chart(spark, data_dir, MARKET_SOURCE).select(*key, _content("music_id", "music_name", "artist_name"))
    distinct = rows.groupBy(*key, "content").agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy(*key).agg(F.sum("_n").cast("long").alias("rows"),
                                         F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    return per_key.filter(F.col("rows") > 1)


def chart_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored chart week: rows, distinct rows, NULL ranks, rank coverage and gaps.

    Only rows at one rank of a chart week are compared, so a number can stand for their texts, which are then never moved.
    """
    entries = scan_charts_from(spark, data_dir).select(*WEEK, "music_rank", _content("music_id", "music_name", "artist_name"))
    distinct = entries.groupBy(*WEEK, "music_rank", "content").agg(F.count(F.lit(1)).alias("_n"))
    per_rank = distinct.groupBy(*WEEK, "music_rank").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    per_week = per_rank.groupBy(*WEEK).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_distinct").cast("long").alias("distinct_rows"),
        F.sum(F.when(F.col("music_rank").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("null_ranks"),
        F.count("music_rank").cast("long").alias("distinct_ranks"),
        F.max("music_rank").alias("max_rank"), F.count_if(F.col("music_rank") >= 1).alias("_covered"))
    missing = F.when(F.col("max_rank").isNull() | (F.col("max_rank") < 1), F.lit(0)).otherwise(
        F.col("max_rank") - F.col("_covered"))
    return per_week.select(*WEEK, "rows", "distinct_rows", "null_ranks", "distinct_ranks", "max_rank",
                           missing.cast("long").alias("missing_ranks"))


def missing_chart_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mondays strictly between a chart's first and last stored week on which it has no row."""
    entries = scan_charts_from(spark, data_dir).select(*CHART, parse_basedt("basedt").alias("week")).filter(
        F.col("week").isNotNull())
    present = entries.distinct()
    bounds = present.groupBy(*CHART).agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    # The first Monday after lo through the last Monday before hi (both strictly).
    first = F.next_day(F.col("lo"), "Mon")
    last = F.next_day(F.date_sub(F.col("hi"), 8), "Mon")
    mondays = bounds.filter(first <= last).select(
        *CHART, F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("week"))
    missing = null_safe_join(mondays, present, CHART + ["week"], "left_anti")
    return missing.select("source", "country_code", format_key("week").alias("basedt"))


def id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service song ids stored with more than one (title, credit) pair."""
    entries = scan_charts_from(spark, data_dir, ("bugs", "genie", MARKET_SOURCE))
    rows = entries.filter(F.col("music_id").isNotNull() & ~F.col("music_id").isin("", "None"))
    pairs = rows.groupBy("source", "music_id", "music_name", "artist_name").agg(F.count(F.lit(1)).alias("_n"))
    per_id = pairs.groupBy("source", "music_id").agg(F.count(F.lit(1)).cast("long").alias("variants"),
                                                     F.sum("_n").cast("long").alias("rows"))
    return per_id.filter(F.col("variants") > 1)


def canonical_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per canonical song of the home-market charts: sites, first and last week, rows."""
    unified = unified_chart_of(scan_charts_from(spark, data_dir), read_rules(spark, data_dir))
    return unified.groupBy(*SONG).agg(
        F.sort_array(F.collect_set("site_name")).alias("sites"), F.min("basedt").alias("first_week"),
        F.max("basedt").alias("last_week"), F.count(F.lit(1)).cast("long").alias("rows"))


def song_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career of every song on every chart: weeks on chart, peak, weeks at peak, first and last week.

    The best rank per week is aggregated first (repeats count once); the peak
    is then a window minimum over the song's weeks on the chart, and the final
    aggregation reuses that window's chart-and-song partitioning, so the plan
    shuffles twice. A window holds one song's weeks on one chart.
    """
    entries = scan_charts_from(spark, data_dir).filter(F.col("music_rank").isNotNull())
    weekly = entries.groupBy(*CHART, *SONG, "basedt").agg(F.min("music_rank").alias("best"))
    marked = weekly.withColumn("_peak", F.min("best").over(Window.partitionBy(*CHART, *SONG)))
    return marked.groupBy(*CHART, *SONG).agg(
        F.count(F.lit(1)).alias("weeks_on_chart"), F.min("best").alias("peak_rank"),
        F.count(F.when(F.col("best") == F.col("_peak"), F.lit(1))).alias("weeks_at_peak"),
        F.min("basedt").alias("first_week"), F.max("basedt").alias("last_week"))


def weekly_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct chart row: the song's rank 7 days earlier and new / re-entry / up / down / same."""
    moved = movements(scan_charts_from(spark, data_dir))
    return moved.select(*CHART, "basedt", "music_rank", *SONG, "prev_rank", "movement")


def chart_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart and week: songs entering the chart for the first time and the best debut position.

    Songs are grouped first (a NULL name is a song too), then counted per week;
    weeks without debuts keep a row with 0.
    """
    moved = weekly_rank_movement(spark, data_dir)
    is_new = F.col("movement") == "new"
    per_song = moved.groupBy(*WEEK, *SONG).agg(
        F.max(is_new).alias("_new"), F.min(F.when(is_new, F.col("music_rank"))).alias("_debut_rank"))
    return per_song.groupBy(*WEEK).agg(
        F.count(F.when(F.col("_new"), F.lit(1))).cast("long").alias("debuts"),
        F.min("_debut_rank").alias("best_debut_rank"))


def number_one_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive weeks a song held number one on a chart."""
    streaks = runs(song_weeks(scan_charts_from(spark, data_dir), exact_rank=1))
    return streaks.select(*CHART, *SONG, format_key("start").alias("start_week"),
                          format_key("end").alias("end_week"), F.col("weeks").cast("long"))


def longest_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's longest unbroken run of weeks on each chart (the earliest among equals)."""
    all_runs = runs(song_weeks(scan_charts_from(spark, data_dir)))
    best = all_runs.groupBy(*CHART, *SONG).agg(
        F.max(F.struct(F.col("weeks"), F.negative(F.unix_date("start")).alias("neg_start"))).alias("_b"))
    return best.select(*CHART, *SONG, F.col("_b.weeks").cast("long").alias("longest_run"),
                       format_key(F.date_from_unix_date(F.negative(F.col("_b.neg_start")))).alias("run_start"))


def source_overlap(spark: SparkSession, data_dir: str, sites=HOME_SITES) -> DataFrame:
    """Per week and pair of home charts present that week: shared canonical songs and their Jaccard index.

    Each (week, song) gets a bit mask of the sites listing it; pair counts are
    conditional sums over those masks, so no song is joined with itself.
    """
    unified = unified_chart_of(scan_charts_from(spark, data_dir), read_rules(spark, data_dir))
    top = unified.filter(F.col("music_rank").between(1, 100))
    bit = F.lit(0)
    for i, site in enumerate(sites):
        bit = F.when(F.col("site_name") == site, F.lit(1 << i)).otherwise(bit)
    masks = top.select("basedt", *SONG, bit.alias("bit")).groupBy("basedt", *SONG).agg(
        F.bit_or("bit").alias("mask"))
    sizes = {s: F.sum(F.when((F.col("mask").bitwiseAND(1 << i)) != 0, 1).otherwise(0)) for i, s in enumerate(sites)}
    aggs = [sizes[s].alias(f"n_{s}") for s in sites]
    pairs = [(a, b) for i, a in enumerate(sites) for b in sites[i + 1:]]
    for a, b in pairs:
        both = (1 << sites.index(a)) | (1 << sites.index(b))
        aggs.append(F.sum(F.when(F.col("mask").bitwiseAND(both) == both, 1).otherwise(0)).alias(f"s_{a}_{b}"))
    per_week = masks.groupBy("basedt").agg(*aggs)
    rows = [F.struct(F.lit(a).alias("site_a"), F.lit(b).alias("site_b"), F.col(f"n_{a}").alias("na"),
                     F.col(f"n_{b}").alias("nb"), F.col(f"s_{a}_{b}").alias("shared")) for a, b in pairs]
    long = per_week.select("basedt", F.explode(F.array(*rows)).alias("p")).select("basedt", "p.*")
    present = long.filter((F.col("na") > 0) & (F.col("nb") > 0))
    union = F.col("na") + F.col("nb") - F.col("shared")
    return present.select("basedt", "site_a", "site_b", F.col("shared").cast("long"),
                          (F.col("shared") / union).cast("double").alias("jaccard"))


def alias_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every alias rule: how many chart rows it fits and how many it decides, and in which weeks.

    Rules are matched with distinct names, each carrying the number of its rows, so a name that fills the
    charts costs no more than a rare one. Rules fitting nothing, or always behind an earlier rule, show 0.
    """
    rules = prepare_rules(read_rules(spark, data_dir))
    names = unified_rows(scan_charts_from(spark, data_dir)).groupBy("source", "music_name", "artist_name").agg(
        F.count("*").alias("n"), F.min("basedt").alias("first"), F.max("basedt").alias("last"))
    decides = F.col("decides")
    usage = matching_rules(names, rules).groupBy("source", "field", "priority").agg(
        F.sum("n").alias("matched_rows"), F.sum(F.when(decides, F.col("n"))).alias("decided_rows"),
        F.min(F.when(decides, F.col("first"))).alias("first_week"), F.max(F.when(decides, F.col("last"))).alias("last_week"))
    return rules.join(usage, ["source", "field", "priority"], "left").fillna(0, ["matched_rows", "decided_rows"]).select(
        "source", "field", "priority", "match_value", "match_title", "replacement", "matched_rows", "decided_rows",
        "first_week", "last_week")


def chart_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart and number of weeks: the share of new songs still around by then (the Kaplan-Meier estimate).

    A stay runs from a song's first to its last date on the chart. Songs of the chart's first date are left out,
    for they may be older than the chart's history; those of its last date count as staying for as long as seen.
    """
    stays = song_weeks(scan_charts_from(spark, data_dir)).groupBy(*CHART, *SONG).agg(
        F.min("week").alias("first"), F.max("week").alias("last"))
    bounds = stays.groupBy(*CHART).agg(F.min("first").alias("opening"), F.max("last").alias("closing"))
    new = null_safe_join(stays, bounds, CHART, "inner").filter(F.col("first") > F.col("opening"))
    left = F.col("last") < F.col("closing")
    ended = new.groupBy(*CHART, (F.floor(F.datediff("last", "first") / 7) + 1).cast("int").alias("week_no")).agg(
        F.count("*").alias("ended"), F.count_if(left).alias("departed"))
    weeks = ended.groupBy(*CHART).agg(F.max("week_no").alias("longest")).select(
        *CHART, F.explode(F.sequence(F.lit(1), F.col("longest"))).alias("week_no"))
    filled = null_safe_join(weeks, ended, [*CHART, "week_no"], "left").fillna(0, ["ended", "departed"])
    # A window holds one row for each week of a chart's history.
    chart = Window.partitionBy(*CHART)
    at_risk = F.sum("ended").over(chart.orderBy(F.desc("week_no")))
    risks = filled.withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("departed") / F.col("at_risk")).over(chart.orderBy("week_no"))
    return risks.select(*CHART, "week_no", "at_risk", "departed", survival.alias("survival"))
