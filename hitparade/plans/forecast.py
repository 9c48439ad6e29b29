"""Next-week forecasts learned from chart history.

Both models are conditional summaries learned with ``groupBy`` over the
training weeks and applied with a join on the feature cell, so training and
scoring are ordinary distributed aggregations:

* the number-one forecast is the smoothed rate of "number one next week" per
  cell of (current rank, rank the week before, weeks already spent at number
  one);
* the rank forecast is the median next-week position (dropping off counts as
  201) per cell of (current rank, rank the week before, markets charted), the
  value that minimises the absolute error within a cell.

Features use only rows dated on or before the example's week. Cells unseen in
training fall back to coarser cells and finally to the global rate or to the
current rank.

The weeks before and after an example are found by windows over its own song or
track, so the chart rows are moved between tasks once. What is learned from
them is a small table of counts per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitparade.functions.dates import format_key, parse_basedt
from hitparade.operators.merge import null_safe_join
from hitparade.schemas import MARKET_SOURCE
from hitparade.session import written
from hitparade.sources.tables import read_chart, scan_charts_from

SPLIT_KEY = "20250101"   # examples before this week train, the rest are scored
OFF_CHART = 201          # position of a track that dropped off a 200-deep chart
PRIOR_WEIGHT = 5.0       # pseudo-count pulling small cells toward their parent rate
TOP = 10                 # positions the number-one forecast looks at
LEAST_EXAMPLES = 20      # cells with fewer examples leave the forecast to coarser ones

CHART = ["source", "country_code"]
SONG = ["music_name", "artist_name"]


def _best_at(days: int, *song: str) -> Column:
    """The song's smallest ``best`` on the day ``days`` later (earlier if negative); NULL if it isn't charted then."""
    return F.min("best").over(Window.partitionBy(*song).orderBy(F.unix_date("week")).rangeBetween(days, days))


def _followed(examples: DataFrame, charted: DataFrame, chart: list[str]) -> DataFrame:
    """The examples whose chart also has rows 7 days later; ``charted`` has a row for every ``week`` of each ``chart``."""
    weeks = charted.select(*chart, "week").distinct().groupBy(*chart).agg(F.collect_list("week").alias("weeks"))
    # One row per chart, whatever the number of its entries.
    return null_safe_join(examples, F.broadcast(weeks), chart, "inner").filter(
        F.array_contains("weeks", F.date_add("week", 7))).drop("weeks")


def top_ten_examples(entries: DataFrame) -> DataFrame:
    """Every top-ten entry with a chart a week later, its features, and ``label``: whether it is number one then.

    A song below the top ten counts like one that isn't charted, so of deeper entries only the weeks matter.
    """
    rows = entries.withColumn("week", parse_basedt("basedt")).filter("week IS NOT NULL AND music_rank IS NOT NULL")
    song = CHART + SONG
    song_weeks = rows.filter(F.col("music_rank") <= TOP).groupBy(*song, "week", "basedt").agg(
        F.min("music_rank").alias("best"), F.collect_set("music_rank").alias("ranks"))
    so_far = Window.partitionBy(*song).orderBy(F.unix_date("week")).rowsBetween(Window.unboundedPreceding, 0)
    examples = song_weeks.withColumns({
        "ones_cell": F.least(F.count_if(F.col("best") == 1).over(so_far), F.lit(4)),
        "prev_cell": F.coalesce(_best_at(-7, *song), F.lit(TOP + 1)),
        "label": F.coalesce((_best_at(7, *song) == 1).cast("int"), F.lit(0))})
    examples = examples.withColumn("music_rank", F.explode("ranks")).filter("music_rank >= 1").drop("best", "ranks")
    return _followed(examples, rows, CHART)


def number_one_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a top-ten song is number one on the same chart the following week."""
    examples = written(top_ten_examples(scan_charts_from(spark, data_dir)), "top-ten-examples")
    levels = [["music_rank"], ["music_rank", "prev_cell"], ["music_rank", "prev_cell", "ones_cell"]]
    # Cells are bounded (rank 1-10 x previous rank up to 11 x weeks at one 0-4), so the rate tables are tiny.
    cells = written(examples.filter(F.col("basedt") < SPLIT_KEY).groupBy(*levels[-1]).agg(
        F.sum("label").alias("hits"), F.count("*").alias("n")), "number-one-rates")
    overall = cells.agg((F.sum("hits") / F.sum("n")).alias("rate")).first()["rate"] or 0.0
    scored = examples.filter(F.col("basedt") >= SPLIT_KEY).withColumn("rate", F.lit(float(overall)))
    for keys in levels:
        table = cells.groupBy(*keys).agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))
        scored = scored.join(F.broadcast(table), keys, "left")
        smoothed = (F.col("hits") + PRIOR_WEIGHT * F.col("rate")) / (F.col("n") + PRIOR_WEIGHT)
        scored = scored.withColumn("rate", F.coalesce(smoothed, F.col("rate"))).drop("hits", "n")
    return scored.select(*CHART, "basedt", *SONG, "music_rank",
                         F.least(F.greatest(F.col("rate"), F.lit(0.0)), F.lit(1.0)).cast("double").alias("prob"))


def market_examples(market: DataFrame) -> DataFrame:
    """Every distinct market entry with a chart a week later, its features, and ``target``: its position then."""
    rows = market.filter("music_id <> ''").withColumn("week", parse_basedt("basedt")).filter("week IS NOT NULL")
    # Dealt by track, so that repeats, a track's weeks in one market and its markets in one week meet in the same task.
    entries = rows.select("music_id", "country_code", "week", "music_rank").repartition("music_id").distinct()
    track = ["music_id", "country_code"]
    found = entries.withColumn("best", F.min("music_rank").over(Window.partitionBy(*track, "week"))).withColumns({
        "prev_rank": F.coalesce(_best_at(-7, *track), F.lit(OFF_CHART)),
        "target": F.coalesce(_best_at(7, *track), F.lit(OFF_CHART))})
    # Of a track's entries in one market and week, one holds the best position.
    markets = F.count_if(F.col("music_rank") == F.col("best")).over(Window.partitionBy("music_id", "week"))
    found = found.select(
        "*", F.col("music_rank").alias("rank_cell"),
        F.when(F.col("prev_rank") >= OFF_CHART, -1).otherwise(
            F.floor((F.col("prev_rank") - F.col("music_rank")) / 10)).alias("prev_cell"),
        F.least(markets, F.lit(20)).alias("reach_cell"))
    return _followed(found, rows, ["country_code"])


def cell_medians(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The median target ``m`` of each cell with enough examples; ``counts`` has ``n`` examples per cell and target."""
    cell = Window.partitionBy(*keys)
    upto = F.sum("n").over(cell.orderBy("target"))
    # A window holds one cell's targets, at most one for each chart position.
    sums = counts.groupBy(*keys, "target").agg(F.sum("n").alias("n")).select(
        *keys, "target", upto.alias("upto"), F.sum("n").over(cell).alias("all"))
    return sums.filter((F.col("all") >= LEAST_EXAMPLES) & (2 * F.col("upto") >= F.col("all"))).groupBy(*keys).agg(
        F.min("target").alias("m"))


def next_week_rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market entry's position one week later (201 when it drops off)."""
    market = read_chart(spark, data_dir, MARKET_SOURCE)
    split, week = parse_basedt(F.lit(SPLIT_KEY)), F.expr("interval 7 days")
    # Both sides of the split read one week more than they use, for the neighbours of their outermost weeks.
    train = market_examples(market.filter(F.col("basedt") < format_key(split + week))).filter(F.col("week") < split)
    test = market_examples(market.filter(F.col("basedt") >= format_key(split - week))).filter(F.col("week") >= split)
    levels = [["rank_cell"], ["rank_cell", "prev_cell"], ["rank_cell", "prev_cell", "reach_cell"]]
    counts = written(train.groupBy(*levels[-1], "target").agg(F.count("*").alias("n")), "rank-targets")
    scored = test.withColumn("pred", F.col("music_rank").cast("double"))
    for keys in levels:
        # Cells are bounded by the chart depth and the caps above, not by the number of entries.
        scored = scored.join(F.broadcast(cell_medians(counts, keys)), keys, "left").withColumn(
            "pred", F.coalesce(F.col("m").cast("double"), F.col("pred"))).drop("m")
    pred = F.least(F.greatest(F.col("pred"), F.lit(1.0)), F.lit(float(OFF_CHART)))
    return scored.select(format_key("week").alias("basedt"), "country_code", "music_id", "music_rank",
                         pred.alias("predicted_rank"))
