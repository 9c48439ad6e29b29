"""Approximate summaries for dashboards over very many markets.

These use Spark's mergeable sketches: the Apache DataSketches HLL sketch for
distinct counts (exact coupon lists while a group is small, registers once it
grows, so small groups stay small) and the Greenwald-Khanna quantile summary
for percentiles. Each task builds a
sketch of its rows and only the sketches are shuffled and merged, so the cost
per group does not depend on how many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions.dates import format_month, parse_basedt
from hitparade.plans.markets import artist_pieces
from hitparade.schemas import MARKET_SOURCE
from hitparade.sources.tables import read_chart

# log2 of the distinct-count sketch's registers: 2^16 gives about 0.4% relative
# standard error once a group leaves the exact small-group mode.
DISTINCT_LG_K = 16
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Artists at or above this share of all positions are reported.
HEAVY_HITTER_SHARE = 0.01


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    market = read_chart(spark, data_dir, MARKET_SOURCE)
    return market.filter(F.col("music_id").isNotNull() & (F.col("music_id") != ""))


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tracks per market and month, with the exact row count."""
    rows = _tracks(spark, data_dir).withColumn("month", format_month(parse_basedt("basedt")))
    return rows.filter(F.col("month").isNotNull()).groupBy("country_code", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("music_id", DISTINCT_LG_K)).cast("double").alias("est_tracks"),
        F.count(F.lit(1)).cast("long").alias("rows"))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile position of every track over all markets and weeks."""
    q = F.percentile_approx("music_rank", [0.5, 0.9], QUANTILE_ACCURACY)
    per = _tracks(spark, data_dir).groupBy("music_id").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
    return per.select("music_id", "n", F.col("q")[0].cast("int").alias("median_rank"),
                      F.col("q")[1].cast("int").alias("p90_rank"))


def approx_artist_heavy_hitters(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Artists holding at least ``share`` of all credited positions, with their share.

    Counting combines map-side, so each task ships one partial count per
    artist it saw; the shares are then exact, which meets any approximation
    bound. Only artists at or above the threshold are returned.
    """
    pieces = artist_pieces(read_chart(spark, data_dir, MARKET_SOURCE))
    counts = pieces.groupBy("artist").agg(F.count(F.lit(1)).alias("n"))
    total = pieces.agg(F.count(F.lit(1)).alias("total"))
    shares = counts.crossJoin(F.broadcast(total)).select(
        "artist", (F.col("n") / F.col("total")).cast("double").alias("est_share"))
    return shares.filter(F.col("est_share") >= share)
