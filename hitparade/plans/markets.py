"""Analytics across the markets of the per-market chart: spread, artist reach, similarity, skew.

An artist is one piece of the comma-joined credit, compared upper-cased. One
home-market artist can hold a large share of all rows, so per-artist results
are built from partially aggregated counts (``groupBy`` combines map-side) and
never from collected per-artist lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitparade.functions.dates import format_month, parse_basedt
from hitparade.operators.credits import artist_key, credit_pieces, split_artist_credits
from hitparade.operators.ranking import rank_within, top_k_with_ties
from hitparade.plans.analytics import REPORT_DATE, home_artist_set
from hitparade.schemas import HOME_MARKET, MARKET_SOURCE
from hitparade.session import written
from hitparade.sources.tables import read_chart
from hitparade.tasks import ship_by_value

ship_by_value(__name__)

GLOBAL_MARKET = "GLOBAL"
MARKETS_PER_BLOCK = 1024  # about so many markets are compared with as many others in one task
TRACKS_AT_ONCE = 4096


def _market(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_chart(spark, data_dir, MARKET_SOURCE)


def _with_track(df: DataFrame) -> DataFrame:
    return df.filter(F.col("music_id").isNotNull() & (F.col("music_id") != ""))


def artist_pieces(market: DataFrame) -> DataFrame:
    """Credit pieces of every market row with the upper-cased artist key."""
    return split_artist_credits(market).withColumn("artist", artist_key("artist"))


def cross_market_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track and week: markets charted, best position anywhere and home-market position."""
    rows = _with_track(_market(spark, data_dir))
    return rows.groupBy("basedt", "music_id").agg(
        F.count_distinct("country_code").cast("long").alias("markets"), F.min("music_rank").alias("best_rank"),
        F.min(F.when(F.col("country_code") == HOME_MARKET, F.col("music_rank"))).alias("home_rank"))


def artist_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist and month: markets reached (the global chart excluded) and chart positions held."""
    return artist_reach_of(_market(spark, data_dir))


def artist_reach_of(market: DataFrame) -> DataFrame:
    """The rows of :func:`artist_market_reach`: positions are made distinct by artist and market week, then counted."""
    places = artist_pieces(market).select("artist", "basedt", "country_code", "music_rank").repartition(
        "artist", "basedt", "country_code").distinct().withColumn("month", format_month(parse_basedt("basedt")))
    held = F.col("country_code").isNotNull() & F.col("music_rank").isNotNull()
    per_market = places.filter(F.col("month").isNotNull()).groupBy("artist", "month", "country_code").agg(
        F.count_if(held).alias("entries"))
    return per_market.groupBy("artist", "month").agg(
        F.count_if(F.col("country_code") != GLOBAL_MARKET).alias("markets"), F.sum("entries").alias("entries"))


def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time ranking of artists by chart positions held, with reach and best position."""
    pieces = artist_pieces(_market(spark, data_dir))
    per_artist = pieces.groupBy("artist").agg(
        F.count_distinct("basedt", "country_code", "music_rank").cast("long").alias("entries"),
        F.count_distinct(F.when(F.col("country_code") != GLOBAL_MARKET, F.col("country_code"))).cast("long")
        .alias("markets"),
        F.min("music_rank").alias("best_rank"))
    ranked = rank_within(per_artist, [], "entries", out="overall_rank", materialized=True)
    return ranked.select("artist", "entries", "markets", "best_rank", "overall_rank")


def monthly_top_artists_by_market(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per market and month, the artists holding the most positions (top ``k``, ties kept)."""
    pieces = artist_pieces(_market(spark, data_dir)).withColumn("month", format_month(parse_basedt("basedt")))
    pieces = pieces.filter(F.col("month").isNotNull())
    per = pieces.groupBy("country_code", "month", "artist").agg(
        F.count_distinct("basedt", "music_rank").cast("long").alias("entries"))
    # A market-month holds at most (weeks x depth x credited artists) pieces: a bounded window.
    top = top_k_with_ties(per, ["country_code", "month"], "entries", k, out="artist_rank", bounded_groups=True)
    return top.select("country_code", "month", "artist", "entries", "artist_rank")


def artist_first_abroad(spark: SparkSession, data_dir: str, home: str = HOME_MARKET) -> DataFrame:
    """For each home-chart artist: first home week, first week abroad and markets reached that week."""
    return first_weeks_abroad(_market(spark, data_dir), home)


def first_weeks_abroad(market: DataFrame, home: str = HOME_MARKET) -> DataFrame:
    """The rows of :func:`artist_first_abroad`, by counts per artist and week, so no artist's entries meet in one task."""
    pieces = artist_pieces(market).filter(parse_basedt("basedt").isNotNull())
    at_home = (F.col("country_code") == home) & (F.col("music_rank") <= 200)
    places = pieces.groupBy("artist", "basedt", "country_code").agg(F.max(at_home).alias("at_home"))
    weeks = places.groupBy("artist", "basedt").agg(
        F.max("at_home").alias("at_home"), F.count_if(F.col("country_code") != home).alias("markets"))
    first = weeks.groupBy("artist").agg(
        F.min(F.when(F.col("at_home"), F.col("basedt"))).alias("first_home_week"),
        F.min(F.when(F.col("markets") > 0, F.struct("basedt", "markets"))).alias("abroad"))
    return first.filter("first_home_week IS NOT NULL").select(
        "artist", "first_home_week", F.col("abroad.basedt").alias("first_abroad_week"),
        F.coalesce("abroad.markets", F.lit(0)).cast("long").alias("markets_first_week"))


def home_share_by_market(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, home: str = HOME_MARKET) -> DataFrame:
    """Per foreign market and month: share of chart positions crediting a home-market artist."""
    market = _market(spark, data_dir)
    return home_share_of(market, home_artist_set(market, as_of, home), home)


def home_share_of(market: DataFrame, home_set: DataFrame, home: str = HOME_MARKET) -> DataFrame:
    """Per foreign market and month, the positions of ``market`` crediting an artist of ``home_set``.

    The home set is bounded by the depth of the home chart and is sent to the rows.
    """
    foreign = market.filter(F.col("country_code") != home).withColumn(
        "month", format_month(parse_basedt("basedt"))).filter(F.col("month").isNotNull())
    pieces = foreign.withColumn("artist_key", F.explode_outer(F.transform(credit_pieces("artist_name"), artist_key)))
    home_artists = F.broadcast(home_set.withColumn("home", F.lit(1)))
    places = ["country_code", "month", "basedt", "music_rank"]
    # Hardly any places are equal, so they are dealt before they are grouped; a market's week is a small group.
    flagged = pieces.join(home_artists, "artist_key", "left").select(*places, "home").repartition(
        "country_code", "basedt").groupBy(*places).agg(F.max("home").alias("home"))
    per = flagged.groupBy("country_code", "month").agg(
        F.count(F.lit(1)).cast("long").alias("positions"),
        F.count(F.col("home")).cast("long").alias("home_positions"))
    return per.withColumn("share", (F.col("home_positions") / F.col("positions")).cast("double"))


def hot_artist_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: rows, the credit with the most rows and its share (to plan for skew)."""
    rows = _market(spark, data_dir).filter(F.col("artist_name").isNotNull() & (F.col("artist_name") != ""))
    per_credit = rows.groupBy("country_code", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    per_market = per_credit.groupBy("country_code").agg(
        F.sum("n").cast("long").alias("rows"),
        F.min(F.struct(F.negative("n").alias("neg"), F.col("artist_name").alias("credit"))).alias("_top"))
    return per_market.select(
        "country_code", "rows", F.col("_top.credit").alias("top_credit"),
        F.negative(F.col("_top.neg")).cast("long").alias("top_rows"),
        (F.negative(F.col("_top.neg")) / F.col("rows")).cast("double").alias("top_share"))


def closest_markets(key: tuple, cell: pa.Table, k: int) -> pa.Table:
    """For each market of a cell, the ``k`` markets on its other side with the greatest overlap.

    The shared tracks of all pairs are counted by products of 0/1 matrices (markets x tracks), some tracks at a time.
    """
    month, left, right = (part.as_py() for part in key[:3])
    cell = cell.sort_by("market")
    names, block = np.array(cell["market"].to_pylist(), dtype=object), cell["block"].to_numpy()
    lists = cell["tracks"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    tracks, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    market = np.repeat(np.arange(len(names)), sizes)
    order = np.argsort(column, kind="stable")
    market, column = market[order], column[order]
    a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
    shared = np.zeros((len(a), len(b)), dtype=np.float64)
    for start in range(0, len(tracks), TRACKS_AT_ONCE):
        lo, hi = np.searchsorted(column, [start, start + TRACKS_AT_ONCE])
        charted = np.zeros((len(names), TRACKS_AT_ONCE), dtype=np.float32)
        charted[market[lo:hi], column[lo:hi] - start] = 1
        shared += charted[a] @ charted[b].T
    found = []
    for mine, others, common in [(a, b, shared)] + ([(b, a, shared.T)] if left != right else []):
        jaccard = common / (sizes[mine][:, None] + sizes[others][None, :] - common)
        jaccard[(common == 0) | (mine[:, None] == others[None, :])] = -1
        # Markets are in order of their names, so a stable sort breaks ties by name.
        best = np.argsort(-jaccard, axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(mine)), best.shape[1])
        best = best.ravel()
        keep = jaccard[row, best] >= 0
        row, best = row[keep], best[keep]
        found.append(pa.table({
            "month": pa.array([month] * len(row), pa.string()), "market": pa.array(names[mine[row]], pa.string()),
            "other_market": pa.array(names[others[best]], pa.string()),
            "shared": common[row, best].astype(np.int64), "jaccard": jaccard[row, best]}))
    return pa.concat_tables(found)


def market_similarity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per market and month, the ``k`` markets whose charted tracks overlap most (Jaccard)."""
    return similar_markets(_market(spark, data_dir), k)


def similar_markets(market: DataFrame, k: int = 10, block_size: int = MARKETS_PER_BLOCK) -> DataFrame:
    """The ``k`` closest markets of each market and month.

    Markets are dealt to blocks, and a cell compares the markets of two blocks in one month. Only each market's best
    ``k`` leave a cell, so the pairs, whose number grows with the square of the markets, are never stored.
    """
    rows = _with_track(market).withColumn("month", format_month(parse_basedt("basedt"))).filter(
        "month IS NOT NULL AND country_code IS NOT NULL")
    # Tracks are numbered within the stored table: numbers are small to move and can't collide as hashes do.
    charted = rows.select("month", "music_id", "country_code").repartition("month", "music_id").distinct()
    tracks = written(charted.groupBy("month", "music_id").agg(F.collect_list("country_code").alias("markets")).select(
        "month", F.monotonically_increasing_id().alias("track"), "markets"), "tracks-by-month")
    blocks = 1 + rows.select(F.count_distinct("country_code")).first()[0] // block_size
    sets = tracks.select("month", "track", F.explode("markets").alias("market")).groupBy("month", "market").agg(
        F.collect_list("track").alias("tracks")).withColumn("block", F.pmod(F.xxhash64("market"), F.lit(blocks)))
    cells = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "month", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        "block", "market", "tracks")
    best = cells.groupBy("month", "left", "right").applyInArrow(
        lambda key, cell: closest_markets(key, cell, k),
        "month string, market string, other_market string, shared long, jaccard double")
    w = Window.partitionBy("month", "market").orderBy(F.col("jaccard").desc(), F.col("other_market").asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "month", "market", "other_market", "shared", "jaccard", "rank")


def market_adoption_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: how many tracks reached it that also reached others, how often it was first, and its mean lag.

    The global chart is no market of its own.
    """
    dated = _with_track(_market(spark, data_dir)).withColumn("day", parse_basedt("basedt")).filter(
        F.col("day").isNotNull() & (F.col("country_code") != GLOBAL_MARKET))
    arrivals = dated.groupBy("music_id", "country_code").agg(F.min("day").alias("arrival"))
    # A window holds one row for each market of a track.
    track = Window.partitionBy("music_id")
    lagged = arrivals.select("country_code", F.datediff("arrival", F.min("arrival").over(track)).alias("lag"),
                             F.count("*").over(track).alias("reached")).filter("reached > 1")
    return lagged.groupBy("country_code").agg(
        F.count("*").alias("tracks"), F.count_if(F.col("lag") == 0).alias("first_tracks"),
        (F.sum("lag") / F.count("*") / 7).alias("mean_lag_weeks"))
