"""Closest markets against a plain comparison of all pairs, and artists' first weeks abroad against rows worked out by hand."""

from __future__ import annotations

from itertools import permutations

from hitparade.plans.analytics import home_artists_abroad_of
from hitparade.plans.markets import (
    artist_first_abroad, artist_reach_of, first_weeks_abroad, home_share_of, market_similarity, similar_markets,
)


def test_similar_markets_equal_all_pairs(spark):
    charted = {f"M{n:02}": {f"t{n * k % 11}" for k in range(1, 2 + n % 5)} for n in range(12)} | {"Z": {"alone"}}
    rows = [("20240603", market, track, 1) for market, tracks in charted.items() for track in tracks]
    table = spark.createDataFrame(rows + rows[:5], "basedt string, country_code string, music_id string, music_rank int")
    expected = []
    for market in charted:
        pairs = [(-len(charted[a] & charted[b]) / len(charted[a] | charted[b]), b, len(charted[a] & charted[b]))
                 for a, b in permutations(charted, 2) if a == market and charted[a] & charted[b]]
        expected += [("2024-06", market, other, shared, -score, rank)
                     for rank, (score, other, shared) in enumerate(sorted(pairs)[:3], 1)]
    for block_size in (4, 100):
        assert sorted(map(tuple, similar_markets(table, 3, block_size).collect())) == sorted(expected)


def test_market_pairs_are_not_joined(spark, sf0001):
    assert "Join" not in market_similarity(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_first_weeks_abroad(spark, sf0001):
    rows = [("20240603", "KR", 5, "Ann, Bo"), ("20240610", "KR", 1, "ann"), ("20240610", "US", 9, "Ann"), ("20240610", "US", 8, "Ann"),
            ("20240610", "JP", 7, "ANN"), ("20240617", "FR", 1, "Ann"), ("20240603", "US", 1, "Cy"), ("20240603", "KR", 201, "Cy")]
    table = spark.createDataFrame([(*row, "t") for row in rows],
                                  "basedt string, country_code string, music_rank int, artist_name string, music_id string")
    assert sorted(map(tuple, first_weeks_abroad(table).collect())) == [
        ("ANN", "20240603", "20240610", 2), ("BO", "20240603", None, 0)]
    assert "Join" not in artist_first_abroad(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


ROWS = [("20240603", "KR", 5, "Ann, Bo"), ("20240603", "US", 1, "ann, BO"), ("20240603", "US", 1, "ann, BO"), ("20240603", "US", 2, "Cy"),
        ("20240610", "US", 3, None), ("20240610", "GLOBAL", 4, "Ann"), ("20240610", "US", 4, "Cy, Ann")]


def _charts(spark):
    return spark.createDataFrame([(*row, "t", "Song") for row in ROWS], "basedt string, country_code string, music_rank int, "
                                 "artist_name string, music_id string, music_name string")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_abroad_are_not_dealt_by_artist(spark):
    found = home_artists_abroad_of(_charts(spark), "2024-06-30")
    assert sorted((r.basedt, r.country_code, r.music_rank, r.original_artist_name) for r in found.collect()) == [
        ("20240603", "US", 1, "ann, BO"), ("20240610", "GLOBAL", 4, "Ann"), ("20240610", "US", 4, "Cy, Ann")]
    assert "SortMergeJoin" not in _plan(found) and "hashpartitioning(artist_name" not in _plan(found)


def test_home_shares_are_not_dealt_by_artist(spark):
    home = spark.createDataFrame([("ANN",), ("BO",)], "artist_key string")
    shares = home_share_of(_charts(spark), home)
    assert sorted(map(tuple, shares.collect())) == [("GLOBAL", "2024-06", 1, 1, 1.0), ("US", "2024-06", 4, 2, 0.5)]
    assert "SortMergeJoin" not in _plan(shares) and "hashpartitioning(artist_name" not in _plan(shares)


def test_artist_reach_counts_without_copying_rows(spark):
    reach = artist_reach_of(_charts(spark))
    assert sorted(map(tuple, reach.collect())) == [("ANN", "2024-06", 2, 4), ("BO", "2024-06", 2, 2), ("CY", "2024-06", 1, 2)]
    assert "Expand" not in _plan(reach)
