"""The seven analytics on a few made-up rows, with their results worked out by hand.

The rows hold ties, repeated rows, a missing credit, positions below the cuts and an alias bound to a title.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from hitparade.plans import analytics
from tests.test_loads import CHART, MARKET, RULES, write

W1, W2 = "20250602", "20250609"
D1, D2 = dt.date(2025, 6, 2), dt.date(2025, 6, 9)
AS_OF = "2025-06-30"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("analytics"))
    write(path, "billboard_chart", CHART, [
        (W1, None, "Feel", 1, "A"), (W1, None, "Dup", 2, "B"), (W1, None, "Dup", 2, "B"), (W2, None, "Solo", 1, None)])
    write(path, "bugs_chart", CHART, [
        (W1, "1", "Love feat. X", 1, "가수(Gasu)"), (W1, "2", "Feel", 2, "A"), (W2, "3", "Tie", 1, "T"), (W2, "3", "Tie", 1, "T")])
    write(path, "genie_chart", CHART, [(W1, "4", "Dup", 1, "B"), (W1, "5", "Deep", 101, "C"), (W2, "6", "Third", 2, "T")])
    write(path, "spotify_chart", MARKET, [
        (W1, "KR", "t1", "Feel", 1, "A"), (W1, "KR", "t2", "Low", 150, "D"),
        (W1, "US", "t1", "Feel", 5, "Z, a"), (W1, "US", "t1", "Feel", 5, "Z, a"), (W1, "US", "t3", "Other", 6, "Q"),
        (W1, "US", "t4", "Abroad", 1, "Q"), (W2, "US", "t4", "Abroad", 1, "Q")])
    write(path, "alias_rules", RULES, [
        ("bugs", "artist", 2, "가수(Gasu)", None, "never: the rule before it fits"),
        ("bugs", "artist", 1, "가수(Gasu)", "Love feat. X", "가수 (Gasu)"), ("bugs", "artist", 3, "T", "Third", "never: other title")])
    return path


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_weekly_composite(spark, folder):
    assert rows_of(analytics.weekly_composite_chart(spark, folder)) == Counter([
        (D1, "Love feat. X", "가수(Gasu)", 100.0, 1), (D1, "Feel", "A", 99.67, 2), (D1, "Dup", "B", 99.33, 3),
        (D2, "Solo", None, 100.0, 1), (D2, "Tie", "T", 100.0, 1), (D2, "Third", "T", 99.0, 3)])


def test_unified_chart_and_leaderboard(spark, folder):
    assert rows_of(analytics.unified_chart(spark, folder)) == Counter([
        (D1, "Feel", 1, "A", 100, "billboard"), (D1, "Dup", 2, "B", 99, "billboard"), (D1, "Dup", 2, "B", 99, "billboard"),
        (D2, "Solo", 1, None, 100, "billboard"), (D1, "Love Feat. X", 1, "가수 (Gasu)", 100, "bugs"),
        (D1, "Feel", 2, "A", 99, "bugs"), (D2, "Tie", 1, "T", 100, "bugs"), (D2, "Tie", 1, "T", 100, "bugs"),
        (D1, "Dup", 1, "B", 100, "genie"), (D1, "Deep", 101, "C", 0, "genie"), (D2, "Third", 2, "T", 99, "genie"),
        (D1, "Feel", 1, "A", 100, "spotify")])
    assert rows_of(analytics.all_time_leaderboard(spark, folder)) == Counter([
        ("Feel", "A", 299, 1), ("Dup", "B", 298, 2), ("Tie", "T", 200, 3), ("Solo", None, 100, 4),
        ("Love Feat. X", "가수 (Gasu)", 100, 4), ("Third", "T", 99, 6), ("Deep", "C", 0, 7)])


def test_home_artists_abroad(spark, folder):
    assert rows_of(analytics.home_artists_abroad(spark, folder, AS_OF)) == Counter([(W1, "US", "t1", "Feel", 5, "Z, a")])
    assert not rows_of(analytics.home_artists_abroad(spark, folder, "2027-06-03"))  # the home week is over two years old


def test_recent_rank_history(spark, folder):
    first, second = "2025년 06월 1주차", "2025년 06월 2주차"
    assert rows_of(analytics.recent_rank_history(spark, folder, AS_OF)) == Counter([
        ("BILLBOARD", W1, first, "Feel", "A", 1, 100, "1등"), ("BILLBOARD", W1, first, "Dup", "B", 2, 99, "2등"),
        ("BILLBOARD", W1, first, "Dup", "B", 2, 99, "2등"), ("BILLBOARD", W2, second, "Solo", None, 1, 100, "1등"),
        ("BUGS", W1, first, "Love feat. X", "가수(Gasu)", 1, 100, "1등"), ("BUGS", W1, first, "Feel", "A", 2, 99, "2등"),
        ("BUGS", W2, second, "Tie", "T", 1, 100, "1등"), ("BUGS", W2, second, "Tie", "T", 1, 100, "1등"),
        ("GENIE", W1, first, "Dup", "B", 1, 100, "1등"), ("GENIE", W2, second, "Third", "T", 2, 99, "2등"),
        ("SPOTIFY", W1, first, "Feel", "A", 1, 100, "1등")])


def test_monthly_winners(spark, folder):
    # Every market counts: "Abroad" ties for the first week and for the second, all others win one at most.
    half_year = "2025-06~2025-11"
    assert rows_of(analytics.monthly_champions(spark, folder, AS_OF)) == Counter([("2025-06", "Abroad", "Q", 2, half_year, half_year)])
    assert rows_of(analytics.monthly_top_by_site(spark, folder, k=1)) == Counter([
        ("BILLBOARD", "2025-06", "Feel", "A", 1), ("BILLBOARD", "2025-06", "Solo", None, 1), ("BUGS", "2025-06", "Tie", "T", 2),
        ("GENIE", "2025-06", "Dup", "B", 1), ("SPOTIFY", "2025-06", "Feel", "A", 1)])
