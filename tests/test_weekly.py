"""Weekly runs, previews and maintained shares over pages made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from hitparade.operators.ranking import rank_within
from hitparade.plans.loads import load_spotify_week, load_staged_batches, withdraw_batches
from hitparade.plans.markets import home_share_by_market, home_share_of
from hitparade.plans.analytics import home_artist_set
from hitparade.plans.revisions import composite_revisions
from hitparade.plans.weekly import run_weekly_loads
from hitparade.streaming.shares import streaming_home_share
from tests.test_loads import CHART, MARKET, STAGED, staged, write

NOON = dt.datetime(2025, 6, 10, 12)


def fetch(page_id, source, week, html, market=None, page_no=1, hours=0):
    return page_id, source, market, week, page_no, "u", NOON + dt.timedelta(hours=hours), html


@pytest.fixture()
def folder(tmp_path):
    for source in ("billboard", "bugs", "genie"):
        write(str(tmp_path), f"{source}_chart", CHART, [("20250602", "1", "Old", 1, "X"), ("20250602", "1", "Old", 2, "X")])
    write(str(tmp_path), "spotify_chart", MARKET, [
        ("20250526", "KR", "t1", "S1", 1, "Home"), ("20250602", "KR", "t1", "S1", 1, "Home"),
        ("20250505", "US", "t1", "S1", 1, "home, X"), ("20250505", "US", "t2", "S2", 2, "Late"),
        ("20250602", "US", "t1", "S1", 1, "Home")])
    return str(tmp_path)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_shares_equal_the_batch_job(spark, sf0001):
    merged = load_spotify_week(spark, sf0001)
    expected = rows_of(home_share_of(merged, home_artist_set(merged, "2025-12-31")))
    assert rows_of(streaming_home_share(spark, sf0001, "2025-12-31")) == expected
    assert rows_of(home_share_by_market(spark, sf0001, "2025-12-31")) != expected


def test_global_rank_in_ranges_equals_one_window(spark):
    df = spark.createDataFrame([(i, None if i % 50 == 0 else i * 7 % 40) for i in range(400)], "k int, s int")
    for nulls_first in (False, True):
        plain, ranged = (rows_of(rank_within(df, [], "s", nulls_first=nulls_first, materialized=m)) for m in (False, True))
        assert plain == ranged


def test_withdrawn_batches_leave_no_trace(spark, folder):
    def batch(number, source, title, minute, week="20250602", market=None):
        return staged(number, source, market, week, "1", title, "A", minute)

    rows = [batch(1, "billboard", "first", 1), batch(2, "billboard", "second", 2), batch(3, "bugs", "Old", 1), batch(4, "bugs", "Old", 2),
            batch(5, "spotify", "one", 1, market="KR"), batch(6, "spotify", "new", 1, "20250616", "KR"), batch(7, "genie", "g", 1)]
    gone = [2, 3, 5, 6, 7, 99]
    write(folder, "staged_rows", STAGED, [row for row in rows if row[0] not in gone])
    expected = rows_of(load_staged_batches(spark, folder))
    write(folder, "staged_rows", STAGED, rows)
    assert rows_of(load_staged_batches(spark, folder)) != expected
    assert rows_of(withdraw_batches(spark, folder, gone)) == expected
