"""Load semantics on small tables the tests write: replacement, append-once, merge and its counts.

Every row here is made up. Expected results come from a plain-Python replay of
the batches one after another, the way the loaders describe them.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hitparade.plans import loads

CHART = pa.schema([("basedt", pa.string()), ("music_id", pa.string()), ("music_name", pa.string()),
                   ("music_rank", pa.int32()), ("artist_name", pa.string())])
MARKET = pa.schema([("basedt", pa.string()), ("country_code", pa.string()), ("music_id", pa.string()),
                    ("music_name", pa.string()), ("music_rank", pa.int32()), ("artist_name", pa.string())])
STAGED = pa.schema([("batch_id", pa.int64()), ("source", pa.string()), ("country_code", pa.string()),
                    ("basedt", pa.string()), ("music_id", pa.string()), ("music_name", pa.string()),
                    ("music_rank", pa.string()), ("artist_name", pa.string()), ("staged_at", pa.timestamp("us"))])
PAGES = pa.schema([("page_id", pa.int64()), ("source", pa.string()), ("country_code", pa.string()),
                   ("basedt", pa.string()), ("page_no", pa.int32()), ("url", pa.string()),
                   ("fetched_at", pa.timestamp("us")), ("html", pa.string())])
RULES = pa.schema([("source", pa.string()), ("field", pa.string()), ("priority", pa.int32()),
                   ("match_value", pa.string()), ("match_title", pa.string()), ("replacement", pa.string())])

T0 = dt.datetime(2025, 6, 1, 9, 0)


def write(folder, name, schema, rows):
    cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema)}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))


def staged(batch, source, country, basedt, rank, name, artist, minute, music_id="i"):
    return (batch, source, country, basedt, music_id, name, rank, artist, T0 + dt.timedelta(minutes=minute))


@pytest.fixture(scope="module")
def folder():
    d = tempfile.mkdtemp(prefix="loads-")
    write(d, "billboard_chart", CHART, [
        ("20250602", None, "Old A", 1, "X"), ("20250602", None, "Old B", 2, "Y"), ("20250602", None, "Old C", 3, "Z"),
        ("20250609", None, "Keep", 1, "K"), ("20250609", None, "Keep", 1, "K")])
    write(d, "genie_chart", CHART, [("20250602", "g1", "G", 1, "GA")])
    write(d, "bugs_chart", CHART, [("20250602", "b1", "B", 1, "BA")])
    write(d, "spotify_chart", MARKET, [
        ("20250602", "KR", "s1", "One", 1, "A"), ("20250602", "KR", "s1", "One", 1, "A"),
        ("20250602", "KR", "s2", "Two", 2, "B"), ("20250602", "US", "s9", "Nine", 1, "N")])
    write(d, "staged_rows", STAGED, [
        # billboard: a shorter reload of 06-02, then a later reload of it; 06-16 is new
        staged(10, "billboard", None, "20250602", "1", "New A", "X", 1),
        staged(10, "billboard", None, "2025-06-02", "2", "New B", "Y", 1),
        staged(11, "billboard", None, "20250602", " 1 ", "Newer A", "X", 5),
        staged(12, "billboard", None, "20250616", "1", "Fresh", "F", 2),
        # a batch whose only row is invalid changes nothing
        staged(13, "billboard", None, "20250609", "1위", "Bad", "B", 9),
        # bugs: one batch stored twice (a replay), another batch for the same week
        staged(20, "bugs", None, "20250602", "1", "B", "BA", 1), staged(20, "bugs", None, "20250602", "1", "B", "BA", 1),
        staged(21, "bugs", None, "20250602", "2", "B2", "BB", 3),
        # spotify: update a duplicated key, insert a key twice across batches, a repeated key inside a batch
        staged(30, "spotify", "KR", "20250602", "1", "One v2", "A", 1, "s1b"),
        staged(30, "spotify", "KR", "20250602", "3", "Three", "C", 1),
        staged(31, "spotify", "KR", "20250602", "3", "Three v2", "C", 4),
        staged(31, "spotify", "KR", "20250602", "4", "Four", "D", 4),
        staged(32, "spotify", "KR", "20250602", "5", "Five", "E", 6),
        staged(32, "spotify", "KR", "20250602", "5", "Five b", "E", 6),
        staged(33, "spotify", None, "20250602", "6", "No market", "E", 7),
    ])
    write(d, "chart_pages", PAGES, [])
    write(d, "alias_rules", RULES, [])
    return d


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_conform_reasons(spark, folder):
    got = {(r.batch_id, r.music_name): r.reason for r in loads.conform_batch(spark, folder).collect()}
    assert got[(10, "New B")] is None
    assert got[(13, "Bad")] == "bad_rank"
    assert got[(32, "Five")] == got[(32, "Five b")] == "duplicate_key"
    assert got[(33, "No market")] == "missing_key"
    assert got[(11, "Newer A")] is None


def test_replace_period_keeps_last_batch_per_week(spark, folder):
    got = rows_of(loads.replace_period(spark, folder))
    expected = Counter([
        ("billboard", "20250602", "i", "Newer A", 1, "X"),
        ("billboard", "20250609", None, "Keep", 1, "K"), ("billboard", "20250609", None, "Keep", 1, "K"),
        ("billboard", "20250616", "i", "Fresh", 1, "F"),
        ("genie", "20250602", "g1", "G", 1, "GA")])
    assert got == expected


def test_append_each_batch_once(spark, folder):
    got = rows_of(loads.append_batch(spark, folder))
    assert got == Counter([("20250602", "b1", "B", 1, "BA"), ("20250602", "i", "B", 1, "BA"),
                           ("20250602", "i", "B2", 2, "BB")])


def simulate_merge():
    table = [("20250602", "KR", "s1", "One", 1, "A"), ("20250602", "KR", "s1", "One", 1, "A"),
             ("20250602", "KR", "s2", "Two", 2, "B"), ("20250602", "US", "s9", "Nine", 1, "N")]
    batches = [(30, [("20250602", "KR", "s1b", "One v2", 1, "A"), ("20250602", "KR", "i", "Three", 3, "C")]),
               (31, [("20250602", "KR", "i", "Three v2", 3, "C"), ("20250602", "KR", "i", "Four", 4, "D")]),
               (32, [])]
    counts = {}
    for batch_id, rows in batches:
        inserted = updated = 0
        for row in rows:
            key = (row[0], row[1], row[4])
            hits = [i for i, t in enumerate(table) if (t[0], t[1], t[4]) == key]
            updated += len(hits)
            for i in hits:
                table[i] = row
            if not hits:
                table.append(row)
                inserted += 1
        counts[batch_id] = (inserted, updated, inserted + updated)
    return Counter(table), counts


def test_upsert_matches_sequential_replay(spark, folder):
    expected_table, expected_counts = simulate_merge()
    assert rows_of(loads.upsert_entries(spark, folder)) == expected_table
    got = {r.batch_id: (r.inserted, r.updated, r.total) for r in loads.upsert_counts(spark, folder).collect()}
    assert got == {**expected_counts, 33: (0, 0, 0)}


def test_loads_are_idempotent(spark, folder):
    first = rows_of(loads.load_staged_batches(spark, folder))
    assert rows_of(loads.load_staged_batches(spark, folder)) == first


def test_published_views_count_their_rows(spark, sf0001):
    from hitparade.plans import analytics
    counts = {r.view_name: r.row_count for r in analytics.publish_analytics_views(spark, sf0001).collect()}
    assert counts["all_chart_byperiod"] == analytics.weekly_composite_chart(spark, sf0001).count()
    assert counts["integrated_chart_summary"] == analytics.all_time_leaderboard(spark, sf0001).count()
    assert counts["top1_monthly_chart"] == spark.table("top1_monthly_chart").count()
    assert len(counts) == 7
