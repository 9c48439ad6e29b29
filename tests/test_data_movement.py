"""Large tables stay in place where a short list selects from them, and whole rows are compared in small shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hitparade import session
from hitparade.operators.conform import conform_rows
from hitparade.plans import loads
from hitparade.plans.reach import reach_history
from hitparade.schemas import MARKET_CHART_SCHEMA, STAGED_SCHEMA
from hitparade.sinks.store import ChartStore


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def _market(spark, tmp_path):
    """A stored market chart of two weeks."""
    rows = [(week, "KR", f"id{rank}", f"song {rank}", rank, "someone") for week in ("20250106", "20250113") for rank in (1, 2)]
    path = str(tmp_path / "spotify_chart.parquet")
    spark.createDataFrame(rows, MARKET_CHART_SCHEMA).write.parquet(path)
    return spark.read.schema(MARKET_CHART_SCHEMA).parquet(path)


def test_merge_leaves_the_stored_table_in_place(spark, tmp_path, monkeypatch):
    _market(spark, tmp_path)
    seen, upsert = [], loads.upsert_keys
    monkeypatch.setattr(loads, "upsert_keys", lambda target, *rest: seen.append(_plan(target)) or upsert(target, *rest))
    batch = spark.createDataFrame(
        [(1, (1, 1), "20250106", "KR", "new", "new song", 2, "someone else")],
        "batch_id long, _order struct<a:int,b:int>, basedt string, country_code string, music_id string, music_name string, "
        "music_rank int, artist_name string")
    store = ChartStore(spark, str(tmp_path / "store")).initialize_from(str(tmp_path))
    loads.merge_market_batches(store, batch)
    assert len(seen) == 1 and "SortMergeJoin" not in seen[0] and "BroadcastHashJoin" in seen[0]
    assert {(r.basedt, r.music_rank, r.music_id) for r in store.read("spotify").collect()} == {
        ("20250106", 1, "id1"), ("20250106", 2, "new"), ("20250113", 1, "id1"), ("20250113", 2, "id2")}


def test_rebuilt_weeks_leave_the_stored_table_in_place(spark, tmp_path, monkeypatch):
    market = _market(spark, tmp_path)
    staged = spark.createDataFrame(
        [(7, "spotify", "KR", "20250106", "new", "new song", "2", "someone else", dt.datetime(2025, 1, 9))], STAGED_SCHEMA)
    seen = []
    monkeypatch.setattr(loads, "merge_market_batches", lambda store, rows, target, weeks: seen.append(_plan(target)))
    store = ChartStore(spark, str(tmp_path / "store")).initialize_from(str(tmp_path))
    loads.apply_staged(store, conform_rows(staged), ["spotify"], {"spotify": market}, staged.select("batch_id"))
    assert len(seen) == 1 and "SortMergeJoin" not in seen[0] and "BroadcastHashJoin" in seen[0]


def test_reading_some_weeks_leaves_the_others_in_place(spark, tmp_path):
    table = ChartStore(spark, str(tmp_path / "store"))._own("genie")
    table.replace(spark.createDataFrame([("20250106", "1", "a", 1, "x"), ("20250113", "2", "b", 1, "y")], table.schema))
    found = table.read(spark.createDataFrame([("20250113",)], "basedt string"))
    assert "SortMergeJoin" not in _plan(found)
    assert [r.music_id for r in found.collect()] == ["2"]


def test_reach_deals_its_rows_once(spark, tmp_path):
    plan = _plan(reach_history(_market(spark, tmp_path)))
    assert plan.count("hashpartitioning(music_id") == 1


def test_whole_rows_are_dealt_in_bounded_shares(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_AT_ONCE", 100)
    rows = spark.range(2000).select("id", F.col("id").cast("string").alias("text"))
    assert session.dealt(rows, rows.columns, 2000).rdd.getNumPartitions() == 20
    assert session.dealt(rows, rows.columns, 2000).distinct().count() == 2000
