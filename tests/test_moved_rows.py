"""What jobs over all chart rows move between tasks: each row once, and texts only where the result needs them."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from hitparade.operators.merge import upsert_keys
from hitparade.plans import catalog, loads
from hitparade.schemas import ALL_SOURCES, CHART_TABLES, STAGED_SCHEMA, table_schema

# Made-up chart rows: copies, a key held by two songs, and songs that differ only in which text is missing.
MARKET = [("20240101", "kr", "a", "x", 1, "p")] * 2 + [
    ("20240101", "kr", "b", "x", 3, "p"), ("20240101", "kr", "b", "y", 3, "p"),
    ("20240108", "kr", "c", None, 1, "z"), ("20240108", "kr", "c", "z", 1, None), ("20240108", "us", "c", "z", 0, "z")]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("charts"))
    for source in ALL_SOURCES:
        names = ["basedt", "country_code", "music_id", "music_name", "music_rank", "artist_name"]
        rows = [dict(zip(names, row)) for row in MARKET] if source == "spotify" else []
        schema = table_schema(source)
        spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema).write.parquet(
            os.path.join(root, CHART_TABLES[source] + ".parquet"))
    staged = [dict(batch_id=7, source="spotify", country_code="kr", basedt="20240101", music_rank=str(rank), music_name="x",
                   artist_name="p") for rank in (1, 2)]
    spark.createDataFrame([tuple(r.get(f.name) for f in STAGED_SCHEMA) for r in staged], STAGED_SCHEMA).write.parquet(
        os.path.join(root, "staged_rows.parquet"))
    return root


def test_key_conflicts_move_no_texts(spark, folder):
    out = catalog.key_conflicts(spark, folder)
    assert {tuple(r) for r in out.collect()} == {
        ("20240101", "kr", 1, 2, 1), ("20240101", "kr", 3, 2, 2), ("20240108", "kr", 1, 2, 2)}
    assert not [x for x in plan_of(out).splitlines() if "Exchange" in x and "music_name" in x]


def test_completeness_moves_no_texts(spark, folder):
    out = catalog.chart_completeness(spark, folder)
    assert {tuple(r)[1:] for r in out.collect()} == {
        ("kr", "20240101", 4, 3, 0, 2, 3, 1), ("kr", "20240108", 2, 2, 0, 1, 1, 0), ("us", "20240108", 1, 1, 0, 1, 0, 0)}
    assert not [x for x in plan_of(out).splitlines() if "Exchange" in x and "music_name" in x]


def test_reload_diff_moves_only_reloaded_weeks(spark, folder):
    out = loads.reload_diff(spark, folder)
    assert Counter((r.music_rank, r.change) for r in out.collect()) == {(1, "same"): 1, (2, "added"): 1, (3, "removed"): 1}
    assert "spotify_chart.parquet" not in plan_of(out)


def test_merge_joins_its_target_once(spark):
    target = spark.createDataFrame([(1, "a", 5), (1, "b", 6), (None, "c", 7), (2, "d", 8)], "k int, v string, other int")
    batches = spark.createDataFrame([(1, 1, 1, "x"), (2, 2, 1, None), (1, 1, None, "n"), (1, 1, 3, "new")],
                                    "batch_id int, _order int, k int, v string")
    out = upsert_keys(target, batches, ["k"], ["v"])
    assert Counter(map(tuple, out.collect())) == Counter(
        [(1, None, 5), (1, None, 6), (None, "n", 7), (2, "d", 8), (3, "new", None)])
    assert plan_of(out).split("== Initial Plan ==")[-1].count("Join ") == 1
