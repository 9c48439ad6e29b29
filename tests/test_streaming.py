"""Streaming loads equal one batch load, however input falls into micro-batches and across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from hitparade.plans import loads
from hitparade.schemas import ALL_SOURCES
from hitparade.sources.tables import read_pages, scan_charts_from
from hitparade.streaming.landing import stream_landed_pages, stream_staged_rows
from tests.test_loads import CHART, MARKET, PAGES, RULES, STAGED, write


def split_into_files(src: str, folder: str, order_col: str, parts: int) -> list[str]:
    table = pq.read_table(src).sort_by(order_col)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def batch_tables(spark, data_dir):
    frames = {"billboard": loads.load_billboard_week, "bugs": loads.load_bugs_week,
              "genie": loads.load_genie_week, "spotify": loads.load_spotify_week}
    out = Counter()
    for source, job in frames.items():
        df = job(spark, data_dir)
        if source != "spotify":
            df = df.selectExpr("NULL AS country_code", "*")
        for r in df.collect():
            d = r.asDict()
            out[(source, d["country_code"], d["basedt"], d["music_id"], d["music_name"], d["music_rank"],
                 d["artist_name"])] += 1
    return out


def test_landed_pages_stream_with_restart(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    staged_files = split_into_files(os.path.join(sf0001, "chart_pages.parquet"), landing, "fetched_at", 3)
    held_back = staged_files[-1]
    os.rename(held_back, held_back + ".later")
    stream_landed_pages(spark, sf0001, work, files_per_trigger=1, pages_path=landing)
    os.rename(held_back + ".later", held_back)
    store = stream_landed_pages(spark, sf0001, work, files_per_trigger=1, pages_path=landing)
    assert rows_of(store.tables(ALL_SOURCES)) == batch_tables(spark, sf0001)


def test_staged_stream_with_straddling_batches(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="staged-")
    split_into_files(os.path.join(sf0001, "staged_rows.parquet"), landing, "staged_at", 4)
    work = tempfile.mkdtemp(prefix="stream-")
    store = stream_staged_rows(spark, sf0001, work, files_per_trigger=1, staged_path=landing)
    assert rows_of(store.tables(ALL_SOURCES)) == rows_of(loads.load_staged_batches(spark, sf0001))
    assert rows_of(scan_charts_from(spark, sf0001)) != rows_of(store.tables(ALL_SOURCES))


@pytest.fixture()
def made_up(tmp_path):
    """Empty chart tables and a folder for files to land in; all rows are made up for the tests."""
    folder, landing = str(tmp_path / "tables"), tmp_path / "landing"
    os.makedirs(folder)
    landing.mkdir()
    for name, schema in (("billboard_chart", CHART), ("bugs_chart", CHART), ("genie_chart", CHART), ("spotify_chart", MARKET),
                         ("alias_rules", RULES), ("chart_pages", PAGES), ("staged_rows", STAGED)):
        write(folder, name, schema, [])
    return folder, str(landing), str(tmp_path / "work")


def test_rows_are_withdrawn_when_the_rest_of_their_batch_repeats_a_key(spark, made_up):
    folder, landing, work = made_up
    at = dt.datetime(2025, 6, 3)
    rows = [[(1, "bugs", None, "20250602", "a", title, "1", "X", at), (2, "spotify", "KR", "20250602", "a", title, "1", "X", at)]
            for title in ("A", "B")]
    write(landing, "first", STAGED, rows[0])
    assert stream_staged_rows(spark, folder, work, staged_path=landing).tables(ALL_SOURCES).count() == 2
    write(landing, "second", STAGED, rows[1])
    assert stream_staged_rows(spark, folder, work, staged_path=landing).tables(ALL_SOURCES).count() == 0


def test_loads_build_on_a_lasting_target(spark, sf0001, tmp_path):
    weeks = sorted(r.basedt for r in read_pages(spark, sf0001).filter("source = 'bugs'").select("basedt").distinct().collect())
    target = str(tmp_path / "target")
    once = rows_of(loads.load_bugs_week(spark, sf0001))
    first = rows_of(loads.load_bugs_week(spark, sf0001, target, last=weeks[0]))
    assert first != once
    assert rows_of(loads.load_bugs_week(spark, sf0001, target)) == once
    assert rows_of(loads.load_bugs_week(spark, sf0001, target)) == once
