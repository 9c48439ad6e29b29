"""Load jobs: pages or staged batches into the chart tables, each source by its load mode.

* billboard and genie replace whole weeks (the latest batch holding a week wins it);
* bugs appends, each page or batch at most once;
* spotify merges on (week, market, rank): matched rows take the new id, title
  and artist, new keys are inserted, nothing is deleted.

Every job works on a :class:`~hitparade.sinks.store.ChartStore`. The job forms
that take ``(spark, data_dir)`` open a store on top of the stored tables (nothing
is copied; the store holds only the weeks the load rewrites), apply the load, and
return the tables as they stand afterwards. ``target`` names the store's folder:
with the same one, loads build on each other from week to week, and repeating a
load changes nothing. Without it the store is a fresh one under the session's
checkpoint folder. Page loads take the filed weeks from ``first`` to ``last``
(``yyyyMMdd``, both included; all by default).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.operators.conform import conform_rows
from hitparade.operators.merge import merge_counts, null_safe_join, replace_periods, upsert_keys
from hitparade.schemas import ALL_SOURCES, MARKET_SOURCE
from hitparade.session import new_work_dir, written
from hitparade.sinks.store import ChartStore
from hitparade.sources.parsed import chart_rows, fitting, latest_fetches, parse_pages
from hitparade.sources.tables import read_chart, read_pages, read_staged, scan_charts_from

REPLACE_SOURCES = ("billboard", "genie")
APPEND_SOURCE = "bugs"
MARKET_KEY = ["basedt", "country_code", "music_rank"]
MERGE_VALUES = ["music_id", "music_name", "artist_name"]
ROW_COLUMNS = ["basedt", "music_id", "music_name", "music_rank", "artist_name"]
MARKET_ROW_COLUMNS = ["basedt", "country_code", "music_id", "music_name", "music_rank", "artist_name"]


def open_store(spark: SparkSession, data_dir: str, job: str, target: str | None = None) -> ChartStore:
    """The store in ``target`` (a fresh one by default), overlaying the stored tables in ``data_dir``."""
    return ChartStore(spark, target or new_work_dir(spark, job)).initialize_from(data_dir)


# ------------------------------------------------------------------ pages

def load_billboard_pages(store: ChartStore, parsed: DataFrame) -> None:
    """Replace each week by the rows of its latest page that yields rows."""
    filled = parsed.filter((F.col("source") == "billboard") & (F.size(fitting()) > 0))
    store.replace_weeks("billboard", chart_rows(latest_fetches(filled, ["basedt"])))


def load_bugs_pages(store: ChartStore, parsed: DataFrame) -> None:
    """Append the rows of every page not appended before."""
    rows = chart_rows(parsed.filter(F.col("source") == APPEND_SOURCE))
    store.append_once(APPEND_SOURCE, rows.select("page_id", *ROW_COLUMNS), "page_id")


def genie_week_rows(parsed: DataFrame) -> DataFrame:
    """Rows of the genie weeks whose current first and second pages both exist, have html and are not broken."""
    halves = latest_fetches(parsed.filter((F.col("source") == "genie") & F.col("page_no").isin(1, 2)), ["basedt", "page_no"])
    good = F.count_if(~F.col("html_missing") & ~F.col("broken"))
    weeks = halves.groupBy("basedt").agg(good.alias("good"), F.flatten(F.collect_list(fitting())).alias("rows"))
    return chart_rows(weeks.filter("good = 2").drop("good"), F.col("rows"))


def load_genie_pages(store: ChartStore, parsed: DataFrame, base: DataFrame | None = None) -> None:
    """Replace each complete, unbroken genie week by the rows of both its pages.

    With ``base`` (the table before any page was applied), every week the
    pages touch is recomputed from scratch: weeks whose current pages do not
    qualify return to their ``base`` rows. This keeps an incremental load equal
    to one load of all pages, whatever order the pages arrive in.
    """
    rows = genie_week_rows(parsed).select(*ROW_COLUMNS)
    if base is None:
        store.replace_weeks("genie", rows)
        return
    touched = parsed.filter(F.col("source") == "genie").select("basedt").distinct()
    keep_base = null_safe_join(touched, rows.select("basedt").distinct(), ["basedt"], "left_anti")
    content = rows.unionByName(null_safe_join(base.select(*ROW_COLUMNS), keep_base, ["basedt"], "left_semi"))
    store.replace_weeks("genie", content, touched)


def market_page_batches(parsed: DataFrame) -> DataFrame:
    """Rows of usable market pages; a page holding one rank twice is rejected whole."""
    ranks = F.transform(fitting(), lambda r: r["music_rank"])
    usable = parsed.filter((F.col("source") == MARKET_SOURCE) & ~F.col("no_data") & (F.size(ranks) == F.size(F.array_distinct(ranks))))
    rows = chart_rows(usable).withColumn("_order", F.struct("fetched_at", "page_id"))
    return rows.withColumnRenamed("page_id", "batch_id").select("batch_id", "_order", *MARKET_ROW_COLUMNS)


def load_parsed_pages(store: ChartStore, parsed: DataFrame, base_dir: str | None = None, sources=ALL_SOURCES) -> None:
    """Load pages into the tables of ``sources``, each by its load mode; rows too wide for their table are set aside.

    With ``base_dir``, ``parsed`` holds every page ever landed for the weeks it touches, and those weeks
    are recomputed from the tables stored there.
    """
    parsed = parsed.filter(F.col("source").isin(*sources))
    store.set_aside(chart_rows(parsed, F.filter("rows", lambda r: r["wide"])))
    spark = store.spark
    if "billboard" in sources:
        load_billboard_pages(store, parsed)
    if APPEND_SOURCE in sources:
        load_bugs_pages(store, parsed)
    if "genie" in sources:
        load_genie_pages(store, parsed, base_dir and read_chart(spark, base_dir, "genie"))
    if MARKET_SOURCE in sources:
        merge_market_batches(store, market_page_batches(parsed), base_dir and read_chart(spark, base_dir, MARKET_SOURCE))


def merge_market_batches(store: ChartStore, batches: DataFrame, base: DataFrame | None = None,
                         weeks: DataFrame | None = None) -> None:
    """Merge ordered market batches, and keep each batch's counts per week (computed before the write).

    With ``base``, the touched weeks are recomputed from the base rows and all
    batches holding them, so repeated incremental merges equal one merge.
    ``weeks`` lists weeks to recompute even if no batch holds them any more.
    """
    # The batches feed both the counts and the merge; compute them (page parsing included) once.
    batches = written(batches, "market-batches")
    stored = store.read(MARKET_SOURCE) if base is None else base
    # Once stored, the list of weeks has a known size and is sent to the table, whose other rows then stay where they are.
    touched = written((batches if weeks is None else weeks).select("basedt").distinct(), "touched-weeks")
    target = null_safe_join(stored, touched, ["basedt"], "left_semi")
    counts = merge_counts(target.select(*MARKET_KEY), batches, MARKET_KEY, per=["basedt"])
    store.merge_counts().replace(counts, touched)
    merged = upsert_keys(target, batches.select("batch_id", "_order", *MARKET_ROW_COLUMNS), MARKET_KEY, MERGE_VALUES)
    store.replace_weeks(MARKET_SOURCE, merged, touched)


def _load_filed_pages(spark: SparkSession, data_dir: str, source: str, target: str | None, first: str | None,
                      last: str | None) -> DataFrame:
    """Load one source's stored pages; its table as it stands afterwards."""
    store = open_store(spark, data_dir, f"load_{source}_week", target)
    pages = read_pages(spark, data_dir, first, last).filter(F.col("source") == source)
    load_parsed_pages(store, written(parse_pages(pages), "parsed-pages"), sources=[source])
    return store.read(source)


def load_billboard_week(spark: SparkSession, data_dir: str, target: str | None = None, first: str | None = None,
                        last: str | None = None) -> DataFrame:
    """Replace each week of billboard_chart by its latest stored hot-list page that yields rows."""
    return _load_filed_pages(spark, data_dir, "billboard", target, first, last)


def load_bugs_week(spark: SparkSession, data_dir: str, target: str | None = None, first: str | None = None,
                   last: str | None = None) -> DataFrame:
    """Append the rows of every stored bugs page to bugs_chart, each page once."""
    return _load_filed_pages(spark, data_dir, APPEND_SOURCE, target, first, last)


def load_genie_week(spark: SparkSession, data_dir: str, target: str | None = None, first: str | None = None,
                    last: str | None = None) -> DataFrame:
    """Replace every complete, unbroken genie week by both its pages' rows."""
    return _load_filed_pages(spark, data_dir, "genie", target, first, last)


def load_spotify_week(spark: SparkSession, data_dir: str, target: str | None = None, first: str | None = None,
                      last: str | None = None) -> DataFrame:
    """Merge every market's usable pages into spotify_chart on (week, market, rank)."""
    return _load_filed_pages(spark, data_dir, MARKET_SOURCE, target, first, last)


# ------------------------------------------------------------ staged rows

def conform_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every distinct staged row; invalid rows are written to a quarantine with their reason."""
    conformed = conform_rows(read_staged(spark, data_dir))
    quarantine = os.path.join(new_work_dir(spark, "conform_batch"), "quarantine")
    conformed.filter(~F.col("valid")).write.mode("overwrite").parquet(quarantine)
    return conformed


def staged_batches(conformed: DataFrame) -> DataFrame:
    """Valid conformed rows with their batch's apply order (earliest staged_at, then batch id)."""
    valid = conformed.filter(F.col("valid"))
    order = valid.groupBy("batch_id").agg(F.min("staged_at").alias("_first"))
    return valid.join(order, "batch_id").withColumn("_order", F.struct("_first", "batch_id")).drop("_first")


def apply_staged(store: ChartStore, conformed: DataFrame, sources=ALL_SOURCES,
                 base: dict[str, DataFrame] | None = None, touched_batches: DataFrame | None = None) -> None:
    """Load valid staged batches into the store, each source by its load mode.

    Without ``base`` the batches are applied once onto the store. With
    ``base`` (each source's table before any batch) and ``touched_batches``
    (a ``batch_id`` column), ``conformed`` holds every row seen so far and only
    the weeks those batches hold are recomputed from the base rows and all
    batches holding them; a batch whose rows arrive in pieces is thus
    reapplied whole each time more of it arrives.
    """
    for source in sources:
        weeks = None
        subset = conformed.filter(F.col("source") == source)
        if base is not None:
            mine = subset.join(touched_batches, "batch_id", "left_semi")
            weeks = written(mine.select("basedt").distinct(), "touched-weeks")
            # Only batches holding a touched week matter, but each of them whole.
            holders = written(null_safe_join(subset, weeks, ["basedt"], "left_semi").select("batch_id").distinct(), "holders")
            subset = subset.join(holders, "batch_id", "left_semi")
        rows = staged_batches(subset)
        if base is not None and source != APPEND_SOURCE:
            rows = null_safe_join(rows, weeks, ["basedt"], "left_semi")
        if source in REPLACE_SOURCES:
            new_rows = replace_periods(rows.select("batch_id", "_order", *ROW_COLUMNS), ["basedt"])
            if base is None:
                store.replace_weeks(source, new_rows)
            else:
                keep = null_safe_join(weeks, new_rows.select("basedt").distinct(), ["basedt"], "left_anti")
                fallback = null_safe_join(base[source].select(*ROW_COLUMNS), keep, ["basedt"], "left_semi")
                store.replace_weeks(source, new_rows.unionByName(fallback), weeks)
        elif source == APPEND_SOURCE:
            loads = rows.select("batch_id", *ROW_COLUMNS)
            if base is None:
                store.append_once(source, loads, "batch_id")
            else:
                store.rewrite_loads(source, loads.join(touched_batches, "batch_id", "left_semi"), "batch_id",
                                    mine.select("basedt", "batch_id"))
        elif source == MARKET_SOURCE:
            target = None
            if base is not None:
                target = null_safe_join(base[source], weeks, ["basedt"], "left_semi")
            merge_market_batches(store, rows.select("batch_id", "_order", *MARKET_ROW_COLUMNS), target, weeks)


def _quarantine(store: ChartStore, conformed: DataFrame) -> None:
    conformed.filter(~F.col("valid")).write.mode("append").parquet(os.path.join(store.root, "_quarantine"))


def _staged_job(spark: SparkSession, data_dir: str, job: str, sources, target: str | None = None) -> ChartStore:
    store = open_store(spark, data_dir, job, target)
    conformed = conform_rows(read_staged(spark, data_dir))
    _quarantine(store, conformed)
    apply_staged(store, conformed, sources)
    return store


def replace_period(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load staged billboard and genie batches by replacing each batch's weeks."""
    store = _staged_job(spark, data_dir, "replace_period", REPLACE_SOURCES, target)
    tagged = [store.read(s).select(F.lit(s).alias("source"), *ROW_COLUMNS) for s in REPLACE_SOURCES]
    return tagged[0].unionByName(tagged[1])


def append_batch(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append staged bugs batches, each batch id once."""
    return _staged_job(spark, data_dir, "append_batch", [APPEND_SOURCE], target).read(APPEND_SOURCE)


def upsert_entries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge staged market batches into spotify_chart on (week, market, rank)."""
    return _staged_job(spark, data_dir, "upsert_entries", [MARKET_SOURCE], target).read(MARKET_SOURCE)


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, updated and total rows per staged market batch, against the table before that batch."""
    staged = read_staged(spark, data_dir).filter(F.col("source") == MARKET_SOURCE)
    conformed = conform_rows(staged)
    batches = staged_batches(conformed)
    stored = read_chart(spark, data_dir, MARKET_SOURCE).select(*MARKET_KEY)
    counts = merge_counts(stored, batches, MARKET_KEY)
    ids = staged.select("batch_id").distinct()
    out = ids.join(counts, "batch_id", "left").fillna(0, subset=["inserted", "updated", "total"])
    return out.select("batch_id", "inserted", "updated", "total")


def load_staged_batches(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate, quarantine and load all staged batches; the four tables afterwards, tagged by source."""
    store = _staged_job(spark, data_dir, "load_staged_batches", ALL_SOURCES, target)
    return store.tables(ALL_SOURCES)


def withdraw(store: ChartStore, data_dir: str, batch_ids: list[int]) -> None:
    """Take batches back out of the tables in ``store``, as if they had never been loaded.

    The weeks they held are rebuilt from the stored tables in ``data_dir`` and all other staged batches.
    """
    spark = store.spark
    conformed = written(conform_rows(read_staged(spark, data_dir)), "conformed-rows")
    withdrawn = F.col("batch_id").isin(batch_ids)
    apply_staged(store, conformed.withColumn("valid", F.col("valid") & ~withdrawn),
                 base={source: read_chart(spark, data_dir, source) for source in ALL_SOURCES},
                 touched_batches=conformed.filter(withdrawn).select("batch_id").distinct())


def withdraw_batches(spark: SparkSession, data_dir: str, batch_ids: list[int] | None = None,
                     target: str | None = None) -> DataFrame:
    """Load all staged batches and withdraw some of them again; the four tables afterwards, tagged by source.

    By default the first batch of every source is withdrawn.
    """
    store = _staged_job(spark, data_dir, "withdraw_batches", ALL_SOURCES, target)
    if batch_ids is None:
        firsts = read_staged(spark, data_dir).groupBy("source").agg(F.min("batch_id").alias("first")).collect()
        batch_ids = [row["first"] for row in firsts]
    withdraw(store, data_dir, batch_ids)
    return store.tables(ALL_SOURCES)


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged batch and already stored week: ranks added, removed, unchanged or changed."""
    batches = written(conform_rows(read_staged(spark, data_dir)).filter(F.col("valid")), "valid-rows")
    week = ["source", "country_code", "basedt"]
    # Few stored weeks are reloaded: once their list is stored, its size is known, and it is sent to the stored rows.
    reloaded = written(batches.select(*week).distinct(), "reloaded-weeks")
    entries = scan_charts_from(spark, data_dir).filter(F.col("music_rank").isNotNull())
    stored = written(null_safe_join(entries, reloaded, week, "left_semi").select(
        *week, "music_rank", "music_name", "artist_name"), "stored-weeks")
    stored_weeks = stored.select(*week).distinct()
    batch_weeks = null_safe_join(batches.select("batch_id", *week).distinct(), stored_weeks, week, "left_semi")
    b = batches.select("batch_id", *week, "music_rank", F.struct("music_name", "artist_name").alias("b_song"))
    b = null_safe_join(b, batch_weeks, ["batch_id"] + week, "left_semi")
    s = stored.groupBy(*week, "music_rank").agg(F.collect_set(F.struct("music_name", "artist_name")).alias("s_songs"))
    s = null_safe_join(batch_weeks, s, week, "inner")
    keys = ["batch_id"] + week + ["music_rank"]
    bk = b.select(*[F.col(k).alias(f"b_{k}") for k in keys], "b_song")
    cond = None
    for k in keys:
        c = bk[f"b_{k}"].eqNullSafe(s[k])
        cond = c if cond is None else cond & c
    both = bk.join(s, cond, "full")
    same = F.exists("s_songs", lambda x: x["music_name"].eqNullSafe(F.col("b_song.music_name"))
                    & x["artist_name"].eqNullSafe(F.col("b_song.artist_name")))
    change = (F.when(F.col("s_songs").isNull(), F.lit("added")).when(F.col("b_song").isNull(), F.lit("removed"))
              .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return both.select(*[F.coalesce(F.col(f"b_{k}"), F.col(k)).alias(k) for k in keys], change.alias("change"))
