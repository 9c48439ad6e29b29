"""The weekly load of all services for one run date or a range, with a report of what each run did.

A run on a Monday loads one week of every chart: its own week for the
single-market charts, the week before for the market charts, which their service
publishes later. The weeks of different runs never overlap, so a range of runs is
one job over all of them, not a loop.

The report is also a ledger: it is kept beside the tables, one entry for each run date and
chart, and a repeated run replaces its own entries.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitparade.functions.dates import as_date, monday_on_or_before
from hitparade.functions.labels import period_key, stored_chart_date
from hitparade.operators.merge import null_safe_join
from hitparade.plans.ingest import status_of
from hitparade.plans.loads import load_parsed_pages, open_store
from hitparade.schemas import ALL_SOURCES, MARKET_SOURCE
from hitparade.session import written
from hitparade.sinks.store import ChartStore, UnitTable
from hitparade.sources.pages import PAGE_KEY, page_kinds
from hitparade.sources.parsed import latest_fetches, page_yields, parse_pages
from hitparade.sources.tables import read_pages

FIRST_RUN, LAST_RUN = dt.date(2025, 9, 29), dt.date(2026, 1, 5)
CHART_WEEK = ["source", "country_code", "basedt"]

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("source", T.StringType()),
    T.StructField("country_code", T.StringType()), T.StructField("basedt", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType()),
])


def chart_week_of_run(source: Column, run_date: Column) -> Column:
    """The week (``yyyyMMdd``) that a run stores a service's chart under."""
    return period_key(F.when(source == MARKET_SOURCE, stored_chart_date(run_date)).otherwise(run_date), "W")


def scheduled_pages(markets: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """``run_date`` and key of every page that the Monday runs from ``first_run`` to ``last_run`` load."""
    monday = monday_on_or_before(first_run + dt.timedelta(days=6))
    runs = [monday + dt.timedelta(days=n) for n in range(0, (last_run - monday).days + 1, 7)]
    dates = F.array(*[F.lit(run) for run in runs]).cast("array<date>")
    planned = page_kinds(markets).select("*", F.explode(dates).alias("run_date"))
    return planned.withColumn("basedt", chart_week_of_run(F.col("source"), F.col("run_date")))


def week_sizes(store: ChartStore, weeks: DataFrame, name: str) -> DataFrame:
    """``weeks`` with the number of rows that their chart's table holds now, repeats counted."""
    counts = store.tables(ALL_SOURCES).groupBy(*CHART_WEEK).agg(F.count("*").alias(name))
    return written(null_safe_join(weeks, counts, CHART_WEEK, "left").fillna(0, [name]), name)


def run_weekly_loads(spark: SparkSession, data_dir: str, first_run=FIRST_RUN, last_run=LAST_RUN,
                     target: str | None = None) -> DataFrame:
    """Load the charts of every Monday from ``first_run`` to ``last_run``; what happened per run date and chart.

    Only the latest fetch of each page is loaded, by its service's load mode. ``target`` is the lasting folder
    of the tables: with the same one, a repeated run loads nothing twice.
    """
    store = open_store(spark, data_dir, "run_weekly_loads", target)
    markets = written(store.read(MARKET_SOURCE).select("country_code").distinct(), "markets")
    scheduled = written(scheduled_pages(markets, as_date(first_run), as_date(last_run)), "scheduled-pages")
    weeks = scheduled.select("run_date", *CHART_WEEK).distinct()
    span = scheduled.agg(F.min("basedt").alias("first"), F.max("basedt").alias("last")).first()

    parsed = parse_pages(read_pages(spark, data_dir, span["first"], span["last"]))
    current = written(null_safe_join(latest_fetches(parsed), scheduled, PAGE_KEY, "left_semi"), "current-pages")
    report = week_sizes(store, weeks, "rows_before")
    load_parsed_pages(store, current)
    report = week_sizes(store, report, "rows_after")

    statuses = status_of(scheduled, page_yields(current))
    ledger = UnitTable(spark, os.path.join(store.root, "_runs"), LEDGER_SCHEMA, ["run_date"])
    ledger.replace(null_safe_join(report, statuses, CHART_WEEK, "left"))
    return ledger.read(weeks)
