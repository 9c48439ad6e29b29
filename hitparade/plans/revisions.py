"""How landed pages would change the published composite weekly chart, before they are loaded.

The pages are loaded into an overlay in the work folder, which holds only the weeks they reach. Both charts are
computed for those weeks alone: a week's composite depends on no other week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions.dates import parse_basedt
from hitparade.operators.merge import null_safe_join
from hitparade.plans.analytics import weekly_composite_chart_of
from hitparade.plans.loads import load_parsed_pages, open_store
from hitparade.schemas import ALL_SOURCES
from hitparade.session import written
from hitparade.sources.parsed import parse_pages
from hitparade.sources.tables import read_pages, scan_charts_from

SONG = ["basedt", "music_name", "artist_name"]


def chart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Songs that only one of two composite charts has in a week, or whose score or rank differs."""
    def side(chart: DataFrame, name: str) -> DataFrame:
        return chart.select(*SONG, F.struct(F.col("avg_score").alias("score"), F.col("integrated_rank").alias("rank")).alias(name))

    # One row per song and week on either side; grouping treats missing names as equal, which a join doesn't.
    both = side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True).groupBy(*SONG).agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *SONG, change.alias("change"), F.col("old.score").alias("old_score"), F.col("new.score").alias("new_score"),
        F.col("old.rank").alias("old_rank"), F.col("new.rank").alias("new_rank"))


def composite_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs that landed pages would add to, remove from or move within the composite weekly chart."""
    parsed = written(parse_pages(read_pages(spark, data_dir)), "parsed-pages")
    preview = open_store(spark, data_dir, "composite_revisions")
    load_parsed_pages(preview, parsed)
    # Once stored, the list's size is known, and it is sent to the chart tables.
    weeks = written(parsed.select(parse_basedt("basedt").alias("week")).distinct(), "page-weeks")
    old, new = (
        weekly_composite_chart_of(null_safe_join(
            entries.withColumn("week", parse_basedt("basedt")), weeks, ["week"], "left_semi"))
        for entries in (scan_charts_from(spark, data_dir), preview.tables(ALL_SOURCES)))
    return chart_changes(old, new)
