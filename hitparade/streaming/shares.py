"""The home-artist share per foreign market and month, kept current while market pages land.

A page changes the shares of its own month. A page of the home market can do more: it can
bring artists into the home set or take them out, and then every month in which
some market credits such an artist changes, also where no page landed. Each
micro-batch therefore compares the home set with the one that the stored shares
were computed from, and recomputes the months of either kind, and no others.

The set is stored only after the shares. A micro-batch that is replayed after
a failure finds the older set and does the same again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitparade.functions.dates import format_month, parse_basedt
from hitparade.plans.analytics import REPORT_DATE, credits_home_artist, home_artist_set
from hitparade.plans.markets import home_share_of
from hitparade.schemas import HOME_MARKET, MARKET_SOURCE
from hitparade.session import new_work_dir, written
from hitparade.sinks.store import ChartStore, UnitTable
from hitparade.streaming.landing import stream_landed_pages

SHARE_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType()), T.StructField("month", T.StringType()),
    T.StructField("positions", T.LongType()), T.StructField("home_positions", T.LongType()),
    T.StructField("share", T.DoubleType()),
])


class HomeShares:
    """The stored shares of one market chart, and the home set they were computed from."""

    def __init__(self, spark: SparkSession, root: str, as_of, home: str = HOME_MARKET):
        self.spark, self.root, self.as_of, self.home = spark, root, as_of, home
        self.table = UnitTable(spark, os.path.join(root, "shares"), SHARE_SCHEMA, ["month"])

    def _set_path(self, batch_id: int) -> str:
        # Two places in turn: the set of the batch before stays whole while a new one is written.
        return os.path.join(self.root, f"home-artists-{batch_id % 2}")

    def start(self, market: DataFrame) -> None:
        """Compute all shares of the starting table, once."""
        if not self.table.exists():
            artists = home_artist_set(market, self.as_of, self.home)
            artists.write.mode("overwrite").parquet(self._set_path(-1))
            self.table.replace(home_share_of(market, artists, self.home))

    def refresh(self, market: DataFrame, weeks: DataFrame, batch_id: int) -> None:
        """Bring the shares up to date after micro-batch ``batch_id`` changed ``weeks`` of ``market``."""
        before = self.spark.read.schema("artist_key string").parquet(self._set_path(batch_id - 1))
        now = written(home_artist_set(market, self.as_of, self.home), "home-artists")
        moved = written(before.exceptAll(now).unionByName(now.exceptAll(before)), "moved-artists")
        dated = market.withColumn("month", format_month(parse_basedt("basedt")))
        months = weeks.select(format_month(parse_basedt("basedt")).alias("month"))
        if not moved.isEmpty():
            abroad = dated.filter(F.col("country_code") != self.home)
            months = months.unionByName(credits_home_artist(abroad, moved).select("month"))
        months = written(months.filter("month IS NOT NULL").distinct(), "touched-months")
        rows = dated.join(months, "month", "left_semi").drop("month")
        self.table.replace(home_share_of(rows, now, self.home), months)
        now.write.mode("overwrite").parquet(self._set_path(batch_id))


def streaming_home_share(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, work: str | None = None,
                         files_per_trigger: int | None = None, pages_path: str | None = None) -> DataFrame:
    """Load market pages as they land and keep the home-artist shares current; the shares once all pages are in.

    Called again with the same ``work`` folder, the job goes on where it stopped.
    """
    work = work or new_work_dir(spark, "streaming_home_share")
    shares = HomeShares(spark, work, as_of)
    shares.start(ChartStore(spark, os.path.join(work, "tables")).initialize_from(data_dir).read(MARKET_SOURCE))

    def refresh(store: ChartStore, batch: DataFrame, batch_id: int) -> None:
        weeks = batch.filter(F.col("source") == MARKET_SOURCE).select("basedt").distinct()
        shares.refresh(store.read(MARKET_SOURCE), weeks, batch_id)

    stream_landed_pages(spark, data_dir, work, refresh, files_per_trigger, pages_path, [MARKET_SOURCE])
    return shares.table.read()
