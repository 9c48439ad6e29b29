"""Forecast of how many markets a track will chart in four weeks later.

A track's markets are counted by how high it stands in each of them, since high
positions last longer than low ones. A linear model over these counts then reads as an
expected number of markets kept and won: its weights are close to survival rates. The
expectation is rounded to a whole number of markets, which errs least in absolute terms.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitparade.functions.dates import as_date, parse_basedt
from hitparade.schemas import MARKET_SOURCE
from hitparade.session import written
from hitparade.sources.tables import read_chart

DAYS_AHEAD = 28
#: Positions are counted in bands of this width; the last band holds all deeper ones.
BAND_WIDTH, BANDS = 40, 5
SPLIT_DATE = "2025-01-01"  # examples whose target lies before it train the model, weeks from it on are forecast
FEATURES = [*(f"band_{n}" for n in range(BANDS)), "markets_before"]


def reach_history(market: DataFrame) -> DataFrame:
    """One row per track and week: its markets, the features, and ``later``, its markets four weeks on.

    ``later`` is 0 where the track charts nowhere that day and null where no market has rows.
    Features look only at the week itself and the one before.
    """
    dated = market.filter("music_id <> ''").withColumn("week", parse_basedt("basedt")).filter("week IS NOT NULL")
    # Dealt by track once, the rows stay in place for both counts and the window.
    standing = dated.select("music_id", "week", "country_code", "music_rank").repartition("music_id").groupBy(
        "music_id", "week", "country_code").agg(F.min("music_rank").alias("best"))
    band = F.least(F.floor((F.col("best") - 1) / BAND_WIDTH), F.lit(BANDS - 1))
    reach = standing.groupBy("music_id", "week").agg(
        F.count("*").alias("markets"), *[F.count_if(band == n).alias(f"band_{n}") for n in range(BANDS)])
    # A window holds one track's weeks.
    by_day = Window.partitionBy("music_id").orderBy(F.unix_date("week"))

    def markets_at(days: int):
        return F.coalesce(F.sum("markets").over(by_day.rangeBetween(days, days)), F.lit(0))

    known = dated.select(F.date_sub("week", DAYS_AHEAD).alias("week"), F.lit(True).alias("known")).distinct()
    return reach.withColumns({"markets_before": markets_at(-7), "later": markets_at(DAYS_AHEAD)}).join(
        known, "week", "left").withColumn("later", F.when(F.col("known"), F.col("later"))).drop("known")


def market_reach_forecast(spark: SparkSession, data_dir: str, split=SPLIT_DATE) -> DataFrame:
    """For every track and week from ``split`` on: in how many markets it charts, and will chart four weeks later.

    Without any earlier example to learn from, the current number is the forecast.
    """
    market = read_chart(spark, data_dir, MARKET_SOURCE)
    history = written(reach_history(market), "reach-history")  # read to learn and to forecast
    split = F.lit(as_date(split))
    train = history.filter((F.date_add("week", DAYS_AHEAD) < split) & F.col("later").isNotNull())
    if train.isEmpty():
        expected = F.col("markets").cast("double")
    else:
        model = LinearRegression(featuresCol="features", labelCol="later", solver="normal").fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train))
        expected = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)),
                       F.lit(float(model.intercept)))
    most = market.filter("music_id <> ''").agg(F.count_distinct("country_code").alias("most"))
    return history.filter(F.col("week") >= split).crossJoin(F.broadcast(most)).select(
        F.date_format("week", "yyyyMMdd").alias("basedt"), "music_id", "markets",
        F.least(F.greatest(F.round(expected), F.lit(0.0)), F.col("most")).cast("double").alias("predicted_markets"))
