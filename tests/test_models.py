"""Learned jobs meet their quality bars on held-out data; sketches stay within their error bounds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from hitparade.plans import approx, forecast, reach
from hitparade.sources.tables import read_chart, scan_charts_from


def auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank()
    pos = labels.sum()
    neg = len(labels) - pos
    return float((ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


def test_number_one_forecast_beats_rank(spark, sf001):
    out = forecast.number_one_forecast(spark, sf001).toPandas()
    ones = scan_charts_from(spark, sf001).filter(F.col("music_rank") == 1).select(
        "source", "country_code", "basedt", "music_name", "artist_name").distinct().toPandas()
    ones["basedt"] = (pd.to_datetime(ones["basedt"], format="%Y%m%d", errors="coerce")
                      - pd.Timedelta(days=7)).dt.strftime("%Y%m%d")
    ones["label"] = 1
    merged = out.merge(ones, how="left", on=["source", "country_code", "basedt", "music_name", "artist_name"])
    labels = merged["label"].fillna(0).to_numpy()
    assert merged["prob"].between(0, 1).all()
    assert (out["basedt"] >= "20250101").all()
    assert auc(merged["prob"].to_numpy(), labels) > auc((11 - merged["music_rank"]).to_numpy(), labels)


def test_next_week_rank_forecast_beats_current_rank(spark, sf001):
    out = forecast.next_week_rank_forecast(spark, sf001).toPandas()
    nxt = read_chart(spark, sf001, "spotify").filter("music_id IS NOT NULL AND music_id <> ''").groupBy(
        "country_code", "music_id", "basedt").agg(F.min("music_rank").alias("target")).toPandas()
    nxt["basedt"] = (pd.to_datetime(nxt["basedt"], format="%Y%m%d", errors="coerce")
                     - pd.Timedelta(days=7)).dt.strftime("%Y%m%d")
    merged = out.merge(nxt, how="left", on=["country_code", "music_id", "basedt"])
    target = merged["target"].fillna(201)
    assert merged["predicted_rank"].between(1, 201).all()
    assert (merged["predicted_rank"] - target).abs().mean() < (merged["music_rank"] - target).abs().mean()


def test_forecasts_read_the_charts_once_for_all_features(spark, sf0001):
    for job in (forecast.number_one_forecast, forecast.next_week_rank_forecast):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert 0 < plan.count("FileScan parquet") <= 5, job.__name__


def test_market_examples_know_the_weeks_around_them(spark):
    rows = [("20240603", "X", "t", 40), ("20240610", "X", "t", 20), ("20240610", "X", "t", 30), ("20240610", "Y", "t", 9),
            ("20240617", "X", "u", 1), ("20240610", "X", "t", 20), ("20240610", "X", None, 5)]
    market = spark.createDataFrame(rows, "basedt string, country_code string, music_id string, music_rank int")
    found = forecast.market_examples(market).select("music_rank", "prev_rank", "target", "reach_cell").collect()
    assert sorted(map(tuple, found)) == [(20, 40, 201, 2), (30, 40, 201, 2), (40, 201, 20, 1)]


def test_market_reach_forecast_beats_the_current_number(spark, sf001):
    out = reach.market_reach_forecast(spark, sf001).toPandas()
    counts = read_chart(spark, sf001, "spotify").filter("music_id <> ''").groupBy("music_id", "basedt").agg(
        F.count_distinct("country_code").alias("later")).toPandas()
    counts["basedt"] = (pd.to_datetime(counts["basedt"], format="%Y%m%d", errors="coerce")
                        - pd.Timedelta(days=28)).dt.strftime("%Y%m%d")
    known = out[out["basedt"].isin(set(counts["basedt"]))].merge(counts, how="left", on=["music_id", "basedt"])
    later = known["later"].fillna(0)
    assert out["basedt"].min() >= "20250101" and len(known) < len(out)
    assert not out.duplicated(["basedt", "music_id"]).any()
    assert (known["predicted_markets"] - later).abs().mean() < 0.9 * (known["markets"] - later).abs().mean()


def test_market_reach_features_do_not_look_ahead(spark):
    rows = [(f"202406{day:02}", market, "t", 10 * n, "S", "A") for day in (3, 10, 17) for n, market in enumerate("XYZ", 1)]
    schema = "basedt string, country_code string, music_id string, music_rank int, music_name string, artist_name string"
    whole, start = (reach.reach_history(spark.createDataFrame(r, schema)).filter("week <= '2024-06-10'").drop("later")
                    for r in (rows, rows[:6]))
    assert sorted(whole.collect()) == sorted(start.collect())
    late = reach.reach_history(spark.createDataFrame([*rows, ("20240708", "X", "u", 1, "S", "A")], schema))
    assert {(r.music_id, r.week.day): r.later for r in late.collect()} == {
        ("t", 3): None, ("t", 10): 0, ("t", 17): None, ("u", 8): None}


def test_distinct_track_sketch_within_two_percent(spark, sf001):
    est = approx.approx_distinct_tracks(spark, sf001)
    market = read_chart(spark, sf001, "spotify").filter("music_id IS NOT NULL AND music_id <> ''")
    exact = market.groupBy("country_code", F.date_format(F.to_date("basedt", "yyyyMMdd"), "yyyy-MM").alias("month")).agg(
        F.count_distinct("music_id").alias("exact"))
    worst = est.join(exact, ["country_code", "month"]).select(
        F.max(F.abs(F.col("est_tracks") - F.col("exact")) / F.col("exact")).alias("e")).first()["e"]
    assert worst <= 0.02


def test_rank_quantiles_are_acceptable(spark, sf001):
    out = approx.approx_rank_quantiles(spark, sf001)
    market = read_chart(spark, sf001, "spotify").filter("music_id IS NOT NULL AND music_id <> ''")
    j = market.join(out, "music_id")
    checks = j.groupBy("music_id", "n", "median_rank", "p90_rank").agg(
        F.sum((F.col("music_rank") <= F.col("median_rank")).cast("int")).alias("le50"),
        F.sum((F.col("music_rank") >= F.col("median_rank")).cast("int")).alias("ge50"),
        F.sum((F.col("music_rank") <= F.col("p90_rank")).cast("int")).alias("le90"),
        F.sum((F.col("music_rank") >= F.col("p90_rank")).cast("int")).alias("ge90"))
    bad = checks.filter((F.col("le50") < (0.49 * F.col("n"))) | (F.col("ge50") < (0.49 * F.col("n")))
                        | (F.col("le90") < (0.89 * F.col("n"))) | (F.col("ge90") < (0.09 * F.col("n"))))
    assert bad.count() == 0
