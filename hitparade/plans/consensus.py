"""Weekly consensus ranking of the home-market charts by Markov-chain rank aggregation.

An alternative to the mean-points composite, after the MC4 method of Dwork,
Kumar, Naor and Sivakumar ("Rank aggregation methods for the Web", 2001): a
walker on the week's songs picks another song uniformly and moves to it when a
majority of the charts that list either song rank it higher (a listed song
beats an unlisted one; a chart listing neither abstains). A small teleport
keeps the chain ergodic. Songs are ranked by the chain's stationary
probability.

Songs are the canonical (title, artist) pairs of the unified chart's top 100.
The chain for one week is solved inside one task with ``applyInPandas``; a
week holds at most (number of home charts x 100) songs, so the group size is
fixed by the chart depth, not by the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.plans.analytics import unified_chart_of
from hitparade.sources.tables import read_rules, scan_charts_from
from hitparade.tasks import ship_by_value

ship_by_value(__name__)

TELEPORT = 0.15
TOLERANCE = 1e-12

OUTPUT_SCHEMA = ("basedt date, music_name string, artist_name string, charts int, "
                 "consensus_score double, consensus_rank int")


def stationary_scores(ranks: np.ndarray) -> np.ndarray:
    """Stationary distribution of the MC4 chain for an (songs x charts) rank matrix (inf = unlisted)."""
    n = ranks.shape[0]
    if n == 1:
        return np.ones(1)
    votes = np.zeros((n, n))
    for c in range(ranks.shape[1]):
        col = ranks[:, c]
        # votes[i, j]: charts preferring j over i.
        votes += (col[None, :] < col[:, None])
    majority = votes > votes.T
    moves = majority / n
    np.fill_diagonal(moves, 0.0)
    moves[np.diag_indices(n)] = 1.0 - moves.sum(axis=1)
    chain = (1.0 - TELEPORT) * moves + TELEPORT / n
    p = np.full(n, 1.0 / n)
    while True:
        nxt = p @ chain
        if np.abs(nxt - p).sum() < TOLERANCE:
            return nxt
        p = nxt


_MISSING = "\u0000"  # stands in for a NULL title or artist while grouping


def _solve_week(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.assign(music_name=pdf["music_name"].fillna(_MISSING), artist_name=pdf["artist_name"].fillna(_MISSING))
    best = pdf.groupby(["music_name", "artist_name", "site_name"])["music_rank"].min()
    keys = sorted({(name, artist) for name, artist, _ in best.index})
    sites = sorted({site for _, _, site in best.index})
    index = {k: i for i, k in enumerate(keys)}
    ranks = np.full((len(keys), len(sites)), np.inf)
    for (name, artist, site), rank in best.items():
        ranks[index[(name, artist)], sites.index(site)] = rank
    scores = stationary_scores(ranks)
    out = pd.DataFrame({
        "basedt": pdf["basedt"].iloc[0],
        "music_name": [None if k[0] == _MISSING else k[0] for k in keys],
        "artist_name": [None if k[1] == _MISSING else k[1] for k in keys],
        "charts": np.isfinite(ranks).sum(axis=1).astype("int32"),
        "consensus_score": scores,
    })
    out["consensus_rank"] = out["consensus_score"].rank(method="min", ascending=False).astype("int32")
    return out


def consensus_chart_of(unified: DataFrame) -> DataFrame:
    rows = unified.filter(F.col("music_rank").between(1, 100) & F.col("basedt").isNotNull()).select(
        "basedt", "music_name", "artist_name", "site_name", "music_rank")
    return rows.groupBy("basedt").applyInPandas(_solve_week, OUTPUT_SCHEMA)


def consensus_rank_markov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly consensus ranking of canonical songs across the home-market charts (Markov chain, MC4)."""
    return consensus_chart_of(unified_chart_of(scan_charts_from(spark, data_dir), read_rules(spark, data_dir)))
