"""Operators against brute-force versions on small made-up inputs with ties, NULLs and hot groups."""

from __future__ import annotations

import random
from hitparade.operators.graph import connected_components, star_edges
from hitparade.operators.ranking import rank_within, running_total, top_k_with_ties
from pyspark.sql import functions as F


def brute_rank(rows, nulls_first=False):
    out = {}
    for key, score in rows:
        peers = [s for k, s in rows if k == key]
        if score is None:
            better = sum(1 for s in peers if s is None) * 0 if nulls_first else sum(1 for s in peers if s is not None)
        else:
            better = sum(1 for s in peers if s is not None and s > score) + (
                sum(1 for s in peers if s is None) if nulls_first else 0)
        out.setdefault((key, score), 1 + better)
    return out


def test_rank_within_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.4 else f"g{rng.randint(0, 5)}", rng.choice([None, 1, 2, 2, 3, 5, 5, 8]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, s int")
    for nulls_first in (False, True):
        got = {(r.g, r.s): r.r for r in rank_within(df, ["g"], "s", out="r", nulls_first=nulls_first).collect()}
        assert got == brute_rank(rows, nulls_first)


def test_global_rank_and_top_k_ties(spark):
    rows = [("a", 5), ("b", 5), ("c", 4), ("d", 3), ("e", 3), ("f", None)]
    df = spark.createDataFrame(rows, "k string, s int")
    got = {r.k: r.r for r in rank_within(df, [], "s", out="r", nulls_first=True).collect()}
    assert got == {"f": 1, "a": 2, "b": 2, "c": 4, "d": 5, "e": 5}
    top = {r.k for r in top_k_with_ties(df.filter("s is not null"), [], "s", 3).collect()}
    assert top == {"a", "b", "c"}


def test_running_total_crosses_partitions(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, n int").repartition(6)
    got = {r.k: r.before for r in running_total(df, [F.desc("k")], F.col("n"), "before").collect()}
    assert got == {k: sum(n for other, n in rows if other > k) for k, _ in rows}
    assert running_total(df.limit(0), [F.desc("k")], F.col("n"), "before").count() == 0


def union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in range(n) if find(j) == find(i)) for i in range(n)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    n = 120
    edges = [(i, i + 1) for i in range(0, 40)]  # a long chain
    edges += [(rng.randrange(40, n), rng.randrange(40, n)) for _ in range(60)]
    expected = union_find(n, edges)
    ids = [f"v{i:04d}" for i in range(n)]
    vertices = spark.createDataFrame([(v,) for v in ids], "id string")
    e = spark.createDataFrame([(ids[a], ids[b]) for a, b in edges], "src string, dst string")
    got = {r.id: r.component for r in connected_components(vertices, e).collect()}
    assert got == {ids[i]: ids[expected[i]] for i in range(n)}


def test_star_edges_link_groups_without_pairs(spark):
    members = spark.createDataFrame([("g", f"m{i}") for i in range(50)] + [("h", "m0"), ("h", "z")], "grp string, id string")
    edges = star_edges(members, ["grp"])
    assert edges.count() == 49 + 1


def test_song_clusters_link_ids_and_canonical_names(spark, tmp_path):
    """Made-up rows: ids link spellings within a service, canonical names link across services."""
    from hitparade.plans.identity import song_identity_clusters
    from tests.test_loads import CHART, MARKET, RULES, write

    d = str(tmp_path)
    write(d, "billboard_chart", CHART, [("20250602", None, "Song", 1, "ROSE"), ("20250602", None, "Other", 2, "X")])
    write(d, "bugs_chart", CHART, [("20250602", "7", "Song", 1, "로제(ROSE)"), ("20250609", "7", "Song (Live)", 1, "로제(ROSE)"),
                                   ("20250602", "", "Lonely", 2, "Y"), ("20250602", None, None, 3, "Z")])
    write(d, "genie_chart", CHART, [("20250602", "None", "Solo", 1, "W")])
    write(d, "spotify_chart", MARKET, [("20250602", "US", "t", "Song", 1, "Rose")])
    write(d, "alias_rules", RULES, [("bugs", "artist", 10, "로제(ROSE)", None, "로제 (ROSE)"),
                                    ("billboard", "artist", 10, "ROSE", None, "로제 (ROSE)")])
    got = {(r.source, r.music_name, r.artist_name): (r.root_source, r.root_music_name, r.cluster_size)
           for r in song_identity_clusters(spark, d).collect()}
    # billboard 'Song'/'ROSE' and bugs 'Song' share a canonical name; bugs 'Song (Live)' shares bugs id 7.
    assert got[("bugs", "Song (Live)", "로제(ROSE)")] == ("billboard", "Song", 3)
    assert got[("billboard", "Song", "ROSE")] == ("billboard", "Song", 3)
    assert got[("spotify", "Song", "Rose")] == ("spotify", "Song", 1)
    assert got[("bugs", "Lonely", "Y")] == ("bugs", "Lonely", 1)
    assert ("bugs", None, "Z") not in got and len(got) == 7


def test_collab_components_match_union_find(spark, sf0001):
    import os

    import pyarrow.parquet as pq

    from hitparade.plans.identity import artist_collab_components

    credits = set(pq.read_table(os.path.join(sf0001, "spotify_chart.parquet"), columns=["artist_name"])
                  .column("artist_name").to_pylist())
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for credit in credits:
        pieces = [p.strip(" ").upper() for p in (credit or "").split(",")]
        pieces = [p for p in pieces if p]
        for p in pieces:
            parent.setdefault(p, p)
        for p in pieces[1:]:
            a, b = find(pieces[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    expected = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.artist: (r.root, r.size) for r in artist_collab_components(spark, sf0001).collect()}
    assert got == expected
