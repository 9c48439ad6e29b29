"""Identity across services: song spelling clusters and artist collaboration groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.operators.canonical import canonicalize
from hitparade.operators.graph import connected_components, star_edges
from hitparade.operators.credits import artist_key, explode_credits
from hitparade.schemas import MARKET_SOURCE
from hitparade.sources.tables import read_chart, read_rules, scan_charts_from

# Separator for composite vertex ids; sorts below every printable character, so
# comparing ids compares (source, title, artist) field by field.
SEP = "\u0000"


def _member_id() -> F.Column:
    return F.concat_ws(SEP, "source", "music_name", "artist_name")


def song_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each service's spellings of a song via shared service ids and shared canonical names."""
    entries = scan_charts_from(spark, data_dir).filter(
        F.col("music_name").isNotNull() & F.col("artist_name").isNotNull())
    raw = entries.select("source", "music_id", "music_name", "artist_name")
    canon = canonicalize(raw.withColumn("raw_title", F.col("music_name")).withColumn("raw_artist", F.col("artist_name")),
                         read_rules(spark, data_dir))
    rows = canon.select("source", "music_id", F.col("music_name").alias("canon_title"),
                        F.col("artist_name").alias("canon_artist"), F.col("raw_title").alias("music_name"),
                        F.col("raw_artist").alias("artist_name"))
    rows = rows.withColumn("id", _member_id())
    members = rows.select("id", "source", "music_name", "artist_name").distinct()
    by_id = rows.filter(F.col("music_id").isNotNull() & ~F.col("music_id").isin("", "None")).select(
        "source", "music_id", "id").distinct()
    by_name = rows.select("canon_title", "canon_artist", "id").distinct()
    edges = star_edges(by_id, ["source", "music_id"]).unionByName(star_edges(by_name, ["canon_title", "canon_artist"]))
    comps = connected_components(members.select("id"), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    out = members.join(comps, "id").join(sizes, "component")
    root = F.split(F.col("component"), SEP, 3)
    return out.select("source", "music_name", "artist_name", root[0].alias("root_source"),
                      root[1].alias("root_music_name"), root[2].alias("root_artist_name"), "cluster_size")


def artist_collab_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of artists linked, directly or through others, by co-credits on market chart rows.

    Every stored row with the same credit text yields the same pieces, so the
    links come from the distinct credits; each credit links its pieces as a star.
    """
    credits = read_chart(spark, data_dir, MARKET_SOURCE).select(F.col("artist_name").alias("credit")).distinct()
    pieces = explode_credits(credits, artist_col="credit", position_col=None)
    members = pieces.select(artist_key("artist").alias("id"), "credit").distinct()
    edges = star_edges(members, ["credit"])
    comps = connected_components(members.select("id"), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return comps.join(sizes, "component").select(F.col("id").alias("artist"), F.col("component").alias("root"), "size")
