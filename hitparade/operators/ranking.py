"""Ranking with gaps, dense ranking, winners and top-k with ties.

All rankings here count rather than sort whole groups: a row's rank is one
plus the number of rows in its group with a strictly better score. The rows are
first collapsed to one row per (group, distinct score) with a count, which is a
partially aggregated shuffle, and only that much smaller table is windowed. A
group (a week, a month, the whole table) holding a third of all rows therefore
never lands in one task; the window sees at most one row per distinct score.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.session import materialize, written


def _order(score: str, descending: bool, nulls_first: bool) -> Column:
    c = F.col(score)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def running_total(df: DataFrame, order: Sequence[Column], amount: Column, out: str) -> DataFrame:
    """Attach the sum of ``amount`` over all rows that come before each row in ``order``; 0 for the first.

    Rows are dealt to partitions by ranges of the order and stored, each partition is summed for itself,
    and only the partitions' sums meet on the driver. No task holds more than one range, provided
    that the order leaves few ties. ``df`` is read twice, so it should be a stored table.
    """
    ranges = written(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = sorted(ranges.groupBy("_range").agg(F.sum(amount)).collect())
    starts = [0, *accumulate(total for _, total in sums)]
    offsets = df.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(sums, starts)], "_range int, _start long")
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(amount).over(before), F.lit(0))
    return ranges.join(F.broadcast(offsets), "_range").withColumn(out, total).drop("_range", "_start")


def score_ranks(df: DataFrame, keys: Sequence[str], score: str, descending: bool = True,
                nulls_first: bool = False) -> DataFrame:
    """One row per (keys, distinct score) with ``rank`` (gaps) and ``dense_rank``."""
    keys = list(keys)
    counts = df.groupBy(*keys, score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    w = w.orderBy(_order(score, descending, nulls_first))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *keys, score,
        (F.lit(1) + F.coalesce(F.sum("_n").over(before), F.lit(0))).cast("int").alias("rank"),
        F.row_number().over(w).cast("int").alias("dense_rank"),
    )


def global_score_ranks(df: DataFrame, score: str, descending: bool = True, nulls_first: bool = False,
                       dense: bool = False) -> DataFrame:
    """``rank`` or ``dense_rank`` of every distinct score among all rows, with the distinct scores counted in parallel by ranges."""
    counts = written(df.groupBy(score).agg(F.count("*").alias("_n")), "score-counts")
    order = [_order(score, descending, nulls_first)]
    before = running_total(counts, order, F.lit(1) if dense else F.col("_n"), "_before")
    return before.select(score, (F.col("_before") + 1).cast("int").alias("dense_rank" if dense else "rank"))


def rank_within(df: DataFrame, keys: Sequence[str], score: str, out: str = "rank", descending: bool = True,
                nulls_first: bool = False, dense: bool = False, bounded_groups: bool = False,
                materialized: bool = False) -> DataFrame:
    """Attach RANK (or DENSE_RANK) of ``score`` within ``keys`` to every row.

    With no keys this is a global rank. If ``materialized``, its distinct scores are
    ranked range by range in parallel; a plan that must stay lazy windows them in one task.

    ``bounded_groups`` says that no group can outgrow a fixed size whatever
    the data volume (for example the songs of one week's charts, bounded by
    the chart depth); such groups are ranked with one plain window instead.
    ``materialized`` writes ``df`` to the checkpoint folder first, so an
    expensive input is computed once rather than once per side of the join.
    """
    keys = list(keys)
    if bounded_groups and keys:
        w = Window.partitionBy(*keys).orderBy(_order(score, descending, nulls_first))
        return df.withColumn(out, (F.dense_rank() if dense else F.rank()).over(w).cast("int"))
    if materialized:
        df = materialize(df)
    if materialized and not keys:
        ranks = global_score_ranks(df, score, descending, nulls_first, dense)
    else:
        ranks = score_ranks(df, keys, score, descending, nulls_first)
    ranks = ranks.select(*[F.col(k).alias(f"_k_{k}") for k in keys + [score]],
                         F.col("dense_rank" if dense else "rank").alias(out))
    cond = None
    for k in keys + [score]:
        c = df[k].eqNullSafe(ranks[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(ranks, cond, "inner")
    return joined.drop(*[f"_k_{k}" for k in keys + [score]])


def top_k_with_ties(df: DataFrame, keys: Sequence[str], score: str, k: int, out: str = "rank",
                    bounded_groups: bool = False) -> DataFrame:
    """Rows whose rank (with gaps, best first) is at most ``k``; ties at the cut are kept."""
    return rank_within(df, keys, score, out=out, bounded_groups=bounded_groups).filter(F.col(out) <= k)


def winners_with_ties(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Every row whose score equals its group's maximum (non-NULL)."""
    keys = list(keys)
    best = df.groupBy(*keys).agg(F.max(score).alias("_best"))
    best = best.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_best")
    cond = df[score] == best["_best"]
    for k in keys:
        cond = cond & df[k].eqNullSafe(best[f"_b_{k}"])
    return df.join(best, cond, "inner").drop("_best", *[f"_b_{k}" for k in keys])
