"""Load semantics as DataFrame transforms: replace a period, append, upsert, and merge counts.

Loads that arrive as an ordered sequence of batches are resolved to their net
effect declaratively instead of being replayed one by one: for a replace-by-week
source the last batch holding a week wins the week; for an upsert the last
batch holding a key wins the key. Order is given by an ``_order`` struct column
(for example ``(fetched_at, page_id)``) that compares batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, prefix: str = "_r_") -> DataFrame:
    """Join on ``keys`` treating NULL as a value; right-side keys are dropped."""
    renamed = right.select(*[F.col(k).alias(prefix + k) for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[prefix + k])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[prefix + k for k in keys])


def winning_batches(batches: DataFrame, period: Sequence[str], batch_col: str = "batch_id",
                    order_col: str = "_order") -> DataFrame:
    """Per ``period``, the batch with the greatest order among those holding it."""
    holders = batches.select(*period, batch_col, order_col).distinct()
    best = holders.groupBy(*period).agg(F.max(F.struct(order_col, batch_col)).alias("_w"))
    return best.select(*period, F.col(f"_w.{batch_col}").alias(batch_col))


def replace_periods(batches: DataFrame, period: Sequence[str], batch_col: str = "batch_id",
                    order_col: str = "_order") -> DataFrame:
    """Net effect of applying ``batches`` in order, each replacing the periods it holds.

    Returns only the new content of the touched periods (the rows to write
    into those partitions); untouched periods keep their stored rows.
    """
    period = list(period)
    winners = winning_batches(batches, period, batch_col, order_col)
    rows = null_safe_join(batches, winners.withColumnRenamed(batch_col, "_winner"), period, "inner")
    return rows.filter(F.col(batch_col) == F.col("_winner")).drop("_winner", batch_col, order_col)


def upsert_keys(target: DataFrame, batches: DataFrame, keys: Sequence[str], values: Sequence[str],
                batch_col: str = "batch_id", order_col: str = "_order") -> DataFrame:
    """Net effect of merging ordered batches into ``target`` on ``keys``.

    Every target row whose key appears in some batch takes ``values`` from the
    latest batch holding that key; keys no target row has are inserted once;
    nothing is deleted. Returns the full merged table (restrict ``target`` to
    the touched partitions to get only their new content).
    """
    keys, values = list(keys), list(values)
    latest = batches.groupBy(*keys).agg(F.max(F.struct(order_col, *values)).alias("_v"))
    latest = latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    # One join finds the matched, the untouched and the new keys, so the target is dealt once.
    new = latest.select(*[F.col(c).alias(f"_n_{c}") for c in keys + values], F.lit(True).alias("_new"))
    cond: Column | None = None
    for k in keys:
        c = target[k].eqNullSafe(new[f"_n_{k}"])
        cond = c if cond is None else cond & c
    joined = target.join(new, cond, "full")
    return joined.select(*[
        F.coalesce(c, f"_n_{c}").alias(c) if c in keys
        else F.when(F.col("_new"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in values
        else F.col(c) for c in target.columns])


def merge_counts(target_keys: DataFrame, batches: DataFrame, keys: Sequence[str], batch_col: str = "batch_id",
                 order_col: str = "_order", per: Sequence[str] = ()) -> DataFrame:
    """Inserted, updated and total rows per batch (and value of ``per``, some of the keys), each against the table as it stood before it.

    A key absent from the target is inserted by the first batch holding it and
    from then on matches exactly one row; a key present in the target matches
    all its stored rows for every batch. ``batches`` holds one row per
    (batch, key); ``target_keys`` one row per stored row.
    """
    keys = list(keys)
    stored = target_keys.groupBy(*keys).agg(F.count(F.lit(1)).alias("_stored"))
    per_key = batches.select(batch_col, order_col, *keys).distinct()
    with_stored = null_safe_join(per_key, stored, keys, "left").fillna(0, subset=["_stored"])
    # The first batch (in order) to hold a key absent from the target inserts it.
    first = per_key.groupBy(*keys).agg(F.min(F.struct(order_col, batch_col)).alias("_first"))
    first = first.select(*keys, F.col(f"_first.{batch_col}").alias("_first_batch"))
    marked = null_safe_join(with_stored, first, keys, "left")
    inserts = (F.col("_stored") == 0) & (F.col(batch_col) == F.col("_first_batch"))
    matched = F.when(F.col("_stored") > 0, F.col("_stored")).when(inserts, F.lit(0)).otherwise(F.lit(1))
    counts = marked.groupBy(*per, batch_col).agg(
        F.sum(F.when(inserts, 1).otherwise(0)).cast("long").alias("inserted"),
        F.sum(matched).cast("long").alias("updated"))
    return counts.withColumn("total", F.col("inserted") + F.col("updated"))
