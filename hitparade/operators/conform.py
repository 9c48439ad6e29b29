"""Validation of parsed rows against the chart tables' declared types, NOT NULL rules, widths and key.

Every row gets a ``reason`` (the first failing check) or NULL when it is valid:

1. ``missing_key``: ``basedt`` or ``music_rank`` is NULL, or ``country_code`` is NULL for the market source;
2. ``bad_rank``: the rank text, trimmed of white space, is not all ASCII digits (or does not fit an int);
3. ``bad_date``: ``basedt`` is neither a valid ``yyyyMMdd`` nor a valid ``yyyy-MM-dd`` date
   (the latter is rewritten as ``yyyyMMdd``);
4. ``too_long``: a text is wider than its column;
5. ``duplicate_key``: another row of the same batch that passed 1-4 has the same
   (``basedt``, ``country_code``, ``music_rank``).

Names are never trimmed or altered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.dates import format_key, parse_basedt, parse_iso_date
from hitparade.schemas import MARKET_SOURCE, MAX_LENGTHS

KEY = ["basedt", "country_code", "music_rank"]
CONFORMED_COLUMNS = ["batch_id", "source", "country_code", "basedt", "music_id", "music_name", "music_rank",
                     "artist_name", "staged_at", "valid", "reason"]


def _width_check(source: Column, column: str) -> Column:
    """True when ``column`` is wider than the declared width for the row's source."""
    widths = {s: w.get(column) for s, w in MAX_LENGTHS.items() if w.get(column)}
    if not widths:
        return F.lit(False)
    limit = None
    for s, w in widths.items():
        limit = (F.when(source == s, F.lit(w)) if limit is None else limit.when(source == s, F.lit(w)))
    default = max(widths.values()) if column == "country_code" else 100
    limit = limit.otherwise(F.lit(default))
    return F.coalesce(F.length(column) > limit, F.lit(False))


def wider_than_table(source: Column) -> Column:
    """Whether some text of the row is wider than its column in the source's table."""
    return (_width_check(source, "music_id") | _width_check(source, "country_code")
            | _width_check(source, "music_name") | _width_check(source, "artist_name"))


def conform_rows(staged: DataFrame) -> DataFrame:
    """One conformed row per distinct staged row, with ``valid`` and ``reason``."""
    rows = staged.distinct()
    rank_text = F.regexp_replace(F.col("music_rank"), r"(?U)^\s+|\s+$", "")
    rank_value = F.when(rank_text.rlike(r"^[0-9]+$"), rank_text.try_cast("int"))
    key_date = parse_basedt("basedt")
    iso_date = parse_iso_date("basedt")
    good_date = F.coalesce(key_date, iso_date)
    source = F.col("source")
    reason = (F.when(F.col("basedt").isNull() | F.col("music_rank").isNull()
                     | ((source == MARKET_SOURCE) & F.col("country_code").isNull()), F.lit("missing_key"))
              .when(rank_value.isNull(), F.lit("bad_rank"))
              .when(good_date.isNull(), F.lit("bad_date"))
              .when(wider_than_table(source), F.lit("too_long")))
    checked = rows.select(
        "batch_id", "source", "country_code",
        F.when(good_date.isNotNull(), format_key(good_date)).otherwise(F.col("basedt")).alias("basedt"),
        "music_id", "music_name", rank_value.alias("music_rank"), "artist_name", "staged_at",
        reason.alias("reason"))
    # Key repeats among rows that passed the row-level checks, per batch. The
    # window holds one batch's rows of one key, which a batch bounds.
    passed = F.col("reason").isNull()
    w = Window.partitionBy("batch_id", *KEY)
    repeats = F.sum(F.when(passed, 1).otherwise(0)).over(w)
    out = checked.withColumn("reason", F.when(passed & (repeats > 1), F.lit("duplicate_key")).otherwise(F.col("reason")))
    return out.withColumn("valid", F.col("reason").isNull()).select(*CONFORMED_COLUMNS)
