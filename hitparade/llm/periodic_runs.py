"""Stretches of text that repeat the same words over and over, found by seeds and extension.

A run is a stretch of consecutive words with a smallest period of q words, at
least ``LEAST_WORDS`` long and ``LEAST_REPEATS`` times its period, that no
neighbouring word extends. Loops of generated text and scraped tables are such
runs.

Periods are searched in ranges from m to 2m. Every run of such a period holds
seeds: two occurrences of the same 3m words, one period apart. Since 3m words are
longer than the period, no occurrence of them lies between the two, so only
neighbouring occurrences are looked at and their number never exceeds the number
of words. A seed is extended both ways along its lag for as long as words
agree. For every lag the end of the last extension is kept, and seeds before it are
passed over. Sequences of 3m words are numbered from those half as long, and only
those that recur are carried on to the next range of periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm import shingles
from hitparade.llm.shingles import find_words, hash_words, text_bytes, text_slices
from hitparade.tasks import ship_by_value

LEAST_WORDS, LEAST_REPEATS = 6, 4


def recurring(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``names`` occur more than once, and small numbers in their place."""
    _, small, counts = np.unique(names, return_inverse=True, return_counts=True)
    return counts[small] > 1, small


def seeds(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(position, lag)`` of words that recur at the next occurrence of the sequence they begin."""
    names = recurring(words)[1]
    pairs = recurring(names[:-1] * len(words) + names[1:])[1]
    again, names = recurring(pairs[:-1] * len(words) + names[2:])
    at = np.flatnonzero(again)
    names = names[again]
    shortest = 1
    while len(at):
        order = np.argsort(names, kind="stable")
        first, second = at[order[:-1]], at[order[1:]]
        lag = second - first
        fits = (names[order[:-1]] == names[order[1:]]) & (lag >= shortest) & (lag < 2 * shortest)
        by_place = np.argsort(first[fits])
        yield from zip(first[fits][by_place].tolist(), lag[fits][by_place].tolist())
        half = np.full(len(words) + 3 * shortest, -1)
        half[at] = names
        rest = half[at + 3 * shortest]
        at, names, rest = at[rest >= 0], names[rest >= 0], rest[rest >= 0]
        again, names = recurring(names * len(words) + rest)
        at, names = at[again], names[again]
        shortest *= 2


def find_word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in an array of word numbers, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    runs = []
    covered: dict[int, int] = {}
    word = words.tolist()
    for at, lag in seeds(words):
        if at < covered.get(lag, 0):
            continue
        start, end = at, at
        while start > 0 and word[start - 1] == word[start - 1 + lag]:
            start -= 1
        while end + lag < len(word) and word[end] == word[end + lag]:
            end += 1
        covered[lag] = end
        length = end - start + lag
        if length >= max(LEAST_WORDS, LEAST_REPEATS * lag):
            runs.append((start, length, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _runs(batches):
    for batch in batches:
        runs, kept_texts = [], []
        data, offsets = text_bytes(batch.column(1))
        for i, j in text_slices(offsets):
            starts, ends, firsts = find_words(data, offsets[i:j + 1])
            hashes = hash_words(data, starts, ends)
            for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
                found = find_word_runs(hashes[a:b])
                covers = np.zeros(b - a + 1, dtype=np.int64)
                for start, length, period in found:
                    covers[start + period] += 1
                    covers[start + length] -= 1
                kept = np.flatnonzero(np.cumsum(covers[:-1]) == 0) + a
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                kept_texts.append(b" ".join([data[s:e].tobytes() for s, e in zip(starts[kept], ends[kept])]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(runs, RUNS), pa.array(kept_texts, pa.binary()).cast(pa.string())],
            names=["id", "runs", "collapsed"])


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
ship_by_value(shingles.__name__)
ship_by_value(__name__)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists ``(start, length, period)`` in words, by start, then period. ``collapsed`` holds the
    words joined by single spaces, without those that a run contains after its first period. A null or empty
    text has no runs and an empty collapsed text. Repeated rows and null ids are searched like any other;
    further columns are left out. Texts are searched whole, each for itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _runs, f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string",
    ).withColumnRenamed("id", id_col)


def longest_run(runs: Column) -> Column:
    """The longest of ``runs``; of equal ones that with the smallest start, then period. Null without runs."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    return F.when(F.size(runs) > 0, F.struct(
        (-best["col2"]).alias("start"), best["length"].alias("length"), (-best["col3"]).alias("period")))


def summarize_runs(found: DataFrame) -> DataFrame:
    """The result of :func:`find_runs` as numbers and digests: how many runs, the longest one, SHA-256 of all."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest_run(F.col("runs"))).withColumns({
        "n_runs": F.size("runs").cast("long"),
        "start": F.col("longest.start"), "length": F.col("longest.length"), "period": F.col("longest.period"),
        "exponent_milli": F.expr("1000 * longest.length div longest.period"),
        "runs_sha256": F.sha2(F.array_join(lines, "").cast("binary"), 256),
        "collapsed_sha256": F.sha2(F.col("collapsed").cast("binary"), 256),
    }).drop("runs", "collapsed", "longest")
