"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np

from hitparade.llm.periodic_runs import find_runs, find_word_runs, summarize_runs

SCHEMA = "doc_id long, text string, runs string"


def plain_runs(words):
    """Every maximal run with its smallest period, found by trying all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            shorter = any(run[:-p] == run[p:] for p in range(1, period))
            if end > start and len(run) >= max(6, 4 * period) and not shorter:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    total = 0
    for _ in range(3000):
        words = []
        while len(words) < rng.randrange(80):
            words += [rng.randrange(3) for _ in range(rng.randrange(1, 12))] * rng.randrange(1, 8)
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = 9
        expected = plain_runs(words)
        assert find_word_runs(np.array(words, dtype=np.int64)) == expected
        total += len(expected)
    assert total > 1000


def test_collapsed_texts_and_odd_rows(spark):
    rows = [(1, "so la la la la la la end", "x"), (2, None, "x"), (3, "", "x"), (None, "a b c", "x"),
            (5, "a b " * 4, "x"), (5, "a b " * 4, "x"), (6, "la la la la la", "x"), (7, "é ü\n" * 30_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)  # with a column named like one of the result
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, [(1, 6, 1)], "so la end"), (2, [], ""), (3, [], ""), (None, [], "a b c"),
        (5, [(0, 8, 2)], "a b"), (5, [(0, 8, 2)], "a b"), (6, [], "la la la la la"), (7, [(0, 60_000, 2)], "é ü")], key=str)
    assert find_runs(docs.limit(0)).count() == 0


def test_summary_picks_the_longest_then_first_run(spark):
    text = "x x x x x x p q p q p q p q y y y y y y y y z"
    row = summarize_runs(find_runs(spark.createDataFrame([(1, text), (2, "z")], "doc_id long, text string")))
    got = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in row.collect()}
    assert got == {1: (3, 6, 8, 2, 4000), 2: (0, None, None, None, None)}
