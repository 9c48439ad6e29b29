"""Importance resampling against plain counting of every feature."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from hitparade.llm.resampling import draw_like, feature_totals


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(run.encode()) % 10_000 for run in runs)


def plain_draw(rows, target, percent):
    features = [plain_features(text) for _, text in rows]
    corpus = sum((f for _, f in features), Counter())
    wanted = sum((plain_features(text)[1] for text in target), Counter())
    scale = (corpus.total() + 10_000) / (wanted.total() + 10_000)
    out = []
    for (i, _), (n, found) in zip(rows, features):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) / (corpus[b] + 1) * scale)) * k for b, k in found.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([i, found.total(), weight, score, None, n])
    best = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(best[:percent * len(best) // 100], 1):
        row[4] = place
    return sorted(map(tuple, out))


def made_up_texts(n, rng):
    """Invented texts with repeated and empty lines, signs, long words and letters beyond ASCII."""
    vocabulary = ["Song", "chart", "été", "노래", "a-b", "x" * 150, "!!", "9", "week", ""]
    lines = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(9))) for _ in range(40)]
    return ["\n".join(rng.choice(lines) for _ in range(rng.randrange(12))) for _ in range(n)]


def test_draw_equals_plain_counting(spark):
    rng = random.Random(4)
    rows, target = list(enumerate(made_up_texts(300, rng))), made_up_texts(30, rng)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, rank int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = draw_like(docs, wanted, percent=30)
    assert sorted(map(tuple, drawn.collect())) == plain_draw(rows, target, 30)


def test_odd_rows(spark):
    text = "one two three four five " * 5
    rows = [(1, None), (2, ""), (3, text), (3, text), (None, text), (4, "... \n\n --")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = draw_like(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3]
    assert all(r.weight == 0 and r["rank"] is None for r in drawn if r.doc_id in (1, 2, 4))
    assert draw_like(docs.limit(0), docs).count() == 0


def test_lines_and_borders_add_up_to_whole_texts(spark):
    texts = ["a\nb c\n\nd e f g h i\nj", "\n\n", "a b\na b\na b", None]
    totals = feature_totals(spark.createDataFrame([(t,) for t in texts], "text string"))
    expected = sum((plain_features(t)[1] for t in texts), Counter())
    assert {b: n for b, n in enumerate(totals.tolist()) if n} == dict(expected)
