"""Near-copy classes against comparing all pairs, in a family of texts that are alike but mostly no copies."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from hitparade.llm.near_copies import HELD, may_be_similar, near_copy_classes, sketch


def edited(words, share, rng):
    """``words`` with a share of them replaced by made-up ones."""
    return [f"w{rng.randrange(10**9)}" if rng.random() < share else word for word in words]


def shingle_set(words):
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def similarity(x, y):
    return len(x & y) / len(x | y)


def family(n, length, rng):
    """Copies of one made-up text, edited each for itself so that they are about 0.7 similar, some with a close copy."""
    template = [f"t{i}" for i in range(length)]
    texts = [edited(template, 0.02, rng) for _ in range(n)]
    return texts + [edited(text, 0.012, rng) for text in texts[::5]]


def test_no_similar_pair_is_passed_over():
    rng = random.Random(1)
    for length in (60, 300, 3000):
        texts = family(100, length, rng)
        sketches = sketch(pa.array([" ".join(t) for t in texts]))
        promising = may_be_similar(sketches, sketches)
        pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
        sets = [shingle_set(t) for t in texts]
        near = [similarity(sets[i], sets[j]) for i, j in pairs]
        assert all(promising[i, j] for (i, j), s in zip(pairs, near) if s >= 0.8)
        if length < HELD:
            assert not any(promising[i, j] for (i, j), s in zip(pairs, near) if s < 0.8)
        unlike = [promising[i, j] for (i, j), s in zip(pairs, near) if s < 0.7]
        assert np.mean(unlike) < 0.25


def test_classes_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = family(250, 150, rng)
    parent = list(range(len(texts)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [shingle_set(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if similarity(sets[i], sets[j]) >= 0.8:
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    expected = {i: find(i) for i in range(len(texts))}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()}
    agreeing = sum(found[i] == expected[i] for i in expected)
    assert len(set(expected.values())) > 50 and agreeing >= 0.99 * len(texts)
