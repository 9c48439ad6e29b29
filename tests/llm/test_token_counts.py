"""Token counts spliced from chunks against encoding each text whole."""

from __future__ import annotations

import os
import random

import pytest

from hitparade.llm.token_counts import CHUNK, TokenCounter, count_tokens


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("letters", ["a b", "ab  ", "ab\n é🤖", "the a▁ x", "0123 ", "日本 語a", "a"])
def test_small_chunks_give_the_same_count(model_path, letters):
    rng = random.Random(2)
    counter = TokenCounter(model_path, chunk=12, overlap=2)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(90))) for _ in range(300)]
    assert counter.count(texts) == [len(ids) for ids in counter.model.encode(texts)]


def test_long_and_odd_rows(spark, model_path):
    words = " ".join(str(i * i) for i in range(CHUNK // 2))
    rows = [(1, words, 7), (2, None, 7), (3, "", 7), (None, "one two", 7), (5, "one two", 7), (5, "one two", 7),
            (6, "a" * (3 * CHUNK), 7), (7, "<s> é", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")  # a column named like the result's
    encode = TokenCounter(model_path).model.encode
    expected = [(i, len((t or "").encode()), len(encode(t or "")), len(encode(t or "")) > 4096) for i, t, _ in rows]
    assert sorted(map(tuple, count_tokens(docs, model_path).collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(docs.limit(0), model_path).count() == 0
