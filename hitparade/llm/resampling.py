"""Choice of the documents that look most like a target collection, by importance resampling.

Texts are described by their runs of one to three words, hashed into buckets.
A bucket's gain is the logarithm of how much more frequent it is in the target than
in the corpus; a document's weight is the sum over its features. Adding
Gumbel noise that depends on the document's id and a seed, and taking the
highest scores, draws without replacement in proportion to the weights.

Corpora repeat many lines, so the corpus's features are counted by segments: texts are
cut at line feeds, every distinct line is counted once and multiplied by how often
it occurs, and the features that reach across a line feed are counted separately,
from the few words around it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import shingles
from hitparade.llm.corpus import read_table
from hitparade.llm.shingles import text_bytes, text_slices
from hitparade.operators.ranking import running_total
from hitparade.session import written
from hitparade.tasks import ship_by_value

#: Longest feature in words, and number of buckets.
LONGEST, BUCKETS = 3, 10_000


def _letters(keep: bytes) -> bytes:
    """A table for ``bytes.translate``: A-Z in lower case, digits, a-z, other than ASCII and ``keep`` stay, the rest is a space."""
    word = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)) + keep
    return bytes(c if c in word else 32 for c in bytes(range(256)).lower())


WORDS, WORDS_AND_LINES = _letters(b""), _letters(b"\n")


def _zero_bytes(longest: int) -> np.ndarray:
    """What up to ``longest`` zero bytes do to a CRC-32, for each of its four bytes: an array [length, byte, value]."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (step >> 1)
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(longest):
        tables.append(step[tables[-1] & 255] ^ (tables[-1] >> 8))
    return np.stack(tables)


_ZEROS = _zero_bytes(64)


def append_zeros(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The part of the CRC-32 of ``a + b`` that comes from ``a``, where b has ``length`` bytes; the rest is b's own."""
    crc, length = crc.copy(), length.copy()
    most = len(_ZEROS) - 1
    todo = np.arange(len(crc))
    while len(todo):
        n, c = np.minimum(length[todo], most), crc[todo]
        crc[todo] = _ZEROS[n, 0, c & 255] ^ _ZEROS[n, 1, c >> 8 & 255] ^ _ZEROS[n, 2, c >> 16 & 255] ^ _ZEROS[n, 3, c >> 24]
        length[todo] -= n
        todo = todo[length[todo] > 0]
    return crc


def hash_features(words: list[bytes]) -> Iterator[np.ndarray]:
    """For one word, two words and so on, the bucket of the feature that begins at each word."""
    own = np.fromiter(map(crc32, words), np.uint32, len(words))
    size = np.fromiter(map(len, words), np.int64, len(words))
    after_space = append_zeros(np.full(len(words), crc32(b" "), np.uint32), size) ^ own
    crc = own
    for n in range(1, LONGEST + 1):
        yield (crc % np.uint32(BUCKETS)).astype(np.int64)
        crc = append_zeros(crc[:-1], size[n:] + 1) ^ after_space[n:]


def border_words(line: bytes) -> list[bytes]:
    """The words of a line that features across its ends can hold: the first two and the last two."""
    words = line.split(None, 4)
    return words if len(words) <= 4 else words[:2] + line.rsplit(None, 2)[1:]


def _slices(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a column in groups of bounded size, each with the number of the first."""
    offsets = text_bytes(column)[1]
    for i, j in text_slices(offsets):
        yield i, [t or b"" for t in column.slice(i, j - i).cast(pa.binary()).to_pylist()]


def _as_rows(totals: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(totals)
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used].astype(np.int64))], names=["bucket", "n"])


def _within_lines(batches):
    totals = np.zeros(BUCKETS)
    for batch in batches:
        times = batch.column(1).to_numpy()
        for i, lines in _slices(batch.column(0)):
            split = [line.translate(WORDS).split() for line in lines]
            of = np.repeat(np.arange(len(split)), [len(w) for w in split])
            for n, buckets in enumerate(hash_features([w for ws in split for w in ws])):
                whole = of[:len(buckets)] == of[n:]
                totals += np.bincount(buckets[whole], times[i + of[:len(buckets)][whole]], BUCKETS)
    yield _as_rows(totals)


def _across_lines(batches):
    totals = np.zeros(BUCKETS)
    for batch in batches:
        for _, texts in _slices(batch.column(0)):
            lines = [(t, border_words(line)) for t, text in enumerate(texts)
                     for line in text.translate(WORDS_AND_LINES).split(b"\n")]
            sizes = [len(words) for _, words in lines]
            text_of, line_of = np.repeat([t for t, _ in lines], sizes), np.repeat(np.arange(len(lines)), sizes)
            for n, buckets in enumerate(hash_features([w for _, words in lines for w in words])):
                across = (text_of[:len(buckets)] == text_of[n:]) & (line_of[:len(buckets)] != line_of[n:])
                totals += np.bincount(buckets[across], minlength=BUCKETS)
    yield _as_rows(totals)


def _weighed(gains: np.ndarray):
    def run(batches):
        for batch in batches:
            words, features, weights = [], [], []
            for _, texts in _slices(batch.column(1)):
                split = [text.translate(WORDS).split() for text in texts]
                sizes = np.array([len(w) for w in split])
                of = np.repeat(np.arange(len(split)), sizes)
                weight = np.zeros(len(split))
                for n, buckets in enumerate(hash_features([w for ws in split for w in ws])):
                    whole = of[:len(buckets)] == of[n:]
                    weight += np.bincount(of[:len(buckets)][whole], gains[buckets[whole]], len(split))
                words.append(sizes)
                features.append(sum(np.maximum(sizes - n, 0) for n in range(LONGEST)))
                weights.append(weight)
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in (words, features, weights)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_words", "n_features", "weight"])
    return run


ship_by_value(shingles.__name__)
ship_by_value(__name__)


def feature_totals(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    text = texts.select(F.col(text_col).alias("text")).filter("text IS NOT NULL")
    lines = text.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    counts = lines.mapInArrow(_within_lines, "bucket long, n long").unionAll(
        text.mapInArrow(_across_lines, "bucket long, n long"))
    totals = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket at most
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """In thousandths, the logarithm of each bucket's smoothed share in the target over that in the corpus."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_features, weight, score, rank, n_words)`` for every row of ``docs``.

    Of the documents with at least ``least_words`` words, the ``percent`` in a hundred (rounded down) with the
    highest scores are drawn; ``rank`` numbers them from 1 and is null for all others. Ties go to the smaller
    id. A null or empty text has no features and weight 0. A null id draws its noise as an empty one and comes
    last in ties. Repeated rows are weighed, and can be drawn, each for itself. An empty target, or an
    empty corpus, is allowed. Further columns are left out; ``target`` needs only ``text_col``.
    """
    gains = bucket_gains(feature_totals(docs, text_col), feature_totals(target, text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    weighed = rows.mapInArrow(_weighed(gains), f"id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    scored = written(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
    drawable = F.col("n_words") >= least_words
    drawn = scored.filter(drawable).count() * percent // 100
    placed = running_total(scored, [drawable.desc(), F.desc("score"), F.asc_nulls_last("id")], F.lit(1), "before")
    rank = F.when(drawable & (F.col("before") < drawn), F.col("before") + 1)
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"), "n_words")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents, the twentieth most like the benchmark's items ranked."""
    return draw_like(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
