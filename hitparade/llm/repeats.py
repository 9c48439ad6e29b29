"""Exact removal of long byte strings that occur more than once in the corpus.

A suffix array of every byte position is out of reach at corpus size, so no
suffixes are sorted. Strings are compared by hashes of their bytes, and only
around anchors, the positions whose q-gram hash is the lowest among all q-grams
of some 400-byte string. Equal strings have equal anchors, so every repeated
string shows up as anchors with equal q-grams.

Anchors are first put into buckets by their q-gram. Each anchor stands for the
range of 400-byte strings that it is the anchor of. Ranges of a bucket are told
apart by one hash of all bytes that their strings cover. Sums over a text's
prefixes give such hashes for any length, where refining buckets offset by
offset would take a shuffle each time. Ranges that agree are repeated as a
whole. Ranges that differ from others of their bucket are cut into parts, which get
buckets by the bytes that all their strings share, down to single strings. Ranges alone in their bucket
leave at once, so every round handles only the ends of repeated passages.

Buckets are only counted, never gathered, so a string that a third of all
documents hold costs no more than any other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import shingles
from hitparade.llm.corpus import read_table
from hitparade.llm.shingles import mix, powers, text_bytes
from hitparade.session import written
from hitparade.tasks import ship_by_value

#: Bytes of a string that counts as repeated, and of the q-grams of the first buckets. Longer q-grams give
#: more anchors, but keep lines that many documents share from filling buckets when nothing longer repeats.
LENGTH, GRAM = 400, 120
#: Strings in a part of a range, from round to round; each number divides the one before it.
PARTS = (40, 8, 1)
_U = np.uint64
_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95
_UP, _DOWN = (powers(b, 1 << 18) for b in (_BASE, pow(_BASE, -1, 2**64)))


class RangeHashes:
    """64-bit hashes of any ranges of a byte string, from sums over its prefixes.

    Each byte stands for a random number, so unequal ranges get equal hashes only by a chance of about 2**-60.
    """

    def __init__(self, data: np.ndarray):
        n = len(data)
        up, self.down = (_UP, _DOWN) if n < len(_UP) else (powers(_BASE, n + 1), powers(pow(_BASE, -1, 2**64), n + 1))
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start])


def _window_lowest(x: np.ndarray, width: int) -> np.ndarray:
    """Position of the lowest value of each window of ``width`` values, by the upper 32 bits; the first of equals."""
    low = _U(0xFFFFFFFF)
    best, reach = (x & ~low) | np.arange(len(x), dtype=np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[step:], best[:-step])
        reach += step
    return (best & low).astype(np.int64)


def anchor_ranges(hashes: RangeHashes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text of ``size`` bytes, with the first and last start of the strings each stands for."""
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    grams = np.arange(size - GRAM + 1)
    anchor = _window_lowest(hashes.of(grams, grams + GRAM), LENGTH - GRAM + 1)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return anchor[first], first, np.append(first[1:], len(anchor)) - 1


def _anchors(batches):
    """For each anchor of every text its range, its bucket (the q-gram) and the hash of all bytes its strings cover."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        found = []
        for row in np.flatnonzero(np.diff(offsets) >= LENGTH).tolist():
            text = data[offsets[row]:offsets[row + 1]]
            hashes = RangeHashes(text)
            anchor, first, last = anchor_ranges(hashes, len(text))
            whole = mix(hashes.of(first, last + LENGTH) + (anchor - first).astype(np.uint64))
            found.append((np.full(len(anchor), row), anchor, first, last, hashes.of(anchor, anchor + GRAM).view(np.int64),
                          whole.view(np.int64)))
        rows, *rest = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 6
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, rest)],
                                         names=["digest", "anchor", "first", "last", "bucket", "whole"])


def _parts(size: int, before: int):
    """Cuts the open parts of ranges into parts of at most ``size`` strings, each with its own hash.

    Parts lie on a grid counted from the anchor. Rows hold ``digest, anchor, first, last, bucket, n,
    bytes`` and ``open``: the numbers of the open parts on the grid of the round before.
    """
    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(6))
            anchor, first, last = (batch.column(k).to_numpy() for k in range(1, 4))
            found = []
            for row in range(batch.num_rows):
                hashes = RangeHashes(data[offsets[row]:offsets[row + 1]])
                start = np.arange(first[row], last[row] + 1)
                start = start[np.isin((anchor[row] - start) // before, batch.column(7)[row].values.to_numpy())]
                part = (anchor[row] - start) // size
                at = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                lo, hi, part = start[at], start[np.append(at[1:], len(start)) - 1], part[at]
                key = hashes.of(lo - first[row], hi + LENGTH - first[row]) + (anchor[row] - lo).astype(np.uint64)
                # All strings of a part hold its core; where the core is not repeated, neither is any of them.
                core = anchor[row] - part * size - first[row]
                group = mix(hashes.of(core, core - size + 1 + LENGTH) + part.astype(np.uint64))
                found.append((np.full(len(lo), row), lo, hi, group.view(np.int64), mix(key).view(np.int64), part))
            rows, *rest = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 6
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), *map(pa.array, rest[:4]),
                 batch.column(5).take(taken), pa.array(rest[4])],
                names=["digest", "anchor", "first", "last", "bucket", "whole", "n", "part"])
    return run


def _cut(batches):
    """The bytes that the strings of each range cover."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(6))
        first, last = batch.column(2).to_numpy(), batch.column(3).to_numpy()
        covered = [data[o + a:o + b + LENGTH].tobytes() for o, a, b in zip(offsets[:-1].tolist(), first.tolist(), last.tolist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(covered, pa.binary())],
                                         names=["digest", "anchor", "first", "last", "bucket", "n", "bytes"])


def _removed(batches):
    """Sizes and the digest of what is left of each text once the strings from the listed starts are removed."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        out = []
        for row, ranges in enumerate(batch.column(2).to_pylist()):
            text, n_removed, n_spans, kept, end = data[offsets[row]:offsets[row + 1]], 0, 0, hashlib.sha256(), 0
            for first, last in sorted((r["first"], r["last"] + LENGTH) for r in ranges or ()):
                if first > end or not n_spans:
                    kept.update(text[end:first])
                    n_spans += 1
                    end = first
                n_removed += max(0, last - end)
                end = max(end, last)
            kept.update(text[end:])
            out.append((len(text), n_removed, n_spans, kept.hexdigest()))
        n_bytes, n_removed, n_spans, digest = zip(*out) if out else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(digest, pa.string())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


ship_by_value(shingles.__name__)
ship_by_value(__name__)

RANGE = "digest long, anchor long, first long, last long, bucket long"


def _refined(ranges: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Splits ranges ``(digest, anchor, first, last, bucket, whole, n, ...)`` into repeated ones and open ones.

    Repeated ranges equal another range of their bucket throughout. A bucket is open if its ranges
    differ; one range for each different content goes on, with the number of its copies.
    """
    buckets = ranges.groupBy("bucket").agg(F.sum("n").alias("held"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    shared = written(ranges.join(buckets.filter("held > 1").selectExpr("bucket", "low < high as open"), "bucket"), name)
    rest = [c for c in ranges.columns if c not in ("bucket", "whole", "n")]
    contents = written(shared.filter("open").groupBy("bucket", "whole").agg(
        F.sum("n").alias("n"), F.min(F.struct(*rest)).alias("one")), name + "-contents")
    equal = shared.filter("open").join(contents.filter("n > 1").select("bucket", "whole"), ["bucket", "whole"])
    repeated = shared.filter("not open").select("digest", "first", "last").unionByName(equal.select("digest", "first", "last"))
    single = contents.filter("n = 1").select("bucket").distinct()  # else all strings are known to repeat
    return repeated, contents.join(single, "bucket").select("one.*", "bucket", "n")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_bytes, n_removed, n_spans, kept_sha256)`` for every row of ``docs``.

    A byte is removed if a string of 400 bytes covering it also starts anywhere else, in the same or
    another text; strings never cross texts. Repeated rows count as texts of their own, so a repeated
    long text is removed from all of them. Texts are told apart by a 64-bit hash. A null text is empty; texts under 400 bytes stay whole.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "digest", F.xxhash64("text"))
    anchors = written(rows.select("digest", "text").mapInArrow(_anchors, RANGE + ", whole long"), "anchors")
    repeated, open_ranges = _refined(anchors.withColumn("n", F.lit(1).cast("long")), "ranges")

    # Only ends of repeated passages are still open: carry their bytes instead of whole texts.
    texts = rows.select("digest", "text").join(
        open_ranges.groupBy("digest").agg(F.collect_list(F.struct("anchor", "first", "last", "bucket", "n")).alias("open")),
        "digest").dropDuplicates(["digest"])
    ends = written(texts.select("digest", F.explode("open").alias("x"), "text").select("digest", "x.*", "text").mapInArrow(
        _cut, RANGE + ", n long, bytes binary"), "range-bytes")
    wanted, before = ends.withColumn("open", F.array(F.lit(0).cast("long"))), LENGTH
    for size in PARTS:
        parts = wanted.mapInArrow(_parts(size, before), RANGE + ", whole long, n long, part long")
        found, open_parts = _refined(written(parts, f"cut-{size}"), f"parts-{size}")
        repeated = repeated.unionByName(found)
        wanted = ends.join(open_parts.groupBy("digest", "anchor").agg(F.collect_set("part").alias("open")),
                           ["digest", "anchor"]).select(*ends.columns, "open")
        before = size

    starts = repeated.distinct().groupBy("digest").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return rows.join(starts, "digest", "left").select("id", "text", "ranges").mapInArrow(
        _removed, schema).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings leaves of every stored document."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
