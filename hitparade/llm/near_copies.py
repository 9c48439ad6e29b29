"""Near-copies of documents by weighted min-hashing with exponential arrivals.

A document is the bag of its five-word shingles. Every distinct shingle sends a
Poisson process of arrivals, at a rate equal to how often the document holds
it; each arrival falls on one of the signature's slots, and a slot keeps the
shingle that arrived first. Two documents agree on a slot with the probability
Jaccard similarity of their bags. A shingle stops as soon as its next arrival
comes later than the latest first arrival, so long documents cost little more
than one arrival for each shingle. Where shingles repeat, the document is signed
a second time with each of them once: copies are judged by their shingle sets,
and a line repeated many times must not hide one.

Slots are cut into bands. Documents agreeing on a whole band share a bucket.
Members of a bucket are first compared with a few heads of it, which joins
most copies at a cost that grows with the members. Members still in different
classes are then compared with each other, block by block, by sketches of their
shingle sets. A sketch holds the whole set of a text of ordinary length and an
even sample of a longer one's, so hardly a pair below the threshold passes. A
link counts once the exact Jaccard similarity of the shingle sets reaches the
threshold. Documents linked through others form one class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import shingles
from hitparade.llm.corpus import read_table
from hitparade.llm.shingles import find_words, hash_shingles, hash_words, mix, text_bytes, text_slices
from hitparade.operators.graph import connected_components
from hitparade.session import written
from hitparade.tasks import ship_by_value

SIMILARITY = 0.8
#: 24 bands of 5 slots: a pair at similarity 0.8 shares a band with probability 0.9999, one at 0.3 with 0.06.
BANDS, ROWS = 24, 5
#: Members of a bucket whose sketches are compared with those of as many others at a time.
BLOCK = 64
#: Shingles have codes below ``CODES``. A sketch holds at most ``HELD`` of them; where it is a sample, a pair's
#: sketches may agree by so many standard deviations less than the threshold.
CODES, HELD, DEVIATIONS = 2**32, 512, 5
#: Pairs whose signatures agree on fewer slots are not compared in full. At similarity 0.8 the agreeing share
#: has a standard deviation of 0.037, so this is five of them below.
LEAST_AGREEMENT = 0.62


def first_arrivals(element: np.ndarray, weight: np.ndarray, text: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """The signature of each text: per slot the element that arrives first (0 for a text without elements)."""
    u = np.uint64
    time = np.full(n_texts * slots, np.inf)
    winner = np.zeros(n_texts * slots, dtype=np.uint64)
    clock, step = np.zeros(len(element)), 1
    while len(element):
        draw = mix(element + u(step * 0x9E3779B97F4A7C15 % 2**64))
        clock = clock - np.log1p(-(draw >> u(11)).astype(np.float64) * 2.0**-53) / weight
        slot = ((mix(draw) >> u(32)) * u(slots) >> u(32)).astype(np.int64)
        key = text * slots + slot
        np.minimum.at(time, key, clock)
        won = time[key] == clock
        winner[key[won]] = element[won]
        latest = time.reshape(n_texts, slots).max(axis=1)
        go_on = clock < latest[text]
        element, weight, text, clock = element[go_on], weight[go_on], text[go_on], clock[go_on]
        step += 1
    return winner.reshape(n_texts, slots)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One number for each band of every signature."""
    slots = signatures.reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), slots.shape[:2])
    for r in range(ROWS):
        key = mix(key + slots[:, :, r])
    return key


def _sign(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Per text a number for each band (null for a text without words) and the low byte of every slot of its shingle set.

    Texts with repeated shingles have the bands of both signatures, of the set and of the bag.
    """
    data, offsets = text_bytes(texts)
    keys, counts, low = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
    for i, j in text_slices(offsets):
        starts, ends, firsts = find_words(data, offsets[i:j + 1])
        shingle, text = hash_shingles(hash_words(data, starts, ends), firsts)
        order = np.lexsort((shingle, text))
        shingle, text = shingle[order], text[order]
        new = np.ones(len(shingle), dtype=bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        weight = np.diff(np.append(at, len(shingle))).astype(np.float64)
        shingle, text = shingle[at], text[at]
        sets = first_arrivals(shingle, np.ones(len(at)), text, j - i, BANDS * ROWS)
        repeating = np.unique(text[weight > 1])
        own = np.isin(text, repeating)
        bags = first_arrivals(shingle[own], weight[own], np.searchsorted(repeating, text[own]), len(repeating), BANDS * ROWS)
        worded = np.flatnonzero(np.diff(firsts))
        order = np.argsort(np.append(worded, repeating), kind="stable")
        keys.append(_band_keys(np.concatenate([sets[worded], bags]))[order].reshape(-1))
        counts.append(BANDS * np.bincount(np.append(worded, repeating), minlength=j - i))
        low.append(sets.astype(np.uint8).reshape(-1))
    count = np.concatenate(counts)
    ends = np.append(0, np.cumsum(count)).astype(np.int32)
    bands = pa.ListArray.from_arrays(pa.array(ends, mask=np.append(count == 0, False)), pa.array(np.concatenate(keys).view(np.int64)))
    slots = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BANDS * ROWS), len(texts), [None, pa.py_buffer(np.concatenate(low))])
    return bands, slots.cast(pa.binary())


def _signatures(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), *_sign(batch.column(1))], names=["digest", "bands", "slots"])


def _promising(batches):
    """Pairs whose signatures agree often enough to be worth an exact comparison."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for k in (2, 3))
        yield batch.select([0, 1]).filter(pa.array((a == b).mean(axis=1) >= LEAST_AGREEMENT))


def sketch(texts: pa.Array) -> list[tuple[int, np.ndarray]]:
    """For each text a limit and the ordered codes of its shingles below that limit.

    The limit is halved until no more than ``HELD`` codes are left, so most texts keep them all.
    """
    data, offsets = text_bytes(texts)
    rows = []
    for i, j in text_slices(offsets):
        starts, ends, firsts = find_words(data, offsets[i:j + 1])
        shingle, text = hash_shingles(hash_words(data, starts, ends), firsts)
        code = (shingle >> np.uint64(32)).astype(np.int64)
        for codes in np.split(code, np.searchsorted(text, np.arange(1, j - i))):
            codes, limit = np.unique(codes), CODES
            while len(codes) > HELD:
                limit //= 2
                codes = codes[:np.searchsorted(codes, limit)]
            rows.append((limit, codes.astype(np.uint32)))
    return rows


def _sketches(batches):
    for batch in batches:
        rows = sketch(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([limit for limit, _ in rows], pa.int64()),
             pa.array([codes.tobytes() for _, codes in rows], pa.binary())], names=["node", "limit", "codes"])


def may_be_similar(x: list[tuple[int, np.ndarray]], y: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each sketch of ``x`` and each of ``y``, whether the similarity of their texts can reach the threshold.

    Below the lower of two limits both sketches hold all codes of their texts. That is an even sample of
    both shingle sets, and the sets themselves if neither limit was ever halved.
    """
    codes = [held for _, held in x + y]
    row = np.repeat(np.arange(len(codes)), [len(held) for held in codes])
    code, column, times = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    limits, n = np.array([limit for limit, _ in x + y]), len(x)
    common = np.minimum(limits[:n, None], limits[n:])
    possible = np.zeros(common.shape, dtype=bool)
    for limit in np.unique(common):
        sizes = np.bincount(row[code[column] < limit], minlength=len(codes))
        shared = (code < limit) & (times > 1)
        cell = shared[column]
        holds = np.zeros((len(codes), np.count_nonzero(shared)), dtype=np.float32)
        holds[row[cell], (np.cumsum(shared) - 1)[column[cell]]] = 1
        both = (holds[:n] @ holds[n:].T).astype(np.int64)
        either = sizes[:n, None] + sizes[n:] - both
        deviation = np.sqrt(SIMILARITY * (1 - SIMILARITY) * (1 - limit / CODES) / np.maximum(either, 1))
        possible |= (common == limit) & (both >= (SIMILARITY - DEVIATIONS * deviation) * either)
    return possible


def _promising_apart(batches):
    """Pairs of different classes, one of each of two blocks, that are worth an exact comparison."""
    for batch in batches:
        found = [np.zeros((0, 2), np.int64)]
        for row in range(batch.num_rows):
            x, y = (batch.column(k)[row].values for k in (0, 1))
            apart = x.field("class").to_numpy()[:, None] != y.field("class").to_numpy()
            if apart.any():
                i, j = np.nonzero(apart & may_be_similar(_held_sketches(x), _held_sketches(y)))
                a, b = x.field("node").to_numpy()[i], y.field("node").to_numpy()[j]
                found.append(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])


def _held_sketches(held: pa.StructArray) -> list[tuple[int, np.ndarray]]:
    return [(limit, np.frombuffer(codes, np.uint32))
            for limit, codes in zip(held.field("limit").to_pylist(), held.field("codes").to_pylist())]


def _shingle_sets(nodes: np.ndarray, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Shingle sets of the texts, one for each run of rows with the same node, and the set of each row."""
    new = np.append(True, nodes[1:] != nodes[:-1])
    data, offsets = text_bytes(texts.filter(pa.array(new)))
    sets: list[np.ndarray] = []
    for i, j in text_slices(offsets):
        starts, ends, firsts = find_words(data, offsets[i:j + 1])
        shingle, text = hash_shingles(hash_words(data, starts, ends), firsts)
        sets += [np.unique(x) for x in np.split(shingle, np.searchsorted(text, np.arange(1, j - i)))]
    return sets, np.cumsum(new) - 1


def _verified(batches):
    """Pairs whose shingle sets reach the threshold."""
    for batch in batches:
        if not batch.num_rows:
            continue
        (x, at_x), (y, at_y) = (_shingle_sets(batch.column(k).to_numpy(), batch.column(k + 2)) for k in (0, 1))
        kept = np.zeros(batch.num_rows, dtype=bool)
        for i, (a, b) in enumerate(zip(at_x, at_y)):
            n, small = len(x[a]) + len(y[b]), min(len(x[a]), len(y[b]))
            if small >= SIMILARITY * (n - small):
                merged = np.sort(np.concatenate([x[a], y[b]]), kind="stable")
                both = np.count_nonzero(merged[1:] == merged[:-1])
                kept[i] = both >= SIMILARITY * (n - both)
        yield batch.select([0, 1]).filter(pa.array(kept))


ship_by_value(shingles.__name__)
ship_by_value(__name__)


def _digest(text) -> F.Column:
    return F.unhex(F.md5(text))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(src, dst)`` that are similar enough. A text that many pairs share is joined last,
    so it is not copied into a shuffle."""
    a, b = (texts.select(F.col("node").alias(side), F.col("slots").alias(side + "_slots")) for side in ("src", "dst"))
    pairs = pairs.join(a, "src").join(b, "dst").select("src", "dst", "src_slots", "dst_slots").mapInArrow(
        _promising, "src long, dst long")
    return _similar(pairs, texts)


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose shingle sets reach the threshold."""
    src = texts.select(F.col("node").alias("src"), F.col("text").alias("src_text"))
    dst = texts.select(F.col("node").alias("dst"), F.col("text").alias("dst_text"))
    full = pairs.join(src, "src").join(dst, "dst").select("src", "dst", "src_text", "dst_text")
    return written(full.mapInArrow(_verified, "src long, dst long"), "copy-links")


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, class_id, class_size, text_id)`` for every row of ``docs``.

    ``class_id`` is the smallest id in the row's class of near-copies, ``class_size`` the rows of the
    class, and ``text_id`` the smallest id holding exactly this text. A text without words (null
    included) is a class with its exact copies only. Rows with equal texts are always in one class;
    a null id takes part like any other but never names a class unless all ids of it are null.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    distinct = written(rows.groupBy(_digest(F.col("text")).alias("digest")).agg(
        F.min("id").alias("text_id"), F.count(F.lit(1)).alias("copies")).withColumn(
        "node", F.monotonically_increasing_id()), "distinct-texts")
    bands = written(rows.select(_digest(F.col("text")).alias("digest"), "text").mapInArrow(
        _signatures, "digest binary, bands array<long>, slots binary").filter("bands is not null"), "signatures")
    slots = bands.select("digest", F.explode("bands").alias("key")).distinct().join(
        distinct.select("digest", "node"), "digest").select("key", "node")
    shared = slots.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = written(slots.join(shared, "key"), "buckets")

    central = members.groupBy("node").agg(F.sum("n").alias("weight"))
    pairs = _head_pairs(members.join(central, "node"))
    wanted = members.select("node").distinct().join(distinct.select("node", "digest", "text_id"), "node").join(
        bands.select("digest", "slots").dropDuplicates(["digest"]), "digest")
    texts = written(rows.withColumn("digest", _digest(F.col("text"))).join(
        wanted.withColumnRenamed("text_id", "id"), ["digest", "id"]).dropDuplicates(["node"]).select("node", "slots", "text"),
        "candidate-texts")
    links = _links(pairs, texts)
    classes = _classes(links)
    # A member may resemble others of its bucket but not the head.
    apart = _still_apart(members.select("key", "node"), classes)
    rest = _similar(_pairs_apart(apart, texts), texts)
    if not rest.isEmpty():
        classes = _classes(links.unionByName(rest))

    named = distinct.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    sizes = named.groupBy("class").agg(F.min("text_id").alias("class_id"), F.sum("copies").alias("class_size"))
    named = named.join(sizes, "class").select("digest", "text_id", "class_id", "class_size")
    return rows.select("id", _digest(F.col("text")).alias("digest")).join(named, "digest").select(
        F.col("id").alias(id_col), "class_id", "class_size", "text_id")


def _classes(links: DataFrame) -> DataFrame:
    """``(node, class)`` of every linked text."""
    ends = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    return written(connected_components(ends, links, "node").withColumnRenamed("component", "class"), "classes")


def _still_apart(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``(key, node, class, n)`` for the ``n`` members of every bucket that holds several classes."""
    members = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    several = members.groupBy("key").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.count(F.lit(1)).alias("n")).filter("low < high")
    return members.join(several.select("key", "n"), "key")


def _pairs_apart(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs ``(src, dst)`` of a bucket's members in different classes whose sketches agree often enough.

    Members go in blocks, so only promising pairs become rows.
    """
    members = written(members, "members-apart")
    sketches = texts.join(members.select("node").distinct(), "node", "left_semi").select("node", "text").mapInArrow(
        _sketches, "node long, limit long, codes binary")
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK)).alias("block")
    blocks = written(members.join(sketches, "node").groupBy("key", block).agg(
        F.collect_list(F.struct("node", "class", "limit", "codes")).alias("held")), "bucket-blocks")
    others = blocks.select("key", F.col("block").alias("other"), F.col("held").alias("others"))
    return written(blocks.join(others, "key").filter("block <= other").select("held", "others").mapInArrow(
        _promising_apart, "src long, dst long").distinct(), "pairs-apart")


def _head_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's head, the member with the greatest ``weight``."""
    heads = members.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("head"))
    return members.join(heads, "key").filter(F.col("node") != F.col("head.node")).select(
        F.col("node").alias("src"), F.col("head.node").alias("dst")).distinct()


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every stored document."""
    return near_copy_classes(read_table(spark, data_dir, "documents"))
