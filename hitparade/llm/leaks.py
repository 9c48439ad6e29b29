"""Benchmark items that stand in documents, word for word or with some words changed.

Edit distance has no cheap index, so words are embedded first: a random walk
reads a passage and steps on or waits at each word by a coin that depends on
the step and the word. Two passages a few edits apart soon walk in step again,
so their walks agree in most places. Keys made of a few random places of
several walks then collide for close passages (bit sampling), while unrelated
ones almost never collide. Every item-sized window of every document that holds
enough of the items' word pairs to be close to one is looked up; each collision
is settled by the exact edit distance.

The items are the query set: they go to every task in blocks of bounded size,
and documents are only scanned, never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import shingles
from hitparade.llm.corpus import read_table
from hitparade.llm.shingles import find_words, hash_words, mix, text_bytes, text_slices
from hitparade.tasks import ship_by_value

#: Edited words (replaced, inserted, left out) allowed, as a share of the item's words.
EDITS = 0.2
#: Walks, keys taken from each walk, and places in a key. Items with the most edits allowed are found
#: with probability 0.98; with half of them, almost always.
WALKS, KEYS, PLACES = 8, 4, 3
#: Items of one block, each cut into task memory; a larger benchmark takes several scans.
BLOCK_ITEMS = 20_000
_END = np.uint64(0x5DEECE66D)


def walk_keys(words: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Keys of the windows of ``length`` words from ``starts``, cut off at ``stops``: one column for each key."""
    draws = np.random.default_rng(length)
    steps = 2 * length
    coins = draws.integers(0, 2**63, (WALKS, steps), dtype=np.uint64)
    places = np.sort(draws.integers(0, steps * 3 // 4 + 1, (WALKS, KEYS, PLACES)), axis=2)  # before walks reach the end
    ends = np.minimum(starts + length, stops)[:, None]
    at = np.repeat(starts[:, None], WALKS, axis=1)
    keys = np.zeros((len(starts), WALKS, KEYS), dtype=np.uint64)
    for step in range(int(places.max()) + 1):
        word = np.where(at < ends, words[np.minimum(at, len(words) - 1)], _END)
        for w, k in np.argwhere((places == step).any(axis=2)):
            keys[:, w, k] = mix(keys[:, w, k] * np.uint64(31) + word[:, w] + np.uint64(w * KEYS + k))
        at += (mix(word ^ coins[:, step]) & np.uint64(1)).astype(np.int64)
    return keys.reshape(len(starts), WALKS * KEYS)


def least_edits(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``words``, and where that part ends.

    Columns of the edit-distance table are kept as the bits of two integers.
    """
    n = len(item)
    full, top = (1 << n) - 1, 1 << (n - 1)
    where: dict[int, int] = {}
    for i, x in enumerate(item.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    up, down, edits, best = full, 0, n, (n, 0)
    for j, x in enumerate(words.tolist()):
        same = where.get(x, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal
        if edits < best[0]:
            best = edits, j + 1
    return best


def _word_pairs(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each two neighbouring words of a text, and the number of the first of them."""
    inner = np.ones(len(words), dtype=bool)
    inner[firsts[1:][np.diff(firsts) > 0] - 1] = False
    at = np.flatnonzero(inner)
    return mix(words[at] * np.uint64(3) + words[at + 1]) if len(at) else words[:0], at


class ItemIndex:
    """The items of one block: their words, grouped by length, with the keys of each group."""

    def __init__(self, ids: list, texts: list):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        starts, ends, firsts = find_words(data, offsets)
        words = hash_words(data, starts, ends)
        self.ids = ids
        self.items = np.split(words, firsts[1:-1])
        self.pairs = np.unique(_word_pairs(words, firsts)[0])
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.pairs >> np.uint64(44)).astype(np.int64)] = True
        lengths = np.diff(firsts)
        self.groups = []
        shortest = 0
        for n in np.unique(lengths[lengths > 0]).tolist():
            if shortest and n <= 1.1 * shortest:
                continue
            shortest = n
            own = np.flatnonzero((lengths >= n) & (lengths <= 1.1 * n))
            keys = walk_keys(words, firsts[own], firsts[own + 1], n)
            order = np.argsort(keys, axis=0)
            # An edit touches two pairs of neighbouring words at most; the others stand in both texts.
            least = max(0, n - 1 - 2 * int(EDITS * lengths[own].max()))
            self.groups.append((n, least, own[order], np.take_along_axis(keys, order, axis=0)))

    def _known_pairs(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Numbers of the words that start a pair of words of some item."""
        pairs, at = _word_pairs(words, firsts)
        hit = np.flatnonzero(self.maybe[(pairs >> np.uint64(44)).astype(np.int64)])
        return at[hit[np.isin(pairs[hit], self.pairs)]]

    def search(self, words: np.ndarray, firsts: np.ndarray):
        """``(text, item, edits, first word, end)`` of every item found in the texts."""
        if not len(words) or not self.groups:
            return
        known = self._known_pairs(words, firsts)
        least = min(x[1] for x in self.groups)
        if least:  # most texts hold too few known pairs near each other for any item
            begin = known[:max(0, len(known) - least + 1)]
            near = np.flatnonzero(known[least - 1:] - begin < max(x[0] for x in self.groups))
            texts = np.unique(np.searchsorted(firsts, known[near], side="right") - 1)
        else:
            texts = np.arange(len(firsts) - 1)
        if not len(texts):
            return
        lengths = np.diff(firsts)[texts]
        begins = np.append(0, np.cumsum(lengths))
        moved = np.repeat(firsts[texts] - begins[:-1], lengths) + np.arange(begins[-1])
        held = np.zeros(len(words), dtype=bool)
        held[known] = True
        for item, edits, start, end in self._search_few(words[moved], begins, held[moved]):
            text = int(np.searchsorted(begins, start, side="right")) - 1
            yield int(texts[text]), item, edits, start - int(begins[text]), end - int(begins[text])

    def _search_few(self, words: np.ndarray, firsts: np.ndarray, known: np.ndarray):
        before = np.append(0, np.cumsum(known))
        stops = np.repeat(firsts[1:], np.diff(firsts))
        for n, least, items, keys in self.groups:
            first = np.arange(len(words))
            first = first[before[np.minimum(first + n - 1, stops)] - before[first] >= least]
            if not len(first):
                continue
            own = walk_keys(words, first, stops[first], n)
            pairs = set()
            for k in range(own.shape[1]):
                lo, hi = (np.searchsorted(keys[:, k], own[:, k], side=s) for s in ("left", "right"))
                hit = np.flatnonzero(hi > lo)
                while len(hit):
                    pairs.update(zip(items[lo[hit], k].tolist(), first[hit].tolist()))
                    lo = lo + 1
                    hit = hit[hi[hit] > lo[hit]]
            yield from self._settle(sorted(pairs), words, firsts)

    def _settle(self, pairs, words, firsts):
        last, reach = None, -1
        for item, start in pairs:
            wanted = self.items[item]
            allowed = int(EDITS * len(wanted))
            if item == last and start <= reach:
                continue  # inside the part just compared
            text = int(np.searchsorted(firsts, start, side="right")) - 1
            first, stop = int(firsts[text]), int(firsts[text + 1])
            lo = max(first, start - allowed)
            edits, end = least_edits(wanted, words[lo:min(stop, start + len(wanted) + 2 * allowed)])
            last, reach = item, start + allowed
            if edits <= allowed:
                yield item, edits, max(first, lo + end - len(wanted)), lo + end


def _searched(index):
    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found: dict[tuple[int, int], tuple[int, int, int]] = {}
            for i, j in text_slices(offsets):
                starts, ends, firsts = find_words(data, offsets[i:j + 1])
                for text, item, *rest in index.value.search(hash_words(data, starts, ends), firsts):
                    key = i + text, item
                    found[key] = min(found.get(key, tuple(rest)), tuple(rest))
            rows = [(row, index.value.ids[item], *rest) for (row, item), rest in found.items()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                names=["id", "item_id", "edits", "first_word", "end_word"])
    return run


ship_by_value(shingles.__name__)
ship_by_value(__name__)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, item_id, edits, first_word, end_word)`` for every item found in a row of ``docs``.

    ``items`` has ``item_id`` (a whole number) and ``text``. The closest place in the text is given, by
    word numbers. Items and documents without words (null included) match nothing, rows with a null id
    are searched like any other, and repeated rows each give their own results.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item_id long, edits long, first_word long, end_word long"
    out = None
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([r[0] for r in block], [r[1] for r in block]))
        found = rows.mapInArrow(_searched(index), schema)
        out = found if out is None else out.unionByName(found)
    return out.withColumnRenamed("id", id_col)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in every stored document."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
