"""Subword encoding of whole texts, with passages shared between documents encoded once.

Texts are cut at white space where the hash of the last bytes has a given
pattern, so equal passages are cut alike wherever they stand, and a task
encodes each distinct chunk once. Documents are first brought together by their
smallest chunk hash: copies and documents sharing passages meet in one task.
Spark splits partitions that grow too large, so a group of copies with a third
of all rows is spread over many tasks.

Tokens of neighbouring chunks are joined and every join is checked: the text
around it is encoded in one piece, and if its tokens differ from the joined
ones, the two chunks are merged and encoded anew, until all joins agree.
"""

from __future__ import annotations

import hashlib
import os
import sys
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import shingles
from hitparade.llm.corpus import read_table
from hitparade.llm.shingles import hash_words, text_bytes, text_slices
from hitparade.tasks import ship_by_value

#: Bytes before a white space that decide whether it is a cut, and one cut in so many white spaces.
WINDOW, SPARSE = 32, 256
#: Bytes on both sides of a cut that are encoded together to check the join.
JOIN = 24
#: A task drops what it has kept for reuse beyond so many bytes of chunks, or so many words.
KEPT_BYTES, KEPT_WORDS = 32_000_000, 500_000
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def cut_texts(texts: pa.Array) -> list[list[bytes]]:
    """The chunks of every text; a null or empty text has none."""
    data, offsets = text_bytes(texts)
    out: list[list[bytes]] = []
    for i, j in text_slices(offsets):
        lo, hi = int(offsets[i]), int(offsets[j])
        spaces = np.flatnonzero(_SPACE[data[lo:hi]]) + lo
        text = np.searchsorted(offsets[i:j + 1], spaces, side="right") - 1
        begin = np.maximum(spaces - WINDOW, offsets[i:j + 1][text])
        solid = begin < spaces
        spaces = spaces[solid]
        cuts = spaces[hash_words(data, begin[solid], spaces) % np.uint64(SPARSE) == 0]
        at = np.searchsorted(cuts, offsets[i:j + 1])
        for k in range(j - i):
            ends = [int(offsets[i + k]), *cuts[at[k]:at[k + 1]].tolist(), int(offsets[i + k + 1])]
            out.append([data[a:b].tobytes() for a, b in zip(ends, ends[1:]) if b > a])
    return out


def _sketches(batches):
    """Each row with its smallest chunk hash, by which documents sharing text meet."""
    for batch in batches:
        least = [min((int.from_bytes(hashlib.blake2b(c, digest_size=8).digest(), "little", signed=True)
                      for c in chunks), default=0) for chunks in cut_texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], names=["id", "text", "sketch"])


class ChunkEncoder:
    """Encodes texts chunk by chunk. Tokens are kept as bytes, four to a token, lowest first."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[bytes, bytes] = {}
        self.size = 0
        # Where white space gives no tokens, a chunk's tokens are those of its words.
        probes = [" ", "\n", "a b", " a", "a ", "a\tb", "1 2", "! ?"]
        self.by_word = all(x == b"".join(self.plain(p.split())) for p, x in zip(probes, self.plain(probes)))

    def plain(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text, encoded in one piece."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def learn(self, chunks: list[bytes]) -> None:
        """Encode the chunks not met before, each distinct one once."""
        new = [c for c in dict.fromkeys(chunks) if c not in self.chunks]
        if self.by_word:
            split = [c.split() for c in new]
            words = [w for w in dict.fromkeys(w for ws in split for w in ws) if w not in self.words]
            self.words.update(zip(words, self.plain([w.decode() for w in words])))
            known = self.words
            self.chunks.update((c, b"".join([known[w] for w in ws])) for c, ws in zip(new, split))
        else:
            self.chunks.update(zip(new, self.plain([c.decode() for c in new])))
        self.size += sum(map(len, new))

    def check(self, cut: list[list[bytes]]) -> set[tuple[bytes, bytes]]:
        """The joins, as the bytes left and right of the cut, at which tokens would differ from one encoding."""
        joins = list({(a[-JOIN:], b[:JOIN]) for chunks in cut for a, b in zip(chunks, chunks[1:])})
        sides = [(a.decode(errors="ignore"), b.decode(errors="ignore")) for a, b in joins]
        whole = self.plain([a + b for a, b in sides])
        parts = zip(self.plain([a for a, _ in sides]), self.plain([b for _, b in sides]))
        return {join for join, (a, b), x in zip(joins, parts, whole) if a + b != x}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The tokens of each text, equal to encoding it in one piece."""
        if self.size > KEPT_BYTES or len(self.words) > KEPT_WORDS:
            self.chunks, self.words, self.size = {}, {}, 0
        cut = cut_texts(texts)
        while wrong := self.check(cut):
            for i, chunks in enumerate(cut):
                merged = chunks[:1]
                for chunk in chunks[1:]:
                    if (merged[-1][-JOIN:], chunk[:JOIN]) in wrong:
                        merged[-1] += chunk
                    else:
                        merged.append(chunk)
                cut[i] = merged
        self.learn([c for chunks in cut for c in chunks])
        known = self.chunks
        return [b"".join([known[c] for c in chunks]) for chunks in cut]

    def decode(self, tokens: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(x, "<u4").tolist() for x in tokens], skip_special_tokens=False)


def _encoder(path: str) -> ChunkEncoder:
    """This process's encoder. Spark reuses Python processes, but each task gets this module's names anew, so
    the encoder is kept with the process's modules; loading it takes longer than a small task."""
    kept = sys.modules.setdefault("hitparade_encoders", ModuleType("hitparade_encoders"))
    if path not in vars(kept):
        vars(kept)[path] = ChunkEncoder(path)
    return vars(kept)[path]


def _encoded(path: str):
    def run(batches):
        encoder = _encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                tokens = encoder.encode(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(tokens, pa.binary()), pa.array(encoder.decode(tokens), pa.string())],
                    names=["id", "tokens", "decoded"])
    return run


ship_by_value(shingles.__name__)
ship_by_value(__name__)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, tokens, decoded)`` for every row of ``docs``.

    ``tokens`` holds the token numbers as little-endian unsigned 32-bit integers, equal to what the
    tokenizer gives for the whole text without added special tokens; ``decoded`` is the text it makes
    of them. A null or empty text has no tokens. Repeated rows and null ids are encoded like any other.
    ``tokenizer_path`` must be readable on every executor.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    near = rows.mapInArrow(_sketches, f"id {id_type}, text string, sketch long").hint("rebalance", "sketch")
    return near.select("id", "text").mapInArrow(
        _encoded(tokenizer_path), f"id {id_type}, tokens binary, decoded string").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every stored document's tokens and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(encode_texts(read_table(spark, data_dir, "documents"), path))


def token_digests(encoded: DataFrame) -> DataFrame:
    """``encoded`` with its tokens and decoded texts replaced by the number of tokens and SHA-256 digests."""
    return encoded.withColumns({
        "n_tokens": (F.octet_length("tokens") / 4).cast("long"), "ids_sha256": F.sha2("tokens", 256),
        "decoded_sha256": F.sha2(F.col("decoded").cast("binary"), 256)}).drop("tokens", "decoded")
