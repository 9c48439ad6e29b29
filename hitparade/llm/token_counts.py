"""Token counts of whole documents, however long, in bounded memory.

A tokenizer needs many times a text's size as working memory, so a huge
document is encoded in overlapping chunks. Byte-pair encoding joins two
neighbouring characters only if some token holds them side by side. Between
characters that no token holds so, nothing is ever joined, whatever stands
around them: tokens before and after such a place are those of the whole text.
Two chunks are spliced at such a place in their overlap at which a token begins
in both of them. Where an overlap has none, it is widened, and at last the chunk itself.
"""

from __future__ import annotations

import os
from bisect import bisect_left

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import shingles
from hitparade.llm.corpus import read_table
from hitparade.llm.shingles import text_bytes, text_slices
from hitparade.tasks import ship_by_value

#: Characters of a chunk, and at first of the overlap of two.
CHUNK, OVERLAP = 32_768, 128


class TokenCounter:
    """Counts tokens as the sentencepiece byte-pair model at ``path`` gives them for a whole text."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        self.joined: set[str] = set()

    def learn_joins(self) -> None:
        """Collect the pairs of characters that some token holds side by side."""
        model = self.model
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)):
                piece = model.id_to_piece(i)
                self.joined.update(map("".join, zip(piece, piece[1:])))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        counts = [0 if len(t) > self.chunk else len(ids) for t, ids in zip(
            texts, self.model.encode([t if len(t) <= self.chunk else "" for t in texts], num_threads=1))]
        return [self.count_long(t) if len(t) > self.chunk else n for t, n in zip(texts, counts)]

    def token_begins(self, text: str, begin: int, end: int) -> list[int]:
        """Where in ``text`` the tokens of its part from ``begin`` to ``end`` begin."""
        return [begin + a for a, _ in self.model.encode(text[begin:end], return_type="offset_mapping")["offsets"]]

    def common_cut(self, text: str, left: list[int], right: list[int], start: int) -> int | None:
        """The first place from ``start`` at which tokens of both chunks begin and no token can reach across."""
        for at in sorted(set(left[bisect_left(left, start):]).intersection(right)):
            if text[at - 1:at + 1].replace(" ", "▁") not in self.joined:
                return at
        return None

    def count_long(self, text: str) -> int:
        """The number of tokens of a text, encoded chunk by chunk."""
        if not self.joined:
            self.learn_joins()
        total, done = 0, 0  # tokens that begin before ``done`` are counted
        begin, size, overlap = 0, self.chunk, self.overlap
        tokens = self.token_begins(text, begin, begin + size)
        while begin + size < len(text):
            if overlap < size:
                after = begin + size - overlap
                following = self.token_begins(text, after, after + self.chunk + overlap)
                cut = self.common_cut(text, tokens, following, max(done, after + 1))
                if cut is None:
                    overlap *= 2
                    continue
                total += bisect_left(tokens, cut) - bisect_left(tokens, done)
                done, tokens, begin, size = cut, following, after, self.chunk + overlap
            else:  # no cut anywhere in the chunk: a longer one takes its place
                size *= 2
                tokens = self.token_begins(text, begin, begin + size)
            overlap = self.overlap
        return total + len(tokens) - bisect_left(tokens, done)


def _counted(path: str):
    def run(batches):
        counter = TokenCounter(path)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            counts: list[int] = []
            for i, j in text_slices(text_bytes(texts)[1]):
                counts += counter.count(texts.slice(i, j - i).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])
    return run


ship_by_value(shingles.__name__)
ship_by_value(__name__)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``n_tokens`` is what the sentencepiece byte-pair model gives for the whole text without begin and end
    tokens, ``n_bytes`` the text's length in UTF-8, and ``over_limit`` tells whether the text has more than
    ``limit`` tokens. A null or empty text has none. Repeated rows and null ids are counted like any other;
    further columns are left out. ``model_path`` must be readable on every executor.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(_counted(model_path), f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token counts of every stored document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
