"""From raw documents to training tokens: clean, deduplicate, decontaminate, mask, encode.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the stage
before it kept. ``run`` writes every stage's result to the shared work folder,
so a lost executor never costs more than the stage it was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm.corpus import read_table
from hitparade.llm.leaks import find_leaks
from hitparade.llm.line_rules import clean_lines
from hitparade.llm.near_copies import near_copy_classes
from hitparade.llm.personal_data import find_personal_data, masked
from hitparade.llm.subwords import encode_texts, token_digests
from hitparade.session import written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the present text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_clean_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rejects noisy, short and repetitive documents; removes failing lines from the others."""
    return _documents(clean_lines(docs).filter("kept").withColumn("text", F.col("clean_text")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near-copies; repeated rows of it become one."""
    classes = near_copy_classes(docs.select("doc_id", "text"))
    first = classes.filter("doc_id <=> class_id").select("doc_id").distinct()
    return _documents(docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, word for word or nearly so."""
    leaks = written(find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return _documents(docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data and credentials by the name of their kind."""
    return _documents(find_personal_data(docs).withColumn("text", masked(F.col("text"), F.col("all_spans"))))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of every document, with digests of them and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(docs, path)
    return token_digests(encoded.withColumn("ids", F.col("tokens")))


STAGES = [
    ("quality rules", keep_clean_text),
    ("near-copies", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("subword tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
