"""Ready-to-run corpus jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables (``documents``, ``pages``,
``benchmark``, each named ``<table>.parquet``) and returns its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.llm import language_id
from bizhours.llm.decontaminate import find_leaks
from bizhours.llm.exact_dedup import exact_duplicates
from bizhours.llm.line_dedup import drop_repeated_blocks
from bizhours.llm.near_copies import near_copies
from bizhours.llm.passages import shared_passages
from bizhours.llm.shingle_join import similar_documents
from bizhours.llm.source_mix import words_taken
from bizhours.llm.token_alignment import align_tokenizers
from bizhours.llm.token_ids import read_token_ids, write_token_ids
from bizhours.llm.url_rules import judge_urls
from bizhours.sinks.storage import fresh_dir
from bizhours.sources.tables import read_table

#: Host, path and verdict of the address rules that pages are judged by.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict of every page's address."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by nine tenths."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by four fifths, and the one that stays."""
    return near_copies(read_table(spark, data_dir, "documents"), words=4, percent=80)


def write_and_read_ids(spark: SparkSession, docs: DataFrame, order: Column | None = None) -> DataFrame:
    """Write ``docs`` to new token files; place, length and checksum of each, read back from them.

    Documents come in ascending ``order``, by default that of their ids.
    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = fresh_dir(spark, "token-ids")
    write_token_ids(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=2, order=order)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in token files."""
    return write_and_read_ids(spark, read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece model cover each document.

    The files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    bytes_path, pieces_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, data_dir, "documents"), bytes_path, pieces_path)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a label."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources to their targets takes from each document."""
    return words_taken(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), total=1.5, repeat=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, word for word or reworded."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier document has, up to two changed lines in a row within."""
    return drop_repeated_blocks(read_table(spark, data_dir, "documents"), gap=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well, small changes allowed."""
    return shared_passages(read_table(spark, data_dir, "documents"))
