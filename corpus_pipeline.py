"""From raw documents to token files: the steps that prepare a training corpus, in order.

``STAGES`` names each step and its function of ``(spark, docs, tables_folder)``. Every step reads
what the one before it kept and returns documents with the same columns, but for the last, which
returns what it wrote to the token files. :func:`run` applies them all to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.llm import language_id
from bizhours.llm.decontaminate import find_leaks
from bizhours.llm.jobs import write_and_read_ids
from bizhours.llm.shingle_join import one_of_each_group, similar_documents
from bizhours.llm.source_mix import mixed_documents
from bizhours.llm.tables import sent, stored
from bizhours.sources.tables import read_table

LEAST_SCORE = 0.5  # of a language, for a document to stay


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are clearly in one of the languages that the labels name.

    Texts without letters and texts of no certain language go. Where no document has a label,
    there is nothing to judge by and all stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    judged = language_id.predict(docs.select(F.struct("*").alias("document"), "text"), model)
    return judged.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return one_of_each_group(docs, similar_documents(docs, words=5, percent=80))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table.

    Texts are told apart by their hashes, so rows without an id or with a shared one are judged too.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_leaks(texts, read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(sent(stored(leaks, "leaks")), F.xxhash64("text") == F.col("leaked"), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources to their target shares uses them."""
    return mixed_documents(docs, weights=(3, 1, 2), total=1.5, repeat=2)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files, which keep the order of the mix.

    ``docs`` is read from Parquet files: the mix is in the order of their part numbers, and of the
    rows in each.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    return write_and_read_ids(spark, docs, F.shiftleft(F.coalesce(part, F.lit(0)), 40) + F.col("_metadata.row_index"))


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("token ids", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder, each written before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
