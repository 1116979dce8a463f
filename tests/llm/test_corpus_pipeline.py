"""The whole pipeline, stage by stage, over stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bizhours.llm.tables import stored
from bizhours.sources.tables import read_table


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_stage_keeps_the_columns_and_the_clean_documents(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = read_table(spark, tables, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, tables), "stage")
        assert result.columns == docs.columns, name
        docs = result
        sizes.append(docs.count())
    assert sizes[1] > 0.9 * sizes[0]
    assert 0.8 * sizes[1] < sizes[2] < sizes[1]
    assert 0.9 * sizes[2] < sizes[3] < sizes[2]
    assert sizes[4] > sizes[3]  # documents repeat up to twice
    _, last = corpus_pipeline.STAGES[-1]
    assert last(spark, docs, tables).count() == sizes[4]


def test_documents_without_an_id_are_searched_for_benchmark_items(spark, sf001):
    docs, items = read_table(spark, sf001, "documents"), read_table(spark, sf001, "benchmark")
    item = items.where("text is not null").orderBy("item_id").first().text
    with_item = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit(f"Before it. {item} After it."))
    left = corpus_pipeline.without_benchmark(spark, docs.where("doc_id is not null").unionByName(with_item), sf001)
    assert left.columns == docs.columns
    assert left.where("doc_id is null").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_stages_take_an_empty_table(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
