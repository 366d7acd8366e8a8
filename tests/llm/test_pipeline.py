"""The stages from documents to token files."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docsift.llm import jobs
from docsift.llm.decontamination import normal

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    docs = jobs.table(spark, data, "documents")
    columns, last = docs.columns, docs.count()
    items = [normal(r.text) for r in jobs.table(spark, data, "benchmark").collect() if r.text]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, data), "stage")
        assert docs.columns == columns
        if name == "near duplicates":
            groups = jobs.near_duplicates(docs).where("doc_id IS NOT NULL")
            assert groups.where("doc_id != component_id").count() == 0
        if name == "benchmark decontamination":
            texts = [normal(r.text) for r in docs.select("text").collect()]
            assert not any(item in text for item in items for text in texts)
            assert len(texts) > last / 2
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data)
    assert tokens.count() == docs.count()
    assert tokens.agg(F.sum("n_tokens")).first()[0] == tokens.agg(F.max(F.col("start") + F.col("n_tokens"))).first()[0]


def test_stages_on_nothing(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = jobs.table(spark, data, "documents").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data).count() == 0
