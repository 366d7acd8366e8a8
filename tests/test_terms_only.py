"""Comments without a stored source are found and ranked as stored ones are."""

import os

import pytest
from compare import spark_rows
from pyspark.sql import functions as F
from docsift.functions import analyzers as A
from docsift.operators.scoring import query_terms, score_single_query
from docsift.plans import terms_only
from docsift.sources import news

ACTION = "seq long, op string, index_name string, doc_type string, doc_id string, parent_id string, text string"


@pytest.mark.parametrize("q", ["La für for", "LA FUR  för", "", None])
def test_hits_equal_those_of_stored_comments(spark, data_root, tmp_path, q):
    data_dir = os.path.join(data_root, "odd")
    found = terms_only.search_without_source(spark, data_dir, q, str(tmp_path))
    docs = news.comments(spark, data_dir, "text")
    want = score_single_query(docs, F.col("text"), A.icu, query_terms(spark, q, A.icu)).withColumn("source", F.lit(None))
    assert spark_rows(found) == spark_rows(want)
    assert found.isEmpty() == (not q)
