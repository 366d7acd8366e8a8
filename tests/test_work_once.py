"""Costly steps that several results need are planned once."""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.functions import analyzers as A
from docsift.operators.scoring import score_single_query

MARK = "~seen~"


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _marked(value):
    return A.icu(F.concat(value, F.lit(MARK)))


def _titles(spark):
    rows = [("i", "article", "1", "The Café the"), ("i", "article", "2", ""), ("i", "article", "3", None)]
    return spark.createDataFrame(rows, "index_name string, doc_type string, doc_id string, title string").repartition(2)


def test_a_search_analyzes_once_for_statistics_and_once_for_matches(spark):
    hits = score_single_query(_titles(spark), F.col("title"), _marked, ["the"])
    assert _plan(hits).count(MARK) == 2
