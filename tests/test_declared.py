"""Jobs that follow the declared mapping."""

import json
import os

import pytest
from pyspark.sql import Row

from docsift import KEY
from docsift.functions import analyzers as A
from docsift.operators.declared import search_text_fields, text_fields
from docsift.plans import search

DOCS = "index_name string, doc_type string, doc_id string, title string, replies array<struct<text:string>>"


def spec(spec_id, path, **declared):
    return Row(**{"spec_id": spec_id, "index_name": "i", "doc_type": "t", "field_path": path, "field_type": "text",
                  "index_mode": None, "index_analyzer": None, "search_analyzer": None} | declared)


def test_a_changed_declaration_changes_the_hits(spark):
    docs = spark.createDataFrame([
        ("i", "t", "1", "Café x1", [("nothing",), (None,), None, ("café café",)]), ("i", "t", "2", "cafe", None),
        ("i", "t", "3", None, []), ("j", "t", "4", "café", None)], DOCS)

    def hits(*specs, q="CAFÉ"):
        found = search_text_fields({"t": docs}, text_fields(specs, A.AnalysisRules()), q).collect()
        return sorted((r.doc_id, r.field) for r in found if r.score > 0)

    assert hits(spec(1, "title")) == [("1", "title")]
    assert hits(spec(1, "title", index_analyzer="en_index_standard")) == [("1", "title"), ("2", "title")]
    assert hits(spec(1, "title", index_analyzer="simple"), q="X") == [("1", "title")]
    assert hits(spec(1, "title", index_analyzer="simple", search_analyzer="standard"), q="x1") == []
    assert hits(spec(2, "title", index_mode="no"), spec(3, "title")) == []
    assert hits(spec(1, "title", field_type="keyword"), spec(2, "replies.text"), spec(3, "absent")) == [("1", "replies.text")]


def test_site_search_scores_like_the_searches_of_one_field(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    found = {(*r[:3], r.field): r.score for r in search.site_search(spark, data_dir).collect()}
    titles = search.multilingual_search(spark, data_dir, search.SITE_QUERY).select(*KEY, "score").collect()
    assert titles and {k[:3]: s for k, s in found.items() if k[3] == "title"} == {tuple(r[:3]): pytest.approx(r.score) for r in titles}
    assert {k[3] for k in found} >= {"title", "body", "text"}
