"""Search calls on a few documents, with results worked out by hand."""

import pytest

from docsift.operators.calls import SearchCall, SortBy, answer, answer_all

ARTICLES = "index_name string, doc_type string, doc_id string, title string, body string, views int, tags array<string>, " \
           "replies array<struct<votes:double>>"
ROWS = [
    ("en", "article", "1", "red red fox", "the end", 5, ["b", "c"], [(1.0,), (9.0,)]),
    ("en", "article", "2", "red hen", "a fox", None, ["a"], [(4.0,), None]),
    ("en", "article", "3", "blue", None, 7, None, []),
    ("fr", "article", "1", "red", "fox fox", 5, [], None),
    ("fr", "article", "4", None, "", 1, ["a", None], [(None,)]),
]


@pytest.fixture(scope="module")
def tables(spark):
    comments = spark.createDataFrame([("en", "comment", "9", "red!", 3), ("fr", "comment", "8", None, None)],
                                     "index_name string, doc_type string, doc_id string, text string, votes int")
    return {"article": spark.createDataFrame(ROWS, ARTICLES), "comment": comments}


def ids(tables, **call):
    return [(r.index_name, r.doc_id) for r in answer(tables, SearchCall("x", **call)).orderBy("rank").collect()]


def test_all_documents_by_key(tables):
    assert ids(tables) == [("en", "1"), ("en", "2"), ("en", "3"), ("en", "9"), ("fr", "1"), ("fr", "4"), ("fr", "8")]


def test_filter_counts_null_as_false(tables):
    assert ids(tables, where="NOT views = 5") == [("en", "3"), ("fr", "4")]
    assert ids(tables, types=("comment",), where="votes < 5") == [("en", "9")]


def test_missing_values_come_last_in_both_directions(tables):
    by = lambda *sorts: ids(tables, types=("article",), sorts=sorts)
    assert by(SortBy("replies.votes", mode="max")) == [("en", "2"), ("en", "1"), ("en", "3"), ("fr", "1"), ("fr", "4")]
    assert by(SortBy("replies.votes", True, "max")) == [("en", "1"), ("en", "2"), ("en", "3"), ("fr", "1"), ("fr", "4")]
    assert by(SortBy("views", True), SortBy("tags", mode="min")) == [("en", "3"), ("en", "1"), ("fr", "1"), ("fr", "4"), ("en", "2")]
    with pytest.raises(ValueError, match="no numbers"):
        by(SortBy("tags", mode="sum"))


def test_scores_ignore_the_filter_and_take_the_best_field(tables):
    score = lambda **call: {(r.index_name, r.doc_id): r.score for r in answer(tables, SearchCall("x", **call)).collect()}
    every = score(query="Red fox", types=("article",), fields=("title", "body"))
    assert set(every) == {("en", "1"), ("en", "2"), ("fr", "1")}
    assert score(query="Red fox", types=("article",), fields=("title", "body"), where="views = 5") == {
        k: every[k] for k in [("en", "1"), ("fr", "1")]}
    assert every["en", "2"] == max(score(query="Red fox", types=("article",), fields=(f,))["en", "2"] for f in ("title", "body"))


def test_pages_and_calls_from_json(tables):
    calls = [{"name": "p", "indexes": ["en"], "types": ["article"], "sorts": ["doc_id"], "start": 1, "size": 1},
             {"name": "q", "types": ["article"], "sorts": [{"field": "views", "descending": True}], "start": 99},
             {"name": "none", "types": ["page"], "indexes": None}]
    rows = answer_all(tables, map(SearchCall.from_json, calls)).collect()
    assert [tuple(r) for r in rows] == [("p", 2, "en", "article", "2", None, 3)]
    assert answer_all(tables, []).collect() == []
    for wrong in ({"start": -1}, {"sorts": [{"field": "views", "mode": "median"}]}):
        with pytest.raises(ValueError):
            SearchCall.from_json({"name": "w"} | wrong)
