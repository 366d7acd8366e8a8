"""Inner hits within inner hits."""

from docsift.operators.inner_hits import InnerHits, attach


def plain(value):
    return {k: plain(v) for k, v in value.asDict().items()} if hasattr(value, "asDict") else \
        [plain(v) for v in value] if isinstance(value, list) else value


def test_children_with_their_parent_and_nested_documents(spark):
    articles = spark.createDataFrame([
        ("i", "a", "t", [(1.0, "x", [(5,), (7,), None]), None, (None, "y", []), (3.0, "z", None)]), ("i", "b", None, None),
        ("j", "a", "u", [])],
        "index_name string, doc_id string, title string, replies array<struct<votes:double,text:string,notes:array<struct<n:int>>>>")
    comments = spark.createDataFrame([("i", str(n), "a", v) for n, v in enumerate([4, None, 9, 4])] + [("i", "9", None, 1), ("j", "8", "b", 1)],
                                     "index_name string, doc_id string, parent_id string, votes int")
    tables = {"parent": articles, "children": comments}
    notes = InnerHits("notes", "notes", ("n",), by="n", size=1)
    replies = InnerHits("best", "replies", ("text",), by="votes", size=2, inner=(notes,))
    children = InnerHits("comments", "children", ("votes",), by="votes", inner=(InnerHits("up", "parent", ("title",), inner=(replies,)),))
    found = {(r.index_name, r.doc_id): plain(r.comments) for r in attach(articles, children, tables).collect()}
    nothing = {"total": 0, "hits": []}
    assert found["i", "b"] == found["j", "a"] == nothing
    best = {"total": 3, "hits": [{"position": 3, "text": "z", "notes": nothing},
                                 {"position": 0, "text": "x", "notes": {"total": 2, "hits": [{"position": 1, "n": 7}]}}]}
    up = {"total": 1, "hits": [{"doc_id": "a", "title": "t", "best": best}]}
    assert found["i", "a"] == {"total": 4, "hits": [{"doc_id": d, "votes": v, "up": up} for d, v in (("2", 9), ("0", 4), ("3", 4))]}
    orphan = attach(comments.where("doc_id = '8'"), InnerHits("up", "parent"), tables).first()
    assert plain(orphan.up) == nothing
