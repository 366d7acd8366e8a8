"""A plain-Python, one-action-at-a-time application of bulk actions.

It is the brute-force statement of the bulk rules that the Spark jobs are
tested against: it walks the actions of each key in seq order and keeps the
document as a dict.
"""

from __future__ import annotations

import copy

SCRIPTS = ("views_incr", "tags_clear", "rating_reset")
DOC_FIELDS = ("title", "body", "lang", "tags", "channel", "views", "rating", "scores", "published_at", "meta")
ALL_FIELDS = ("title", "body", "lang", "tags", "channel", "views", "rating", "scores", "published_at",
              "replies", "meta", "suggest", "extra")
META_LEAVES = ("source", "editor", "word_count")


def _blank(v):
    return v is None or v == ""


def reason(a):
    if _blank(a["index_name"]):
        return "missing_index"
    if _blank(a["doc_type"]):
        return "missing_type"
    if _blank(a["doc_id"]):
        return "missing_id"
    if a["op"] == "index" and a["doc"] is None:
        return "empty_body"
    if a["op"] == "update" and a["doc"] is None and a["script"] is None:
        return "empty_body"
    if a["op"] == "update" and a["script"] is not None and a["script"] not in SCRIPTS:
        return "unknown_script"
    return None


def _whole(src):
    doc = {f: copy.deepcopy(src.get(f)) for f in DOC_FIELDS}
    for f in ("replies", "suggest", "extra"):
        doc[f] = None
    return doc


def _patch(doc, a):
    src = a["doc"] or {}
    for path in a["set_fields"] or []:
        if path == "meta":
            doc["meta"] = copy.deepcopy(src.get("meta"))
        elif path.startswith("meta."):
            leaf = path.split(".", 1)[1]
            meta = dict(doc["meta"]) if doc["meta"] is not None else {k: None for k in META_LEAVES}
            meta[leaf] = (src.get("meta") or {}).get(leaf)
            doc["meta"] = meta
        elif path in DOC_FIELDS:
            doc[path] = copy.deepcopy(src.get(path))
    return doc


def _script(doc, name):
    if name == "views_incr":
        doc["views"] = (doc["views"] or 0) + 1
    elif name == "tags_clear":
        doc["tags"] = []
    elif name == "rating_reset":
        doc["rating"] = None
    return doc
