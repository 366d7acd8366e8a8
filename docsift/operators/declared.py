"""Search that follows the declared mapping: which fields are searched, and how each is analyzed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift import KEY
from docsift.functions import analyzers as A
from docsift.operators.scoring import query_terms, score_single_query


@dataclass(frozen=True)
class TextField:
    """An analyzed field and the indexes that analyze it and its queries in the same way."""

    doc_type: str
    path: str
    indexes: tuple[str, ...]
    index_analyzer: A.Analyzer
    search_analyzer: A.Analyzer


def text_fields(specs: Iterable[Row], analysis: A.AnalysisRules) -> list[TextField]:
    """The analyzed text fields of a mapping. Where a path is declared repeatedly, the first declaration counts; a field
    without an index analyzer takes the standard one, a query that of the index."""
    first: dict[tuple, Row] = {}
    for row in sorted(specs, key=lambda r: r["spec_id"]):
        first.setdefault((row["index_name"], row["doc_type"], row["field_path"]), row)
    groups: dict[tuple, list[str]] = {}
    for (index, doc_type, path), row in first.items():
        if row["field_type"] == "text" and row["index_mode"] in (None, "analyzed"):
            names = row["index_analyzer"], row["search_analyzer"] or row["index_analyzer"]
            groups.setdefault((doc_type, path, *map(analysis.resolve, names)), []).append(index)
    return [TextField(doc_type, path, tuple(sorted(indexes)), *analyzers)
            for (doc_type, path, *analyzers), indexes in groups.items()]


def _all_values(analyzer: A.Analyzer) -> Callable[[Column], Column]:
    """The tokens of all values of an array, as one text."""
    return lambda values: F.flatten(F.transform(F.filter(values, lambda v: v.isNotNull()), analyzer))


def search_text_fields(tables: Mapping[str, DataFrame], fields: Iterable[TextField], q: str) -> DataFrame:
    """(key..., field, score) for every document of ``tables`` (by type) and field that holds a term of q.

    Statistics are per index, type and field. A declared field that the documents lack matches nothing. Values of nested
    documents count together, as one text.
    """
    found = next(iter(tables.values())).select(*KEY, F.lit("").alias("field"), F.lit(0.0).alias("score")).where(F.lit(False))
    for field in fields:
        docs = tables.get(field.doc_type)
        if docs is None or field.path.split(".")[0] not in docs.columns:
            continue
        docs = docs.where(F.col("index_name").isin(list(field.indexes))).select(*KEY, F.col(field.path).alias("value"))
        several = isinstance(docs.schema["value"].dataType, T.ArrayType)
        analyzer = _all_values(field.index_analyzer) if several else field.index_analyzer
        terms = query_terms(docs.sparkSession, q, field.search_analyzer)
        hits = score_single_query(docs, F.col("value"), analyzer, terms, group_cols=("index_name", "doc_type"), analyze_once=True)
        found = found.unionByName(hits.withColumn("field", F.lit(field.path)))
    return found
