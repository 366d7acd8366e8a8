"""Search calls as values: which documents, what query, which filter, what order and which page.

A call is plain data (see :meth:`SearchCall.from_json`), so a front end can send it as it is. :func:`answer` turns it into
one DataFrame plan; the filter and the unused columns reach the Parquet scan like those of any hand-written query.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift import KEY
from docsift.functions import analyzers as A
from docsift.operators.ranking import sort_value
from docsift.operators.scoring import query_terms, score_single_query

PAGE = "call string, rank int, index_name string, doc_type string, doc_id string, score double, total bigint"


@dataclass(frozen=True)
class SortBy:
    """A field to sort by. Dots lead into objects and nested documents, whose values are reduced by ``mode`` (avg, min,
    max or sum), as those of arrays are. Documents without a value come last in both directions."""

    field: str
    descending: bool = False
    mode: str = "avg"

    def __post_init__(self):
        if self.mode not in ("avg", "min", "max", "sum"):
            raise ValueError(f"unknown sort mode {self.mode!r}")

    def value(self, docs: DataFrame) -> Column:
        kind = docs.select(self.field).schema[0].dataType
        if not isinstance(kind, T.ArrayType):
            return F.col(self.field)
        if isinstance(kind.elementType, T.NumericType):
            return sort_value(F.col(self.field), self.mode)
        if self.mode not in ("min", "max"):
            raise ValueError(f"{self.field} holds no numbers: sort it by min or max")
        return (F.array_min if self.mode == "min" else F.array_max)(self.field)


@dataclass(frozen=True)
class SearchCall:
    """One search.

    ``indexes`` and ``types`` restrict the documents (None: all). ``query`` keeps documents that hold one of its words in
    one of ``fields`` and scores them by the best field; without it every document is a hit without a score. ``where`` is
    an SQL condition on the document's fields; it never changes scores, and a comparison with null is false. Without
    ``sorts`` the best score comes first. ``start`` hits are skipped and at most ``size`` returned.
    """

    name: str
    indexes: tuple[str, ...] | None = None
    types: tuple[str, ...] | None = None
    query: str | None = None
    fields: tuple[str, ...] = ("title",)
    where: str | None = None
    sorts: tuple[SortBy, ...] = ()
    start: int = 0
    size: int = 10

    def __post_init__(self):
        if self.start < 0 or self.size < 0:
            raise ValueError("a page starts at 0 or later and has no negative size")

    @classmethod
    def from_json(cls, call: Mapping) -> SearchCall:
        """A call from decoded JSON: keys as the fields above, sorts as objects or field names."""
        lists = {k: tuple(call[k]) for k in ("indexes", "types", "fields") if call.get(k) is not None}
        sorts = tuple(SortBy(s) if isinstance(s, str) else SortBy(**s) for s in call.get("sorts") or ())
        return cls(**{k: v for k, v in call.items() if v is not None} | lists | {"sorts": sorts})


def _documents(tables: Mapping[str, DataFrame], call: SearchCall) -> DataFrame | None:
    """The documents that the call names; a type without the field of another has null there."""
    docs = None
    for doc_type, table in tables.items():
        if call.types is None or doc_type in call.types:
            docs = table if docs is None else docs.unionByName(table, allowMissingColumns=True)
    if docs is not None and call.indexes is not None:
        docs = docs.where(F.col("index_name").isin(list(call.indexes)))
    return docs


def _scores(docs: DataFrame, call: SearchCall) -> DataFrame:
    terms = query_terms(docs.sparkSession, call.query, A.standard)
    per_field = [score_single_query(docs, F.col(field), A.standard, terms) for field in call.fields]
    best = per_field[0]
    for other in per_field[1:]:
        best = best.unionByName(other)
    return best if len(per_field) == 1 else best.groupBy(*KEY).agg(F.max("score").alias("score"))


def answer(tables: Mapping[str, DataFrame], call: SearchCall) -> DataFrame:
    """The hits on the call's page, with their rank among all hits (from 1) and the number of all hits.

    ``tables`` has the documents of each type. Ties go by document key. Spark keeps the best start + size rows of each
    task, so a page costs no full sort; to read everything, export instead of paging.
    """
    docs = _documents(tables, call)
    if docs is None:
        return next(iter(tables.values())).sparkSession.createDataFrame([], PAGE)
    scored = docs.withColumn("score", F.lit(None).cast("double")) if call.query is None else docs.join(_scores(docs, call), list(KEY))
    if call.where:
        scored = scored.where(F.coalesce(F.expr(call.where), F.lit(False)))
    hits = scored.select(*KEY, "score", *[s.value(docs).alias(f"sort{i}") for i, s in enumerate(call.sorts)])
    order = [F.desc_nulls_last(f"sort{i}") if s.descending else F.asc_nulls_last(f"sort{i}") for i, s in enumerate(call.sorts)]
    if not order and call.query is not None:
        order = [F.desc("score")]
    order += [F.asc(k) for k in KEY]
    page = hits.orderBy(*order).offset(call.start).limit(call.size)
    # The page is small, so one window can number it.
    rank = (F.row_number().over(Window.orderBy(*order)) + call.start).cast("int")
    return page.select(F.lit(call.name).alias("call"), rank.alias("rank"), *KEY, "score",
                       hits.agg(F.count(F.lit(1))).scalar().alias("total"))


def answer_all(tables: Mapping[str, DataFrame], calls: Iterable[SearchCall]) -> DataFrame:
    """The pages of several calls as one table, told apart by their names."""
    pages = None
    for call in calls:
        page = answer(tables, call)
        pages = page if pages is None else pages.unionByName(page)
    return next(iter(tables.values())).sparkSession.createDataFrame([], PAGE) if pages is None else pages
