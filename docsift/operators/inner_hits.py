"""Related documents attached to hits: parents, children and nested documents, each with inner hits of its own."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.operators.ranking import top_per_group


@dataclass(frozen=True)
class InnerHits:
    """What to attach to a document as column ``name``, a struct of ``total`` (the number of related documents) and
    ``hits`` (the first ``size`` of them with ``fields``, then their own inner hits).

    ``relation`` is "parent", "children" or the path of a nested field. The highest values of the number ``by`` come
    first, missing ones last; ties go by id, for nested documents by position. ``inner`` may go on to any depth: nested
    documents can hold nested ones only. Hits have their ``doc_id``, nested ones their 0-based ``position``.
    """

    name: str
    relation: str
    fields: tuple[str, ...] = ()
    by: str | None = None
    size: int = 3
    inner: tuple[InnerHits, ...] = ()


def attach(docs: DataFrame, wanted: InnerHits, tables: Mapping[str, DataFrame]) -> DataFrame:
    """docs with the inner hits as one more column. ``tables`` has the documents for "parent" and "children".

    Children are cut to the first of each parent before they are gathered, so a parent with very many stays small.
    """
    if wanted.relation not in ("parent", "children"):
        return docs.withColumn(wanted.name, _nested(F.col(wanted.relation), wanted))
    related = tables[wanted.relation]
    for inner in wanted.inner:
        related = attach(related, inner, tables)
    hit = F.struct("doc_id", *wanted.fields, *[i.name for i in wanted.inner]).alias("hit")
    if wanted.relation == "parent":
        found = related.select("index_name", F.col("doc_id").alias("parent_id"), F.lit(1).cast("long").alias("found_total"),
                               F.array(hit).alias("found_hits"))
        docs = docs.join(found, ["index_name", "parent_id"], "left")
    else:
        group = ["index_name", "parent_id"]
        related = related.where(F.col("parent_id").isNotNull())
        order = [F.desc_nulls_last(wanted.by)] if wanted.by else []
        first = top_per_group(related, group, [*order, F.asc("doc_id")], wanted.size).groupBy(*group).agg(
            F.sort_array(F.collect_list(F.struct("rank", hit))).alias("ranked"))
        counts = related.groupBy(*group).agg(F.count(F.lit(1)).alias("found_total"))
        found = counts.join(first, group).select("index_name", F.col("parent_id").alias("doc_id"), "found_total",
                                                 F.col("ranked.hit").alias("found_hits"))
        docs = docs.join(found, ["index_name", "doc_id"], "left")
    kind = found.schema["found_hits"].dataType
    both = F.struct(F.coalesce("found_total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce("found_hits", F.array().cast(kind)).alias("hits"))
    return docs.withColumn(wanted.name, both).drop("found_total", "found_hits")


def _nested(values: Column, wanted: InnerHits) -> Column:
    """Nested documents are picked inside their row, so nothing is shuffled."""

    def ordered(item: Column, position: Column) -> Column:
        by = item.getField(wanted.by) if wanted.by else F.lit(0)
        fields = [position.cast("int").alias("position"), *[item.getField(f).alias(f) for f in wanted.fields],
                  *[_nested(item.getField(i.relation), i).alias(i.name) for i in wanted.inner]]
        return F.when(item.isNotNull(), F.struct(by.isNull().alias("last"), (-by).alias("order"), position.alias("place"),
                                                 F.struct(*fields).alias("hit")))

    found = F.filter(F.transform(values, ordered), lambda x: x.isNotNull())
    first = F.transform(F.slice(F.array_sort(found), 1, wanted.size), lambda x: x["hit"])
    none = F.slice(F.transform(F.filter(F.array(values), lambda _: F.lit(False)), lambda v: ordered(v[0], F.lit(0))["hit"]), 1, 1)
    return F.struct(F.coalesce(F.size(found), F.lit(0)).cast("long").alias("total"), F.coalesce(first, none).alias("hits"))
