"""BM25 ranking.

score = sum over distinct query terms t of
        ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))

with k1 = 1.2 and b = 0.75. ``N`` counts documents of the index with at least
one token in the field, ``avgdl`` is their mean token count and ``df(t)`` the
number of them holding t. Statistics are per (index_name, field).

Two execution paths:

* :func:`score_single_query` ranks raw documents for one query string. The
  query terms are a handful of literals, so each document row computes its
  ``dl`` and one ``tf`` per query term inside the row (no token explode). The
  only shuffle is the partial aggregation of per-index statistics, which is
  broadcast back (one row per index).
* :func:`score_published_terms` ranks one query against the published terms
  table ``(key, field, term, tf, dl)``, joining on ``term``; only rows of query
  terms take part, and Parquet pushes the term filter into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift import KEY

K1 = 1.2
B = 0.75


def bm25_term(idf: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
    return idf * tf * F.lit(K1 + 1) / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / avgdl))


def idf(n_docs: Column, df: Column) -> Column:
    return F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))


def query_terms(spark: SparkSession, q: str | None, analyzer: Callable[[Column], Column],
                max_len: int | None = None) -> list[str]:
    """Distinct terms of one query string, analyzed by the same expressions as
    documents. Terms that folding leaves empty match nothing. The query is one
    string, so collecting its terms is bounded."""
    if q is None:
        return []
    row = spark.range(1).select(F.transform(analyzer(F.lit(q)), lambda t: t.getField("term")).alias("t")).first()
    seen: list[str] = []
    for t in row["t"] or []:
        if t and t not in seen and (max_len is None or len(t) <= max_len):
            seen.append(t)
    return seen


def _term_test(term: str, prefix_match: bool):
    """Predicate on one token: equal to the term, or starting with it."""
    if prefix_match:
        return lambda x: x.startswith(F.lit(term))
    return lambda x: x == F.lit(term)


def score_single_query(docs: DataFrame, value: Column, analyzer: Callable[[Column], Column],
                       terms: list[str], prefix_match: bool = False,
                       group_cols: tuple[str, ...] = ("index_name",), key=KEY,
                       analyze_once: bool = False) -> DataFrame:
    """BM25 scores of the documents matching at least one of ``terms``.

    ``prefix_match`` counts a token as holding t when the token starts with t
    (index-time prefix expansion, evaluated without materializing prefixes).
    Returns (key..., score).

    ``analyze_once``: for costly analyzers, the small per-document rows (key,
    dl, tf per term) pass through one shuffle that the statistics and the
    matches both read (Spark reuses the exchange), so the field is analyzed
    once instead of once per branch.
    """
    empty = docs.sparkSession.createDataFrame([], ", ".join([f"{k} string" for k in key] + ["score double"]))
    if not terms:
        return empty
    toks = F.transform(analyzer(value), lambda t: t.getField("term"))
    # As a generated column the tokens are computed once; a filter on their number would otherwise analyze the field again.
    per_doc = docs.select(*key, F.explode(F.array(toks)).alias("_toks")).select(
        *key, F.size("_toks").alias("dl"),
        *[
            F.size(F.filter("_toks", _term_test(t, prefix_match))).alias(f"tf{i}")
            for i, t in enumerate(terms)
        ],
    ).where(F.col("dl") > 0)
    if analyze_once:
        per_doc = per_doc.repartition(*key)
    stats = per_doc.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.avg("dl").alias("avgdl"),
        *[F.count_if(F.col(f"tf{i}") > 0).alias(f"df{i}") for i in range(len(terms))],
    )
    matched = per_doc.where(F.greatest(*[F.col(f"tf{i}") for i in range(len(terms))], F.lit(0)) > 0)
    joined = matched.join(F.broadcast(stats), list(group_cols))
    parts = [
        F.when(F.col(f"tf{i}") > 0,
               bm25_term(idf(F.col("n_docs"), F.col(f"df{i}")), F.col(f"tf{i}"), F.col("dl"), F.col("avgdl")))
        .otherwise(F.lit(0.0))
        for i in range(len(terms))
    ]
    score = parts[0]
    for p in parts[1:]:
        score = score + p
    return joined.select(*key, score.alias("score"))


def score_published_terms(terms: DataFrame, stats: DataFrame, wanted: dict[str, list[str]], key=KEY) -> DataFrame:
    """BM25 score of every document and field that holds a term wanted in that field.

    ``terms`` and ``stats`` are the published tables. The wanted terms become a
    filter that reaches the Parquet scan, so only their rows are read.
    Returns (key..., field, score).
    """
    asked = F.lit(False)
    for field, values in wanted.items():
        if values:
            asked = asked | ((F.col("field") == field) & F.col("term").isin(values))
    hits = terms.where(asked)
    counts = hits.groupBy("index_name", "field", "term").agg(F.count(F.lit(1)).alias("df"))
    scored = hits.join(counts, ["index_name", "field", "term"]).join(stats, ["index_name", "field"])
    one = bm25_term(idf(F.col("n_docs"), F.col("df")), F.col("tf"), F.col("dl"), F.col("avgdl"))
    return scored.groupBy(*key, "field").agg(F.sum(one).alias("score"))
