"""Document-shape jobs: sorting with ranks, nested and parent/child relations,
object flattening, multi-index reads, deletes by query or id, paging exports
and mapping profiles.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift import KEY
from docsift.functions import analyzers as A
from docsift.operators.inner_hits import InnerHits, attach
from docsift.operators.ranking import global_rank, key_order, number_partitions, sort_value, top_per_group
from docsift.operators.tokens import tokenize_per_row
from docsift.plans.search import ts
from docsift.sources import news
from docsift.sources.tables import config_rows, stored

LOG = logging.getLogger(__name__)

EXPORT_PAGE_SIZE = 1000


# --- sorting -------------------------------------------------------------------

def sort_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """All articles ranked by published_at desc, then views asc (nulls last in
    both), then the key."""
    a = news.articles(spark, data_dir, "published_at", "views")
    order = [F.col("published_at").desc_nulls_last(), F.col("views").asc_nulls_last(), *key_order()]
    return global_rank(a, order).select(*KEY, "rank")


def _sort_by_mode(spark, data_dir, values: Column, mode: str, descending: bool, src_cols) -> DataFrame:
    a = news.articles(spark, data_dir, *src_cols)
    a = a.select(*KEY, F.round(sort_value(values, mode), 6).alias("sort_value"))
    first = F.col("sort_value").desc_nulls_last() if descending else F.col("sort_value").asc_nulls_last()
    return global_rank(a, [first, *key_order()]).select(*KEY, "sort_value", "rank")


def sort_mode_avg(spark, data_dir):
    """Ascending by the mean of scores."""
    return _sort_by_mode(spark, data_dir, F.col("scores"), "avg", False, ["scores"])


def sort_mode_max(spark, data_dir):
    """Ascending by the largest score."""
    return _sort_by_mode(spark, data_dir, F.col("scores"), "max", False, ["scores"])


def sort_mode_min(spark, data_dir):
    """Ascending by the smallest score."""
    return _sort_by_mode(spark, data_dir, F.col("scores"), "min", False, ["scores"])


def sort_mode_sum(spark, data_dir):
    """Ascending by the sum of scores."""
    return _sort_by_mode(spark, data_dir, F.col("scores"), "sum", False, ["scores"])


def sort_nested(spark, data_dir, mode: str = "avg"):
    """Descending by the reduced votes of the nested replies; no explode, the
    reduction runs inside each row."""
    votes = F.transform(F.col("replies"), lambda r: r.getField("votes"))
    return _sort_by_mode(spark, data_dir, votes, mode, True, ["replies"])


# --- nested and object fields ------------------------------------------------------

def nested_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with one reply meeting every condition by itself."""
    since = ts("2026-03-01T00:00:00Z")
    a = news.articles(spark, data_dir, "replies")
    one = F.exists(F.col("replies"), lambda r: F.coalesce(
        (r.getField("votes") >= 20) & r.getField("author").isNotNull() & (r.getField("posted_at") >= since),
        F.lit(False)))
    return a.where(F.coalesce(one, F.lit(False))).select(*KEY)


def _leaf_of(name: str):
    return lambda r: r.getField(name)


def object_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """meta's leaves as columns, and the replies flattened into one array per
    leaf (non-null values in reply order) as an object field would index them."""
    a = news.articles(spark, data_dir, "meta", "replies")
    empty = {"author": "array<string>", "text": "array<string>", "votes": "array<double>",
             "posted_at": "array<timestamp>"}
    cols = [F.coalesce(F.filter(F.transform(F.col("replies"), _leaf_of(n)), lambda x: x.isNotNull()),
                       F.array().cast(t)).alias(f"replies_{n}")
            for n, t in empty.items()]
    return a.select(*KEY, F.col("meta.source").alias("meta_source"), F.col("meta.editor").alias("meta_editor"),
                    F.col("meta.word_count").alias("meta_word_count"), *cols)


# --- parent / child ------------------------------------------------------------------

def _children(spark, data_dir, *cols) -> DataFrame:
    """Comments with a non-null parent, keyed to the parent's (index_name, doc_id)."""
    return (news.comments(spark, data_dir, "parent_id", *cols).where(F.col("parent_id").isNotNull()))


def has_child(spark: SparkSession, data_dir: str, min_votes: int = 100) -> DataFrame:
    """Articles with at least one child comment having many votes. The matching
    children are reduced to distinct parent keys first (partial aggregation), so
    a parent with a huge number of comments is one row before the join."""
    parents = (_children(spark, data_dir, "votes").where(F.col("votes") >= min_votes)
               .select("index_name", F.col("parent_id").alias("doc_id")).distinct())
    return news.articles(spark, data_dir).join(parents, ["index_name", "doc_id"], "left_semi").select(*KEY)


def has_no_child(spark: SparkSession, data_dir: str, min_votes: int = 100) -> DataFrame:
    """The other articles: without any child comment that has many votes."""
    return news.articles(spark, data_dir).select(*KEY).join(has_child(spark, data_dir, min_votes), list(KEY), "left_anti")


def nested_inner_hits(spark: SparkSession, data_dir: str, min_votes: float = 20, k: int = 3) -> DataFrame:
    """The k most voted replies that made an article match, with their number.

    A reply matches with at least min_votes votes and a known author. Replies
    are picked inside their row, so nothing is shuffled.
    """
    replies = F.transform("replies", lambda r, i: F.struct(
        (-r.getField("votes")).alias("order"), i.cast("int").alias("reply_pos"), r.getField("author").alias("author"),
        r.getField("text").alias("text"), r.getField("votes").alias("votes")))
    matching = F.array_sort(F.filter(replies, lambda r: F.coalesce(
        (r["votes"] >= min_votes) & r["author"].isNotNull(), F.lit(False))))
    found = news.articles(spark, data_dir, "replies").select(*KEY, matching.alias("m"))
    return found.select(*KEY, F.size("m").cast("long").alias("total"),
                        F.posexplode(F.slice("m", 1, k)).alias("pos", "r")).select(
        *KEY, (F.col("pos") + 1).cast("int").alias("rank"), "r.reply_pos", "r.author", "r.text", "r.votes", "total")


def has_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose parent article (same index) is in the breaking channel.

    Parents are filtered first; comments of a very popular parent are skewed
    on the join key, which adaptive execution splits (skew join)."""
    parents = (news.articles(spark, data_dir, "channel").where(F.col("channel") == "breaking")
               .select("index_name", F.col("doc_id").alias("parent_id")))
    kids = _children(spark, data_dir)
    return kids.join(parents, ["index_name", "parent_id"], "left_semi").select(*KEY)


def inner_hits(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per article: children count, best votes and the top k children by votes.

    Children are summarized per parent before meeting the articles: counts by
    partial aggregation and the top k by a per-group limit that trims every map
    task to k rows per parent, so a parent with millions of comments costs no
    more than any other.
    """
    kids = _children(spark, data_dir, "votes").select(
        "index_name", F.col("parent_id").alias("doc_id"), F.col("doc_id").alias("comment_id"), "votes")
    summary = kids.groupBy("index_name", "doc_id").agg(
        F.count(F.lit(1)).alias("total"), F.max("votes").alias("max_votes"))
    top = top_per_group(kids, ["index_name", "doc_id"],
                        [F.col("votes").desc_nulls_last(), F.col("comment_id").asc()], k)
    parents = news.articles(spark, data_dir).select(*KEY)
    return (parents.join(summary, ["index_name", "doc_id"]).join(top, ["index_name", "doc_id"])
            .select(*KEY, F.col("rank").cast("int"), "comment_id", "votes", "total", "max_votes"))


COMMENT_CONTEXT = InnerHits("article", "parent", ("title",), inner=(
    InnerHits("best_replies", "replies", ("author", "text", "votes"), by="votes"),))


def comment_context(spark: SparkSession, data_dir: str, min_votes: int = 100) -> DataFrame:
    """Much-voted comments with their article and, inside that, the article's three best replies."""
    comments = news.comments(spark, data_dir, "parent_id", "votes").where(F.col("votes") >= min_votes)
    found = attach(comments, COMMENT_CONTEXT, {"parent": news.articles(spark, data_dir, "title", "replies")})
    article = F.col("article.hits")[0]
    replies = F.transform(article["best_replies"]["hits"], lambda r: F.struct(
        r["position"].alias("reply_pos"), r["author"].alias("author"), r["text"].alias("text"), r["votes"].alias("votes")))
    return found.where("article.total > 0").select(
        *KEY, "votes", article["doc_id"].alias("article_id"), article["title"].alias("title"),
        article["best_replies"]["total"].alias("n_replies"), replies.alias("replies"))


# --- reading several indexes ---------------------------------------------------------

def _glob_to_like(pattern: str) -> str:
    return pattern.replace("%", r"\%").replace("_", r"\_").replace("*", "%").replace("?", "_")


def multi_index_union(spark: SparkSession, data_dir: str, pattern: str = "news-*") -> DataFrame:
    """All documents of the catalogued indexes matching a name pattern, all
    types, as one table."""
    idx = news.catalog(spark, data_dir).select("index_name").where(F.col("index_name").like(_glob_to_like(pattern)))
    arts = news.articles(spark, data_dir, "title", "published_at").select(
        *KEY, F.lit(None).cast("string").alias("parent_id"), F.col("title").alias("text"),
        F.col("published_at").alias("ts"))
    coms = news.comments(spark, data_dir, "parent_id", "text", "posted_at").select(
        *KEY, "parent_id", "text", F.col("posted_at").alias("ts"))
    return arts.unionByName(coms).join(idx, "index_name", "left_semi").select(
        *KEY, "parent_id", "text", "ts")


# --- deletes ---------------------------------------------------------------------------

def implausible_publication() -> Column:
    """Publication time missing, before 2000 or from 2030 on."""
    return (F.col("published_at").isNull() | (F.col("published_at") < ts("2000-01-01T00:00:00Z"))
            | (F.col("published_at") >= ts("2030-01-01T00:00:00Z")))


def delete_by_query(spark: SparkSession, data_dir: str, query: Column | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Articles the query does not match. They are written whole as the new table,
    in a new folder under out_dir; the number of deleted articles is logged."""
    q = implausible_publication() if query is None else query
    a = news.articles(spark, data_dir)
    left = stored(a.where(~F.coalesce(q, F.lit(False))), "surviving-articles", out_dir)
    LOG.info("deleted %d articles", a.count() - left.count())
    return left.select(*KEY)


def delete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles left after delete actions; a missing index or type in an action
    matches every index or type. Actions are reduced to distinct targets first,
    so repeated deletes of one id cost nothing extra."""
    dels = (news.actions(spark, data_dir).where((F.col("op") == "delete") & F.col("doc_id").isNotNull())
            .select(F.col("index_name").alias("d_index"), F.col("doc_type").alias("d_type"), "doc_id").distinct())
    a = news.articles(spark, data_dir)
    cond = ((a["doc_id"] == dels["doc_id"])
            & (dels["d_index"].isNull() | (dels["d_index"] == a["index_name"]))
            & (dels["d_type"].isNull() | (dels["d_type"] == a["doc_type"])))
    return a.join(dels, cond, "left_anti").select(*KEY)


# --- export ------------------------------------------------------------------------------

def scroll_export(spark: SparkSession, data_dir: str, size: int = EXPORT_PAGE_SIZE,
                  out_dir: str | None = None) -> DataFrame:
    """Every breaking-channel article exactly once, in numbered pages of at most
    ``size``. Rows are numbered where they lie (per-partition counts plus
    offsets), so no sort of the matches is needed. Each page is written as a file
    of its own (``page=0``, ``page=1``, ...) in a new folder under out_dir."""
    a = news.articles(spark, data_dir, "channel").where(F.col("channel") == "breaking").select(*KEY)
    numbered = number_partitions(a, "_row")
    pages = numbered.select((F.col("_row") / size).cast("int").alias("page"), *KEY)
    return stored(pages.repartition("page"), "pages", out_dir, by="page")


# --- mapping profile -------------------------------------------------------------------------

def _presence(path: str, cols: set[str]) -> Column:
    """Whether a declared field path holds a value in a document row."""
    head, _, leaf = path.partition(".")
    if head not in cols:
        return F.lit(False)
    c = F.col(head)
    if leaf:
        if head == "replies":
            return F.coalesce(F.exists(c, lambda r: r.getField(leaf).isNotNull()), F.lit(False))
        return c.isNotNull() & c.getField(leaf).isNotNull()
    if head == "replies":
        return F.coalesce(F.size(c) > 0, F.lit(False))
    if head in ("tags", "scores"):
        return F.coalesce(F.exists(c, lambda x: x.isNotNull()), F.lit(False))
    return c.isNotNull()


def mapping_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared field: documents of its index and type, and how many hold a
    value. One aggregation per documents table computes every field at once."""
    specs = news.field_specs(spark, data_dir)
    rows = config_rows(specs.select("doc_type", "field_path").distinct())
    counted = []
    for doc_type, reader, fields in (("article", news.articles, news.ARTICLE_FIELDS),
                                     ("comment", news.comments, news.COMMENT_FIELDS)):
        paths = sorted({r["field_path"] for r in rows if r["doc_type"] == doc_type})
        docs = reader(spark, data_dir)
        aggs = [F.count(F.lit(1)).alias("n_docs")] + [
            F.count_if(_presence(p, set(fields))).alias(f"p{i}") for i, p in enumerate(paths)]
        per_index = docs.groupBy("index_name").agg(*aggs)
        if paths:
            stack = ", ".join(f"'{p}', p{i}" for i, p in enumerate(paths))
            per_index = per_index.selectExpr("index_name", "n_docs",
                                             f"stack({len(paths)}, {stack}) as (field_path, n_present)")
        counted.append(per_index.withColumn("doc_type", F.lit(doc_type)))
    stats = counted[0].unionByName(counted[1], allowMissingColumns=True)
    out = specs.join(stats, ["index_name", "doc_type", "field_path"], "left")
    return out.select("index_name", "doc_type", "field_path", "field_type",
                      F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
                      F.coalesce("n_present", F.lit(0)).cast("long").alias("n_present"))


# --- mapping-driven indexing -------------------------------------------------------------

def _spec_rows(spark, data_dir, doc_type: str):
    specs = news.field_specs(spark, data_dir).where(F.col("doc_type") == doc_type)
    return config_rows(specs)


def all_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catch-all text of each article: included string fields of its
    index's mapping, in declaration order, joined by single spaces."""
    types = config_rows(news.type_specs(spark, data_dir).where(F.col("doc_type") == "article"))
    enabled = sorted(r["index_name"] for r in types if r["all_enabled"])
    specs = _spec_rows(spark, data_dir, "article")
    excluded_parents = {(r["index_name"], r["field_path"]) for r in specs if r["include_in_all"] is False}
    a = news.articles(spark, data_dir).where(F.col("index_name").isin(enabled))
    cols = set(news.ARTICLE_FIELDS)

    def values(path: str) -> Column:
        head, _, leaf = path.partition(".")
        if head not in cols:
            return F.array().cast("array<string>")
        c = F.col(head)
        if leaf:
            if head == "replies":
                return F.transform(c, lambda r: r.getField(leaf).cast("string"))
            return F.array(c.getField(leaf).cast("string"))
        if head in ("tags", "scores"):
            return F.transform(c, lambda x: x.cast("string"))
        return F.array(c.cast("string"))

    expr = F.lit(None).cast("string")
    for index in enabled:
        included = []
        for r in sorted((r for r in specs if r["index_name"] == index), key=lambda r: r["spec_id"]):
            if r["field_type"] not in ("text", "keyword", "completion") or r["include_in_all"] is False:
                continue
            parts = r["field_path"].split(".")
            if any((index, ".".join(parts[:i])) in excluded_parents for i in range(1, len(parts))):
                continue
            included.append(F.coalesce(values(r["field_path"]), F.array().cast("array<string>")))
        if included:
            vals = F.filter(F.concat(*included), lambda x: x.isNotNull() & (x != ""))
            joined = F.when(F.size(vals) > 0, F.array_join(vals, " "))
            expr = F.when(F.col("index_name") == index, joined).otherwise(expr)
    return a.select(*KEY, expr.alias("all_text"))


def multi_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title indexed several ways in one projection: exact keyword,
    analyzed terms, the index language's sub-field and autocomplete prefixes."""
    a = news.article_language(spark, data_dir, "title")
    terms = F.transform(A.icu(F.col("title")), lambda t: t.getField("term"))
    lang_terms = F.transform(A.language_analyzer(None)(F.col("title")), lambda t: t.getField("term"))
    auto = F.transform(A.autocomplete_index(F.col("title")), lambda t: t.getField("term"))
    empty = F.array().cast("array<string>")
    return a.select(*KEY, F.col("title").alias("title_keyword"),
                    F.coalesce(terms, empty).alias("title_terms"),
                    F.coalesce(lang_terms, empty).alias("title_lang"),
                    F.coalesce(auto, empty).alias("title_autocomplete"))


def index_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment fields indexed by their declared mode: analyzed with the field's
    index analyzer, kept whole, or not indexed; (key, field, term, tf)."""
    analysis = A.AnalysisRules.from_table(news.rules(spark, data_dir))
    specs = [r for r in _spec_rows(spark, data_dir, "comment")
             if r["field_type"] in ("text", "keyword") and "." not in r["field_path"]]
    c = news.comments(spark, data_dir)
    fields = sorted({r["field_path"] for r in specs if r["field_path"] in news.COMMENT_FIELDS})
    if not fields:
        return spark.createDataFrame([], "index_name string, doc_type string, doc_id string, field string, "
                                         "term string, tf int")

    def analyzer_of(field: Column, value: Column) -> Column:
        out = F.array().cast("array<struct<pos:int,term:string>>")
        for r in specs:
            mode = r["index_mode"] or ("analyzed" if r["field_type"] == "text" else "not_analyzed")
            if mode == "no":
                continue
            fn = analysis.resolve(r["index_analyzer"]) if mode == "analyzed" else A.keyword
            out = F.when((F.col("index_name") == r["index_name"]) & (field == r["field_path"]), fn(value)).otherwise(out)
        return out

    toks = tokenize_per_row(c, {f: f for f in fields}, analyzer_of, key=(*KEY,))
    return toks.groupBy(*KEY, "field", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))


# --- reference SQL (DuckDB) for the jobs SQL can state --------------------------

def _utc(s: str) -> str:
    return f"TIMESTAMPTZ '{s.replace('T', ' ').replace('Z', '+00')}'"


_KEY_ORDER = "index_name, doc_type, doc_id"
SORT_FIELDS_SQL = f"""
SELECT index_name, doc_type, doc_id,
       row_number() OVER (ORDER BY published_at DESC NULLS LAST, views ASC NULLS LAST, {_KEY_ORDER}) AS rank
FROM articles"""


def _sort_mode_sql(reducer: str, values: str, direction: str) -> str:
    return f"""
WITH v AS (SELECT index_name, doc_type, doc_id,
                  round({reducer}(list_filter({values}, lambda x: x IS NOT NULL)), 6) AS sort_value FROM articles)
SELECT index_name, doc_type, doc_id, sort_value,
       row_number() OVER (ORDER BY sort_value {direction} NULLS LAST, {_KEY_ORDER}) AS rank FROM v"""


SORT_MODE_AVG_SQL = _sort_mode_sql("list_avg", "scores", "ASC")
SORT_MODE_MAX_SQL = _sort_mode_sql("list_max", "scores", "ASC")
SORT_MODE_MIN_SQL = _sort_mode_sql("list_min", "scores", "ASC")
SORT_MODE_SUM_SQL = _sort_mode_sql("list_sum", "scores", "ASC")
SORT_NESTED_SQL = _sort_mode_sql("list_avg", "list_transform(replies, lambda r: r.votes)", "DESC")
NESTED_QUERY_SQL = f"""
SELECT index_name, doc_type, doc_id FROM articles
WHERE len(list_filter(replies, lambda r: r.votes >= 20 AND r.author IS NOT NULL
                                         AND r.posted_at >= {_utc('2026-03-01T00:00:00Z')})) > 0"""
OBJECT_FIELDS_SQL = """
SELECT index_name, doc_type, doc_id, meta.source AS meta_source, meta.editor AS meta_editor,
       meta.word_count AS meta_word_count,
       coalesce(list_filter(list_transform(replies, lambda r: r.author), lambda x: x IS NOT NULL), []) AS replies_author,
       coalesce(list_filter(list_transform(replies, lambda r: r.text), lambda x: x IS NOT NULL), []) AS replies_text,
       coalesce(list_filter(list_transform(replies, lambda r: r.votes), lambda x: x IS NOT NULL), []) AS replies_votes,
       coalesce(list_filter(list_transform(replies, lambda r: r.posted_at), lambda x: x IS NOT NULL), [])
         AS replies_posted_at
FROM articles"""
HAS_CHILD_SQL = """
SELECT a.index_name, a.doc_type, a.doc_id FROM articles a
WHERE EXISTS (SELECT 1 FROM comments c WHERE c.index_name = a.index_name AND c.parent_id = a.doc_id
              AND c.votes >= 100)"""
HAS_NO_CHILD_SQL = HAS_CHILD_SQL.replace("WHERE EXISTS", "WHERE NOT EXISTS")
COMMENT_CONTEXT_SQL = """
WITH r AS (SELECT index_name, doc_id, unnest(replies) AS r, generate_subscripts(replies, 1) - 1 AS pos FROM articles),
     n AS (SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY r.votes DESC NULLS LAST, pos) AS place,
                  count(*) OVER (PARTITION BY index_name, doc_id) AS n FROM r WHERE r IS NOT NULL),
     best AS (SELECT index_name, doc_id, any_value(n) AS n, list(struct_pack(
                reply_pos := pos::INTEGER, author := r.author, text := r.text, votes := r.votes) ORDER BY place) AS replies
              FROM n WHERE place <= 3 GROUP BY index_name, doc_id)
SELECT c.index_name, c.doc_type, c.doc_id, c.votes, a.doc_id AS article_id, a.title, coalesce(b.n, 0) AS n_replies,
       coalesce(b.replies, []) AS replies
FROM comments c JOIN articles a ON a.index_name = c.index_name AND a.doc_id = c.parent_id
LEFT JOIN best b ON b.index_name = a.index_name AND b.doc_id = a.doc_id WHERE c.votes >= 100"""
NESTED_INNER_HITS_SQL = """
WITH r AS (SELECT index_name, doc_type, doc_id, unnest(replies) AS r, generate_subscripts(replies, 1) - 1 AS reply_pos
           FROM articles),
m AS (SELECT *, row_number() OVER (PARTITION BY index_name, doc_type, doc_id ORDER BY r.votes DESC, reply_pos) AS rank,
             count(*) OVER (PARTITION BY index_name, doc_type, doc_id) AS total
      FROM r WHERE r.votes >= 20 AND r.author IS NOT NULL)
SELECT index_name, doc_type, doc_id, rank, reply_pos, r.author, r.text, r.votes, total FROM m WHERE rank <= 3"""
HAS_PARENT_SQL = """
SELECT c.index_name, c.doc_type, c.doc_id FROM comments c
WHERE EXISTS (SELECT 1 FROM articles a WHERE a.index_name = c.index_name AND a.doc_id = c.parent_id
              AND a.channel = 'breaking')"""
INNER_HITS_SQL = """
WITH kids AS (SELECT c.index_name, c.parent_id AS doc_id, c.doc_id AS comment_id, c.votes FROM comments c
              WHERE EXISTS (SELECT 1 FROM articles a WHERE a.index_name = c.index_name AND a.doc_id = c.parent_id)),
     s AS (SELECT index_name, doc_id, count(*) AS total, max(votes) AS max_votes FROM kids GROUP BY index_name, doc_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY votes DESC NULLS LAST, comment_id)
                  AS rank FROM kids)
SELECT a.index_name, a.doc_type, a.doc_id, r.rank::INTEGER AS rank, r.comment_id, r.votes, s.total, s.max_votes
FROM r JOIN s USING (index_name, doc_id) JOIN articles a USING (index_name, doc_id) WHERE r.rank <= 3"""
MULTI_INDEX_UNION_SQL = """
SELECT index_name, doc_type, doc_id, NULL::VARCHAR AS parent_id, title AS text, published_at AS ts FROM articles
WHERE index_name LIKE 'news-%' AND index_name IN (SELECT index_name FROM index_catalog)
UNION ALL
SELECT index_name, doc_type, doc_id, parent_id, text, posted_at FROM comments
WHERE index_name LIKE 'news-%' AND index_name IN (SELECT index_name FROM index_catalog)"""
DELETE_BY_QUERY_SQL = f"""
SELECT index_name, doc_type, doc_id FROM articles
WHERE NOT (published_at IS NULL OR published_at < {_utc('2000-01-01T00:00:00Z')}
           OR published_at >= {_utc('2030-01-01T00:00:00Z')})"""
DELETE_DOCUMENTS_SQL = """
SELECT a.index_name, a.doc_type, a.doc_id FROM articles a
WHERE NOT EXISTS (SELECT 1 FROM doc_actions d WHERE d.op = 'delete' AND d.doc_id = a.doc_id
                  AND (d.index_name IS NULL OR d.index_name = a.index_name)
                  AND (d.doc_type IS NULL OR d.doc_type = a.doc_type))"""
