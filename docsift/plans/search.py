"""Search jobs over the article documents: ranked text search, autocomplete,
suggestions, filters, lookups, facets and paging.

Ranked jobs analyze the stored titles (and bodies) on the fly and score with
BM25 per index (see :mod:`docsift.operators.scoring`); wide document columns
are joined only after hits are known.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift import KEY
from docsift.functions import analyzers as A
from docsift.functions import text
from docsift.operators.calls import SearchCall, SortBy, answer_all
from docsift.operators.declared import search_text_fields, text_fields
from docsift.operators.ranking import top_per_group
from docsift.operators.scoring import query_terms, score_published_terms, score_single_query
from docsift.operators.terms import read_index
from docsift.plans import writes
from docsift.sources import news
from docsift.sources.tables import config_rows

# Default query strings of the ready-to-run jobs.
MATCH_QUERY = "Sheabootron veawiwang the"
AUTOCOMPLETE_QUERY = "higo veaw"
MULTI_MATCH_QUERY = "chushi dakipouroul"
MULTILINGUAL_QUERY = "Tàchoimout difetou der"
SUGGEST_PREFIX = "das kr"
PAGE_FROM = 10
PAGE_SIZE = 10
FACET_SIZE = 10
SEARCH_WINDOW = ("2026-01-01T00:00:00Z", "2026-07-01T00:00:00Z")
SCORE_SCHEMA = "index_name string, doc_type string, doc_id string, score double"


def ts(s: str) -> Column:
    """A UTC instant literal."""
    return F.lit(dt.datetime.fromisoformat(s.replace("Z", "+00:00")))


TERMS_QUERY = "With für là"


def match_scored(spark: SparkSession, data_dir: str, q: str = MATCH_QUERY) -> DataFrame:
    """Articles whose title holds any standard-analyzed term of q, BM25 per index."""
    terms = query_terms(spark, q, A.standard)
    docs = news.articles(spark, data_dir, "title")
    return score_single_query(docs, F.col("title"), A.standard, terms)


def autocomplete_search(spark: SparkSession, data_dir: str, q: str = AUTOCOMPLETE_QUERY,
                        indexes: DataFrame | None = None) -> DataFrame:
    """Half-typed text against word prefixes (1-20 chars) of folded title words.

    The index side would hold every prefix of every word; a query term t
    matches exactly the words starting with t, so tf and df are computed with
    ``startswith`` on the folded words instead of materializing prefixes.
    """
    terms = query_terms(spark, q, A.autocomplete_search, max_len=A.AUTOCOMPLETE_MAX_PREFIX)
    docs = news.articles(spark, data_dir, "title")
    if indexes is not None:
        docs = docs.join(indexes, "index_name", "left_semi")
    return score_single_query(docs, F.col("title"), A.icu, terms, prefix_match=True)


def multi_match(spark: SparkSession, data_dir: str, q: str = MULTI_MATCH_QUERY) -> DataFrame:
    """One query over title and body; the better field gives the score."""
    analysis = A.AnalysisRules.from_table(news.rules(spark, data_dir))
    terms = query_terms(spark, q, A.standard)
    title = score_single_query(news.articles(spark, data_dir, "title"), F.col("title"), A.standard, terms)
    body = score_single_query(news.articles(spark, data_dir, "body"), F.col("body"), analysis.html_standard, terms,
                              analyze_once=True)
    return title.unionByName(body).groupBy(*KEY).agg(F.max("score").alias("score"))


def terms_search(spark: SparkSession, data_dir: str, q: str = TERMS_QUERY, root: str | None = None) -> DataFrame:
    """Rank articles over all indexed text fields from the published terms alone.

    ``root`` is where ``build_term_index`` has published them; without it they
    are published first. Each field is asked for the terms that its own search
    analyzer makes of q. Returns one score per field (null where nothing
    matches) and the best of them.
    """
    terms, stats = read_index(spark, root or writes.publish_terms(spark, data_dir))
    folded = query_terms(spark, q, A.icu)
    wanted = {"title": folded, "title.autocomplete": folded, "body": query_terms(spark, q, A.standard)}
    hits = score_published_terms(terms, stats, wanted)
    names = {"title": "title_score", "title.autocomplete": "autocomplete_score", "body": "body_score"}
    return hits.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("field") == field, F.col("score"))).alias(name) for field, name in names.items()],
        F.max("score").alias("score"))


def multilingual_search(spark: SparkSession, data_dir: str, q: str = MULTILINGUAL_QUERY) -> DataFrame:
    """One query over every index named by the shared search alias; each index
    analyzes with its language analyzer (all resolve to the multilingual
    preset) and keeps its own statistics."""
    idx = news.v1_indexes(spark, data_dir)
    docs = news.articles(spark, data_dir, "title").join(idx, "index_name", "left_semi")
    terms = query_terms(spark, q, A.language_analyzer("en_us"))
    return score_single_query(docs, F.col("title"), A.language_analyzer("en_us"), terms)


def search_summary(spark: SparkSession, data_dir: str, q: str = MATCH_QUERY) -> DataFrame:
    """Total hits and best score (0.0 without hits), before any paging."""
    hits = match_scored(spark, data_dir, q)
    return hits.agg(F.count(F.lit(1)).alias("total"),
                    F.coalesce(F.max("score"), F.lit(0.0)).alias("max_score"))


def _with_total(rows: DataFrame, hits: DataFrame) -> DataFrame:
    total = hits.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def search_page(spark: SparkSession, data_dir: str, q: str = MATCH_QUERY,
                start: int = PAGE_FROM, size: int = PAGE_SIZE) -> DataFrame:
    """One page of a filtered ranked search with the total hit count.

    The filter restricts hits only; statistics still cover every article.
    ``orderBy().offset().limit()`` plans as a per-partition top-(from+size),
    so the page costs no global sort.
    """
    hits = match_scored(spark, data_dir, q)
    pub = news.articles(spark, data_dir, "published_at", "title")
    lo, hi = SEARCH_WINDOW
    hits = (hits.join(pub, list(KEY))
            .where((F.col("published_at") >= ts(lo)) & (F.col("published_at") < ts(hi))))
    order = [F.col("score").desc(), *[F.col(k).asc() for k in KEY]]
    page = hits.orderBy(*order).offset(start).limit(size)
    # the page holds at most `size` rows, so numbering them in one window is cheap
    ranked = page.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + start).cast("int"))
    out = _with_total(ranked, hits)
    return out.select("rank", *KEY, "score", "title", "total")


SITE_QUERY = "On với für"


def site_search(spark: SparkSession, data_dir: str, q: str = SITE_QUERY) -> DataFrame:
    """Every article and comment that mentions a word of q, and in which field. The declared mapping decides which fields
    are searched and how texts and query are analyzed."""
    fields = text_fields(config_rows(news.field_specs(spark, data_dir)), A.AnalysisRules.from_table(news.rules(spark, data_dir)))
    return search_text_fields({"article": news.articles(spark, data_dir), "comment": news.comments(spark, data_dir)}, fields, q)


# The ready-to-run calls: popular articles by their best reply, much-voted comments, and a ranked search.
SEARCH_CALLS = (
    SearchCall("a", indexes=("news-en-v1", "news-fr-v1"), types=("article",), where="views >= 100",
               sorts=(SortBy("replies.votes", descending=True, mode="max"), SortBy("views")), start=10, size=20),
    SearchCall("b", types=("comment",), where="votes >= 100", sorts=(SortBy("posted_at", descending=True),), start=5, size=50),
    SearchCall("c", types=("article",), query="with the", where="rating >= 4", size=10),
)


def search_documents(spark: SparkSession, data_dir: str, calls: Iterable[SearchCall] = SEARCH_CALLS) -> DataFrame:
    """Answer search calls that each choose their indexes, types, query, filter, sorts and page."""
    tables = {"article": news.articles(spark, data_dir), "comment": news.comments(spark, data_dir)}
    return answer_all(tables, calls)


def faceted_search(spark: SparkSession, data_dir: str, q: str = MATCH_QUERY, size: int = FACET_SIZE) -> DataFrame:
    """Channels with the most hits (non-null channels), with their best score."""
    hits = match_scored(spark, data_dir, q).join(news.articles(spark, data_dir, "channel"), list(KEY))
    facets = (hits.where(F.col("channel").isNotNull()).groupBy("channel")
              .agg(F.count(F.lit(1)).alias("doc_count"), F.max("score").alias("max_score")))
    return facets.orderBy(F.col("doc_count").desc(), F.col("channel").asc()).limit(size)


def flatten_hits(spark: SparkSession, data_dir: str, q: str = MATCH_QUERY) -> DataFrame:
    """Hits as flat rows: metadata and score beside stored fields; a stored
    field would win a name clash. Hits lacking type, id or index are dropped."""
    hits = match_scored(spark, data_dir, q).where(
        F.col("doc_type").isNotNull() & F.col("doc_id").isNotNull() & F.col("index_name").isNotNull())
    source = news.articles(spark, data_dir, "title", "channel", "views", "published_at")
    return hits.join(source, list(KEY)).select(*KEY, "score", "title", "channel", "views", "published_at")


def completion_suggest(spark: SparkSession, data_dir: str, p: str = SUGGEST_PREFIX,
                       preserve_separators: bool = True, preserve_position_increments: bool = True,
                       stopwords: tuple[str, ...] = ()) -> DataFrame:
    """Articles whose whole ``suggest`` value starts with the typed text.

    Input and query are their simple-analyzer tokens joined by a separator (an
    empty one when separators are not preserved). With stop words and position
    increments preserved, each removed word leaves a gap marker.
    """
    sep = "\u001f" if preserve_separators else ""
    gap = "\u001e"

    def joined(c: Column) -> Column:
        toks = text.lowercase_letter_tokens(c)
        if stopwords:
            stop = F.array(*[F.lit(w) for w in stopwords])
            marker = gap if preserve_position_increments else None
            toks = F.transform(toks, lambda t: F.when(F.array_contains(stop, t), F.lit(marker)).otherwise(t))
            toks = F.filter(toks, lambda t: t.isNotNull())
        return F.when(F.size(toks) > 0, F.array_join(toks, sep))

    query = spark.range(1).select(joined(F.lit(p)).alias("q")).first()["q"] if p is not None else None
    docs = news.articles(spark, data_dir, "suggest")
    if query is None:
        return docs.where(F.lit(False)).select(*KEY, "suggest")
    return docs.where(joined(F.col("suggest")).startswith(F.lit(query))).select(*KEY, "suggest")


def match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article with score 1."""
    return news.articles(spark, data_dir).select(*KEY, F.lit(1.0).alias("score"))


def filter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean filter on keyword, numeric, date and array fields; no scoring.
    Comparisons with null are false."""
    a = news.articles(spark, data_dir, "channel", "views", "published_at", "scores")
    hot = (F.col("channel") == "breaking") & (F.col("views") >= 1000)
    march = ((F.col("published_at") >= ts("2026-03-01T00:00:00Z")) & (F.col("published_at") < ts("2026-04-01T00:00:00Z"))
             & F.exists(F.col("scores"), lambda x: x.isNotNull() & (x > 9.0)))
    return a.where(F.coalesce(hot, F.lit(False)) | F.coalesce(march, F.lit(False))).select(*KEY)


def get_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parent article of every comment, searched in every index and type,
    with score 1. Ids are deduplicated before the join (partial aggregation),
    so a parent with very many comments is still one row."""
    ids = (news.comments(spark, data_dir, "parent_id").where(F.col("parent_id").isNotNull())
           .select(F.col("parent_id").alias("doc_id")).distinct())
    return (news.articles(spark, data_dir).join(ids, "doc_id", "left_semi")
            .select(*KEY, F.lit(1.0).alias("score")))


def documents_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct action id: does any index and type hold it?"""
    ids = news.actions(spark, data_dir).select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    held = news.articles(spark, data_dir).select("doc_id").distinct().withColumn("_held", F.lit(True))
    return ids.join(held, "doc_id", "left").select("doc_id", F.coalesce("_held", F.lit(False)).alias("exists"))


def named_filters() -> dict[str, Column]:
    """The default named filters of the count job."""
    return {
        "breaking": F.col("channel") == "breaking",
        "untitled": F.col("title").isNull() | (F.col("title") == ""),
        "unrated": F.col("rating").isNull(),
        "discussed": F.size(F.col("replies")) >= 1,
        "future": F.col("published_at") > ts("2026-07-01T00:00:00Z"),
    }


def named_doc_counts(spark: SparkSession, data_dir: str, filters: dict[str, Column] | None = None) -> DataFrame:
    """Counts of several named filters in one pass, as (name, doc_count) rows;
    a filter with an empty name is dropped."""
    filters = {k: v for k, v in (filters or named_filters()).items() if k}
    a = news.articles(spark, data_dir, "channel", "title", "rating", "replies", "published_at")
    counts = a.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"c{i}") for i, c in enumerate(filters.values())])
    stack = ", ".join(f"'{name}', c{i}" for i, name in enumerate(filters))
    return counts.selectExpr(f"stack({len(filters)}, {stack}) as (name, doc_count)").select(
        "name", F.col("doc_count").cast("long"))


def search_aggregations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag over all matches: documents, mean views, best rating.

    Tags are deduplicated within an article before exploding; the aggregation
    is partial (map-side) so power-law tags do not pin a task.
    """
    a = news.articles(spark, data_dir, "tags", "views", "rating")
    tags = a.select("views", "rating", F.explode(F.array_distinct(
        F.filter(F.col("tags"), lambda t: t.isNotNull()))).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("doc_count"), F.avg("views").alias("avg_views"),
                                   F.max("rating").alias("max_rating"))


def keyword_subfield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact title values (case, spacing and Unicode form matter) held by two or
    more articles across all indexes."""
    a = news.articles(spark, data_dir, "title").where(F.col("title").isNotNull())
    return (a.groupBy("title").agg(F.count(F.lit(1)).alias("n_docs"))
            .where(F.col("n_docs") >= 2))


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most viewed articles of each index (null views last)."""
    a = news.articles(spark, data_dir, "views")
    order = [F.col("views").desc_nulls_last(), F.col("doc_type").asc(), F.col("doc_id").asc()]
    return top_per_group(a, ["index_name"], order, k).select(
        "index_name", F.col("rank").cast("int"), "doc_type", "doc_id", "views")


# --- reference SQL (DuckDB) for the jobs SQL can state --------------------------

def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _utc(s: str) -> str:
    return f"TIMESTAMPTZ '{s.replace('T', ' ').replace('Z', '+00')}'"


def bm25_title_sql(q: str) -> str:
    """BM25 over lowercased standard title words, per index, for query q."""
    words = f"regexp_extract_all(title, {_sql_str(text.PLAIN_WORD)})"
    qwords = f"regexp_extract_all({_sql_str(q)}, {_sql_str(text.PLAIN_WORD)})"
    return f"""
WITH d AS (SELECT index_name, doc_type, doc_id, list_transform({words}, lambda x: lower(x)) AS t
           FROM articles WHERE title IS NOT NULL),
     d2 AS (SELECT *, len(t) AS dl FROM d WHERE len(t) > 0),
     stats AS (SELECT index_name, count(*) AS n, avg(dl) AS avgdl FROM d2 GROUP BY index_name),
     q AS (SELECT DISTINCT unnest(list_transform({qwords}, lambda x: lower(x))) AS term),
     tf AS (SELECT d2.index_name, d2.doc_type, d2.doc_id, d2.dl, q.term,
                   len(list_filter(d2.t, lambda x: x = q.term)) AS tf FROM d2 CROSS JOIN q),
     df AS (SELECT index_name, term, count(*) FILTER (WHERE tf > 0) AS df FROM tf GROUP BY index_name, term)
SELECT tf.index_name, tf.doc_type, tf.doc_id,
       sum(ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2 / (tf.tf + 0.3 + 0.9 * tf.dl / s.avgdl)) AS score
FROM tf JOIN df USING (index_name, term) JOIN stats s USING (index_name)
WHERE tf.tf > 0 GROUP BY tf.index_name, tf.doc_type, tf.doc_id"""


MATCH_SCORED_SQL = bm25_title_sql(MATCH_QUERY)
SEARCH_SUMMARY_SQL = f"""
WITH h AS ({MATCH_SCORED_SQL})
SELECT count(*) AS total, coalesce(max(score), 0.0) AS max_score FROM h"""
FLATTEN_HITS_SQL = f"""
WITH h AS ({MATCH_SCORED_SQL})
SELECT h.index_name, h.doc_type, h.doc_id, h.score, a.title, a.channel, a.views, a.published_at
FROM h JOIN articles a USING (index_name, doc_type, doc_id)"""
SEARCH_DOCUMENTS_SQL = f"""
WITH k AS (SELECT index_name, doc_type, doc_id, views, rating, list_max(list_transform(replies, lambda r: r.votes)) AS votes
           FROM articles),
     a AS (SELECT 'a' AS call, index_name, doc_type, doc_id, NULL::DOUBLE AS score,
                  row_number() OVER (ORDER BY votes DESC NULLS LAST, views, index_name, doc_type, doc_id) AS rank
           FROM k WHERE index_name IN ('news-en-v1', 'news-fr-v1') AND views >= 100),
     b AS (SELECT 'b' AS call, index_name, doc_type, doc_id, NULL::DOUBLE AS score,
                  row_number() OVER (ORDER BY posted_at DESC NULLS LAST, index_name, doc_type, doc_id) AS rank
           FROM comments WHERE votes >= 100),
     c AS (SELECT 'c' AS call, index_name, doc_type, doc_id, h.score,
                  row_number() OVER (ORDER BY h.score DESC, index_name, doc_type, doc_id) AS rank
           FROM ({bm25_title_sql("with the")}) h JOIN k USING (index_name, doc_type, doc_id) WHERE rating >= 4),
     hits AS (SELECT *, 10 AS skip, 20 AS size FROM a UNION ALL SELECT *, 5, 50 FROM b UNION ALL SELECT *, 0, 10 FROM c)
SELECT call, rank::INTEGER AS rank, index_name, doc_type, doc_id, score, total
FROM (SELECT *, count(*) OVER (PARTITION BY call) AS total FROM hits) WHERE rank > skip AND rank <= skip + size"""
FACETED_SEARCH_SQL = f"""
WITH h AS ({MATCH_SCORED_SQL})
SELECT a.channel, count(*) AS doc_count, max(h.score) AS max_score
FROM h JOIN articles a USING (index_name, doc_type, doc_id) WHERE a.channel IS NOT NULL
GROUP BY a.channel ORDER BY doc_count DESC, a.channel LIMIT {FACET_SIZE}"""
SEARCH_PAGE_SQL = f"""
WITH h AS (SELECT h.*, a.title FROM ({MATCH_SCORED_SQL}) h JOIN articles a USING (index_name, doc_type, doc_id)
           WHERE a.published_at >= {_utc(SEARCH_WINDOW[0])} AND a.published_at < {_utc(SEARCH_WINDOW[1])}),
     r AS (SELECT *, row_number() OVER (ORDER BY score DESC, index_name, doc_type, doc_id) AS rank,
                  count(*) OVER () AS total FROM h)
SELECT rank::INTEGER AS rank, index_name, doc_type, doc_id, score, title, total FROM r
WHERE rank > {PAGE_FROM} AND rank <= {PAGE_FROM + PAGE_SIZE}"""
MATCH_ALL_SQL = "SELECT index_name, doc_type, doc_id, 1.0::DOUBLE AS score FROM articles"
FILTER_SEARCH_SQL = f"""
SELECT index_name, doc_type, doc_id FROM articles
WHERE coalesce(channel = 'breaking' AND views >= 1000, FALSE)
   OR coalesce(published_at >= {_utc('2026-03-01T00:00:00Z')} AND published_at < {_utc('2026-04-01T00:00:00Z')}
               AND len(list_filter(scores, lambda x: x > 9.0)) > 0, FALSE)"""
GET_DOCUMENTS_SQL = """
SELECT index_name, doc_type, doc_id, 1.0::DOUBLE AS score FROM articles
WHERE doc_id IN (SELECT parent_id FROM comments WHERE parent_id IS NOT NULL)"""
DOCUMENTS_EXIST_SQL = """
SELECT d.doc_id, d.doc_id IN (SELECT doc_id FROM articles) AS "exists"
FROM (SELECT DISTINCT doc_id FROM doc_actions WHERE doc_id IS NOT NULL) d"""
NAMED_DOC_COUNTS_SQL = f"""
SELECT 'breaking' AS name, count(*) FILTER (WHERE channel = 'breaking') AS doc_count FROM articles
UNION ALL SELECT 'untitled', count(*) FILTER (WHERE title IS NULL OR title = '') FROM articles
UNION ALL SELECT 'unrated', count(*) FILTER (WHERE rating IS NULL) FROM articles
UNION ALL SELECT 'discussed', count(*) FILTER (WHERE len(replies) >= 1) FROM articles
UNION ALL SELECT 'future', count(*) FILTER (WHERE published_at > {_utc('2026-07-01T00:00:00Z')}) FROM articles"""
SEARCH_AGGREGATIONS_SQL = """
WITH t AS (SELECT DISTINCT index_name, doc_type, doc_id, unnest(tags) AS tag, views, rating FROM articles)
SELECT tag, count(*) AS doc_count, avg(views) AS avg_views, max(rating) AS max_rating
FROM t WHERE tag IS NOT NULL GROUP BY tag"""
KEYWORD_SUBFIELD_SQL = """
SELECT title, count(*) AS n_docs FROM articles WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2"""
TOP_K_SQL = """
SELECT index_name, rank::INTEGER AS rank, doc_type, doc_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY views DESC NULLS LAST, doc_type, doc_id) AS rank
  FROM articles) WHERE rank <= 10"""
