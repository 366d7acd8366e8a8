"""Readers for the news index tables.

Documents: ``articles`` (type article) and ``comments`` (type comment, child of
article through ``parent_id``). Specifications: ``index_catalog``,
``type_specs``, ``field_specs`` and ``analysis_rules``. Requests:
``doc_actions``, ``raw_docs`` and ``keystrokes``.

Readers select only the columns a job asks for, so Parquet reads no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift import KEY
from docsift.sources.tables import read_table

ARTICLE_FIELDS = ("title", "body", "lang", "tags", "channel", "views", "rating", "scores",
                  "published_at", "replies", "meta", "suggest", "extra")
COMMENT_FIELDS = ("parent_id", "author", "text", "votes", "posted_at", "ip_hash")
# The catalog lists one row per index; it is configuration, bounded by the
# number of indexes, so joining it by broadcast is safe.


def articles(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    df = read_table(spark, data_dir, "articles")
    return df.select(*KEY, *cols) if cols else df.select(*KEY, *ARTICLE_FIELDS)


def comments(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    df = read_table(spark, data_dir, "comments")
    return df.select(*KEY, *cols) if cols else df.select(*KEY, *COMMENT_FIELDS)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_catalog")


def type_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "type_specs").dropDuplicates(["index_name", "doc_type"])


def field_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "field_specs")


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analysis_rules")


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_actions")


def raw_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_docs")


def keystrokes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keystrokes")


def article_language(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Articles with ``lang_code``, the language of their index in the catalog."""
    langs = catalog(spark, data_dir).select("index_name", F.col("lang").alias("lang_code"))
    return articles(spark, data_dir, *cols).join(langs, "index_name", "left")


def v1_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexes that the shared search alias names (the live v1 indexes)."""
    return catalog(spark, data_dir).where(F.col("search_alias") == "news-search").select("index_name")
