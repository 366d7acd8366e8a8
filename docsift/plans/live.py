"""The live news indexes: documents and their search terms, loaded, changed and published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift import KEY
from docsift.functions import analyzers as A
from docsift.operators import terms as T
from docsift.plans import ingest
from docsift.sources import news, snapshots
from docsift.sources.tables import new_folder, stored, table_path

TABLES = {"article": "articles", "comment": "comments"}
FIELDS = {"article": (*news.ARTICLE_FIELDS, "reading_minutes"), "comment": news.COMMENT_FIELDS}


def _first_load(spark: SparkSession, root: str, stored_docs: snapshots.Snapshot, touched: DataFrame,
                changed: dict[str, DataFrame], analysis: A.AnalysisRules) -> snapshots.Snapshot:
    """The documents of a data folder, left where they are, with a layer of changed ones; not yet published. Texts are
    analyzed after the change, so each only once, and all terms are in one layer."""
    layer = {snapshots.CHANGED: snapshots.write_table(touched, root, "changed")}
    layer |= {name: snapshots.write_table(rows, root, name) for name, rows in changed.items()}
    articles = snapshots.read(spark, snapshots.Snapshot(layers=(*stored_docs.layers, layer)), "articles")
    terms = T.first_terms(T.article_terms(articles.select(*KEY, "title", "body"), analysis), root)
    return snapshots.Snapshot(layers=(*stored_docs.layers, layer | terms.layers[0]), whole=terms.whole)


def _changed(stored_docs: DataFrame, loaded: DataFrame, doc_type: str) -> DataFrame:
    """Loaded documents that are new or differ from what is stored, in the columns of the stored table."""
    columns = list(FIELDS[doc_type])
    for column in set(columns) - set(stored_docs.columns):
        stored_docs = stored_docs.withColumn(column, F.lit(None).cast(loaded.schema[column].dataType))
    now = stored_docs.select(*KEY, F.struct(*columns).alias("now")).dropDuplicates(list(KEY))
    values = F.struct(*[F.col(c).cast(stored_docs.schema[c].dataType).alias(c) for c in columns]).alias("new")
    loaded = loaded.where(F.col("doc_type") == doc_type).select(*KEY, values)
    both = loaded.join(now, list(KEY), "left")
    return both.where(F.col("now").isNull() | ~F.col("new").eqNullSafe(F.col("now"))).select(*KEY, "new.*")


def load(spark: SparkSession, data_dir: str, root: str) -> snapshots.Snapshot:
    """Load the raw lines into the indexes published under root and bring their terms up to date.

    An accepted line replaces the document with its key or adds one; rejected lines go to a quarantine table with their
    reason. The first load takes over the documents of data_dir. Documents, terms and statistics appear together, and a
    load that changes no document, such as a repeated one, publishes nothing.
    """
    snapshot = snapshots.latest(spark, root)
    published = bool(snapshot.layers)
    if not published:
        snapshot = snapshots.Snapshot(layers=({name: table_path(data_dir, name) for name in TABLES.values()},))
    documents, _ = ingest.load(spark, data_dir, root)
    documents = documents.withColumn("extra", F.col("unmapped"))
    changed = {table: stored(_changed(snapshots.read(spark, snapshot, table), documents, doc_type), f"changed-{table}", root)
               for doc_type, table in TABLES.items()}
    touched = changed["articles"].select(*KEY).unionByName(changed["comments"].select(*KEY))
    analysis = A.AnalysisRules.from_table(news.rules(spark, data_dir))
    if not published:
        snapshot = _first_load(spark, root, snapshot, touched, changed, analysis)
    elif touched.isEmpty():
        return snapshot
    else:
        snapshot = T.with_changed_terms(snapshot, root, touched, T.article_terms(changed["articles"], analysis), changed)
    return snapshots.publish(spark, root, snapshot)


def load_and_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw lines and report what each index can be searched for: documents with text in a field, their mean
    length in tokens, and the number of different terms."""
    snapshot = load(spark, data_dir, root or new_folder(spark, "live"))
    terms = snapshots.read(spark, snapshot, "terms").select("index_name", "field", "term").distinct()
    counts = terms.groupBy("index_name", "field").agg(F.count(F.lit(1)).alias("n_terms"))
    return snapshots.read(spark, snapshot, "stats").join(counts, ["index_name", "field"]).select(
        "index_name", "field", "n_docs", "avgdl", "n_terms")
