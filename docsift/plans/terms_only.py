"""Comments that can be searched but are not stored: only their keys, their parents and the terms of their text stay."""

from __future__ import annotations

from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift import KEY
from docsift.functions import analyzers as A
from docsift.operators import terms as T
from docsift.operators.scoring import query_terms, score_published_terms
from docsift.sources import news, snapshots
from docsift.sources.tables import new_folder

FIELD = "text"
WHOLE = ("index", "delete")  # actions that need no stored document


class SourceNotStored(ValueError):
    """The request needs original documents of a type that keeps none."""


class TermsOnlyComments:
    """The published keys and terms of comments under a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def write(self, comments: DataFrame) -> None:
        """Replace all that is kept by the terms of these comments."""
        first = T.first_terms(T.field_terms(comments, FIELD, A.icu), self.root)
        keys = snapshots.write_table(comments.select(*KEY, "parent_id"), self.root, "keys")
        version = snapshots.latest(self.spark, self.root).version
        snapshots.publish(self.spark, self.root, snapshots.Snapshot(version, (first.layers[0] | {"keys": keys},), first.whole))

    def apply(self, actions: DataFrame) -> None:
        """Index whole comments and delete comments: rows of seq, op, the key, parent_id and text.

        The last action on a key counts; those without a full key are ignored. Patches and scripts change a stored
        document, so with any of them nothing is applied and SourceNotStored raised.
        """
        refused = actions.where(~F.coalesce(F.col("op").isin(*WHOLE), F.lit(False))).first()
        if refused is not None:
            raise SourceNotStored(f"action {refused['seq']} ({refused['op']}) changes a stored document, but comments are kept "
                                  "without their source; index the whole comment instead")
        last = (actions.dropna(subset=list(KEY)).groupBy(*KEY)
                .agg(F.max_by(F.struct("op", "parent_id", FIELD), "seq").alias("last")).select(*KEY, "last.*"))
        kept = last.where("op = 'index'")
        snapshots.publish(self.spark, self.root, T.with_changed_terms(
            snapshots.latest(self.spark, self.root), self.root, last, T.field_terms(kept, FIELD, A.icu),
            {"keys": kept.select(*KEY, "parent_id")}))

    def copy_to(self, index_name: str) -> NoReturn:
        """Copying reads the original documents, so it is refused."""
        raise SourceNotStored(f"comments are kept without their source and cannot be copied to {index_name}; load them there "
                              "from where they came from")

    def keys(self) -> DataFrame:
        """The key and parent of every comment."""
        return snapshots.read(self.spark, snapshots.latest(self.spark, self.root), "keys").select(*KEY, "parent_id")

    def search(self, q: str | None) -> DataFrame:
        """(key..., score, source) of the comments that hold a word of q; the source is null, as none is kept."""
        words = query_terms(self.spark, q, A.icu)
        hits = score_published_terms(*T.read_index(self.spark, self.root), {FIELD: words})
        return hits.select(*KEY, "score", F.lit(None).cast("string").alias("source"))


def search_without_source(spark: SparkSession, data_dir: str, q: str = "La für for", root: str | None = None) -> DataFrame:
    """Rank the comments for a query after keeping nothing of them but keys and terms."""
    kept = TermsOnlyComments(spark, root or new_folder(spark, "terms-only"))
    kept.write(news.comments(spark, data_dir, "parent_id", FIELD))
    return kept.search(q)
