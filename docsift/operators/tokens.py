"""Token tables: one row per (document key, field, position, term).

A documents table is turned into (key, field, value) rows with one ``inline``
over a small literal array, so several fields are analyzed in the same scan and
projection; the analyzer expression then yields positioned tokens that are
inlined into rows. No shuffle is involved: token tables stay partitioned like
the documents they come from.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift import KEY


def field_values(docs: DataFrame, fields: Mapping[str, Column | str], key=KEY) -> DataFrame:
    """(key..., field, value) with one row per document and field."""
    arr = F.array(*[
        F.struct(F.lit(name).alias("field"), (F.col(c) if isinstance(c, str) else c).cast("string").alias("value"))
        for name, c in fields.items()
    ])
    return docs.select(*key, F.inline(arr))


def tokenize(docs: DataFrame, fields: Mapping[str, Column | str],
             analyzer: Callable[[Column], Column], key=KEY) -> DataFrame:
    """Analyze every listed field; null or token-less values give no rows."""
    fv = field_values(docs, fields, key)
    return fv.select(*key, "field", F.inline(analyzer(F.col("value"))))


def tokenize_per_row(docs: DataFrame, fields: Mapping[str, Column | str],
                     analyzer_of_row: Callable[[Column, Column], Column], key=KEY) -> DataFrame:
    """Like :func:`tokenize` but the analyzer may depend on the field name."""
    fv = field_values(docs, fields, key)
    return fv.select(*key, "field", F.inline(analyzer_of_row(F.col("field"), F.col("value"))))


def term_frequencies(tokens: DataFrame, key=KEY, doc_len: DataFrame | None = None) -> DataFrame:
    """(key, field, term, tf) from a token table."""
    return tokens.groupBy(*key, "field", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
