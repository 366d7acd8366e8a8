"""Corpus-wide counts of word sequences, exchanged in packed arrays between groups of documents.

One row per word sequence would shuffle far more than the text itself. Instead documents with neighbouring ids form
groups of some megabytes. A group hashes its sequences and sends each hash range ("bucket") one sorted, packed array of
distinct hashes. The bucket answers each group with one packed array. A sequence that occurs in very many documents
therefore reaches its bucket once per group and not once per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 8 << 20
BUCKET_KEYS = 2 << 20


def grouped(docs: DataFrame) -> tuple[DataFrame, int]:
    """Columns part, doc_id and text (as bytes), and the number of bits that choose a bucket.

    Parts are ranges of doc_id in ascending order; documents without an id form the last part.
    The boundaries come from quantiles over all ids.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(size / GROUP_BYTES)
    ids = docs.select(F.col("doc_id").cast("double").alias("id"))
    inner = ids.approxQuantile("id", [i / count for i in range(1, count)], 0.2 / count) if count > 1 else []
    cut = Bucketizer(splits=[-math.inf, *(sorted(set(inner)) or [0.0]), math.inf], inputCol="id", outputCol="part",
                     handleInvalid="keep")
    parts = cut.transform(docs.withColumn("id", F.coalesce(F.col("doc_id").cast("double"), F.lit(math.nan))))
    # Words have about six bytes; only the size of buckets depends on it.
    bits = max(1, math.ceil(math.log2(max(1, size / 6 / BUCKET_KEYS))))
    return parts.select(F.col("part").cast("int").alias("part"), "doc_id", "text"), bits


def by_bucket(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets that hold some of the sorted keys, each with its stretch of them."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    edges = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    return ((b, slice(lo, hi)) for b, (lo, hi) in enumerate(zip(edges, edges[1:])) if hi > lo)


def planes(values: np.ndarray) -> bytes:
    """Numbers stored byte by byte, lowest first: the high bytes of small numbers are all zero and compress away."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def packed(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as the differences between neighbours."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, "<u8"), dtype=np.uint64)
