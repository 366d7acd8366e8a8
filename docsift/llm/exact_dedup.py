"""Exact duplicates, found by inserting whole texts into compressed radix tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.words import single_spaced

TRIE_BYTES = 64 << 20
OWNERS = "length long, digest binary, text binary, keep_id long, group_size long"

#: One row per document: the copy that stays is the one with the smallest id.
EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS keep_id, count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text) AS kept, sha256(text) AS text_sha256
FROM normal
"""


class Node:
    """A stretch of bytes that all texts below share; where a text ends, its owner: smallest id, count and digest."""

    __slots__ = ("label", "branches", "owner")

    def __init__(self, label: bytes):
        self.label, self.branches, self.owner = label, {}, None


def _shared(a: bytes, b: bytes) -> int:
    """The length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def insert(root: Node, text: bytes, doc_id: int | None, count: int, digest: bytes) -> int:
    """Add copies of a text below root; returns the bytes that the trie grew by."""
    node, rest, grown = root, text, 0
    while rest:
        branch = node.branches.get(rest[0])
        if branch is None:
            branch = node.branches[rest[0]] = Node(rest)
            node, rest, grown = branch, b"", len(rest)
            break
        same = len(branch.label) if rest.startswith(branch.label) else _shared(branch.label, rest)
        if same < len(branch.label):
            upper = node.branches[rest[0]] = Node(branch.label[:same])
            branch.label = branch.label[same:]
            upper.branches[branch.label[0]] = branch
            branch = upper
        node, rest = branch, rest[same:]
    if node.owner is None:
        node.owner = (doc_id, count, digest)
        return grown + 300
    smallest, copies, _ = node.owner
    ids = [i for i in (smallest, doc_id) if i is not None]
    node.owner = (min(ids, default=None), copies + count, digest)
    return grown


def owners(node: Node, before: bytes = b"") -> Iterator[tuple[bytes, int | None, int, bytes]]:
    """Every text in or below node with its owner."""
    stack = [(node, before)]
    while stack:
        node, before = stack.pop()
        text = before + node.label
        if node.owner:
            yield text, *node.owner
        stack.extend((branch, text) for branch in node.branches.values())


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The owner of every text in a partition.

    When the trie outgrows its memory, it is written out subtree by subtree and begun anew. Where equal texts arrive one
    after the other, a text that has left never returns, and so its owner is final.
    """

    def subtrees(root: Node) -> Iterator[Node]:
        if root.owner:
            alone = Node(b"")
            alone.owner = root.owner
            yield alone
        while root.branches:  # what has been written is freed
            yield root.branches.popitem()[1]

    def rows(node: Node) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for row in owners(node):
            found.append(row)
            held += len(row[0])
            if held > 4 << 20:
                yield batch(found)
                found, held = [], 0
        if found:
            yield batch(found)

    def batch(found: list) -> pa.RecordBatch:
        text, ids, counts, digests = zip(*found)
        return pa.record_batch({"length": pa.array(map(len, text), pa.int64()), "digest": pa.array(digests, pa.binary()),
                                "text": pa.array(text, pa.binary()), "keep_id": pa.array(ids, pa.int64()),
                                "group_size": pa.array(counts, pa.int64())})

    root, held, last = Node(b""), 0, None
    for part in batches:
        columns = (part[n].to_pylist() for n in ("digest", "text", "keep_id", "group_size"))
        for digest, text, doc_id, count in zip(*columns):
            if held > TRIE_BYTES and digest != last:
                yield from chain.from_iterable(map(rows, subtrees(root)))
                root, held = Node(b""), 0
            held += insert(root, text, doc_id, count, digest)
            last = digest
    yield from chain.from_iterable(map(rows, subtrees(root)))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document the copy of its text that stays, the size of its group and whether it is the one kept.

    Texts are equal when they are identical after each run of white space is made one space; null counts as empty.
    Each task first merges the copies that it reads, so a text with very many copies sends one row per task. The
    merged texts meet in partitions by length and content hash, where a compressed radix trie compares whole byte
    strings and holds the smallest id of each.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text); other columns are ignored.
    Documents without an id stay only where no copy has one (keep_id null). Rows that share text and smallest id are
    all kept. An empty table gives an empty result.
    """
    rows = (docs.select(F.col("doc_id").cast("long"), single_spaced(F.col("text")).alias("text"))
            .withColumn("digest", F.unhex(F.sha2("text", 256))))
    texts = rows.select(F.octet_length("text").cast("long").alias("length"), "digest",
                        F.col("text").cast("binary").alias("text"), F.col("doc_id").alias("keep_id"),
                        F.lit(1).cast("long").alias("group_size"))
    merged = texts.mapInArrow(_owned, OWNERS)
    owned = (merged.repartition("length", "digest").sortWithinPartitions("length", "digest").mapInArrow(_owned, OWNERS)
             .select("digest", "keep_id", "group_size"))
    return (rows.select("doc_id", "digest").join(owned, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
