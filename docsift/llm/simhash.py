"""Near duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from docsift.llm.components import connected_components
from docsift.llm.storage import stored

SEED = 42
BLOCK = 15
BITS = 64


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the hashes of all word shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    count = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends + 1])[:count].tolist()
    stops = ends[-count:].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, count, 4096):
        bits = np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _code_words() -> tuple[np.ndarray, np.ndarray]:
    """For every 15-bit value the nearest word of the Hamming code, and the words at distance two (-1: none).

    The code is perfect with covering radius 1: each value lies within one bit of exactly one code word.
    """
    values = np.arange(1 << BLOCK)
    syndrome = np.zeros(len(values), np.int64)
    for bit in range(BLOCK):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    home = values ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
    near = np.full((len(values), BLOCK // 2), -1)
    place = np.zeros(len(values), np.int64)
    for i in range(BLOCK):
        for j in range(i):
            found = np.flatnonzero((syndrome == ((i + 1) ^ (j + 1))) & (syndrome > 0))
            near[found, place[found]] = values[found] ^ (1 << i | 1 << j)
            place[found] += 1
    return home, near


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of each fingerprint, as (index of the fingerprint, anchor): two that differ in at most 4 bits share one.

    Such fingerprints differ in at most 2 bits in one 32-bit half. There a value halfway is at most one bit from both.
    The anchors of a half are the pairs of code words over its two 15-bit blocks, which cover every value within one
    bit per block. So both fingerprints lie within the covering radius plus one bit of the anchor of the value halfway,
    and each is sent to all anchors of that range: its own and up to 14 others in each half.
    """
    home, near = _code_words()
    index, found = [], []
    for half in (0, 1):
        mask = np.uint64((1 << BLOCK) - 1)
        blocks = [(prints >> np.uint64(at) & mask).astype(np.int64) for at in (32 * half, 32 * half + BLOCK)]
        own = [home[b] for b in blocks]
        choices = [(own[0], own[1])]
        choices += [(near[blocks[0], k], own[1]) for k in range(near.shape[1])]
        choices += [(own[0], near[blocks[1], k]) for k in range(near.shape[1])]
        for first, second in choices:
            there = np.flatnonzero((first >= 0) & (second >= 0))
            index.append(there)
            found.append((half << 2 * BLOCK) | first[there] << BLOCK | second[there])
    return np.concatenate(index), np.concatenate(found)


def _links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough links between fingerprints to connect all that are linked directly or through others.

    A reached fingerprint is compared with those not yet reached only, so a dense group costs little more than its size.
    """
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            near = np.bitwise_count(prints[left] ^ prints[queue.pop()]) <= distance
            if near.any():
                reached = left[near]
                queue.extend(reached.tolist())
                a.append(np.full(len(reached), prints[start]))
                b.append(prints[reached])
                left = left[~near]
    none = [np.empty(0, np.uint64)]
    return np.concatenate(a or none), np.concatenate(b or none)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The SimHash fingerprint of every text and the group of texts that it is linked to.

    Texts are lower-cased (A-Z) and cut into words; every shingle of ``shingle`` words counts, repeats included (a
    shorter text is one shingle; a null, empty or blank one has fingerprint zero). Fingerprints that differ in at most
    ``distance`` bits (4 at most) are linked.

    Only distinct fingerprints are compared, each with those at its anchors (see ``anchors``), so copies cost nothing.
    Returns doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id that links lead to, itself included);
    other columns are ignored. Documents without an id take part and get the component_id of their group, null if no
    member has an id. An empty table gives an empty result.
    """
    return _groups(docs, shingle, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _row_hash() -> Column:
    """Tells rows with the same doc_id apart by their texts."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text")).alias("row_hash")


def _groups(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Of every row: doc_id, row_hash, print, component (the smallest fingerprint of its group) and component_id."""
    if not 0 <= distance <= 4:
        raise ValueError("the anchors cover distances of 0 to 4 bits")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "row_hash": batch["row_hash"], "print": found.view(np.int64)})

    def at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy()
            index, found = anchors(values.view(np.uint64))
            yield pa.record_batch({"anchor": found, "print": values[index]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches are sorted by anchor; the last anchor of a batch waits for the next one."""
        rest = np.empty((2, 0), np.int64)
        for batch in batches:
            rest = np.concatenate([rest, [batch["anchor"].to_numpy(), batch["print"].to_numpy()]], axis=1)
            cut = np.searchsorted(rest[0], rest[0, -1])
            yield linked(rest[:, :cut])
            rest = rest[:, cut:]
        yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        at, values = rows[0], rows[1].view(np.uint64)
        edges = np.flatnonzero(np.diff(at, prepend=-1, append=-1)) if len(at) else np.zeros(1, np.int64)
        sizes = np.diff(edges)
        a, b = [], []
        for size in (2, 3):  # nearly all shared anchors have few fingerprints
            first = edges[:-1][sizes == size]
            for i in range(size):
                for j in range(i):
                    near = np.bitwise_count(values[first + i] ^ values[first + j]) <= distance
                    a.append(values[first + j][near])
                    b.append(values[first + i][near])
        for start, size in zip(edges[:-1][sizes > 3].tolist(), sizes[sizes > 3].tolist()):
            found = _links(values[start:start + size], distance)
            a.append(found[0])
            b.append(found[1])
        none = np.empty(0, np.uint64)
        return pa.record_batch({"a": np.concatenate([none, *a]).view(np.int64),
                                "b": np.concatenate([none, *b]).view(np.int64)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row_hash(), F.col("text").cast("binary").alias("text"))
    marked = stored(rows.mapInArrow(prints, "doc_id long, row_hash long, print long"), "fingerprints")
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    placed = distinct.select("print").mapInArrow(at_anchors, "anchor long, print long")
    links = placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")
    members = connected_components(links).select(F.col("a").alias("print"), F.col("b").alias("component"))
    grouped = distinct.join(members, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(least, "component").select("print", "component", "component_id"), "print")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents, with all their columns, less near duplicates: of each group (see ``near_duplicates``) one row stays.

    It is the one with the smallest id; rows without an id come last. Rows that share an id but not a text are documents
    of their own, and each is judged by its own group.
    """
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")
    first = _groups(docs, shingle, distance).groupBy("component").agg(F.min(place).alias("first"))
    number = lambda name: F.coalesce(F.col(name).cast("long"), F.lit(0)).alias("number")
    first = first.select(number("first.doc_id"), "first.row_hash")
    rows = docs.select(number("doc_id"), _row_hash(), F.struct("*").alias("row"))
    key = ["number", "row_hash"]
    return rows.join(first, key, "left_semi").dropDuplicates(key).select("row.*")
