"""Removal of passages that an earlier document already holds."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docsift.llm.groups import by_bucket, grouped, packed, unpacked
from docsift.llm.words import WordHashes

BASE = 0x9E3779B97F4A7C15
NO_ID = np.iinfo(np.int64).max
RESULT = ("doc_id long, text string, removed array<struct<start: int, end: int>>, "
          "n_words long, n_removed long")


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hashes (modulo 2^64) of all windows of that many consecutive word hashes."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    power = np.full(len(words), BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    back = np.full(len(words), pow(BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    back = np.cumprod(back, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power, dtype=np.uint64)])
    rolled = (sums[window:] - sums[:-window]) * back[: len(words) - window + 1]
    return rolled ^ (rolled >> np.uint64(31))


def _windows(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a part's documents: ids, first word of each document, window hashes and the document of each window."""
    hashes = WordHashes()
    words = [hashes.of((text or b"").split()) for text in table["text"].to_pylist()]
    ids = np.array([NO_ID if i is None else i for i in table["doc_id"].to_pylist()], np.int64)
    starts = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    flat = np.concatenate(words)
    keys = window_hashes(flat, window)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(starts))[: len(keys)]
    inside = np.arange(len(keys)) + window <= starts[1:][owner]
    return ids, starts, keys[inside], np.flatnonzero(inside)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Each document without the words that repeat a passage of a document with a smaller doc_id.

    Every window of ``window`` consecutive words is hashed and counted over the whole corpus. A window that also starts
    in a document with a smaller id is a repeat; overlapping and adjoining repeats merge into maximal intervals
    (``removed``, word positions from 0, end exclusive). Windows are judged on the input, not on what is left of it.

    Returns doc_id, text (kept words joined by one space), removed, n_words, n_removed; other columns are ignored.
    Null and empty texts have no words and stay as "". Documents that share an id do not affect each other. Documents
    without an id count as the last ones and not as earlier than each other. An empty table gives an empty result.
    """
    parts, bits = grouped(docs)

    def send(table: pa.Table) -> pa.Table:
        keys = np.unique(_windows(table, window)[2])
        rows = [(b, packed(keys[s])) for b, s in by_bucket(keys, bits)]
        return pa.table({"bucket": pa.array([b for b, _ in rows], pa.int32()),
                         "part": pa.array([table["part"][0].as_py()] * len(rows), pa.int32()),
                         "keys": pa.array([k for _, k in rows], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """For each part the keys that a part with smaller ids has sent too, as one bit per key."""
        table = table.sort_by("part")
        sent = [unpacked(k) for k in table["keys"].to_pylist()]
        keys = np.concatenate(sent)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        seen = np.zeros(len(keys), bool)
        seen[order[1:]] = keys[1:] == keys[:-1]
        ends = np.cumsum([len(k) for k in sent])
        return pa.table({"part": table["part"], "bucket": table["bucket"],
                         "seen": pa.array([np.packbits(s).tobytes() for s in np.split(seen, ends[:-1])], pa.binary())})

    def strip(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, starts, keys, at = _windows(table, window)
        unique, which = np.unique(keys, return_inverse=True)
        seen = np.zeros(len(unique), bool)
        bitmaps = dict(zip(answers["bucket"].to_pylist(), answers["seen"].to_pylist()))
        for bucket, stretch in by_bucket(unique, bits):
            size = stretch.stop - stretch.start
            seen[stretch] = np.unpackbits(np.frombuffer(bitmaps[bucket], np.uint8), count=size).astype(bool)
        owner = ids[np.searchsorted(starts, at, side="right") - 1]
        first = np.full(len(unique), NO_ID, np.int64)
        np.minimum.at(first, which, owner)
        repeats = at[seen[which] | (first[which] < owner)]
        change = np.zeros(starts[-1] + 1, np.int32)
        np.add.at(change, repeats, 1)
        np.add.at(change, repeats + window, -1)
        covered = np.cumsum(change[:-1]) > 0
        out = {"text": [], "removed": [], "n_words": [], "n_removed": []}
        for text, lo, hi in zip(table["text"].to_pylist(), starts.tolist(), starts[1:].tolist()):
            gone, words = covered[lo:hi], (text or b"").split()
            if gone.any():
                words = list(compress(words, ~gone))
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            out["text"].append(b" ".join(words))
            out["removed"].append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            out["n_words"].append(hi - lo)
            out["n_removed"].append(int(gone.sum()))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table({"doc_id": table["doc_id"], "text": pa.array(out["text"], pa.binary()).cast(pa.string()),
                         "removed": pa.array(out["removed"], span), "n_words": pa.array(out["n_words"], pa.int64()),
                         "n_removed": pa.array(out["n_removed"], pa.int64())})

    sent = parts.groupBy("part").applyInArrow(send, "bucket int, part int, keys binary")
    answers = sent.groupBy("bucket").applyInArrow(answer, "part int, bucket int, seen binary")
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(strip, RESULT)
