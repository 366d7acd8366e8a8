"""A backoff n-gram model of the corpus and the log-probability of every text under it."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.llm.groups import by_bucket, from_planes, grouped, packed, planes, unpacked
from docsift.llm.words import WordHashes

END = b" "  # no word holds a space
PAIR = np.uint64(0x9E3779B97F4A7C15)
RESULT = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")
VOCABULARY_LIMIT = 300_000


class BackoffAutomaton:
    """States are the root and every known word as context; arcs read one word each.

    A state has arcs for the words that followed its context, weighted with their smoothed log10 probability. For any
    other word it has a failure arc to the root, weighted with the share of probability kept for unseen successors.
    The root reads every word.
    """

    def __init__(self, words: list[float], known: list[bool], successors: dict[int, float], kept: float):
        self.words, self.known, self.successors = words, known, successors
        self.failure = math.log10(kept)

    def score(self, tokens: list[int], start: int) -> float:
        """The log10 probability of the tokens, read from left to right from the state of token ``start``."""
        words, known, arcs, failure, size = self.words, self.known, self.successors, self.failure, len(self.words)
        total, state = 0.0, start
        for token in tokens:
            if known[state]:
                weight = arcs.get(state * size + token)
                total += failure + words[token] if weight is None else weight
            else:
                total += words[token]
            state = token
        return total


def _vocabulary(docs: DataFrame, held_out: Column) -> tuple[int, int]:
    """Tokens and distinct tokens of all training documents."""

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update((text or b"").lower().split())
                counts[END] += 1
                if len(counts) > VOCABULARY_LIMIT:
                    yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()),
                                           "n": pa.array(counts.values(), pa.int64())})
                    counts = Counter()
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    texts = docs.where(~held_out).select(F.col("text").cast("binary").alias("text"))
    words = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return tokens, distinct


def score_texts(docs: DataFrame, held_out: Column | None = None, weight: float = 0.3) -> DataFrame:
    """The log10 probability of every whole text under a bigram model of all texts that are not held out.

    Tokens are the words of the lower-cased (A-Z) text, then one end token. A word's own probability is
    (c + 1) / (N + V + 1) with its count c, all N and the V distinct training tokens. After a known context v,
    P(w|v) = weight * c(vw) / c(v) + (1 - weight) * P(w); ``weight`` is the trust in seen pairs. The first word follows
    the end token of another text. Counts cover all training documents and are exact.

    ``held_out`` marks the documents to keep out of the counts (null: not held out).
    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens (N), base_score (each
    word by its own probability alone) and score. Null and empty texts are one end token. Repeated rows count each
    time. An empty table gives an empty result.
    """
    held_out = F.coalesce(held_out, F.lit(False)) if held_out is not None else F.lit(False)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    train_tokens, distinct = _vocabulary(docs, F.col("held_out"))
    all_words = train_tokens + distinct + 1
    # The mark travels as the first byte of the text, so that parts keep their three columns.
    marked = docs.select("doc_id", F.concat(F.when(F.col("held_out"), F.lit("1")).otherwise(F.lit("0")),
                                            F.coalesce("text", F.lit(""))).alias("text"))
    parts, bits = grouped(marked)

    def tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of a part: token hashes with an end token before and after each text, where texts start, marks."""
        hashes = WordHashes()
        end = np.array([hashes[END]], np.uint64)
        texts = table["text"].to_pylist()
        each = [np.concatenate([hashes.of(t[1:].lower().split()), end]) for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(e) for e in each])]).astype(np.int64)
        return np.concatenate([end, *each]), starts, np.array([t[:1] == b"1" for t in texts])

    def pairs(flat: np.ndarray) -> np.ndarray:
        mixed = (flat[:-1] * PAIR + flat[1:]) * PAIR
        return mixed ^ (mixed >> np.uint64(29))

    def send(table: pa.Table) -> pa.Table:
        flat, starts, marks = tokens(table)
        trained = np.repeat(~marks, np.diff(starts))
        out = {"bucket": [], "part": [], "size": [], "keys": [], "counts": []}
        for size, keys in ((1, flat[1:]), (2, pairs(flat))):
            unique, which = np.unique(keys, return_inverse=True)
            counts = np.bincount(which[trained], minlength=len(unique)).astype("<u4")
            for bucket, stretch in by_bucket(unique, bits):
                out["bucket"].append(bucket)
                out["part"].append(table["part"][0].as_py())
                out["size"].append(size)
                out["keys"].append(packed(unique[stretch]))
                out["counts"].append(planes(counts[stretch]))
        return pa.table(out, schema=pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("size", pa.int32()),
                                               ("keys", pa.binary()), ("counts", pa.binary())]))

    def add(table: pa.Table) -> pa.Table:
        """The corpus-wide count of every key, for each part that sent it."""
        keys = [unpacked(k) for k in table["keys"].to_pylist()]
        counts = np.concatenate([from_planes(c, "<u4") for c in table["counts"].to_pylist()])
        unique, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, counts, minlength=len(unique)).astype("<u8")[which]
        ends = np.cumsum([len(k) for k in keys])
        return pa.table({"part": table["part"], "bucket": table["bucket"], "size": table["size"],
                         "counts": pa.array([planes(t) for t in np.split(total, ends[:-1])], pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        flat, starts, marks = tokens(table)
        replies = {(s, b): c for s, b, c in zip(*(answers[n].to_pylist() for n in ("size", "bucket", "counts")))}

        def corpus_counts(size: int, unique: np.ndarray) -> np.ndarray:
            found = [from_planes(replies[size, b], "<u8") for b, _ in by_bucket(unique, bits)]
            return np.concatenate(found).astype(np.float64)

        words, which = np.unique(flat, return_inverse=True)
        counts = corpus_counts(1, words)
        own = (counts + 1) / all_words
        unique, first = np.unique(pairs(flat), return_index=True)
        together = corpus_counts(2, unique)
        first, together = first[together > 0], together[together > 0]
        before, after = which[first], which[first + 1]
        smoothed = np.log10(weight * together / counts[before] + (1 - weight) * own[after])
        automaton = BackoffAutomaton(np.log10(own).tolist(), (counts > 0).tolist(),
                                     dict(zip((before * len(words) + after).tolist(), smoothed.tolist())), 1 - weight)
        end = int(which[0])
        which = which[1:]
        base, known = np.log10(own)[which], counts[which] > 0
        n = np.diff(starts)
        spans = list(zip(starts.tolist(), starts[1:].tolist()))
        return pa.table({
            "doc_id": table["doc_id"], "held_out": marks, "n_tokens": n,
            "n_known": pa.array([int(known[a:b].sum()) for a, b in spans], pa.int64()),
            "train_tokens": np.full(len(n), train_tokens),
            "base_score": pa.array([float(base[a:b].sum()) for a, b in spans], pa.float64()),
            "score": pa.array([automaton.score(which[a:b].tolist(), end) for a, b in spans], pa.float64())})

    sent = parts.groupBy("part").applyInArrow(send, "bucket int, part int, size int, keys binary, counts binary")
    answers = sent.groupBy("bucket", "size").applyInArrow(add, "part int, bucket int, size int, counts binary")
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, RESULT)
