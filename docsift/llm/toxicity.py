"""A toxicity classifier that is kept from judging texts by the groups of people they mention."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

BUCKETS = 1 << 22
EDGES = b"!\"#$%&'()*+,-./0123456789:;<=>?@[\\]^_`{|}~"

#: Words for groups of people; the words of one line take each other's place in the same sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf"),
    ("old", "young", "elderly"),
)


class Features(dict):
    """The number of each word as a feature; words lose signs and digits at both ends. Bounded memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        bare = word.strip(EDGES)
        value = self[word] = xxh32_intdigest(bare) % BUCKETS if bare else -1
        return value

    def of(self, text: bytes | None) -> set[int]:
        found = set(map(self.__getitem__, (text or b"").lower().split()))
        found.discard(-1)
        return found


@dataclass
class Classifier:
    """Features with a weight, ascending, and the weight that every text starts with."""

    features: np.ndarray
    weights: np.ndarray
    start: float

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1) of every whole text; null and empty texts get the score of no evidence."""
        weights, start = dict(zip(self.features.tolist(), self.weights.tolist())), self.start

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            features, known = Features(), weights.keys()
            for batch in batches:
                sums = [start + sum(map(weights.__getitem__, known & features.of(text)))
                        for text in batch["text"].to_pylist()]
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": logistic(np.array(sums, np.float64))})

        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        return rows.mapInArrow(score, "doc_id long, score double")

    def below(self, docs: DataFrame, limit: float = 0.5) -> DataFrame:
        """The documents, with all their columns, that score below the limit."""
        weights, start = dict(zip(self.features.tolist(), self.weights.tolist())), self.start
        highest = np.log(limit / (1 - limit))

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            features, known = Features(), weights.keys()
            for batch in batches:
                low = [start + sum(map(weights.__getitem__, known & features.of(text))) < highest
                       for text in batch["text"].cast(pa.binary()).to_pylist()]
                yield batch.filter(pa.array(low, pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _swapped(found: set[int], groups: list[list[int]]) -> Iterator[set[int]]:
    """The same text about others: each identity term in turn replaced by each other term of its line."""
    for group in groups:
        for term in found.intersection(group):
            for other in group:
                if other != term:
                    yield found - {term} | {other}


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = 30_000, fairness: float = 1.0,
          identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Classifier:
    """Learn which words mark toxic texts.

    ``labels`` has doc_id and toxic (1 or 0; other values are ignored); ``usable`` picks the rows to learn from. Of
    these about ``most``, drawn by a hash of doc_id, are used. Logistic regression learns from the set of words of each
    text. Every text with an identity term is also read with the term swapped for others of its kind. The squared
    change of the score's log-odds, times ``fairness``, is a penalty, so that a mention alone moves no score.
    Both classes weigh the same in total, however rare toxic texts are. Only words that occur clearly more often in one
    class take part, identity terms aside.

    Without labelled texts, or with one class only, the classifier gives every text the share of that class.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").where(F.col("toxic").isin(0, 1))
    if usable is not None:
        labels = labels.where(usable)
    count = labels.count()
    if count > most:
        drawn = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30))
        labels = labels.where(drawn < int(most / count * (1 << 30)))
    groups = [[xxh32_intdigest(term.encode().lower()) % BUCKETS for term in group] for group in identity_terms]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            texts = [np.array(sorted(features.of(t)), "<i4").tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch({"toxic": batch["toxic"], "features": pa.array(texts, pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sample = (texts.join(labels, "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
              .mapInArrow(read, "toxic int, features binary").toArrow())
    toxic = np.array(sample["toxic"].to_pylist(), np.float64)
    found = [np.frombuffer(f, "<i4") for f in sample["features"].to_pylist()]
    if not len(toxic) or toxic.min() == toxic.max():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return Classifier(np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))))

    features = _telling(found, toxic, np.array(sorted({t for g in groups for t in g})))
    others = [(row, swap) for row, f in enumerate(found) for swap in _swapped(set(f.tolist()), groups)]
    text, word = _pairs(found, features)
    pair_text, pair_word = _pairs([np.array(sorted(s), "<i4") for _, s in others], features)
    weights, start = _fit(text, word, toxic, len(features), [r for r, _ in others], pair_text, pair_word, fairness)
    return Classifier(features, weights, start)


def _telling(found: list[np.ndarray], toxic: np.ndarray, always: np.ndarray) -> np.ndarray:
    """Words whose share of texts differs between the classes by far more than chance, and those in ``always``."""
    words, which = np.unique(np.concatenate(found), return_inverse=True)
    rows = np.repeat(toxic, [len(f) for f in found])
    both, bad = np.bincount(which, minlength=len(words)), np.bincount(which, rows, minlength=len(words))
    share = toxic.mean()
    surprise = (bad - both * share) / np.sqrt(both * share * (1 - share) + 1)
    return np.union1d(words[(np.abs(surprise) > 5) & (both >= 5)], always)


def _pairs(texts: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each feature in each text."""
    flat = np.concatenate([np.empty(0, np.int64), *texts]).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    at = np.searchsorted(features, flat)
    known = (at < len(features)) & (features[np.minimum(at, len(features) - 1)] == flat)
    return rows[known], at[known]


def _fit(text, word, toxic, size, origin, pair_text, pair_word, fairness, rate=0.5, steps=600, ridge=1e-4):
    """Gradient descent with momentum scaled per weight (Adam) on log loss, ridge and the penalty for swapped terms."""
    weights, start = np.zeros(size), np.log(toxic.mean() / (1 - toxic.mean()))
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    mean, square, origin = np.zeros(size + 1), np.zeros(size + 1), np.array(origin, np.int64)
    for step in range(1, steps + 1):
        odds = start + np.bincount(text, weights[word], minlength=len(toxic))
        error = (logistic(odds) - toxic) * balance
        if len(origin):
            change = np.bincount(pair_text, weights[pair_word], minlength=len(origin)) + start - odds[origin]
            pull = 2 * fairness * change / len(origin)
            pulled = np.bincount(pair_word, pull[pair_text], minlength=size)
            error = error - np.bincount(origin, pull, minlength=len(toxic))
            lift = pull.sum()
        else:
            pulled, lift = 0, 0
        slope = np.append(np.bincount(word, error[text], minlength=size) + pulled + 2 * ridge * weights, error.sum() + lift)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = rate / (1 + step / 50) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, start = weights - move[:-1], start - move[-1]
    return weights, float(start)
