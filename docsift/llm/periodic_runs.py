"""Stretches of a text that repeat a sequence of words over and over.

A run is a stretch of words that has a period, holds that period at least twice and cannot be extended. Each run has a
Lyndon root: a piece as long as the period that is smaller than all its own endings, in one of the two orders of the
alphabet. So the longest Lyndon word at every position, under an order and its reverse, names all candidates. They come
from the first phase of Baier's suffix sorting, which gathers suffixes into groups by exactly these words. A candidate's
extent follows from how far the text agrees with itself one period further, to both sides.

Most words of ordinary prose lie in no repeated sequence at all and are set aside first: see :func:`repeating`.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.words import bounded_parts

END = -1  # stands between texts and agrees with nothing
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def repeating(words: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a sequence of least/2 words that occurs again in their text; the others are in no run.

    A run of period q has a length of at least 2q and ``least``. So every word of it lies in least/2 words that are found
    once more in it, q words further or earlier. ``words`` are the numbers of the words of texts, each followed by END.
    """
    size = max(1, least // 2)
    if len(words) <= size:
        return np.zeros(len(words), bool)
    ends = np.cumsum(words == END)
    text = (ends - (words == END))[:len(words) - size + 1]  # its number
    keys = text.astype(np.uint64)
    for i in range(size):
        keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words[i:len(keys) + i].astype(np.uint64)
    at = np.flatnonzero(ends[size - 1:] == text)  # the sequences that end within their text
    at = at[np.argsort(keys[at], kind="stable")]
    same = keys[at[1:]] == keys[at[:-1]]
    steps = np.zeros(len(words) + 1, np.int64)
    again = np.union1d(at[1:][same], at[:-1][same])
    steps[again] += 1
    steps[again + size] -= 1
    return np.cumsum(steps)[:-1] > 0


def lyndon_lengths(words: list[int], reverse: bool = False) -> np.ndarray:
    """The length of the longest Lyndon word at each position, by the first phase of Baier's suffix sorting.

    Suffixes form groups, at first by their first word; the groups are taken from the highest to the lowest. Each suffix
    of a group points to the nearest earlier one in a lower group. Suffixes that are pointed at have the group's words
    next to their own: they leave their group for a new one just above it, the more pointers the higher. The words that a
    group has in common are final when its turn comes, and they are the Lyndon words looked for.

    ``words`` begins with END, which takes no part. ``reverse`` puts greater numbers first.
    """
    members: dict[int, list[int]] = defaultdict(list)
    for at, word in enumerate(words):
        members[word].append(at)
    del members[END]
    groups = [members[word] for word in sorted(members, reverse=reverse)]
    shared = [1] * len(groups)  # how many words the suffixes of a group have in common
    below, above = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    group = [END] * len(words)
    for number, places in enumerate(groups):
        for at in places:
            group[at] = number
    lower = list(range(len(words)))  # leads to the nearest position, at or before, whose group is still to come
    lengths = np.zeros(len(words), np.int64)
    top = len(groups) - 1
    while top >= 0:
        current, size = [at for at in groups[top] if group[at] == top], shared[top]
        groups[top] = None
        lengths[current] = size
        for at in current:
            lower[at] = at - 1
        pointed = []
        for at in current:
            while (to := lower[at]) != at:
                lower[at] = lower[to]  # shortens the way for later searches
                at = to
            if group[at] != END:
                pointed.append(at)
        made = {}
        for at, times in Counter(pointed).most_common():
            old = group[at]
            new = made.get((times, old))
            if new is None:
                new = made[times, old] = len(groups)
                higher = above[old]
                groups.append([])
                shared.append(shared[old] + times * size)
                below.append(old)
                above.append(higher)
                above[old] = below[higher] = new
            groups[new].append(at)
            group[at] = new
        top = below[top]
    return lengths


class Agreement:
    """How far a sequence agrees with itself from two places on, for many pairs of places at once."""

    def __init__(self, words: np.ndarray, longest: int):
        unique = np.where(words == END, words.max() + 1 + np.arange(len(words)), words)
        self.names = [unique]  # equal numbers at level k stand for the same 2^k words
        while (step := 1 << len(self.names)) <= longest:
            last = self.names[-1]
            pairs = last[:len(words) - step + 1] * (last.max() + 1) + last[step // 2:][:len(words) - step + 1]
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For a < b: how many words from a on equal those from b on."""
        found = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            names = self.names[level]
            inside = np.flatnonzero(b + found < len(names))
            inside = inside[names[(a + found)[inside]] == names[(b + found)[inside]]]
            found[inside] += 1 << level
        return found

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For a < b: how many words before a equal those before b."""
        found = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            names, step = self.names[level], 1 << level
            inside = np.flatnonzero(a - found >= step)
            inside = inside[names[(a - found)[inside] - step] == names[(b - found)[inside] - step]]
            found[inside] += step
        return found


def runs_of(words: np.ndarray, least: int) -> np.ndarray:
    """Start, length and period of all runs in texts, by start and period. ``words`` is as for :func:`repeating`."""
    places = np.flatnonzero(repeating(words, least))
    if not len(places):
        return np.empty((0, 3), np.int64)
    breaks = np.flatnonzero(np.diff(places) > 1) + 1
    part = np.concatenate([[END], np.insert(words[places], breaks, END), [END]])
    origin = np.concatenate([[-1], np.insert(places, breaks, -1), [-1]])
    agreement = Agreement(part, int(np.diff(np.flatnonzero(part == END)).max()))
    numbers, found = part.tolist(), []
    for reverse in (False, True):
        period = lyndon_lengths(numbers, reverse)
        at = np.flatnonzero(period)
        period = period[at]
        start = at - agreement.backwards(at, at + period)
        length = at + period + agreement.forwards(at, at + period) - start
        enough = length >= np.maximum(least, 2 * period)
        found.append(np.stack([origin[start], length, period], axis=1)[enough])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the runs of every whole text and leave only the first period of each.

    Words are what white space (space and the characters 9 to 13) separates. A run is a stretch of at least ``least``
    words, with a smallest period of at most half its length, that no neighbouring word extends. Returns doc_id, n_words,
    runs (an array of start, length and period in words, by start and period) and text: all words but those that some run
    holds after its first period, joined by one space. A null text has no words. Repeated rows stay; other columns go.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_parts(batch, "text"):
                yield _collapsed(part["doc_id"], part["text"].to_pylist(), least)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(collapse, f"doc_id long, n_words long, runs {RUNS}, text string")


def _collapsed(ids: pa.Array, texts: list[bytes | None], least: int) -> pa.RecordBatch:
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    lists = [(text or b"").split() for text in texts]
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    starts = np.cumsum(sizes + 1) - sizes - 1
    words = np.full(int(sizes.sum()) + len(lists), END, np.int64)
    for start, own in zip(starts.tolist(), lists):
        words[start:start + len(own)] = np.fromiter(map(numbers.__getitem__, own), np.int64, len(own))
    runs = runs_of(words, least)
    start, length, period = runs.T
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    kept = np.cumsum(steps) == 0
    owner = np.searchsorted(starts, start, side="right") - 1
    left = [own if (here := kept[a:a + len(own)]).all() else [w for w, stays in zip(own, here.tolist()) if stays]
            for a, own in zip(starts.tolist(), lists)]
    found = pa.StructArray.from_arrays([pa.array(start - starts[owner]), pa.array(length), pa.array(period)],
                                       ["start", "length", "period"])
    edges = np.searchsorted(owner, np.arange(len(lists) + 1)).astype(np.int32)
    return pa.record_batch([ids, pa.array(sizes), pa.ListArray.from_arrays(edges, found),
                            pa.array([b" ".join(own) for own in left], pa.binary()).cast(pa.string())],
                           ["doc_id", "n_words", "runs", "text"])
