"""Token ids of texts by byte-pair merges, and texts from token ids.

The words of many documents are merged together. An index tells for each pair of neighbouring tokens where it occurs in
any word; the merges are then applied in the order of their ranks, each to all its places at once, and only the pairs
beside a merged place enter the index anew. A word that many documents hold is merged once. Words don't affect each
other, so the ids don't depend on which documents a task reads together, and no data has to be exchanged.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, islice
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.words import bounded_parts

# Where the vocabulary's texts are cut before merging: contractions, words, numbers and other signs, each with the space
# before it, then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

MERGED_BYTES = 1 << 20  # different new words that are merged together
KNOWN_BYTES = 64 << 20  # words that a task keeps for its next slices, with their ids
LISTED_CHARS = 1 << 20  # of a text whose words are listed at once
GAP = -1  # stands between words, and for pairs that don't merge


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """The tokens of a rank file, whose lines hold a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """Which token each pair of neighbouring tokens becomes. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the ranks lack the single bytes {missing[:5]}")
        self.single = np.array([ranks[bytes([b])] for b in range(256)] + [GAP], np.int64)
        self.of = {(ranks[t[:i]], ranks[t[i:]]): rank for t, rank in ranks.items()
                   for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        # The same for pairs of single bytes, as a table; number 256 is the gap, which merges with nothing.
        self.pairs = np.full((257, 257), -1, np.int64)
        for a in range(256):
            for b in range(256):
                self.pairs[a, b] = ranks.get(bytes([a, b]), -1)

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word, found for all words together."""
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        text = np.insert(text.astype(np.int64), ends, 256)  # a gap after each word
        first = self.pairs[text[:-1], text[1:]]
        at = np.flatnonzero(first >= 0)
        at = at[np.argsort(first[at], kind="stable")]
        values, edges = np.unique(first[at], return_index=True)
        due = values.tolist()  # sorted, which a heap may be
        places = defaultdict(list, zip(due, (part.tolist() for part in np.split(at, edges[1:]))))
        tokens, after, before = self.single[text].tolist(), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        pairs = [*first.tolist(), GAP]  # what each token and the next one become
        merged = self.of.get
        while due:
            token = heappop(due)
            waiting = sorted(places.pop(token))  # the leftmost of overlapping places goes first
            earlier = False
            for n, at in enumerate(waiting):
                if pairs[at] != token:
                    continue  # an earlier merge took one of the two
                right = after[at]
                left, beyond = before[at], after[right]
                tokens[at], tokens[right], after[at], before[beyond] = token, GAP, beyond, at
                previous, following = tokens[left], tokens[beyond]
                pairs[right] = GAP
                pairs[left] = one = GAP if previous == GAP else merged((previous, token), GAP)
                pairs[at] = two = GAP if following == GAP else merged((token, following), GAP)
                for place, new in ((left, one), (at, two)):
                    if new != GAP:
                        if new not in places:
                            heappush(due, new)
                            earlier = earlier or new < token
                        places[new].append(place)
                if earlier:  # that merge comes before the remaining places of this one
                    places[token] = waiting[n + 1:]
                    heappush(due, token)
                    break
        kept = np.array(tokens, np.int64)
        there = kept != GAP
        counts = np.diff(np.cumsum(there)[ends + np.arange(len(words))], prepend=0).tolist()
        ids = iter(kept[there].tolist())
        return [list(islice(ids, n)) for n in counts]


class Encoder:
    """Ids of texts, slice by slice. Words met before are known, up to a limit in bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.merges, self.pattern = Merges(ranks), regex.compile(pattern)
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__  # a new word gets the next number
        self.ids, self.starts, self.held = np.empty(0, np.int32), np.zeros(1, np.int64), 0

    def _learn(self, words: Iterator[str]) -> None:
        """Append the ids of new words, in the order of their numbers. A word that is a token stays whole."""
        ranks, data = self.merges.ranks, [w.encode() for w in words]
        parts, size = [[]], 0
        for word in data:
            if word not in ranks:
                if size > MERGED_BYTES:
                    parts, size = [*parts, []], 0
                parts[-1].append(word)
                size += len(word)
        merged = chain.from_iterable(map(self.merges.replay, parts))
        ids = [[ranks[w]] if w in ranks else next(merged) for w in data]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.held += sum(map(len, data)) + 150 * len(data)  # a word also costs its place in the tables

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if self.held > KNOWN_BYTES:
            self._forget()
        first, number = len(self.numbers), self.numbers.__getitem__
        lists = [np.fromiter(map(number, self._words(text)), np.int32) for text in texts]
        self._learn(islice(self.numbers, first, None))
        return [self._ids(words) for words in lists]

    def _words(self, text: str) -> Iterable[str]:
        """The matches in a text: all at once, which is faster, or one by one where they would take much memory."""
        if len(text) <= LISTED_CHARS and not self.pattern.groups:
            return self.pattern.findall(text)
        return map(methodcaller("group"), self.pattern.finditer(text))

    def _ids(self, words: np.ndarray) -> np.ndarray:
        starts, sizes = self.starts[words], self.starts[words + 1] - self.starts[words]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Columns doc_id and ids (an array) for every row of docs, from its whole text.

    Each match of ``pattern`` is encoded on its own; there are no special tokens, so their names in a text are ordinary
    text. Null and empty texts have no ids. Repeated rows stay, rows without an id too; other columns go. ``ranks`` gives
    each token's rank (see :func:`read_ranks`), which is its id, and holds all single bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(shared.value, pattern)
            for part in bounded_parts(batch, "text"):
                found = encoder.encode([t or "" for t in part["text"].to_pylist()])
                edges = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(edges, pa.array(np.concatenate(found), pa.int32()))
                yield pa.record_batch([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The columns of ``encoded`` with ``bytes``, the text that its ids stand for, in place of any column of that name.

    A null array of ids gives no bytes (an empty value). Ids that the vocabulary lacks end the job with an error.
    Cut-off ids can end within a character, so the result is binary; for whole texts it is their UTF-8.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    rest = encoded.drop("bytes")
    schema = rest.withColumn("bytes", F.lit(b"")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = None
        for batch in batches:
            tokens = tokens or {rank: token for token, rank in shared.value.items()}
            data = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch["ids"]]
            yield pa.record_batch([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "bytes"])

    return rest.mapInArrow(decode, schema)
