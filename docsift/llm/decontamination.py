"""Passages of benchmark items in documents, found despite small edits."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 4_000_000
MATCHES = "doc_id long, item_id long, distance int, found string"


def normal(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join((text or "").lower().split())


#: Scripts that put no spaces between words, by the beginnings of their characters' names.
UNSPACED = ("CJK ", "HIRAGANA ", "KATAKANA ", "THAI ", "LAO ", "KHMER ", "MYANMAR ")


def inside_word(text: str, at: int) -> bool:
    """Whether a word goes on from the character before position ``at`` to the one there."""
    if not 0 < at < len(text):
        return False
    return all((char == "_" or unicodedata.category(char)[0] in "LMN")
               and not unicodedata.name(char, "").startswith(UNSPACED) for char in text[at - 1:at + 1])


def closest(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """The least edit distance of the pattern to any stretch of the text, and where that stretch ends.

    Myers' bit-parallel method: one step per character of the text for the whole pattern. None if over ``most``.
    """
    size = len(pattern)
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best, end = most + 1, 0
    for at, char in enumerate(text, 1):
        match = masks.get(char, 0)
        vertical = match | minus
        across = (((match & plus) + plus) ^ plus) | match
        up = minus | (full & ~(across | plus))
        down = plus & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1 & full, down << 1 & full
        plus = down | (full & ~(vertical | up))
        minus = up & vertical
        if score < best:
            best, end = score, at
    return (best, end) if best <= most else None


class Items:
    """Benchmark items cut into one piece more than the edits allowed, so that one piece is always found unchanged.

    An item too short for a single edit stays whole; it has to begin and end with a word, as it would else be found by
    chance within longer words.
    """

    def __init__(self, items: list[tuple[int | None, str]], errors: float):
        self.items = [(i, text, int(len(text) * errors)) for i, text in items]
        pieces = defaultdict(list)
        for at, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((at, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def found(self, text: str | None) -> Iterator[tuple[int, int, str]]:
        """Each item in the text once: its position in the list, the least edit distance and the stretch of text."""
        text = normal(text)
        starts, short = defaultdict(set), set()
        for end, (size, places) in self.pieces.iter(text):
            for at, offset in places:
                if self.items[at][2]:
                    starts[at].add(end + 1 - size - offset)
                elif at not in short and not (inside_word(text, end + 1 - size) or inside_word(text, end + 1)):
                    short.add(at)
                    yield at, 0, text[end + 1 - size:end + 1]
        for at, places in starts.items():
            _, item, budget = self.items[at]
            best, after = None, None
            for start in sorted(places):
                if start >= 0 and text.startswith(item, start):
                    best = (0, start + len(item))
                    break
            else:
                for start in sorted(places):
                    # Pieces that imply nearly the same start are checked by one pass over their common stretch.
                    if after is not None and start + len(item) + budget <= after:
                        continue
                    low = max(0, start - budget)
                    after = start + len(item) + 3 * budget
                    match = closest(item, text[low:after], budget if best is None else best[0] - 1)
                    if match:
                        best = (match[0], low + match[1])
            if best:
                yield at, best[0], text[max(0, best[1] - len(item)):best[1]]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark in blocks of bounded size, so that tasks never hold more than one block of pieces."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where(F.length("text") > 0)
    for item_id, text in rows.toLocalIterator():
        text = normal(text)
        if text:
            block.append((item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, errors: float = 0.05) -> DataFrame:
    """Every benchmark item that a document contains whole, up to edits of a share ``errors`` of its characters.

    Texts are compared in lower case with single spaces. An item is cut into one piece more than the edits allowed;
    an Aho-Corasick automaton finds the unchanged pieces in one pass over the text, and Myers' bit-parallel edit
    distance checks the surroundings of each. Documents are never shuffled.

    Returns doc_id, item_id, distance (edits) and found (the stretch of the document), once for each document and item
    (repeated rows give repeated matches). An item so short that the share comes to no edit matches unchanged only, and
    not inside longer words. Null and empty items match nothing; null and empty documents contain nothing. Columns beside doc_id, text and item_id,
    text are ignored; ids may be null.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    matches = docs.sparkSession.createDataFrame([], MATCHES)
    for block in _blocks(benchmark):
        matches = matches.union(rows.mapInArrow(_matcher(block, errors), MATCHES))
    return matches


def _matcher(block: list, errors: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(block, errors)
        for batch in batches:
            rows = [(doc_id, items.items[at][0], distance, found)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                    for at, distance, found in items.found(text)]
            ids, item_ids, distances, found = zip(*rows) if rows else ([], [], [], [])
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "item_id": pa.array(item_ids, pa.int64()),
                                   "distance": pa.array(distances, pa.int32()), "found": pa.array(found, pa.string())})
    return match


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, errors: float = 0.05) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item (see ``benchmark_matches``)."""

    def clean(block: list):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(block, errors)
            for batch in batches:
                free = [next(items.found(text), None) is None for text in batch["text"].to_pylist()]
                yield batch.filter(pa.array(free, pa.bool_()))
        return keep

    for block in _blocks(benchmark):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs
