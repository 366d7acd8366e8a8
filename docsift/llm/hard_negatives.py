"""Hard negatives: rows of another label that score nearly as high against an anchor as its positives.

The search is exact. Vectors are cut in two halves, each half is quantised by a codebook of its own, and every pair of
codewords forms a cell. A cell's rows can't score higher than the half scores of its codewords plus what their radii allow.
An anchor's search visits cells from the highest such bound down, through a heap, and stops once no cell left can hold a
row that belongs in the result.

Rows are packed into blocks, files in shared storage with an index each, and anchors into packs. One task row stands for
one block and one pack, so no task holds more than one of each, and only the best rows of a block are exchanged.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.llm.storage import new_file, open_file, stored, work_folder

CODEWORDS = 16  # per half
SAMPLE = 10_000  # rows that the codebooks are learned from
BLOCK, PACK = 16_384, 512  # rows of a block, anchors of a pack
ANCHOR = ["vec_id", "label", "vector", "lowest", "highest"]  # the last two: arrays with the limits of each window
FOUND = "anchor_id long, window long, vec_id long, score long"


def codebook(rows: np.ndarray, size: int = CODEWORDS, steps: int = 10) -> np.ndarray:
    """Centres of the rows by k-means, begun with rows spread evenly over the sample."""
    centres = rows[np.linspace(0, len(rows) - 1, min(size, len(rows))).astype(int)].astype(float)
    for _ in range(steps):
        nearest = _codes(rows, centres)
        for code in np.unique(nearest):
            centres[code] = rows[nearest == code].mean(axis=0)
    return centres


def _codes(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


class Block:
    """Rows of a block in the order of their cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centres: list[np.ndarray]):
        half = centres[0].shape[1]
        self.halves = slice(None, half), slice(half, None)
        codes = [_codes(vectors[:, h], c) for h, c in zip(self.halves, centres)]
        cells = codes[0] * len(centres[1]) + codes[1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors, self.centres = ids[order], labels[order], vectors[order], centres
        count = len(centres[0]) * len(centres[1])
        self.edges = np.searchsorted(cells[order], np.arange(count + 1)).tolist()
        self.radii = []  # of each codeword, -inf where no row has it
        for h, c, code in zip(self.halves, centres, codes):
            radius = np.full(len(c), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(vectors[:, h] - c[code], axis=1))
            self.radii.append(radius)

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """All cells with rows, the highest bound first: the bound of the cell's scores and its place among the rows."""
        bounds, orders = [], []
        for h, c, radius in zip(self.halves, self.centres, self.radii):
            # A little more than the exact bound, so that rounding never hides a row.
            most = c @ anchor[h] + np.linalg.norm(anchor[h]) * radius * (1 + 1e-9) + 1e-3
            order = np.argsort(-most)
            order = order[np.isfinite(most[order])]
            orders.append(order.tolist())
            bounds.append(most[order].tolist())
        (first, second), wide = bounds, len(self.centres[1])
        heap, passed = [(-first[0] - second[0], 0, 0)], [0] * (len(first) + 1)
        while heap:
            bound, i, j = heappop(heap)
            cell = orders[0][i] * wide + orders[1][j]
            if self.edges[cell] < self.edges[cell + 1]:
                yield -bound, slice(self.edges[cell], self.edges[cell + 1])
            passed[i] = j + 1
            # A cell enters the heap once both neighbours with higher bounds have left it.
            if j + 1 < len(second) and (i == 0 or passed[i - 1] > j + 1):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if i + 1 < len(first) and passed[i + 1] == j:
                heappush(heap, (-first[i + 1] - second[j], i + 1, j))

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, windows: np.ndarray, same: bool, first: int):
        """For each window of scores (lowest and highest, both included) its first rows by score, then id.

        ``same`` asks for other rows of the anchor's label instead of rows of other labels.
        """
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in windows]
        worst = windows[:, 0].copy()  # what a row needs at least to enter a window's result
        cells, waiting, size, enough = self.cells(anchor), [], 0, 256
        while True:
            bound, rows = next(cells, (-np.inf, None))
            certified = bound < worst.min()
            if rows is not None and not certified:
                waiting.append(rows)
                size += rows.stop - rows.start
                if size < enough:
                    continue
            if waiting:
                scores = np.concatenate([self.vectors[r] @ anchor for r in waiting])
                labels, ids = (np.concatenate([values[r] for r in waiting]) for values in (self.labels, self.ids))
                wanted = np.flatnonzero((scores >= worst.min()) & ((labels == label) == same) & (ids != anchor_id))
                scores, ids = scores[wanted], ids[wanted]
                for w, (low, high) in enumerate(windows):
                    fits = (scores >= worst[w]) & (scores <= high)
                    if fits.any():
                        s, i = np.concatenate([best[w][0], scores[fits]]), np.concatenate([best[w][1], ids[fits]])
                        top = np.lexsort((i, -s))[:first]
                        best[w] = s[top], i[top]
                        if len(top) == first:
                            worst[w] = max(low, s[top[-1]])
                waiting, size, enough = [], 0, 2 * enough
            if rows is None or bound < worst.min():
                return best


def _saved(rows: pd.DataFrame, folder: str, names: list[str]) -> str:
    path, out = new_file(folder, "npz")
    data = io.BytesIO()  # the format needs a file that can go back
    np.savez(data, **{name: np.array(rows[name].tolist()) for name in names})
    out.write(data.getvalue())
    out.close()
    return path


def _loaded(path: str) -> dict[str, np.ndarray]:
    with open_file(path) as file:
        return dict(np.load(io.BytesIO(file.read())))


@lru_cache(maxsize=1)
def _block(path: str, books: str) -> Block:
    rows, centres = _loaded(path), _loaded(books)
    return Block(rows["vec_id"], rows["label"], rows["vector"].astype(float), [centres["first"], centres["second"]])


def _files(rows: DataFrame, folder: str, size: int, names: list[str]) -> DataFrame:
    """The rows in files of at most ``size`` rows: columns number (1, 2, ...) and path."""

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch])
            while len(held) >= size:
                yield pd.DataFrame({"path": [_saved(held[:size], folder, names)]})
                held = held[size:]
        if len(held):
            yield pd.DataFrame({"path": [_saved(held, folder, names)]})

    paths = stored(rows.select(*names).mapInPandas(save, "path string"), "vector-files")
    return paths.withColumn("number", F.row_number().over(Window.orderBy("path")))  # one short row per file


def _search(blocks: DataFrame, anchors: DataFrame, folder: str, books: str, same: bool, first: int) -> DataFrame:
    """The first rows of every anchor's windows over all blocks. ``anchors`` has the ANCHOR columns."""
    packs = _files(anchors, folder, PACK, ANCHOR).select(F.col("path").alias("pack"))
    tasks = packs.withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(blocks.count())))).join(blocks, "number")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, pack in zip(batch["path"], batch["pack"]):
                block, asked = _block(path, books), _loaded(pack)
                found = []
                for vec_id, label, vector, lowest, highest in zip(*(asked[name] for name in ANCHOR)):
                    windows = np.stack([lowest, highest], axis=1)[~np.isnan(lowest)]
                    best = block.search(vec_id, label, vector.astype(float), windows, same, first) if len(windows) else ()
                    found += [(vec_id, w, i, int(s)) for w, (scores, ids) in enumerate(best) for s, i in zip(scores, ids)]
                yield pd.DataFrame(found, columns=["anchor_id", "window", "vec_id", "score"])

    places = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a number keeps small rows apart
    found = tasks.repartition(places, "path", "pack").sortWithinPartitions("path").mapInPandas(search, FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first), "found")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                        least: int = 80, most: int = 100) -> DataFrame:
    """The hardest negatives of every anchor and positive, whatever the number of rows.

    ``rows`` has vec_id, embedding (an array of numbers) and label; ``is_anchor`` is a condition on vec_id. Components
    become floor(scale * x), so scores (inner products) are whole numbers and the same on every machine; they are exact
    while they stay below 2**53. An anchor's positives are its first other rows of the same label; the negatives of a
    positive are the first rows of other labels that score from ``least`` to ``most`` hundredths of the positive's
    score. First means the highest score, then the smallest vec_id.

    Rows lacking an id, a label, a vector or a finite component take no part. Of rows that share an id, one stays: that
    with the smallest label, then vector. Shorter vectors count as filled up with zeros. Other columns are ignored.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; anchors without a
    positive, and positives without a negative, have no row.
    """
    spark, folder = rows.sparkSession, work_folder(rows.sparkSession, "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = rows.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("vector"))
    wide = max(2, used.agg(F.max(F.size("vector"))).first()[0] or 0)
    used = used.groupBy("vec_id").agg(F.min(F.struct("label", F.concat(
        "vector", F.array_repeat(F.lit(0.0), F.lit(wide) - F.size("vector"))).alias("vector"))).alias("row")).select("vec_id", "row.*")
    used = stored(used, "used-vectors")

    sample = used.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                      "positive_score long, negative_score long")
    if sample.empty:
        return empty
    sample = np.array(sample["vector"].tolist())
    books = _saved(pd.DataFrame({"first": list(codebook(sample[:, :wide // 2])), "second": list(codebook(sample[:, wide // 2:]))}),
                   folder, ["first", "second"])
    blocks = stored(_files(used, folder, BLOCK, ["vec_id", "label", "vector"]), "blocks")

    anchors = used.where(is_anchor)
    unlimited = anchors.withColumns({"lowest": F.array(F.lit(float("-inf"))), "highest": F.array(F.lit(float("inf")))})
    near = _search(blocks, unlimited, folder, books, True, positives)
    near = near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    # Scores are whole numbers, so a window begins at the next whole one; places without a positive hold no limits.
    scores = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("of"))
    missing = F.array_repeat(F.lit(float("nan")), F.lit(positives) - F.size("of"))
    limit = lambda to_whole, share: F.concat(F.transform(
        "of", lambda x: to_whole(share * x["positive_score"] / 100).cast("double")), missing)
    asked = anchors.join(scores.select(F.col("anchor_id").alias("vec_id"), limit(F.ceil, least).alias("lowest"),
                                       limit(F.floor, most).alias("highest")), "vec_id")
    far = _search(blocks, asked, folder, books, False, negatives)
    far = far.select("anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"),
                     F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "place"]).select(*empty.columns)
