"""Hard negatives equal those of a search that compares every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsift.llm import hard_negatives
from docsift.llm.hard_negatives import Block, codebook, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, rank int, windows string"


def plain(rows, every, count=5):
    """All comparisons, one at a time."""
    good = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            good[vec_id] = min(good.get(vec_id, row), row)
    found = []
    for anchor, (label, a) in good.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, (other, b) in good.items() if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:count]:
            fits = [(i, -t) for t, i, other in scored if other != label and 80 * -s <= 100 * -t <= 100 * -s]
            found += [(anchor, positive, n + 1, i, -s, t) for n, (i, t) in enumerate(fits[:count])]
    return sorted(found)


def mined(spark, rows, every):
    table = spark.createDataFrame([(*r, "x", 0, "y") for r in rows], SCHEMA)
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % every == 0).collect()))


def test_equals_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "PACK", 7)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 10))
    rows = [(i, (centres[i % 12] + draw.normal(size=10) * draw.choice([0.0, 0.3])).tolist(), int(draw.integers(0, 4)))
            for i in range(900)]
    assert mined(spark, rows, 20) == plain(rows, 20)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [1.0, 0.5], 2), (3, [0.9], 2), (4, [], 1), (5, None, 1),
            (6, [nan, 1.0], 2), (7, [1.0, inf], 2), (8, [None, 1.0], 2), (None, [1.0, 1.0], 2), (9, [1.0, 0.4], None),
            (10, [-1.0, 0.0], 3), (12, [-1.0, 0.1], 3), (14, [0.9, 0.45], 2), (14, [0.5, 0.1], 1), (16, [1.0, 0.5, 0.0], 2)]
    assert mined(spark, rows, 2) == plain(rows, 2)
    assert mined(spark, [], 2) == []
    assert mined(spark, rows[:1], 2) == []


def test_search_stops_when_certain():
    """Tight groups of rows: an anchor sees its own group and little else."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(16, 8)) * 1000
    vectors = np.floor(np.repeat(centres, 200, axis=0) + draw.normal(size=(3200, 8)))
    books = [codebook(vectors[:, :4]), codebook(vectors[:, 4:])]
    block = Block(np.arange(3200), np.zeros(3200, int), vectors, books)
    seen = []
    cells = block.cells
    block.cells = lambda anchor: ((seen.append(c[1].stop - c[1].start), c)[1] for c in cells(anchor))
    (scores, ids), = block.search(0, 0, vectors[0], np.array([[-np.inf, np.inf]]), True, 5)
    all_scores = vectors @ vectors[0]
    assert ids.tolist() == [i for i in np.lexsort((np.arange(3200), -all_scores)) if i][:5]
    assert scores.tolist() == all_scores[ids].tolist()
    assert sum(seen) < 1600


@pytest.mark.parametrize("size", [1, 7, 200])
def test_bounds_hold(size):
    draw = np.random.default_rng(size)
    vectors = np.floor(draw.normal(size=(size, 6)) * 100)
    block = Block(np.arange(size), np.zeros(size, int), vectors, [codebook(vectors[:, :3]), codebook(vectors[:, 3:])])
    anchor = vectors[0]
    cells = list(block.cells(anchor))
    assert sum(rows.stop - rows.start for _, rows in cells) == size
    assert [b for b, _ in cells] == sorted((b for b, _ in cells), reverse=True)
    assert all((block.vectors[rows] @ anchor).max() <= bound for bound, rows in cells)
