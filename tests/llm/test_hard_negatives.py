import math
import random

import pytest
from pyspark.sql import functions as F

from scanlens.llm import hard_negatives as h


def expected(rows, every):
    """All pairs, compared one by one."""
    whole, seen = [], {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            seen[i] = min(seen.get(i, (label, vector)), (label, vector))
    whole = [(i, label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in seen.items()]
    found = []
    for anchor, own, vector in whole:
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), i, label) for i, label, other in whole if i != anchor)
        for positive, i in [(-s, i) for s, i, label in scores if label == own][:5]:
            near = [(-s, j) for s, j, label in scores if label != own and 80 * positive <= 100 * -s <= 100 * positive][:5]
            found += [(anchor, i, rank, j, positive, s) for rank, (s, j) in enumerate(near, 1)]
    return sorted(found)


def vectors(kind):
    dice = random.Random(kind)
    near = lambda: [dice.choice([0.5, 0.25]) + dice.random() / (1 if kind == "spread" else 40) for _ in range(6)]
    rows = [(i, near(), dice.randrange(4)) for i in range(400)]
    rows += [(1000 + i, [0.5] * 6, i % 2) for i in range(300)]  # one very common vector
    rows += [(2000, None, 1), (2001, [], 1), (2002, [0.1, None], 1), (2003, [float("nan")] * 6, 1), (2004, [float("inf")] * 6, 1)]
    rows += [(None, near(), 1), (2005, near(), None), (2006, [0.5] * 3, 1), (2007, [0.5] * 9, 2), (2010, [-0.5] * 6, 2), (0, near(), 3), (0, near(), 3), rows[7]]
    return rows


@pytest.mark.parametrize("kind", ["spread", "close"])
@pytest.mark.parametrize("block_bytes", [h.BLOCK_BYTES, 900])
def test_equals_comparing_all_pairs(spark, monkeypatch, kind, block_bytes):
    monkeypatch.setattr(h, "BLOCK_BYTES", block_bytes)
    rows = vectors(kind)
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id bigint, embedding array<double>, label int, score string").repartition(5)
    found = h.hard_negatives(table, F.col("vec_id") % 70 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 70)
    assert len(expected(rows, 70)) > 50


def test_pairs_beaten_by_others_are_dropped_early(monkeypatch):
    import numpy as np

    pairs = (np.zeros(50, np.int64), np.arange(50), np.arange(50))
    block = h.Anchors(np.zeros(1), np.zeros(1), np.zeros((1, 1)), lowest=np.array([[8, 24]]), highest=np.array([[10, 30]]))
    assert sorted(h._near(pairs, block, 2)[1]) == [9, 10, 29, 30]


def test_nothing_to_mine(spark):
    shape = "vec_id bigint, embedding array<float>, label int"
    assert h.hard_negatives(spark.createDataFrame([], shape), F.col("vec_id") == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], shape)
    assert h.hard_negatives(alone, F.col("vec_id") == 0).count() == 0
