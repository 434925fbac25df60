import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from levyrecon.llm import hard_negatives as h
from levyrecon.llm.hard_negatives import hard_negatives


def brute_force(rows, every=5, positives=5, negatives=3):
    rows = [(k, label, [math.floor(256 * x) for x in v]) for k, label, v in rows if None not in (k, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    anchors = {}
    for k, label, v in rows:
        if k % every == 0:
            anchors[k] = min(anchors.get(k, (label, v)), (label, v))
    found = []
    for anchor, (label, vector) in anchors.items():
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), k, own == label) for k, own, v in rows if k != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fit = [s for s in scored if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p]
            found += [(anchor, positive, r, k, -p, -s) for r, (s, k, _) in enumerate(fit[:negatives], 1)]
    return sorted(found)


def mined(spark, rows):
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<float>, id int")
    return sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 5 == 0).collect()))


def clustered(n, width=8, seed=1):
    """Vectors near a few centres, and copies of one of them."""
    random.seed(seed)
    centres = [[random.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for k in range(n):
        noise = random.choice([0, 0.001, 0.02, 0.3])
        vector = [float(np.float32(x + random.gauss(0, noise))) for x in centres[0 if k % 3 == 0 else k % 6]]
        rows.append((k, random.randrange(3), vector))
    return rows


@pytest.mark.parametrize("anchors", [h.ANCHORS, 20])
def test_same_as_scoring_all_pairs(spark, monkeypatch, anchors):
    """Also with many blocks of anchors, searched for in several passes."""
    monkeypatch.setattr(h, "ANCHORS", anchors)
    monkeypatch.setattr(h, "BLOCKS", 3)
    rows = clustered(600)
    want = brute_force(rows)
    assert len(want) > 500 and mined(spark, rows) == want


def test_bounds_leave_out_rows_without_changing_scores():
    vectors = np.array([[math.floor(256 * x) for x in v] for _, _, v in clustered(400)], np.float64)
    anchors = h.Anchors(np.arange(100), np.zeros(100), vectors[:100], *h.spanning_tree(vectors[:100]))
    full = vectors[:100] @ vectors.T
    low = np.sort(full, axis=1)[:, -5]
    got = anchors.scores(vectors, low, np.full(100, np.inf))
    assert (got[full >= low[:, None]] == full[full >= low[:, None]]).all()
    assert (got == -np.inf).mean() > 0.3 and (got[got > -np.inf] == full[got > -np.inf]).all()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.5]), (2, 1, [1.0, 0.25]), (3, 2, [0.75, 0.5]), (4, 2, [0.75, 0.5]), (4, 2, [0.75, 0.5]), (6, None, [1.0, 1.0]), (7, 2, None)]
    rows += [(8, 2, [nan, 1.0]), (9, 2, [inf, 1.0]), (11, 2, [None, 1.0]), (None, 2, [0.75, 0.5]), (5, 2, [-1.0, -1.0]), (10, 2, [0.5]), (12, 3, [0.75, 0.5, 9.0]), (0, 2, [0.5, 0.5]), (15, 4, []), (20, 5, [3000.0, 2000.0])]
    got = mined(spark, rows)
    assert got == brute_force(rows) and got
    assert mined(spark, []) == []
