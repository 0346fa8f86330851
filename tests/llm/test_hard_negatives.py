"""Hard negatives against all scores, computed whole."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, x string, score int, rank string, group string, share int"


def expected(rows, every):
    """All scores of each anchor, sorted."""
    ids = np.array([r[0] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    labels = np.array([r[2] for r in rows])
    out = {}
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            for rank, i in enumerate(fits[:3], 1):
                out[int(ids[a]), int(ids[p]), rank] = (int(ids[i]), int(scores[p]), int(scores[i]))
    return out


def found(frame):
    rows = frame.collect()
    got = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in rows}
    assert len(got) == len(rows)
    return got


def invented(rng, n, spread):
    centres = rng.standard_normal((6, 12))
    x = (centres[rng.integers(0, 6, n)] + spread * rng.standard_normal((n, 12))).round(3)
    return [(i, v, int(label), "x", 1, "r", "g", 2) for i, (v, label) in enumerate(zip(x.tolist(), rng.integers(0, 4, n), strict=True))]


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_against_all_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 40)  # several cells, as for a large table
    monkeypatch.setattr(hard_negatives, "SHARE_ROWS", 300)
    rows = invented(np.random.default_rng(4), 900, spread)
    rows += [(1000 + i, rows[5][1], rows[5][2], *rows[5][3:]) for i in range(60)]  # equal vectors, so equal scores
    odd = [(5000, None, 1), (5050, rows[0][1], None), (5100, [None] * 12, 1), (5150, [float("nan")] * 12, 1), (5200, [1.0], 2),
           (None, rows[0][1], 1)]
    table = spark.createDataFrame([*rows, rows[10], rows[11], *((*r, None, None, None, None, None) for r in odd)], SCHEMA)
    want = expected(rows, 10)
    assert len(want) > 300
    assert found(hard_negatives.embedding_negatives(table.repartition(4), F.col("vec_id") % 10 == 0)) == want


def test_few_rows(spark):
    anchor = F.col("vec_id") % 10 == 0
    assert hard_negatives.embedding_negatives(spark.createDataFrame([], SCHEMA), anchor).count() == 0
    rows = [(i, v, label, "", 0, "", "", 0) for i, v, label in
            [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.8, 0.1], 2), (3, [0.99, 0.0], 2), (10, [0.5, 0.5], 3)]]
    assert found(hard_negatives.embedding_negatives(spark.createDataFrame(rows, SCHEMA), anchor)) == expected(rows, 10)


def test_bounds_skip_rows_and_never_miss_one():
    rng = np.random.default_rng(0)
    anchors = np.floor(256 * (rng.standard_normal(8) + 0.01 * rng.standard_normal((50, 8))))
    rows = np.floor(256 * rng.standard_normal((2000, 8)))
    scores, rescored = hard_negatives.Scores(anchors, rows), 0
    seen = []
    for node, parent, distance in hard_negatives.spanning_tree(anchors):
        scores.enter(node, parent, distance)
        seen.append(node)
        least = np.partition(rows @ anchors[node], -20)[-20]
        got, values = scores.between(least, np.inf)
        assert sorted(got) == sorted(np.flatnonzero(rows @ anchors[node] >= least)) and (values == rows[got] @ anchors[node]).all()
        rescored += (scores.above[-1][2] == 0).sum()
    assert sorted(seen) == list(range(50))
    assert rescored < len(anchors) * len(rows) / 4
