"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from accrual.llm import negatives
from accrual.llm.negatives import TileIndex, fill_windows, mine_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def _best(rows, k, keep):
    return sorted((r for r in rows if keep(r)), key=lambda r: (-r[0], r[1]))[:k]


def _brute_force(rows: dict, anchors: list) -> set:
    found = set()
    for a in anchors:
        label, vector = rows[a]
        scored = [(int(np.dot(vector, v)), k, lab) for k, (lab, v) in rows.items() if k != a and len(v) == len(vector)]
        for p, positive, _ in _best(scored, 5, lambda r: r[2] == label):
            hard = _best(scored, 5, lambda r: r[2] != label and 80 * p <= 100 * r[0] <= 100 * p)
            found |= {(a, positive, n, k, p, s) for n, (s, k, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("tile", [7, 4096])
def test_matches_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE", tile)
    monkeypatch.setattr(negatives, "ANCHORS", 3)
    draw = np.random.default_rng(3)
    rows = {k: (int(draw.integers(3)), draw.integers(-3, 6, 12).tolist()) for k in range(150)}
    rows |= {150: (1, rows[4][1]), 151: (2, rows[4][1]), 152: (1, [0] * 12), 153: (0, [1, 2]), 160: (7, [1] * 12), 170: (1, [3, 1])}
    odd = [(None, 1, [1] * 12, None), (180, None, [1] * 12, None), (190, 1, None, None), (200, 1, [None] * 12, None), (4, *rows[4], None)]
    frame = spark.createDataFrame([(k, *r, "clash") for k, r in rows.items()] + odd, SCHEMA).repartition(4)
    got = mine_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(_brute_force(rows, [k for k in rows if k % 10 == 0]))


def test_no_rows(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_index_leaves_out_what_norms_bound():
    draw = np.random.default_rng(1)
    vectors, anchors = draw.integers(-9, 9, (50, 20)).astype(float), draw.integers(-9, 9, (6, 20)).astype(float)
    index = TileIndex(vectors, 20.0)
    assert 0 < index.skipped.mean() < 3
    partial, left = index.partial_scores(anchors)
    exact = anchors @ vectors[index.order].T
    assert (np.abs(exact - partial) <= left + 1e-9).all()
    rows, columns = np.nonzero(np.ones_like(exact))
    assert np.array_equal(partial.ravel() + index.rest(anchors, rows, columns), exact.ravel())


def test_windows_take_ties_by_smaller_id():
    vectors, ids = np.array([[2.0], [2.0], [1.0], [3.0]]), np.array([9, 4, 1, 2])
    found = fill_windows(np.ones((1, 1)), vectors, np.ones((1, 4), bool), ids, np.array([[2.0]]), np.array([[1.0]]), 2)
    assert ids[found[2]].tolist() == [4, 9]
