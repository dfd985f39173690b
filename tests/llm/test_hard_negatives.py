"""Mined hard negatives against a plain search over all pairs."""

import numpy as np
from pyspark.sql import functions as F

from creditlens.llm.hard_negatives import Index, mine_hard_negatives


def _plain(rows):
    """All anchors against all rows; rows are (vec_id, embedding, label) with unique ids."""
    vectors = {i: np.floor(256 * np.array(e, float)).astype(int) for i, e, _ in rows}
    label, found = {i: x for i, _, x in rows}, []
    for anchor in (i for i in vectors if i % 10 == 0):
        score = {i: int(v @ vectors[anchor]) for i, v in vectors.items()}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if label[i] == label[anchor] and i != anchor][:5]:
            window = [i for i in ranked if label[i] != label[anchor] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(anchor, p, k, i, score[p], score[i]) for k, i in enumerate(window[:5], 1)]
    return sorted(found)


def test_hard_negatives_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    # Clusters far apart, so that whole cells can be left out, and forty equal vectors.
    centres = rng.normal(size=(6, 9)) * 3
    points = np.concatenate([centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 9)) * 0.3, np.tile(centres[:1], (40, 1))])
    rows = [(k, p.tolist(), int(rng.integers(0, 3))) for k, p in enumerate(points)]
    odd = [(None, rows[0][1], 1), (900, None, 1), (910, [1.0, None] + [0.0] * 7, 1), (920, [float("nan")] * 9, 1), (930, rows[0][1], None), (0, *rows[0][1:])]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, block string")
    found = mine_hard_negatives(spark, frame, F.col("vec_id") % 10 == 0, cell_rows=20)
    assert sorted(map(tuple, found.collect())) == _plain(rows)
    assert mine_hard_negatives(spark, frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_cells_come_by_falling_bound_and_stop_at_the_floor():
    centres = np.array([[3.0], [1.0], [2.0]]), np.array([[0.0], [5.0]])
    ones = np.ones((3, 2), int)
    index = Index(centres, (np.zeros(3), np.zeros(2)), ones, ones, ones)
    # The anchor scores first + second centre: 8, 7, 6, 3, 2, 1; a bound within 1 of the floor still counts.
    assert list(index.cells(np.array([1.0, 1.0]), 4.5)) == [(0, 1), (2, 1), (1, 1)]
