"""Hard negatives against a comparison of each anchor with all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from speedprofile.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, size int, rank int"


def by_brute_force(rows, anchors):
    found = set()
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = [(-float(np.dot(vector, v)), i, l == label) for i, l, v in rows if i != anchor and len(v) == len(vector)]
        scored.sort()
        for top, positive, _ in [s for s in scored if s[2]][:5]:
            below = [s for s in scored if not s[2] and 80 * -top <= 100 * -s[0] <= 100 * -top]
            found |= {(anchor, positive, n, i, -top, -score) for n, (score, i, _) in enumerate(below[:5], 1)}
    return found


@pytest.mark.parametrize("near", [0.0, 3.0])
def test_negatives_equal_brute_force(spark, monkeypatch, near):
    for name, value in {"CANDIDATES_PER_BLOCK": 300, "ANCHORS_PER_BLOCK": 20, "MEMBERS": 4, "_STEP": 16}.items():
        monkeypatch.setattr(negatives, name, value)
    draw = np.random.default_rng(2)
    # Whole numbers, so that scores tie; with `near`, rows lie around a few directions and lists end early.
    centres = near * draw.integers(-4, 5, (6, 8))
    vectors = centres[draw.integers(0, 6, 700)] + draw.integers(-3, 4, (700, 8))
    vectors[50:60] = vectors[50]
    vectors[100] = 0
    rows = [(i, int(draw.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, 9, rows[0][2]), (800, 1, [1.0, 2.0]), (801, 1, [1.0, 2.0]), (802, 2, [1.0, 1.5]), (803, 2, [-1.0, 0.0])]
    odd = [(900, 1, None), (910, None, rows[0][2]), (920, 1, []), (930, 1, [None] * 8), (940, 1, [float("nan")] * 8), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows + odd], SCHEMA)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == by_brute_force(rows, set(range(0, 1000, 10)))
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_members_leave_a_list_early():
    draw = np.random.default_rng(4)
    candidates = draw.standard_normal((4000, 16)) + 8 * np.eye(16)[draw.integers(0, 16, 4000)]
    anchors = candidates[:64]
    seen = []

    def visit(members, places, scores):
        seen.append(scores.size)
        return np.full(len(members), 60.0)

    negatives._walk(anchors, candidates, negatives.cluster_centres(anchors, 16), visit)
    assert sum(seen) < 0.6 * len(anchors) * len(candidates)
