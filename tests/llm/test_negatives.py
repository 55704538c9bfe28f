"""Hard negatives against the scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.llm import negatives
from paysift.llm.negatives import mine_hard_negatives, promising, segment_summaries

SCHEMA = "vec_id long, embedding array<double>, label int, size string, rank int, positives string"


def expected_rows(rows, every, scale=256):
    good = [
        (i, [math.floor(scale * x) for x in v], k) for i, v, k in rows
        if i is not None and k is not None and v and all(x is not None and math.isfinite(x) and abs(x) < 4096 for x in v)
    ]
    out = set()
    for a, v, k in good:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, w, m in good if len(w) == len(v))
        for p, i, _ in [s for s in scored if s[2] == k and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != k and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out |= {(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("tile", [16_384, 50])
def test_matches_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE_ROWS", tile)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 20)) + 0.7
    rows = [(i, (centres[i % 6] + draw.normal(size=20) * 0.4).tolist(), int(i % 6 if i % 7 else (i + 1) % 6)) for i in range(300)]
    rows += [(1000 + i, rows[4][1], int(i % 2)) for i in range(40)]  # copies under two labels
    odd = [None, [], [0.0] * 20, [None] + [1.0] * 19, [math.nan] + [1.0] * 19, [math.inf] * 20, [1e9] * 20, [1.0, 2.0], [2.0, 1.0]]
    rows += [(2000 + i, v, i % 2) for i, v in enumerate(odd)] + [(2500, rows[1][1], None), (2550, [-3.0] * 20, 1)]
    table = spark.createDataFrame([(*r, "s", 1, "p") for r in [*rows, (None, rows[1][1], 1)]], SCHEMA).repartition(5)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) > 100
    assert {tuple(r) for r in got} == expected_rows(rows, 10)


def test_bounds_hold_and_leave_out_distant_rows():
    draw = np.random.default_rng(4)
    rows = np.floor(np.repeat(draw.normal(size=(400, 4)), 16, axis=1) * 200 + draw.normal(size=(400, 64)) * 5)
    summary = np.concatenate([segment_summaries(rows, s) for s in negatives.SEGMENTS], 1).astype(float)
    free = np.full(20, np.inf)
    left = promising(summary[:20], summary, np.ones((20, 400), bool), 5, -free, free, free)
    scores = rows[:20] @ rows.T
    assert (left | (scores < np.sort(scores, 1)[:, -5:-4])).all()
    assert left.mean() < 0.1


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    one = spark.createDataFrame([(0, [1.0], 1, "s", 1, "p")], SCHEMA)
    assert mine_hard_negatives(one, F.lit(True)).collect() == []
