"""Nearest neighbours against brute force."""

import math

import numpy as np
import pytest

from paysift.llm import nearest
from paysift.llm.nearest import nearest_cells, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, same string, i string, score int"


def brute_force(rows, asked, k):
    good = {i: np.array(v, "f4").astype(float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in asked:
        if q in good:
            scored = sorted((-(good[q] * v).sum(), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def answers(got):
    out = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_cells_come_in_order_of_summed_distance():
    draw = np.random.default_rng(1)
    first, second = draw.normal(size=9), draw.normal(size=7)
    cells = list(nearest_cells(first, second))
    assert len(set(cells)) == 63
    assert (np.diff([first[i] + second[j] for i, j in cells]) >= 0).all()


def made(spark, n, spread):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] * (1 + i % 3) + draw.normal(size=16) * spread).tolist()) for i in range(n)]
    rows += [(5000 + i, rows[20][1]) for i in range(100)]  # copies: only the smallest ids come back
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0], [2.0, 1.0], [3.0]]
    rows += [(6000 + 20 * i, v) for i, v in enumerate(odd)]
    return rows, spark.createDataFrame([(*r, "s", "i", 1) for r in rows], SCHEMA).repartition(5)


def test_small_table_is_searched_whole(spark):
    rows, table = made(spark, 400, 0.3)
    got = answers(nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=7).collect())
    expected = brute_force(rows, [i for i, _ in rows if i % 20 == 0], 7)
    assert {q: [i for i, _ in a] for q, a in got.items()} == {q: [i for i, _ in a] for q, a in expected.items() if a}
    assert all(s == pytest.approx(e) for q in got for (_, s), (_, e) in zip(got[q], expected[q]))


def test_recall_with_few_vectors_scored(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAST_SCORED", 50)
    monkeypatch.setattr(nearest, "TILE_ROWS", 300)
    rows, table = made(spark, 4000, 0.5)
    got = answers(nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect())
    expected = brute_force(rows, [i for i, _ in rows if i % 20 == 0], 20)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / len(expected[q]) for q in got]
    assert np.mean(hits) > 0.9
    assert got.keys() == {q for q, a in expected.items() if a}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, empty).collect() == []
    one = spark.createDataFrame([(0, [1.0], "s", "i", 1)], SCHEMA)
    assert nearest_neighbours(one, one).collect() == []
    assert nearest_neighbours(one, empty).collect() == []
