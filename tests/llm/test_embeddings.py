"""Embedding links against the cosine of all pairs."""

import math

import numpy as np
import pyarrow as pa

from paysift.llm.embeddings import link_embeddings, pair_tiles, tile_links
from tests.llm.made import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, id long, copies string"


def made_vectors():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + draw.normal(size=24) * draw.choice([0.1, 0.25, 0.3])).astype("f4").tolist(), int(i % 12 > 5)) for i in range(240)]
    rows += [(1000 + i, rows[7][1], rows[7][2]) for i in range(40)]
    odd = [None, [], [0.0] * 24, [1.0, None] + [0.0] * 22, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    return rows + [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[7][1], None), (3001, rows[8][1], 99)]


def usable(vector, label):
    return label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)


def test_links_match_all_pairs(spark):
    rows = made_vectors()
    good = [(i, np.array(v, float) / np.linalg.norm(np.array(v, float)), k) for i, v, k in rows if usable(v, k)]
    links = [
        (a, b) for n, (a, u, k) in enumerate(good) for b, v, m in good[:n]
        if k == m and len(u) == len(v) and u @ v >= 0.93
    ]
    degree = {i: 0 for i, _, _ in rows}
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
    low = smallest_reachable(list(degree), links)
    table = spark.createDataFrame([(*r, 1, "c") for r in rows], SCHEMA).repartition(5)
    for tile in (4000, 30):
        got = link_embeddings(table, tile_rows=tile).collect()
        assert len(got) == len(rows)
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (degree[i], low[i], low[i] == i) for i in degree}
    assert 0 < len(links) < len(good) ** 2 / 2


def test_empty_and_unusable_tables(spark):
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
    got = link_embeddings(spark.createDataFrame([(1, None, None, 1, "c"), (None, [1.0], 1, 1, "c")], SCHEMA)).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(1, 0, 1), (None, 0, None)}


def test_vectors_that_agree_on_most_axes(spark):
    """Many vectors share their place on an axis, and some lie just within or just outside the limit."""
    angles = [0.0, 0.3, 0.37, 0.38, 0.75, 1.5, 3.1]
    rows = [(7 * side + i, [0.0] * 5 + [math.cos(t), math.sin(t) * (1 - side), math.sin(t) * side], 1) for side in (0, 1) for i, t in enumerate(angles)]
    at = {i: np.array(v) for i, v, _ in rows}
    degree = {i: sum(j != i and at[i] @ at[j] >= 0.93 for j in at) for i in at}
    low = smallest_reachable(list(at), [(i, j) for i in at for j in at if i < j and at[i] @ at[j] >= 0.93])
    table = spark.createDataFrame([(*r, 1, "c") for r in rows], SCHEMA)
    for tile in (4000, 3):
        got = link_embeddings(table, tile_rows=tile).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (degree[i], low[i]) for i in at}


def test_rows_that_share_an_id_share_their_links(spark):
    rows = [(1, [1.0, 0.0, 0.0], 1), (1, [0.0, 1.0, 0.0], 1), (2, [1.0, 0.1, 0.0], 1), (3, [0.1, 1.0, 0.0], 1), (3, [0.1, 1.0, 0.0], 1), (4, [0.0, 0.0, 1.0], 1)]
    got = link_embeddings(spark.createDataFrame([(*r, 1, "c") for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 3, 1), (1, 3, 1), (2, 1, 1), (3, 2, 1), (3, 2, 1), (4, 0, 4)]


def test_vectors_of_a_label_meet_once(spark):
    vectors = spark.range(90).selectExpr("id", "id % 3 as label")
    assert pair_tiles(vectors, 30).count() == 90
    for low, high in ((9, 4), (30, 1)):
        met = []
        for _, rows in pair_tiles(vectors, low).toPandas().groupby(["label", "low", "high"]):
            met += [(a.id, b.id) for a in rows.itertuples() for b in rows.itertuples() if a.id < b.id and (a.low == a.high or a.tile != b.tile)]
        assert sorted(met) == [(a, b) for a in range(90) for b in range(a + 1, 90) if a % 3 == b % 3]
        assert pair_tiles(vectors, low).count() == 90 * high


def test_a_distance_spread_evenly_over_the_blocks_is_found():
    """Every block then has just its share of the distance."""
    for size in (64, 1024):
        flat, across = np.ones(size) / math.sqrt(size), np.where(np.arange(size) // 8 % 2, 1, -1) / math.sqrt(size)
        for cosine, links in ((0.93 + 1e-6, [1, 1]), (0.93 - 1e-6, [])):
            other = cosine * flat + math.sqrt(1 - cosine**2) * across
            table = pa.table({"id": [5, 3], "copies": [1, 1], "tile": [0, 1], "low": [0, 0], "high": [1, 1], "embedding": [flat.tolist(), other.tolist()]})
            assert tile_links(table, np.eye(size), 8, 0.93)["links"].to_pylist() == links
