"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in half, and each half has its own small set of centroids. A vector lies in the cell of its two
nearest centroids, so few centroids make many cells. A query takes cells by the sum of their two
distances, nearest first, from a heap, until they hold enough vectors. These are scored exactly.

How many are enough is measured: some queries are answered by brute force first, and the search
goes as far as it takes to reach nearly all of their neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysift.llm.ranges import unit
from paysift.llm.vectors import finite, matrix
from paysift.session import materialize, spread
from paysift.sources.tables import read_table

TRAINING_ROWS = 20_000  # vectors that the centroids are fitted on, at most
TRIAL_QUERIES = 200  # queries answered by brute force, at most
WANTED_RECALL = 0.97  # share of their neighbours that the search must reach
LEAST_SCORED = 1000  # vectors every query is compared with, if there are so many
TILE_ROWS = 8192
QUERIES_AT_ONCE = 256


def fit_centroids(rows: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of rows, by Lloyd's method from the first rows on."""
    centroids = rows[:count].copy()
    for _ in range(rounds):
        nearest = nearest_centroid(rows, centroids)
        held = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centroids)
    return centroids


def nearest_centroid(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids * centroids).sum(1) - 2 * rows @ centroids.T).argmin(1)


def nearest_cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of centroids, ordered by the sum of their distances."""
    a, b = np.argsort(first), np.argsort(second)
    near, other = first[a].tolist(), second[b].tolist()
    rows, columns = a.tolist(), b.tolist()
    heap = [(near[0] + other[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i], columns[j]
        if j + 1 < len(other):
            heapq.heappush(heap, (near[i] + other[j + 1], i, j + 1))
        if not j and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + other[0], i + 1, 0))


@dataclass
class MultiIndex:
    """Centroids of both halves, and how many vectors each pair of them holds."""

    first: np.ndarray
    second: np.ndarray
    held: np.ndarray

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each row."""
        half = self.first.shape[1]
        return nearest_centroid(rows[:, :half], self.first), nearest_centroid(rows[:, half:], self.second)

    def visit(self, query: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Cells with vectors, nearest first, each with the number of vectors up to there."""
        half = self.first.shape[1]
        seen = 0
        held = self.held.tolist()
        for i, j in nearest_cells(-self.first @ query[:half], -self.second @ query[half:]):
            if held[i][j]:
                seen += held[i][j]
                yield i, j, seen


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores of every row (all, if fewer), in no order."""
    if scores.shape[1] <= k:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _trial(index: DataFrame, same: list[str], queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``query, i, j`` for the cells of the true neighbours of some queries, from one pass over all vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = queries @ matrix(batch.column("embedding")).T
                top = _best(scores, k + 1)
                query = np.repeat(np.arange(len(queries)), top.shape[1])
                found = batch.select(["same", "i", "j"]).take(pa.array(top.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), *found.columns, pa.array(scores[query, top.ravel()])], ["query", "same", "i", "j", "score"]
                )

    itself = index.sparkSession.createDataFrame(list(enumerate(same)), "query long, same string")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "same")
    others = index.mapInArrow(search, "query long, same string, i int, j int, score double").join(
        F.broadcast(itself), ["query", "same"], "left_anti"
    )
    top = others.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k)
    return [tuple(r) for r in top.select("query", "i", "j").collect()]


def _enough(cells: MultiIndex, queries: np.ndarray, found: list[tuple[int, int, int]]) -> int:
    """How many vectors a query must be compared with to reach the wanted share of true neighbours."""
    needed = []
    for query, row in enumerate(queries):
        wanted = [(i, j) for q, i, j in found if q == query]
        seen = {(i, j): n for i, j, n in cells.visit(row)} if wanted else {}
        needed += [seen[cell] for cell in wanted]
    return max(LEAST_SCORED, int(np.quantile(needed, WANTED_RECALL)) if needed else 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, centroids: int | None = None) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, nearly always.

    Both tables have ``vec_id`` (long) and ``embedding``; other columns are ignored. Returns ``query_id, rank``
    (from 1), ``vec_id`` and ``score``, the inner product in double precision. Smaller ids come first on ties. A
    vector with the query's own id is left out. Vectors that are null, empty, zero or hold a null or non-finite
    component take no part, nor do null ids. Vectors of different length aren't compared.

    Equal vectors are one entry with their ``k + 1`` smallest ids, as no query can return more of them. All
    vectors are indexed; only the centroids are fitted on a sample. ``centroids`` is their number per
    half. By default it grows with the table, so that cells keep their size.
    """

    def usable(table: DataFrame) -> DataFrame:
        some = F.exists("embedding", lambda x: x != 0)
        return table.where(F.col("vec_id").isNotNull() & finite("embedding") & some).select(
            F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.sha2(F.to_json(F.struct("embedding")), 256).alias("same")
        )

    by_id = Window.partitionBy("same").orderBy("vec_id")
    entries = materialize(
        usable(vectors).withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
        .groupBy("same").agg(F.array_sort(F.collect_list("vec_id")).alias("members"), F.first("embedding").alias("embedding"))
    )
    asked = materialize(usable(queries))
    different = materialize(asked.groupBy("same").agg(F.first("embedding").alias("embedding")))
    found = None
    for size, n in entries.groupBy(F.size("embedding")).count().collect():
        of_size = F.size("embedding") == size
        part = _search(entries.where(of_size), n, different.where(of_size), size, k, centroids)
        found = part if found is None else found.union(part)
    if found is None:
        return asked.limit(0).select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    by_score = Window.partitionBy("same").orderBy(F.desc("score"), F.col("members")[0])
    answers = (
        found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1)
        .select("same", (-F.col("score")).alias("away"), F.explode("members").alias("vec_id"))
        .groupBy("same").agg(F.slice(F.array_sort(F.collect_list(F.struct("away", "vec_id"))), 1, k + 1).alias("answers"))
    )
    others = F.slice(F.filter("answers", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.select(F.col("vec_id").alias("query_id"), "same").join(answers, "same")
        .select("query_id", F.posexplode(others).alias("place", "answer"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "answer.vec_id", (-F.col("answer.away")).alias("score"))
    )


def _with(table: DataFrame, **more: str) -> StructType:
    """A table's schema with further columns."""
    return StructType([*table.schema, *StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in more.items()))])


def _search(entries: DataFrame, n: int, queries: DataFrame, size: int, k: int, centroids: int | None) -> DataFrame:
    """``same, members, score``: for every query the best entries of each group of cells."""
    half = max(1, size // 2)
    sample = entries.where(unit(F.xxhash64("same")) < 1.2 * TRAINING_ROWS / n).select("same", "embedding").toArrow()
    rows = matrix(sample.sort_by("same").slice(0, TRAINING_ROWS).column("embedding")) if sample.num_rows else np.zeros((1, size))
    count = min(len(rows), centroids or min(1024, max(16, int(np.sqrt(n) / 4))))
    first, second = fit_centroids(rows[:, :half], count), fit_centroids(rows[:, half:], count)
    cells = MultiIndex(first, second, np.zeros((count, count), np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                i, j = cells.place(matrix(batch.column("embedding")))
                yield batch.append_column("i", pa.array(i.astype("i4"))).append_column("j", pa.array(j.astype("i4")))

    index = materialize(entries.mapInArrow(place, _with(entries, i="int", j="int")))
    held = np.zeros((count, count), np.int64)
    for i, j, entries_there in index.groupBy("i", "j").count().collect():  # at most count * count rows
        held[i, j] = entries_there
    cells = MultiIndex(first, second, held)

    asked = queries.count()
    trial = queries.where(unit(F.xxhash64("same", F.lit("trial"))) < 2 * TRIAL_QUERIES / max(asked, 1)).toArrow()
    trial = trial.sort_by("same").slice(0, TRIAL_QUERIES)
    enough = LEAST_SCORED
    if trial.num_rows:
        rows = matrix(trial.column("embedding"))
        enough = _enough(cells, rows, _trial(index, trial.column("same").to_pylist(), rows, k))

    # Neighbouring rows of cells form a shelf. Large shelves and many queries are dealt into tiles that all meet.
    width = -(-count // min(count, -(-n // TILE_ROWS)))
    shelves = -(-count // width)
    on_shelf = np.add.reduceat(held.sum(1), np.arange(0, count, width))
    tiles = np.maximum(1, -(-on_shelf // TILE_ROWS))
    query_tiles = max(1, -(-asked // TILE_ROWS))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES_AT_ONCE):
                part = batch.slice(at, QUERIES_AT_ONCE)
                of, shelf, tile, wanted = [], [], [], []
                for q, query in enumerate(matrix(part.column("embedding"))):
                    visits = np.zeros((shelves * width, count), bool)
                    for i, j, seen in cells.visit(query):
                        visits[i, j] = True
                        if seen >= enough:
                            break
                    visits = visits.reshape(shelves, -1)
                    for s in np.flatnonzero(visits.any(1)):
                        packed = np.packbits(visits[s]).tobytes()
                        for t in range(tiles[s]):
                            of.append(q)
                            shelf.append(s)
                            tile.append(t)
                            wanted.append(packed)
                out = part.take(pa.array(of, pa.int64()))
                for name, values in (("shelf", pa.array(shelf, pa.int32())), ("tile", pa.array(tile, pa.int32())), ("wanted", pa.array(wanted, pa.binary()))):
                    out = out.append_column(name, values)
                yield out

    def score(entries: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if entries.num_rows and queries.num_rows:
            cell = entries.column("i").to_numpy() % width * count + entries.column("j").to_numpy()
            order = np.argsort(cell, kind="stable")
            entries, cell = entries.take(pa.array(order)), cell[order]
            there, start = np.unique(cell, return_index=True)
            ends = [*start[1:], len(cell)]
            rows, asking = matrix(entries.column("embedding")), matrix(queries.column("embedding"))
            wanted = np.frombuffer(b"".join(queries.column("wanted").to_pylist()), np.uint8).reshape(len(asking), -1)
            for at in range(0, len(asking), QUERIES_AT_ONCE):
                own = asking[at : at + QUERIES_AT_ONCE]
                visits = np.unpackbits(wanted[at : at + QUERIES_AT_ONCE], axis=1)
                scores = np.full((len(own), len(rows)), -np.inf)
                for c, a, b in zip(there, start, ends, strict=True):
                    q = np.flatnonzero(visits[:, c])
                    scores[q, a:b] = own[q] @ rows[a:b].T
                top = _best(scores, k + 1)
                q = np.repeat(np.arange(len(own)), top.shape[1])
                e = top.ravel()
                visited = scores[q, e] > -np.inf
                q, e = q[visited], e[visited]
                exact = (own[q] * rows[e]).sum(1)
                out.append(pa.table({"same": queries.column("same").take(pa.array(at + q)), "members": entries.column("members").take(pa.array(e)), "score": exact}))
        schema = pa.schema([("same", pa.string()), ("members", pa.list_(pa.int64())), ("score", pa.float64())])
        return pa.concat_tables([t.cast(schema) for t in out]) if out else schema.empty_table()

    keys = ["shelf", "tile", "query_tile"]
    of_shelf = F.element_at(F.lit(tiles.tolist()), F.col("shelf") + 1)
    placed = index.withColumn("shelf", F.floor(F.col("i") / width).cast("int")).select(
        "*", F.pmod(F.xxhash64("same"), of_shelf).cast("int").alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1))).alias("query_tile"),
    )
    routed = spread(queries).mapInArrow(route, _with(queries, shelf="int", tile="int", wanted="binary")).withColumn(
        "query_tile", F.pmod(F.xxhash64("same"), F.lit(query_tiles)).cast("int")
    )
    return placed.groupBy(*keys).cogroup(routed.groupBy(*keys)).applyInArrow(score, "same string, members array<long>, score double")


def neighbours_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
