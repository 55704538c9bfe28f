"""Hard negatives for contrastive training, found by bounds from segment summaries.

Each vector is cut into segments, and the mean and deviation of every segment are stored. The
part of a dot product that a segment contributes lies within the product of the means, plus or minus the
product of the deviations. Sums of these bounds show which rows can't be among an anchor's
best. What is left is bounded again with shorter segments, and only the rest is scored exactly.

Anchors and rows are dealt into tiles. Every pair of tiles is one group, so a task never
holds more than two tiles, however large a label is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.vectors import finite, matrix
from paysift.session import materialize

SEGMENTS = (4, 16)  # segments of a vector, coarse ones first
TILE_ROWS = 16_384
ANCHORS_AT_ONCE = 128
LARGEST = 1 << 20  # dot products of smaller whole numbers are exact in double precision
ROW = "vec_id long, label string, size int, numbers binary, summary binary"


def segment_summaries(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means of every row's segments, then their deviations, scaled so that their products bound dot products.

    Deviations are raised a little, so that rounding never breaks a bound.
    """
    padded = np.pad(rows, ((0, 0), (0, -rows.shape[1] % segments)))
    cut = padded.reshape(len(rows), segments, -1)
    scale = np.sqrt(cut.shape[2])
    spread = cut.std(2) + 1e-3 * np.sqrt((cut * cut).mean(2))
    return (scale * np.concatenate([cut.mean(2), spread], 1)).astype("f4")


def _highest(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest value of each row, or minus infinity if it has fewer."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(values, -k, axis=1)[:, -k]


def promising(
    anchors: np.ndarray, rows: np.ndarray, open_: np.ndarray, k: int, least: np.ndarray, surely: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Which open pairs may be among an anchor's ``k`` best, judged by segment summaries.

    Scores count from ``least`` to ``most``. The ``k`` best are also wanted among scores up to ``surely``
    alone, the smallest of several upper limits.
    """
    open_ = open_.copy()
    at = 0
    for segments in SEGMENTS:
        columns = np.flatnonzero(open_.any(0))
        mean, spread = slice(at, at + segments), slice(at + segments, at + 2 * segments)
        middle = anchors[:, mean] @ rows[columns, mean].T
        around = anchors[:, spread] @ rows[columns, spread].T
        here = open_[:, columns]
        known = np.where(here & (middle + around <= surely[:, None]), middle - around, -np.inf)
        least = np.maximum(least, _highest(known, k))
        open_[:, columns] = here & (middle + around >= least[:, None]) & (middle - around <= most[:, None])
        at += 2 * segments
    return open_


def best(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest fitting scores of every row, as ``(row, column)`` pairs; smaller ids first on ties."""
    kth = _highest(np.where(fits, scores, -np.inf), k)
    row, column = np.nonzero(fits & (scores >= kth[:, None]))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    top = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[top], column[top]


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    label = table.column("label").to_numpy()
    numbers = np.frombuffer(b"".join(table.column("numbers").to_pylist()), "<i4").reshape(len(ids), -1)
    summary = np.frombuffer(b"".join(table.column("summary").to_pylist()), "<f4").reshape(len(ids), -1)
    return ids, label, numbers.astype(float), summary.astype(float)


def _positives(k: int):
    """Best rows of the anchor's own label, for a pair of tiles."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if anchors.num_rows and rows.num_rows:
            anchors = anchors.sort_by("label")  # anchors of a label are compared together
            own, label, numbers, summary = _unpacked(anchors)
            ids, labels, others, summaries = _unpacked(rows)
            for at in range(0, len(own), ANCHORS_AT_ONCE):
                part = slice(at, at + ANCHORS_AT_ONCE)
                open_ = (label[part, None] == labels) & (own[part, None] != ids)
                free = np.full(len(open_), np.inf)
                open_ = promising(summary[part], summaries, open_, k, -free, free, free)
                columns = np.flatnonzero(open_.any(0))
                scores = numbers[part] @ others[columns].T
                a, r = best(scores, ids[columns], open_[:, columns], k)
                out["anchor_id"].append(own[part][a])
                out["positive_id"].append(ids[columns][r])
                out["positive_score"].append(scores[a, r])
        return _whole_numbers(out)

    return find


def _negatives(k: int, low: int, high: int):
    """Best rows of other labels within the band that each positive sets, for a pair of tiles."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if anchors.num_rows and rows.num_rows:
            anchors = anchors.sort_by("label")
            own, label, numbers, summary = _unpacked(anchors)
            ids, labels, others, summaries = _unpacked(rows)
            given = anchors.column("positives").to_pylist()
            for at in range(0, len(own), ANCHORS_AT_ONCE):
                part = slice(at, at + ANCHORS_AT_ONCE)
                width = max(map(len, given[part]))
                has = np.array([[j < len(p) for j in range(width)] for p in given[part]])
                score = np.array([[p[min(j, len(p) - 1)]["positive_score"] for j in range(width)] for p in given[part]])
                positive = np.array([[p[min(j, len(p) - 1)]["positive_id"] for j in range(width)] for p in given[part]])
                least, most = -(-low * score // 100), high * score // 100
                open_ = promising(
                    summary[part], summaries, label[part, None] != labels, k, least.min(1).astype(float), most.min(1), most.max(1)
                )
                columns = np.flatnonzero(open_.any(0))
                scores = numbers[part] @ others[columns].T
                for j in range(width):
                    fits = open_[:, columns] & has[:, j, None] & (scores >= least[:, j, None]) & (scores <= most[:, j, None])
                    a, r = best(scores, ids[columns], fits, k)
                    out["anchor_id"].append(own[part][a])
                    out["positive_id"].append(positive[a, j])
                    out["positive_score"].append(score[a, j])
                    out["negative_id"].append(ids[columns][r])
                    out["negative_score"].append(scores[a, r])
        return _whole_numbers(out)

    return find


def _whole_numbers(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    return pa.table({name: pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.int64) if name.endswith("score") else
                                    np.concatenate([np.zeros(0, np.int64), *parts])) for name, parts in columns.items()})


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score less.

    ``vectors`` has ``vec_id`` (long), ``embedding`` and ``label``; other columns are ignored. ``anchor`` tells which rows
    are anchors. A component ``x`` counts as ``floor(scale * x)``, and a score is the dot product with the anchor.
    A negative scores between ``low`` and ``high`` percent of the positive, so that hidden positives and easy
    rows are left out. Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``; higher scores come first, and smaller ids on ties. A positive without
    negatives has no row.

    Rows take no part if their id, label or vector is null, the vector is empty, or a component is null,
    non-finite or huge (2**20 after scaling). Vectors of different length aren't compared. An
    id that occurs more than once is one anchor, but each of its rows may be found.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding", LARGEST / scale)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                numbers = np.floor(matrix(part.column("embedding")) * scale)
                summary = np.concatenate([segment_summaries(numbers, s) for s in SEGMENTS], 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("label"), part.column("size"),
                     pa.array([r.tobytes() for r in numbers.astype("<i4")], pa.binary()),
                     pa.array([r.tobytes() for r in summary], pa.binary()), part.column("anchor")],
                    ["vec_id", "label", "size", "numbers", "summary", "anchor"],
                )

    rows = materialize(
        vectors.where(usable)
        .select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
            F.size("embedding").alias("size"), "embedding", F.coalesce(anchor, F.lit(False)).alias("anchor"),
        )
        .mapInArrow(summarise, f"{ROW}, anchor boolean")
    )
    row = F.struct("label", "size", "numbers", "summary")
    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")
    row_tiles = max(1, -(-rows.count() // TILE_ROWS))
    anchor_tiles = max(1, -(-rows.where("anchor").count() // TILE_ROWS))
    keys = ["size", "anchor_tile", "row_tile"]

    def tile(name: str, tiles: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(tiles)).cast("int").alias(name)

    def every(name: str, tiles: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias(name)

    placed = rows.drop("anchor").select("*", tile("row_tile", row_tiles), every("anchor_tile", anchor_tiles)).groupBy(*keys)

    def meet(asking: DataFrame, find, schema: str) -> DataFrame:
        asked = asking.select("*", tile("anchor_tile", anchor_tiles), every("row_tile", row_tiles))
        return asked.groupBy(*keys).cogroup(placed).applyInArrow(find, schema)

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = meet(anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    pairs = (
        found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    asking = materialize(anchors.join(pairs, "vec_id"))
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        meet(asking, _negatives(negatives, low, high),
             "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
