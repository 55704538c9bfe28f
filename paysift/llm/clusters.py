"""Centroid clustering of embeddings with exact integer arithmetic on bit planes.

Components are turned into whole numbers and written in two's complement. Each bit
position of 64 components is one 64-bit word, a bit plane. The dot product of two
vectors is the sum over all pairs of their planes of the number of common bits,
weighted by the planes' values. So distances and centroids have no rounding, and
results don't depend on how rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.vectors import finite, matrix
from paysift.session import materialize
from paysift.sources.tables import read_table

LARGEST = 1 << 27  # squared distances between smaller components fit into 64 bits


def plane_values(planes: int) -> np.ndarray:
    """What a bit of each plane is worth; the last one carries the sign."""
    values = np.int64(1) << np.arange(planes, dtype=np.int64)
    values[-1] *= -1
    return values


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of rows of whole numbers: ``(rows, planes, words)``, 64 components to a word."""
    padded = np.pad(numbers, ((0, 0), (0, -numbers.shape[1] % 64)))
    bits = padded[:, None] >> np.arange(planes)[:, None] & 1
    return np.packbits(bits.astype(bool), axis=2, bitorder="little").view("<u8")


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``a`` with all rows of ``b``, both given as bit planes."""
    out = np.zeros((len(a), len(b)), np.int64)
    for p, worth in enumerate(plane_values(a.shape[1])):
        for q, other in enumerate(plane_values(b.shape[1])):
            out += worth * other * np.bitwise_count(a[:, None, p] & b[None, :, q]).sum(2, dtype=np.int64)
    return out


def column_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of every component over all rows."""
    bits = np.unpackbits(planes.view(np.uint8), axis=2, bitorder="little").sum(0, dtype=np.int64)
    return plane_values(planes.shape[1]) @ bits


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray, planes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit planes of a batch's vectors, the nearest centroid of each, and the squared distance to it."""
    rows = np.frombuffer(b"".join(batch.column("planes").to_pylist()), "<u8").reshape(batch.num_rows, planes, -1)
    apart = batch.column("square").to_numpy()[:, None] + (centroids * centroids).sum(1)
    apart = apart - 2 * dot_products(rows, bit_planes(centroids, planes))
    cluster = apart.argmin(1)
    return rows, cluster, apart[np.arange(len(cluster)), cluster]


def cluster_vectors(
    vectors: DataFrame, size: int = 64, scale: int = 1024, clusters: int = 8, rounds: int = 10, seed: int = 3
) -> DataFrame:
    """Cluster vectors of ``size`` components around ``clusters`` centroids.

    A component ``x`` counts as ``floor(scale * x)``. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``. Each round assigns every vector to its nearest centroid
    (the smaller number on a tie) and moves each centroid to the floor of its vectors' mean; one
    without vectors stays. A last assignment follows.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Returns one row per vector:
    ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all; null beyond 64 bits) and ``centroid_sha256`` of the centroid's comma-separated
    components. Vectors that are null, of another length, or hold a null, non-finite or huge
    component (2**27 after scaling) get no row. Repeated rows count each time. With fewer vectors
    than ``clusters``, each vector is a first centroid.
    """
    kept = vectors.select("vec_id", "embedding").where(
        (F.size("embedding") == size) & finite("embedding", LARGEST / scale)
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "embedding").limit(clusters).select("embedding").toArrow()
    if not first.num_rows:
        return kept.select(
            "vec_id",
            *[F.lit(0).cast(kind).alias(name) for name, kind in
              (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))],
        )
    centroids = np.floor(matrix(first.column(0)) * scale).astype(np.int64)
    least, most = kept.agg(F.min(F.array_min("embedding")), F.max(F.array_max("embedding"))).first()
    least, most = int(np.floor(float(least) * scale)), int(np.floor(float(most) * scale))
    planes = max(most.bit_length(), (-least - 1).bit_length() if least < 0 else 0) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = np.floor(matrix(batch.column("embedding")) * scale).astype(np.int64)
                packed = [row.tobytes() for row in bit_planes(numbers, planes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(packed, pa.binary()), pa.array((numbers * numbers).sum(1))],
                    ["vec_id", "planes", "square"],
                )

    id_type = kept.schema["vec_id"].dataType.simpleString()
    packed = materialize(kept.mapInArrow(pack, f"vec_id {id_type}, planes binary, square long"))
    for _ in range(rounds):
        centroids = _moved(packed, centroids, planes, size)
    final = centroids

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = _nearest(batch, final, planes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster.astype("i4")), pa.array(distance)],
                    ["vec_id", "cluster", "distance"],
                )

    placed = materialize(packed.mapInArrow(place, f"vec_id {id_type}, cluster int, distance long"))
    sums = dict(placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    fits = [int(v) if v < 1 << 63 else None for v in (*sums.values(), sum(sums.values()))]
    about = [
        (c, inertia, fits[-1], hashlib.sha256(",".join(map(str, final[c].tolist())).encode()).hexdigest())
        for c, inertia in zip(sums, fits, strict=False)
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    known = vectors.sparkSession.createDataFrame(about, schema)  # one row per cluster
    return placed.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", *known.columns[1:])


def _moved(packed: DataFrame, centroids: np.ndarray, planes: int, size: int) -> np.ndarray:
    """Centroids after one round. Tasks add up their vectors, so only a few sums per task are shuffled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), np.int64)  # the last place counts vectors
        for batch in batches:
            if batch.num_rows:
                rows, cluster, _ = _nearest(batch, centroids, planes)
                for c in np.unique(cluster):
                    sums[c, :size] += column_sums(rows[cluster == c])[:size]
                sums[:, size] += np.bincount(cluster, minlength=len(centroids))
        cluster, place = np.indices(sums.shape, np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.ravel()), pa.array(place.ravel()), pa.array(sums.ravel())], ["cluster", "place", "part"]
        )

    parts = packed.mapInArrow(add, "cluster int, place int, part long")
    totals = np.zeros((len(centroids), size + 1), np.int64)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("part")).collect():
        totals[cluster, place] = total
    count = totals[:, size:]
    return np.where(count > 0, totals[:, :size] // np.maximum(count, 1), centroids)


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
