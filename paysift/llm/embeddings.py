"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Vectors are scaled to length 1 and rotated to their principal axes, and the
axes are dealt into blocks. If two vectors are within a squared distance, then in
at least one block they are within that block's share of it. So each block is
joined on its own, in few dimensions: vectors are sorted by its leading axis, and
only those at most the block's radius apart on it are compared. What any block
finds is then checked on the full vectors.

The vectors of a label are dealt into tiles, and a task joins all blocks of one pair
of tiles. So a vector travels once for each tile of its label, however many blocks there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.components import connected_components, local_components
from paysift.operators.joins import join_small
from paysift.session import materialize
from paysift.sources.tables import read_table

MIN_COSINE = 0.93
BLOCKS = 8
TILE_ROWS = 4000
ROTATION_ROWS = 20_000


def _unit_rows(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(column), -1)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def fit_rotation(vectors: DataFrame, n: int, size: int, max_rows: int = ROTATION_ROWS) -> np.ndarray:
    """Principal axes, strongest first, from about ``max_rows`` vectors drawn by a hash.

    Any rotation gives the same links; a good one leaves fewer candidates.
    """
    share = int(min(1.0, max_rows / max(n, 1)) * 1_000_000)
    drawn = vectors.where(F.size("embedding") == size).where(
        F.pmod(F.xxhash64("id", F.lit("axes")), F.lit(1_000_000)) < share
    )
    table = drawn.select("id", "embedding").toArrow().sort_by("id")
    if table.num_rows < 2:
        return np.eye(size)
    rows = _unit_rows(table.column("embedding"))
    rows = rows - rows.mean(0)
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def _first_met(
    turned: np.ndarray, a: np.ndarray, b: np.ndarray, block: int, blocks: int, budget: float
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs ``a[k], b[k]`` that are within the budget in ``block``, but in no earlier one."""
    for m in range(block + 1):
        apart = turned[a, m::blocks] - turned[b, m::blocks]
        within = (apart * apart).sum(1) <= budget + 1e-6
        kept = within if m == block else ~within
        a, b = a[kept], b[kept]
    return a, b


def _block_pairs(
    units: np.ndarray,
    turned: np.ndarray,
    low: np.ndarray,
    high: np.ndarray | None,
    block: int,
    blocks: int,
    min_cosine: float,
) -> np.ndarray:
    """Linked pairs that ``block`` finds and no earlier block does, as two rows of places.

    Places in ``low`` are paired with those in ``high``, or with each other if that is None. Vectors are compared in
    the order of the block's leading axis, each only with those in reach on it.
    """
    budget = 2 * (1 - min_cosine) / blocks
    own = turned[:, block::blocks]
    square = (own * own).sum(1, keepdims=True)
    # One product of these gives the squared distances. In single precision each errs by less than
    # the last term of the limit, as no vector is longer than 1; what passes is checked in double precision.
    left = np.hstack([-2 * own, square, np.ones_like(square)]).astype("f4")
    right = np.hstack([own, np.ones_like(square), square]).astype("f4")
    most = budget * 1.001 + 1e-6 + 3e-7 * (own.shape[1] + 4)
    reach = np.sqrt(most)
    rows = low[np.argsort(own[low, 0])]
    others = rows if high is None else high[np.argsort(own[high, 0])]
    lead = own[others, 0]
    found = [np.zeros((2, 0), int)]
    for at in range(0, len(rows), 256):
        part = rows[at : at + 256]
        start = at if high is None else np.searchsorted(lead, own[part[0], 0] - reach)
        near = others[start : np.searchsorted(lead, own[part[-1], 0] + reach, "right")]
        i, j = np.divmod(np.flatnonzero(left[part] @ right[near].T <= most), max(1, len(near)))
        if high is None:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 100_000):
            a, b = _first_met(turned, part[i[k : k + 100_000]], near[j[k : k + 100_000]], block, blocks, budget)
            linked = (units[a] * units[b]).sum(1) >= min_cosine
            found.append(np.stack([a[linked], b[linked]]))
    return np.concatenate(found, 1)


def tile_links(table: pa.Table, axes: np.ndarray, blocks: int, min_cosine: float) -> pa.Table:
    """Links within a tile, or across two tiles, found block by block.

    Returns for every linked vector how many others it is linked with here, each
    counted with its copies, and the smallest vertex it reaches here.
    """
    ids, copies, tile = (table.column(c).to_numpy() for c in ("id", "copies", "tile"))
    first, second = (table.column(c)[0].as_py() for c in ("low", "high"))
    low = np.flatnonzero(tile == first)
    high = None if first == second else np.flatnonzero(tile == second)
    units = _unit_rows(table.column("embedding"))
    turned = units @ axes
    links, lowest = np.zeros(len(ids)), np.arange(len(ids))
    for block in range(blocks):
        a, b = _block_pairs(units, turned, low, high, block, blocks, min_cosine)
        links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        here = local_components(len(ids), a, b)
        lowest = local_components(len(ids), np.tile(np.arange(len(ids)), 2), np.append(lowest, here))
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "lowest": ids[lowest[some]]})


def link_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    blocks: int = BLOCKS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Links and components among vectors of equal label with cosine of at least ``min_cosine``.

    ``vectors`` has ``vec_id, embedding, label``. One row comes back per input row:
    ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (smallest
    id reachable) and ``kept`` (it is its component's smallest). Vectors with a
    null id, a null label, no direction (null, empty, zero) or a null or
    non-finite component link with nothing. Vectors of different length don't
    link. Rows that share an id are one vertex of the components.

    Equal vectors are searched once, with the number of their copies. Labels with
    very many vectors are compared tile by tile, so no task holds more than two.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(value, lambda x: x != 0),
        F.lit(False),
    )
    marked = materialize(
        vectors.select("vec_id", "label", "embedding").withColumn("usable", usable).withColumn(
            "same", F.when(F.col("usable"), F.sha2(F.to_json(F.struct("label", "embedding")), 256))
        )
    )
    groups = materialize(
        marked.where("usable").groupBy("same").agg(
            F.min("vec_id").alias("id"),
            F.count("vec_id").alias("copies"),
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        )
    )
    sizes = [r[0] for r in groups.select(F.size("embedding")).distinct().collect()]
    found = None
    for size in sizes:
        links = _links_of_size(groups, size, min_cosine, blocks, tile_rows)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return marked.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    found = materialize(found)
    components = connected_components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        groups.select("same", "id", "copies")
        .join(links, "id", "left")
        .join(components, "id", "left")
        .select(
            "same",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return marked.select("vec_id", "same").join(classes, "same", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def pair_tiles(vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Deal each label's vectors into tiles of about ``tile_rows``; every two tiles, ``low`` and ``high``, meet once.

    A vector comes back once for each tile of its label, as it goes to each of the pairs its own ``tile`` is in.
    """
    tiles = materialize(
        vectors.groupBy("label").agg(F.ceil(F.count("id") / tile_rows).cast("int").alias("tiles"))
    )
    return (
        join_small(vectors, tiles, "label", small_rows=tiles.count())
        .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
        .drop("tiles", "other")
    )


def _links_of_size(
    groups: DataFrame, size: int, min_cosine: float, blocks: int, tile_rows: int
) -> DataFrame:
    same_size = groups.where(F.size("embedding") == size).select("id", "copies", "label", "embedding")
    axes = fit_rotation(same_size, same_size.count(), size)
    blocks = min(blocks, size)

    def compare(table: pa.Table) -> pa.Table:
        return tile_links(table, axes, blocks, min_cosine)

    return (
        pair_tiles(same_size, tile_rows)
        .groupBy("label", "low", "high")
        .applyInArrow(compare, "id long, links long, lowest long")
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and keep decision of every embedding."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))
