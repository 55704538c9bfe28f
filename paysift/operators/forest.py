"""A distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

Fitting:

1. Every row gets a uniform draw from a 64-bit hash of its key and the seed,
   so the model does not depend on partitioning or retries.
2. A pool of ``n_trees * sample_size`` rows (or all rows, if fewer) is taken: the
   lowest draws under a threshold sized from the row count. Only keys are
   shuffled to count copies, and only the drawn rows are moved whole.
3. Each pool row is offered to every tree with a second hash, and each tree keeps its
   ``sample_size`` lowest, a bounded top-k per tree.
4. Trees grow on executors, one group per tree (``applyInPandas``): a node
   picks a random non-constant feature and a uniform cut between its minimum
   and maximum there; values at or below the cut go left. Growth stops at
   depth ``ceil(log2(sample_size))``, at one row or when all rows are equal.
   Nodes are numbered heap-style (root 1, children 2i and 2i + 1).

The fitted forest has at most ``n_trees * 2 ** (depth + 1)`` nodes whatever
the table size, so it is collected and broadcast like any fitted model.

Scoring walks a whole Arrow batch down all trees at once in a pandas UDF. The
anomaly score is ``2 ** (-mean_path / c(sample_size))``; the decision is its
negation less the interpolated ``contamination`` quantile of that over all
rows, so the most isolated share of rows gets a negative decision. The
quantile is exact without any task holding all scores (:func:`order_statistics`).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.schema import FOREST_CONTAMINATION, FOREST_SAMPLE_SIZE, FOREST_SEED, FOREST_TREES
from paysift.session import materialize

EULER_GAMMA = 0.5772156649015329
_UNIT = float(1 << 53)

NODE_SCHEMA = (
    "tree_id int, node long, feature int, threshold double, size long, depth int, leaf boolean"
)


def average_path_length(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


COPIES_PER_STEP = 10_000


def uniform_draw(seed: int, *cols: Column | str) -> Column:
    """A deterministic draw in [0, 1) from a 64-bit hash of the columns and the seed."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


@dataclass
class IsolationForest:
    """A fitted forest: node arrays per tree, plus the fitting parameters."""

    nodes: pd.DataFrame
    sample_size: int
    n_trees: int
    max_depth: int
    n_features: int

    def arrays(self) -> dict:
        """Dense per-tree arrays indexed by heap node number, for scoring."""
        width = 1 << (self.max_depth + 1)
        feat = np.full((self.n_trees, width), -1, dtype=np.int32)
        thr = np.zeros((self.n_trees, width), dtype=np.float64)
        val = np.zeros((self.n_trees, width), dtype=np.float64)
        nd = self.nodes
        t = nd["tree_id"].to_numpy()
        k = nd["node"].to_numpy()
        leaf = nd["leaf"].to_numpy()
        feat[t[~leaf], k[~leaf]] = nd["feature"].to_numpy()[~leaf]
        thr[t[~leaf], k[~leaf]] = nd["threshold"].to_numpy()[~leaf]
        sizes = nd["size"].to_numpy()[leaf]
        depth = nd["depth"].to_numpy()[leaf]
        val[t[leaf], k[leaf]] = depth + np.array([average_path_length(s) for s in sizes])
        return {
            "feature": feat,
            "threshold": thr,
            "value": val,
            "max_depth": self.max_depth,
            "norm": average_path_length(self.sample_size),
        }


def _sample_pool(rows: DataFrame, n: int, pool_size: int, seed: int, key_cols=("txn_id", "batch_id")) -> DataFrame:
    """``pool_size`` rows drawn from all ``n``, moving only keys and the drawn rows.

    Copies of a key are counted and numbered, and each number has a draw of its own. So
    copies are sampled in proportion, whatever the partitioning. Numbers are dealt in
    two steps, because one row may have more copies than an array can hold. The features
    of the drawn numbers are then looked up in a second pass.
    """
    first = F.col("_part") * COPIES_PER_STEP
    drawn = (
        rows.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / COPIES_PER_STEP))))
        .withColumn("_copy", F.explode(F.sequence(first, F.least(F.col("_n"), first + COPIES_PER_STEP) - 1)))
        .select(F.struct(*key_cols).alias("_key"), "_copy", uniform_draw(seed, *key_cols, "_copy").alias("_u"))
    )
    fraction = min(1.0, 3.0 * pool_size / n + 1e-9)
    while fraction < 1.0:
        candidates = materialize(drawn.filter(F.col("_u") < F.lit(fraction)))
        if candidates.count() >= pool_size:
            drawn = candidates
            break
        fraction = min(1.0, fraction * 2.0)
    chosen = materialize(drawn.orderBy("_u").limit(pool_size))
    keyed = rows.withColumn("_key", F.struct(*key_cols))
    found = keyed.join(F.broadcast(chosen.select("_key").distinct()), "_key", "left_semi")
    # Rows that share a key may still differ; each kind of them takes a run of its copy numbers.
    kinds = found.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("_key").orderBy(*[c for c in rows.columns if c not in key_cols]))
    runs = kinds.withColumn("_end", upto)
    return (
        runs.join(chosen, "_key")
        .where((F.col("_copy") < F.col("_end")) & (F.col("_copy") >= F.col("_end") - F.col("_n")))
        .select(*rows.columns, "_copy", "_u")
    )


def fit_isolation_forest(
    rows: DataFrame,
    features_col: str = "features",
    key_cols=("txn_id", "batch_id"),
    n_trees: int = FOREST_TREES,
    sample_size: int = FOREST_SAMPLE_SIZE,
    seed: int = FOREST_SEED,
    n_rows: int | None = None,
    indicators: tuple[list[float], list[float]] | None = None,
) -> IsolationForest:
    """Fit an isolation forest on the array column ``features_col`` of ``rows``.

    With ``indicators`` (their values when not set, and when set), an array holds the other features and, last, which
    indicator is set, counted from the last one, or 0. Only a tree's own sample is then written out in full.

    The trees draw their subsamples from a pool of at most ``n_trees * sample_size``
    rows. Draws are hashes of ``key_cols`` and a copy's number, so the same
    rows give the same forest however they are partitioned.
    """
    n = rows.count() if n_rows is None else n_rows
    if n < 1:
        raise ValueError("cannot fit an isolation forest on an empty table")
    psi = min(sample_size, n)
    max_depth = max(1, math.ceil(math.log2(psi))) if psi > 1 else 1
    pool_size = min(n, n_trees * psi)
    pool = _sample_pool(rows.select(*key_cols, features_col), n, pool_size, seed, key_cols)
    # The pool is bounded by n_trees * sample_size rows, so numbering it in one
    # task is safe at any table size. Rows are as wide as there are types, though, so
    # whether it is broadcast is left to the planner, which knows its size.
    pool = materialize(
        pool.withColumn("_pid", F.row_number().over(Window.orderBy("_u", *key_cols, "_copy")))
    )
    # Offer each pooled row to every tree by number only; each tree keeps its
    # sample_size lowest second draws, then fetches features.
    offered = pool.select("_pid").withColumn("tree_id", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    offered = offered.withColumn("_v", uniform_draw(seed + 1, "tree_id", "_pid"))
    pick = Window.partitionBy("tree_id").orderBy("_v", "_pid")
    chosen = (
        offered.withColumn("_r", F.row_number().over(pick))
        .filter(F.col("_r") <= psi)
        .select("tree_id", "_pid", "_v")
    )
    sample = chosen.join(pool.select("_pid", F.col(features_col).alias("x")), "_pid").select("tree_id", "_v", "x")

    depth_limit = max_depth
    base_seed = int(seed)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        # Self-contained: executors need only numpy and pandas.
        pdf = pdf.sort_values("_v", kind="mergesort")
        tree = int(pdf["tree_id"].iloc[0])
        x = np.stack(pdf["x"].to_numpy()).astype(np.float64)
        if indicators is not None:
            absent, present = (np.array(v, dtype=np.float64) for v in indicators)
            place = x[:, -1].astype(np.int64)
            full = np.tile(absent, (len(x), 1))
            is_set = np.flatnonzero(place)
            full[is_set, len(absent) - place[is_set]] = present[len(absent) - place[is_set]]
            x = np.hstack([x[:, :-1], full])
        rng = np.random.default_rng([base_seed, tree])
        out = []
        stack = [(1, np.arange(len(x)), 0)]
        while stack:
            node, idx, depth = stack.pop()
            size = len(idx)
            if depth >= depth_limit or size <= 1:
                out.append((tree, node, -1, 0.0, size, depth, True))
                continue
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if usable.size == 0:
                out.append((tree, node, -1, 0.0, size, depth, True))
                continue
            f = int(usable[rng.integers(usable.size)])
            cut = float(rng.uniform(lo[f], hi[f]))
            if cut >= hi[f]:
                cut = float(lo[f])
            left = sub[:, f] <= cut
            out.append((tree, node, f, cut, size, depth, False))
            stack.append((2 * node + 1, idx[~left], depth + 1))
            stack.append((2 * node, idx[left], depth + 1))
        return pd.DataFrame(
            out, columns=["tree_id", "node", "feature", "threshold", "size", "depth", "leaf"]
        )

    nodes = sample.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA).toPandas()
    width = int(pool.select(F.size(features_col).alias("d")).first()["d"])
    if indicators is not None:
        width += len(indicators[0]) - 1
    return IsolationForest(nodes, psi, n_trees, max_depth, width)


def anomaly_score_udf(forest: IsolationForest, spark, indicators=None) -> callable:
    """A pandas UDF mapping a feature array to ``-(2 ** (-mean_path / c(psi)))``.

    ``indicators`` are as in :func:`fit_isolation_forest`.
    """
    arrays = forest.arrays()
    feat, low = arrays["feature"], arrays["threshold"]
    # A row goes right if its entry is above ``low`` and at most ``high``. From a leaf it goes left down to the last level.
    high = np.full(low.shape, np.inf)
    if indicators is not None:
        # A cut on an indicator parts the rows that have it set from the rest. So such a node looks at the last entry,
        # for what that is when its indicator is set.
        last = forest.n_features - len(indicators[0])
        on_indicator = feat >= last
        place = forest.n_features - feat
        low, high = np.where(on_indicator, place - 0.5, low), np.where(on_indicator, place + 0.5, high)
        feat = np.minimum(feat, last)
    low = np.where(feat < 0, np.inf, low)
    value, first_leaf = arrays["value"].copy(), 1 << forest.max_depth
    for node in range(1, first_leaf):
        leaf = feat[:, node] < 0
        value[leaf, 2 * node] = value[leaf, node]
    model = (np.maximum(feat, 0), low, high, value, forest.max_depth, arrays["norm"])
    bc = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(features: pd.Series) -> pd.Series:
        # Self-contained: executors need only numpy and pandas.
        feat, low, high, value, depth, norm = bc.value
        if len(features) == 0:
            return pd.Series([], dtype="float64")
        x = np.stack(features.to_numpy()).astype(np.float64)
        m = len(x)
        # Column by column, so a node's feature and a row's number give the place of an entry.
        entries, begin, column = x.T.ravel(), np.arange(m), feat.astype(np.int64) * m
        paths = np.empty((m, len(feat)))
        node, place = np.empty(m, dtype=np.int64), np.empty(m, dtype=np.int64)
        at, cut = np.empty(m), np.empty(m)
        above, right = np.empty(m, dtype=bool), np.empty(m, dtype=bool)
        # Tree by tree into the same few arrays, so that what a step reads and writes stays small. All numbers are
        # within their arrays; "clip" only spares numpy a copy.
        for t in range(len(feat)):
            node.fill(1)
            for _ in range(depth):
                column[t].take(node, out=place, mode="clip")
                place += begin
                entries.take(place, out=at, mode="clip")
                np.greater(at, low[t].take(node, out=cut, mode="clip"), out=above)
                np.less_equal(at, high[t].take(node, out=cut, mode="clip"), out=right)
                right &= above
                node += node
                node += right
            paths[:, t] = value[t].take(node)
        mean_path = paths.mean(axis=1)
        scaled = mean_path / norm if norm > 0 else np.zeros(m)
        return pd.Series(-np.power(2.0, -scaled))

    return score


def _value_at_rank(df: DataFrame, rank: int):
    """The value of 0-based ``rank`` in ascending order, from counts per distinct value.

    Counts per value are combined map-side, and a distributed running total
    finds the value whose block of ranks holds ``rank``.
    """
    from paysift.operators.prefix import running_totals

    counts = df.groupBy("v").agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(counts, "v", ["_c"])
    hit = cum.filter((F.col("cum__c") - F.col("_c") <= F.lit(rank)) & (F.col("cum__c") > F.lit(rank)))
    return hit.select("v").first()["v"]


def order_statistics(df: DataFrame, col: str, k: int, count: int, direct_rows: int = 1_000_000):
    """The k-th and (k+1)-th smallest values (0-based) of ``col``, exactly.

    Approximate quantiles bracket the wanted ranks; rows below the bracket
    are only counted, and the search repeats inside the bracket until at
    most ``direct_rows`` remain, which are then ordered. A bracket that
    misses is widened; one that cannot narrow (few distinct values) is
    resolved from counts per value. No step holds more than ``direct_rows``
    rows in one task.
    """
    accuracy = 10000
    current = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    base, m = 0, count
    want = [k, min(k + 1, count - 1)]
    slack = 3.0 / accuracy
    while m > direct_rows:
        lo_q = max(0.0, (want[0] - base) / m - slack)
        hi_q = min(1.0, (want[1] - base + 1) / m + slack)
        lo, hi = current.agg(F.percentile_approx("v", [lo_q, hi_q], accuracy).alias("q")).first()["q"]
        below = current.filter(F.col("v") < lo).count()
        inside = current.filter((F.col("v") >= lo) & (F.col("v") <= hi))
        inside_n = inside.count()
        if not (base + below <= want[0] and want[1] < base + below + inside_n):
            slack = min(1.0, slack * 4)
            continue
        if lo == hi:
            return lo, lo
        if inside_n == m:
            return tuple(_value_at_rank(current, r - base) for r in want)
        current, base, m = inside, base + below, inside_n
        slack = 3.0 / accuracy
    picked = current.orderBy("v").offset(want[0] - base).limit(want[1] - want[0] + 1).collect()
    vals = [r["v"] for r in picked]
    return vals[0], vals[-1]


def quantile_interpolated(df: DataFrame, col: str, q: float, count: int) -> float:
    """The linearly interpolated ``q`` quantile of ``col`` (as NumPy's default), exactly."""
    pos = q * (count - 1)
    k = int(math.floor(pos))
    frac = pos - k
    lo, hi = order_statistics(df, col, k, count)
    return lo + (hi - lo) * frac


def decision_scores(
    rows: DataFrame,
    forest: IsolationForest,
    features_col: str = "features",
    contamination: float = FOREST_CONTAMINATION,
    count: int | None = None,
    indicators: tuple[list[float], list[float]] | None = None,
):
    """Add ``decision`` to ``rows``; return (scored rows, offset).

    ``rows`` should be materialized by the caller when it feeds several
    actions; the raw anomaly scores are materialized here so the forest walks
    each row once.
    """
    score = anomaly_score_udf(forest, rows.sparkSession, indicators)
    raw = materialize(rows.withColumn("_raw", score(F.col(features_col))).drop(features_col))
    n = raw.count() if count is None else count
    offset = quantile_interpolated(raw, "_raw", contamination, n)
    return raw.withColumn("decision", F.col("_raw") - F.lit(offset)).drop("_raw"), offset
