"""Quality rules on text statistics, with an isolation forest for what fixed rules miss.

A few fixed rules reject documents that are too short or repeat themselves.
The rest are judged by an isolation forest over the same statistics: random
splits separate an unusual document from the others after few steps, so a
short path means an anomaly. The path length that separates good from bad is
chosen on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.ranges import unit
from paysift.llm.words import mix, slices, split_words, window_hashes
from paysift.operators.joins import join_small
from paysift.session import materialize, spread
from paysift.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
TREES = 200
TREE_ROWS = 256
TREE_DEPTH = 16
LOST_GOOD_SHARE = 0.0005

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = (*COUNTS, "n_lines")


def _byte_set(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_IS_SYMBOL = _byte_set(SYMBOLS)


def _seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs again anywhere, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``STATISTICS`` for every text."""
    w = split_words(texts)
    n = len(texts)
    of = w.text
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))

    begins = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
    chars = np.bincount(of, begins[w.end] - begins[w.start], minlength=n).astype(np.int64)

    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[w.data])])

    # Words in repeated three-word windows of one text.
    windows = window_hashes(w.hash, 3)
    inside = of[: len(windows)] == of[2 : 2 + len(windows)]
    at = np.flatnonzero(inside)
    again, _ = _seen(windows[at] ^ salt[of[at]])
    repeated = np.zeros(len(of), bool)
    for k in range(3):
        repeated[at[again] + k] = True

    # Lines: cut at line feeds and at the ends of texts.
    breaks = np.flatnonzero(w.data == 10)
    start = np.union1d(w.bounds[:-1], breaks + 1)
    start = start[start < len(w.data)]
    end = np.append(start[1:], len(w.data))[: len(start)]
    end = end - ((end > start) & (w.data[end - 1] == 10))
    line_text = np.searchsorted(w.bounds, start, "right") - 1
    worded = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end, line_text = start[worded], end[worded], line_text[worded]
    _, before = _seen(w.spans(start, end) ^ salt[line_text])

    return {
        "n_words": w.counts,
        "word_chars": chars,
        "n_symbols": symbols[w.bounds[1:]] - symbols[w.bounds[:-1]],
        "n_dup_lines": np.bincount(line_text[before], minlength=n),
        "n_repeat_words": np.bincount(of[repeated], minlength=n),
        "n_lines": np.bincount(line_text, minlength=n),
    }


def fails_rules(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too large a share of them in repeated windows."""
    few = stats["n_words"] < MIN_WORDS
    return few | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Ratios that don't depend on a text's length, one row per text; roots spread small ones.

    Symbols count on a log scale: prose has next to none, so the first few per hundred words
    tell more than any further ones.
    """
    s = {k: v.astype(float) for k, v in stats.items()}
    words, lines = np.maximum(s["n_words"], 1), np.maximum(s["n_lines"], 1)
    return np.stack(
        [
            np.sqrt(s["word_chars"] / words),
            np.log1p(100 * s["n_symbols"] / words),
            np.sqrt(s["n_dup_lines"] / lines),
            np.sqrt(s["n_repeat_words"] / words),
        ],
        axis=1,
    )


@dataclass
class Forest:
    """Random split trees, one after another in flat arrays."""

    roots: np.ndarray
    feature: np.ndarray  # -1 for a leaf
    split: np.ndarray
    left: np.ndarray  # the left child's place; the right child follows it
    length: np.ndarray  # path length that ends in this node
    threshold: float = 0.0

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row; short paths are anomalies."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            while (inner := self.feature[node] >= 0).any():
                right = rows[every, self.feature[node]] >= self.split[node]
                node = np.where(inner, self.left[node] + right, node)
            total += self.length[node]
        return total / len(self.roots)


def _expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a random tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_forest(
    rows: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    trees: int = TREES,
    tree_rows: int = TREE_ROWS,
    depth: int = TREE_DEPTH,
    seed: int = 7,
) -> Forest:
    """Grow random trees, each on its own draw of rows.

    Splits are drawn over the region between ``low`` and ``high`` rather than the
    drawn rows' own range, so a feature in which all of them agree can still
    set another document apart.
    """
    random = np.random.default_rng(seed)
    roots, feature, split, left, length = [], [], [], [], []

    def add() -> int:
        for column, empty in ((feature, -1), (split, 0.0), (left, -1), (length, 0.0)):
            column.append(empty)
        return len(feature) - 1

    usable = np.flatnonzero(high > low)
    for _ in range(trees):
        drawn = rows[random.choice(len(rows), min(tree_rows, len(rows)), replace=False)]
        roots.append(add())
        waiting = [(roots[-1], 0, drawn, low, high)]
        while waiting:
            node, level, held, floor, ceiling = waiting.pop()
            if level == depth or len(held) < 2 or not len(usable):
                length[node] = level + _expected_path(len(held))
                continue
            f = random.choice(usable)
            cut = random.uniform(floor[f], ceiling[f])
            feature[node], split[node], left[node] = f, cut, add()
            add()
            right = held[:, f] >= cut
            below, above = ceiling.copy(), floor.copy()
            below[f] = above[f] = cut
            waiting += [
                (left[node], level + 1, held[~right], floor, below),
                (left[node] + 1, level + 1, held[right], above, ceiling),
            ]
    return Forest(*map(np.array, (roots, feature, split, left, length)))


def calibrate(paths: np.ndarray, good: np.ndarray, lost_share: float = LOST_GOOD_SHARE) -> float:
    """The path length below which documents are rejected, from the paths of labelled ones; see :func:`best_cut`."""
    lowest = lowest_good(np.sort(paths[good]), int(good.sum()), lost_share)
    place = np.searchsorted(lowest, paths, "right")
    bad = np.bincount(place[~good], minlength=len(lowest) + 1)
    last = np.full(len(lowest) + 1, -np.inf)
    np.maximum.at(last, place, paths)
    return best_cut(lowest, bad, last)


def lowest_good(paths: np.ndarray, n_good: int, lost_share: float = LOST_GOOD_SHARE) -> np.ndarray:
    """Of the sorted paths of good documents, those that may be lost and the first that may not."""
    return paths[: int(lost_share * n_good) + 1]


def best_cut(lowest: np.ndarray, bad: np.ndarray, last: np.ndarray) -> float:
    """The best path length to cut at, given what lies between the lowest good paths.

    ``bad[i]`` counts the bad documents from good path ``i - 1`` up to good path ``i``, and ``last[i]`` is the longest path
    of any document there. Of all cuts that lose no more good documents than allowed, take the one with the most bad
    documents beyond what good ones would lose; halfway to the next path, so that documents just like the kept ones stay.
    """
    if not len(lowest):
        return 0.0
    # A cut just below a good path loses the good ones before it.
    gain = np.cumsum(bad)[: len(lowest)] - 10 * np.searchsorted(lowest, lowest)
    if gain.max() <= 0:
        return 0.0
    best = int(np.argmax(gain))
    return float((last[: best + 1].max() + lowest[best]) / 2)


def fit_quality(docs: DataFrame, labels: DataFrame) -> Forest | None:
    """Fit the forest and its threshold on all labelled documents.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad). The forest grows on good documents that pass the fixed
    rules, so that anything unlike them stands out. Every tree takes ``TREE_ROWS`` of them, as isolation
    forests do; the ranges and the threshold come from every labelled document. Without good ones, there is no forest.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    points = materialize(_labelled_points(join_small(spread(docs.select("doc_id", "text")), known, "doc_id")))
    names = [c for c in points.columns if c.startswith("f")]
    ranges = points.agg(F.count_if("good").alias("n"), *[F.min(c) for c in names], *[F.max(c) for c in names]).first()
    n_good, bounds = ranges[0], np.array(ranges[1:], float)
    if not n_good:
        return None
    needed = TREES * TREE_ROWS
    grown = points.where("good")
    if n_good > needed:
        draw = F.xxhash64("doc_id", F.lit("tree"))
        grown = grown.where(unit(draw) < 2 * needed / n_good).orderBy(draw, *names).limit(needed)
    rows = grown.select(*names).toPandas().to_numpy(float)
    # Arrival order depends on scheduling; sort so that reruns grow the same trees.
    forest = grow_forest(rows[np.lexsort(rows.T)], bounds[: len(names)], bounds[len(names) :])
    paths = materialize(points.mapInArrow(_path_of_points(forest, names), "good boolean, path double"))
    allowed = int(LOST_GOOD_SHARE * n_good) + 1
    lowest = np.array([r[0] for r in paths.where("good").orderBy("path").limit(allowed).select("path").collect()])
    between = paths.mapInArrow(_between(lowest), "place long, bad long, last double").groupBy("place")
    bad, last = np.zeros(len(lowest) + 1, np.int64), np.full(len(lowest) + 1, -np.inf)
    for place, n, longest in between.agg(F.sum("bad"), F.max("last")).collect():
        bad[place], last[place] = n, longest
    forest.threshold = best_cut(lowest, bad, last)
    return forest


def _labelled_points(docs: DataFrame) -> DataFrame:
    """The features of labelled documents that pass the fixed rules, and whether they are good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                stats = text_statistics(part.column("text"))
                rest = pa.array(~fails_rules(stats))
                good = pc.equal(part.column("quality"), 1)
                columns = {f"f{i}": pa.array(f) for i, f in enumerate(features(stats).T)}
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "good": good, **columns}).filter(rest)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, good boolean, f0 double, f1 double, f2 double, f3 double")


def _path_of_points(forest: Forest, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in names], axis=1)
            yield pa.RecordBatch.from_pydict({"good": batch.column("good"), "path": pa.array(forest.paths(rows))})

    return run


def _between(lowest: np.ndarray):
    """Bad documents and the longest path between the lowest good paths, per batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, good = batch.column("path").to_numpy(), batch.column("good").to_numpy(zero_copy_only=False)
            place = np.searchsorted(lowest, path, "right")
            last = np.full(len(lowest) + 1, -np.inf)
            np.maximum.at(last, place, path)
            held = np.unique(place)
            bad = np.bincount(place[~good], minlength=len(lowest) + 1)
            yield pa.RecordBatch.from_pydict({"place": pa.array(held), "bad": pa.array(bad[held]), "last": pa.array(last[held])})

    return run


def judge_quality(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """Statistics and verdict for every row of ``doc_id, text``.

    Returns ``doc_id``, the counts in ``COUNTS``, ``base_failed`` (a fixed rule
    rejects it), ``path`` (mean path length; null without a forest) and ``kept``. Null
    and empty texts have no words and fail. Rows are independent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                stats = text_statistics(part.column("text"))
                failed = fails_rules(stats)
                paths = forest.paths(features(stats)) if forest else np.full(len(failed), np.nan)
                usual = paths >= forest.threshold if forest else ~failed
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        **{c: pa.array(stats[c], pa.int64()) for c in COUNTS},
                        "base_failed": failed,
                        "path": pa.array(paths, mask=np.isnan(paths)),
                        "kept": ~failed & usual,
                    }
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    schema = f"doc_id {id_type}, {counts}, base_failed boolean, path double, kept boolean"
    return spread(docs.select("doc_id", "text")).mapInArrow(run, schema)


def keep_quality(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                stats = text_statistics(part.column("text"))
                kept = ~fails_rules(stats)
                if forest:
                    kept &= forest.paths(features(stats)) >= forest.threshold
                yield part.filter(pa.array(kept))

    return spread(docs).mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
