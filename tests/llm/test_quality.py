"""Quality statistics against plain counts, and the forest on held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from paysift.llm import quality
from paysift.llm.quality import calibrate, features, fit_quality, grow_forest, judge_quality, keep_quality, text_statistics
from tests.llm.made import as_docs, made_texts, words


def plain_counts(text):
    w, lines, seen, repeated = words(text), 0, set(), set()
    for line in (text or "").split("\n"):
        if words(line):
            lines += line in seen
            seen.add(line)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    for i, window in enumerate(windows):
        if often[window] > 1:
            repeated.update((i, i + 1, i + 2))
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), lines, len(repeated)


def test_counts_match_plain_ones(spark):
    rows = [*made_texts(seed=4), (5000, "a b\na b\n\n a b\na b\r\nc|<#>\n \n"), (5001, "\n\n"), (None, "x\nx")]
    got = judge_quality(as_docs(spark, rows), None).collect()
    expected = Counter((i, *plain_counts(t)) for i, t in rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == expected
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_forest_tells_held_out_junk_from_prose(spark):
    draw = random.Random(6)
    prose = [f"{a}{b}" for a in ("lo", "mira", "ten", "sol") for b in ("na", "ter", "ving", "s", "dor")]

    def text(bad):
        own = draw.choices(prose, k=draw.randrange(80, 300))
        return " ".join(x + draw.choice(["", "|#|", "$$<>"]) for x in own) if bad else " ".join(own)

    rows = [(i, text(i % 5 == 0)) for i in range(800)]
    docs = as_docs(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    forest = fit_quality(docs, labels)
    judged = {r.doc_id: r.kept or r.base_failed for r in judge_quality(docs, forest).collect() if r.doc_id >= 400}
    good = [kept for i, kept in judged.items() if i % 5]
    bad = [kept for i, kept in judged.items() if not i % 5]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.05 * len(bad)
    assert keep_quality(docs, forest).columns == docs.columns


def test_without_labels_only_fixed_rules_judge(spark):
    docs = as_docs(spark, [(1, None), (2, " ".join(f"w{i}" for i in range(60)))])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fit_quality(docs, none) is None
    assert [r.doc_id for r in keep_quality(docs, None).collect()] == [2]
    assert judge_quality(as_docs(spark, []), None).collect() == []


def test_a_few_symbols_stand_out_beside_many():
    """Junk with one symbol to two words is as foreign as junk with three to a word. All texts are made up for the test."""
    draw = random.Random(8)

    def text(i):
        own = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 9 + 30 * (i % 40 == 1)))) for _ in range(draw.randrange(60, 200))]
        if i % 10 == 1:
            own += own[: draw.randrange(len(own) // 3)]  # an unusual text, but a good one
        if i % 10 == 0:
            own = [x + ("###" if i % 20 else "#" * (k % 2)) for k, x in enumerate(own)]
        return " ".join(own)

    points = features(text_statistics(pa.array([text(i) for i in range(3000)])))
    good = np.arange(3000) % 10 > 0
    known, held_out = slice(0, 1500), slice(1500, None)
    forest = grow_forest(points[known][good[known]], points[known].min(0), points[known].max(0))
    forest.threshold = calibrate(forest.paths(points[known]), good[known])
    kept = forest.paths(points[held_out]) >= forest.threshold
    assert kept[~good[held_out]].sum() == 0
    assert (~kept[good[held_out]]).sum() <= 3


def test_threshold_comes_from_every_labelled_document(spark, monkeypatch):
    """The trees take few rows, but ranges and threshold are those of all labelled documents. All texts are made up for the test."""
    draw = random.Random(9)

    def text(i):
        own = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(draw.randrange(60, 90))]
        return " ".join(x + "#" * (i % 7 == 0 and k % 3) for k, x in enumerate(own))

    rows = [(i, text(i)) for i in range(700)]
    docs = as_docs(spark, rows).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 7 > 0)) for i, _ in rows], "doc_id long, quality int")
    seen = []

    def grow(points, low, high):
        seen.append((len(points), low, high))
        return grow_forest(points, low, high, trees=20, tree_rows=10)

    monkeypatch.setattr(quality, "grow_forest", grow)
    monkeypatch.setattr(quality, "TREES", 20)
    monkeypatch.setattr(quality, "TREE_ROWS", 10)
    forest = fit_quality(docs, labels)
    points = features(text_statistics(pa.array([t for _, t in rows])))
    assert seen[0][0] == 200
    assert np.array_equal(seen[0][1], points.min(0)) and np.array_equal(seen[0][2], points.max(0))
    assert forest.threshold == calibrate(forest.paths(points), np.arange(700) % 7 > 0) > 0


def test_best_cut_against_all_cuts():
    draw = np.random.default_rng(3)
    for share in (0.0, 0.02, 0.1):
        good = draw.random(400) < 0.7
        paths = np.round(np.where(good, draw.normal(10, 2, 400), draw.normal(5, 2, 400)), 1)
        gains = {t: (~good & (paths < t)).sum() - 10 * (good & (paths < t)).sum() for t in np.unique(paths) if (good & (paths < t)).sum() <= share * good.sum()}
        cut = calibrate(paths, good, share)
        assert (~good & (paths < cut)).sum() - 10 * (good & (paths < cut)).sum() == max(gains.values())
