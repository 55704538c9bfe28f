"""The mix comes near its targets, and targets follow the weights."""

import pytest

from paysift.llm.mixing import mix_sources
from tests.llm.made import as_docs, made_texts, words


def plain_targets(sizes):
    """Targets by weight, with what exceeds three times a source's size dealt out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s: 3.0 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not above:
            return full | share
        full |= above


def test_taken_words_come_near_targets(spark):
    rows = [r for r in made_texts(seed=9, n=300) if len(words(r[1])) < 1000]
    docs = as_docs(spark, rows)
    sizes = {}
    for r in docs.collect():
        sizes[r.source] = sizes.get(r.source, 0) + len(words(r.text))
    targets = plain_targets(sizes)
    got = mix_sources(docs, rows_per_range=50).collect()
    assert len(got) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02)
    again = mix_sources(docs.repartition(7), rows_per_range=50).collect()
    row = lambda r: (r.doc_id, r.text_hash, r.taken)
    assert sorted(map(row, got)) == sorted(map(row, again))


def test_small_sources_stop_at_three_times_their_size(spark):
    rows = [(i, "w " * (3 if i % 4 == 1 else 400)) for i in (0, 1, 2, 4, 5, 6)]
    by_source = {}
    for r in mix_sources(as_docs(spark, rows)).collect():
        by_source.setdefault(r.source, []).append(r)
    assert by_source["s1"][0].target == 18
    assert sum(r.taken for r in by_source["s1"]) == pytest.approx(18, abs=3)


def test_small_sources_keep_their_share_of_a_large_corpus(spark):
    rows = [(i, "w " * (50 if i % 4 == 1 else 1500)) for i in range(30)]  # a block holds more words than source s1
    taken, target = {}, {}
    for r in mix_sources(as_docs(spark, rows), slots=40).collect():
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert target["s1"] < 33_000 / 40 * 2
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.02)


def test_texts_without_words_and_empty_table(spark):
    got = mix_sources(as_docs(spark, [(1, None), (2, ""), (2, "")])).collect()
    assert [(r["size"], r.taken, r.copies) for r in got] == [(0, 0, 0)] * 3
    assert mix_sources(as_docs(spark, [])).collect() == []
