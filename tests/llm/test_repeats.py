"""Removal of repeated passages against a plain search for earlier windows."""

import random

import numpy as np

from paysift.llm import repeats
from paysift.llm.repeats import remove_repeats
from tests.llm.made import as_docs, made_texts, words


def plain_removal(rows, window):
    seen, out = {}, {}
    distinct = dict(rows)
    for doc_id in sorted(distinct):
        w = words(distinct[doc_id])
        for at in range(len(w) - window + 1):
            seen.setdefault(tuple(w[at : at + window]), (doc_id, at))
    for doc_id, text in distinct.items():
        w = words(text)
        gone = set()
        for at in range(len(w) - window + 1):
            if seen[tuple(w[at : at + window])] != (doc_id, at):
                gone.update(range(at, at + window))
        kept = [x for i, x in enumerate(w) if i not in gone]
        out[doc_id] = (len(w), len(gone), " ".join(kept))
    return out


def test_removal_matches_plain_search(spark):
    rows = made_texts()
    expected = plain_removal(rows, 20)
    got = remove_repeats(as_docs(spark, rows).repartition(5)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected
    assert sum(r.n_removed > 0 for r in got) > 30


def test_null_id_comes_last_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    got = {r.doc_id: r.n_removed for r in remove_repeats(as_docs(spark, [(None, text), (9, text)])).collect()}
    assert got == {9: 0, None: 30}
    assert remove_repeats(as_docs(spark, [])).collect() == []


def test_different_texts_with_one_id_keep_one_copy(spark):
    text = " ".join(f"w{i}" for i in range(30))
    got = remove_repeats(as_docs(spark, [(1, text + " a"), (1, text + " b")])).collect()
    assert sorted(r.n_removed for r in got) == [0, 30]


def test_only_short_texts(spark):
    rows = [(1, "one"), (2, None), (3, "one"), (4, "")]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(as_docs(spark, rows)).collect()}
    assert got == {1: (1, 0, "one"), 2: (0, 0, ""), 3: (1, 0, "one"), 4: (0, 0, "")}


def near_copies():
    """Texts of few words, so that many share an anchor and part only before or after it."""
    draw = random.Random(4)
    passage = draw.choices("abcdefgh", k=60)
    rows = []
    for i in range(150):
        own = list(passage)
        for _ in range(draw.randrange(4)):
            own[draw.randrange(60)] = draw.choice("abcdefgh")
        rows.append((i, " ".join(own[draw.randrange(20) :] + draw.choices("ab", k=draw.randrange(30)))))
    return rows


def test_passages_that_part_around_an_anchor(spark):
    rows = near_copies()
    for width, parts in ((20, 5), (9, 3), (8, 40)):
        expected = plain_removal(rows, width)
        # Many partitions, so that copies meet in the trees and not only within a slice.
        got = remove_repeats(as_docs(spark, rows).repartition(parts), window=width).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected


def test_common_anchors_change_nothing(spark, monkeypatch):
    rows = near_copies()
    seen = []

    def all_common(docs, parts, window):
        seen.append(find(docs, 10**9, window))
        return seen[-1]

    find = repeats.common_anchors
    monkeypatch.setattr(repeats, "common_anchors", all_common)
    got = remove_repeats(as_docs(spark, rows).repartition(20)).collect()
    assert len(seen[0]) > 10
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == plain_removal(rows, 20)


def test_places_found_before_an_anchor_travel_together(monkeypatch):
    def found():
        for k in range(12):
            yield np.arange(100, dtype=np.int64), np.zeros(100, np.int32), np.full(100, k, np.int32)

    together = list(repeats._pack_found(found(), 4))
    assert sum(b.num_rows for b in together) <= 16
    monkeypatch.setattr(repeats, "PACKED_PLACES", 300)
    for packed in (together, list(repeats._pack_found(found(), 4))):
        key, place = repeats._unpack(packed, key="<i8", place="<i4")
        assert sorted(zip(key.tolist(), place.tolist(), strict=True)) == [(i, k) for i in range(100) for k in range(12)]
