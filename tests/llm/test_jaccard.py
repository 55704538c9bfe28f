"""The similarity join against a comparison of all pairs."""

import re
from itertools import combinations

import pytest

from paysift.llm.jaccard import _copies, _profile, jaccard_components
from tests.llm.made import as_docs, made_texts, smallest_reachable, words


def shingles(text, width):
    w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not w:
        return set()
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))}


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (4, 85)])
def test_components_match_all_pairs(spark, width, percent):
    rows = made_texts(seed=3)
    sets = {i: shingles(t, width) for i, t in rows}
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    low = smallest_reachable(list(sets), links)
    got = jaccard_components(as_docs(spark, rows).repartition(5), width, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), low[i]) for i, s in sets.items()}
    assert any(r.doc_id != r.component_id for r in got)


def test_share_exactly_at_the_limit_links(spark):
    # 17 of 20 four-word shingles are shared: 85 percent.
    base = [f"a{i}" for i in range(20)]
    rows = [(1, " ".join(base)), (2, " ".join([*base, "b", "c", "d"])), (3, " ".join([*base, "e", "f", "g", "h"]))]
    got = {r.doc_id: r.component_id for r in jaccard_components(as_docs(spark, rows), 4, 85).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
    assert {r.doc_id: r.component_id for r in jaccard_components(as_docs(spark, rows), 4, 86).collect()} == {1: 1, 2: 2, 3: 3}


def test_null_id_links_with_nothing_and_empty_table(spark):
    got = jaccard_components(as_docs(spark, [(None, "a b c d e f"), (2, "a b c d e f")])).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(None, None), (2, 2)}
    assert jaccard_components(as_docs(spark, [])).collect() == []


def test_equal_texts_in_many_partitions_are_one_set(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(i, text.upper() if i % 3 else text) for i in range(5, 205)] + [(300, text + " end"), (300, "other"), (301, None)]
    table = as_docs(spark, rows).repartition(40)
    copies = _copies(_profile(table, 5)).collect()
    assert {tuple(r) for r in copies} == {(i, 5) for i in range(6, 205)}
    got = jaccard_components(table).collect()
    assert {r.component_id for r in got if r.doc_id != 301} == {5}


def test_low_similarity_is_refused(spark):
    with pytest.raises(ValueError, match="50 percent"):
        jaccard_components(as_docs(spark, []), percent=50)
