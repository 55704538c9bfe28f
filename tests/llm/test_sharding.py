"""Shards are near equal in bytes, and their slots have no gaps."""

import zlib

from paysift.llm.sharding import shard_by_bytes
from tests.llm.made import as_docs, made_texts


def check(rows, got, shards, slack):
    assert len(got) == len(rows)
    texts = {i: (t or "").encode() for i, t in rows}
    total = [0] * shards
    slots = {}
    for r in got:
        assert r["size"] == len(texts[r.doc_id]) + 1
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id])
        total[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(total) - min(total) <= slack


def test_equal_bytes_and_gapless_slots(spark):
    rows = [r for r in made_texts(seed=5, n=400) if len(r[1] or "") < 5000]
    docs = as_docs(spark, rows)
    got = shard_by_bytes(docs).collect()
    check(rows, got, 8, 2 * max(len((t or "").encode()) for _, t in rows) + 2)
    place = lambda r: (r.doc_id, r.shard, r.slot)
    assert sorted(map(place, got)) == sorted(map(place, shard_by_bytes(docs.repartition(6)).collect()))


def test_a_text_that_fills_half_the_table_is_spread(spark):
    rows = [(i, "same text " * 20 if i % 2 else f"{i} own text " * 18) for i in range(4000)]
    check(rows, shard_by_bytes(as_docs(spark, rows)).collect(), 8, 0.05 * 4000 * 200 / 8)


def test_empty_and_null(spark):
    assert shard_by_bytes(as_docs(spark, [])).collect() == []
    assert [r["size"] for r in shard_by_bytes(as_docs(spark, [(None, None)])).collect()] == [1]
