"""Archives read back what was written, whatever the split size."""

import base64
import hashlib
import os

from paysift.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, first long, sha1 string"


def made_pages():
    tricky = "\x1f\x8b\x08 WARC/1.1\r\n\r\n"
    html = ["<p>one</p>", "<p>two</p>", "", None, "é" * 500, tricky, "long " * 300_000]
    return [(i, f"http://example.org/{i} ü?q=1", html[i % 7]) for i in range(50)] + [(70, None, "alone")]


def test_round_trip_in_any_split(spark, workdir):
    pages = made_pages()
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    table = spark.createDataFrame([(*p, 5, "x") for p in pages], SCHEMA).repartition(3)
    files = write_archives(table, os.path.join(workdir, "warc"))
    for split in (700, 32 << 20):
        got = {r.page_id: r for r in read_archives(files, split_bytes=split).collect()}
        assert len(got) == len(pages)
        for i, _, html in pages:
            data, row = (html or "").encode(), got[i]
            assert row.payload_bytes == len(data)
            assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            if first[html or ""] == i:
                assert (row.record_type, row.refers_to, row.payload) == ("response", None, data)
            else:
                assert (row.record_type, row.refers_to, row.payload) == ("revisit", first[html or ""], None)


def test_small_payloads_are_written_in_full(spark, workdir):
    table = spark.createDataFrame([(1, "u", "aa", 0, ""), (2, "u", "aa", 0, ""), (3, "u", "aaa", 0, ""), (4, "u", "aaa", 0, "")], SCHEMA)
    got = read_archives(write_archives(table, os.path.join(workdir, "warc"), min_bytes=3)).collect()
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: None, 4: 3}


def test_empty_table(spark, workdir):
    files = write_archives(spark.createDataFrame([], SCHEMA), os.path.join(workdir, "warc"))
    assert read_archives(files).collect() == []
