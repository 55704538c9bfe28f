"""Plain identifiers against the patterns as written, and disguised ones at their place. All data is invented."""

import random
import re
import time

import pytest

from paysift.llm.private import KINDS, find_private, find_private_data, mask_private_data, plain_spans
from tests.llm.made import as_docs

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(map(int, str(2 * v))) for i, v in enumerate(values)) % 10 == 0


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else False,
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def test_plain_spans_match_the_patterns():
    draw = random.Random(2)
    bits = ["4111 1111 1111 1111", "4111111111111111", "a@b.c", "x.y@", "@", "me@host", ".org", "1.2.3.4", "300.1.1.1", "1.2.3",
            "+1 (555) 010-9999", "+44", " ", "-", ".", "12", "٣", "é", "\n", "007.08.9.255", "5", "(", "%", "abc"]
    seen = set()
    for _ in range(20_000):
        text = "".join(draw.choices(bits, k=draw.randrange(1, 9)))
        expected = [(m.start(), m.end(), k) for k in KINDS for m in re.finditer(PATTERNS[k], text) if holds(k, m[0])]
        expected.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        assert plain_spans(text) == expected, text
        seen.update(k for _, _, k in expected)
    assert seen == set(KINDS)


@pytest.mark.parametrize(
    ("text", "hidden", "kind"),
    [
        ("write to jane [at] example [dot] org now", "jane [at] example [dot] org", "email"),
        ("write to jane at example dot org now", "jane at example dot org", "email"),
        ("mail jаne@example.org", "jаne@example.org", "email"),  # a Cyrillic letter
        ("mail jane\u200b@example.org", "jane\u200b@example.org", "email"),
        ("mail кim@exa\u00admple.org", "кim@exa\u00admple.org", "email"),
        ("call plus one five five five zero one zero nine nine nine nine ok", "plus one five five five zero one zero nine nine nine nine", "phone"),
        ("call plus 44 20 7946 0958 now", "plus 44 20 7946 0958", "phone"),
        ("call +44 20 7946 095 eight now", "+44 20 7946 095 eight", "phone"),
        ("card 4111 1111 1111 111 one here", "4111 1111 1111 111 one", "card"),
        ("host 10.0.0.seven here", "10.0.0.seven", "ip"),
        ("on １０.0.0.１ here", "１０.0.0.１", "ip"),
    ],
)
def test_disguised_data_is_found_in_place(text, hidden, kind):
    _, spans = find_private(text)
    start = text.index(hidden)
    assert (start, start + len(hidden), kind) in spans


@pytest.mark.parametrize("filler", [" ", "\t", "[", "(", "[ ", "at ", "dot ", "@", "1", "1 ", "one ", "+", "\u200b"])
def test_long_fillers_take_linear_time(filler):
    start = time.monotonic()
    hidden = "jane [at] example [dot] org"
    _, spans = find_private(f"x {hidden}, " + filler * 300_000 + f"x, {hidden}")
    assert (2, 2 + len(hidden), "email") in spans
    assert time.monotonic() - start < 20


def test_ordinary_prose_is_left_alone():
    text = "We met at noon. One of two dots was red, at least one. See you at seven two doors down."
    assert find_private(text) == ([], [])


def test_tables_with_odd_rows(spark):
    docs = as_docs(spark, [(1, "a@b.org and a@b.org"), (1, None), (None, ""), (2, "x" * 300_000 + " a@b.org")])
    got = sorted((r.doc_id or 0, r.n_email, r.spans[:14]) for r in find_private_data(docs).collect())
    assert got == [(0, 0, ""), (1, 0, ""), (1, 2, "email:0:7,emai"), (2, 1, "email:300001:3")]
    masked = mask_private_data(docs)
    assert masked.columns == docs.columns
    assert {r.text[-20:] if r.text else r.text for r in masked.collect()} == {"<email> and <email>", None, "", "xxxxxxxxxxxx <email>"}
    assert mask_private_data(docs.limit(0)).collect() == []
