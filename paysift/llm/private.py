"""Find personal data in texts, also when it is disguised, with offsets into the original text.

Plain identifiers are found first, in the text as it stands. Then two small
transducers rewrite disguises: look-alike letters and digits of other scripts
become ASCII, spelled digits become digits, and ``[at]`` / ``(dot)`` become
``@`` / ``.``. Every rewritten stretch remembers the source characters it
came from, so what the same detectors find in the rewritten text is reported
at its place in the original.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paysift.llm.words import slices
from paysift.session import spread
from paysift.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(
    zip(
        "АВЕКМНОРСТУХаекмортсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικοπρτυχν",
        "ABEKMHOPCTYXaekmoptcyxijsdhqwABEZHIKMNOPTYXaikonptuxv",
        strict=True,
    )
)
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
# Leading spaces only belong to a match that begins where they do, which keeps long runs linear.
_OPEN, _CLOSE = r"(?:(?<![ \t])[ \t]++)?+[\[({<][ \t]*", r"[ \t]*[\])}>][ \t]*"
INVISIBLE = "\u00ad\u200b-\u200f\u2060\ufeff"  # soft hyphen, zero-width characters and marks
# Bare "at" and "dot" only count together, as in "name at host dot org".
DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|(?<=[a-z0-9])[ \t]+at[ \t]+(?=[a-z0-9-]+(?:[ \t]+dot[ \t]+|{_OPEN}dot{_CLOSE})[a-z0-9]))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.){_CLOSE}|(?<=[a-z0-9])[ \t]+dot[ \t]+(?=[a-z0-9]))"
    rf"|(?P<plus>\bplus[ \t]+(?={_DIGIT}\b|[0-9]))"
    rf"|(?P<digits>\b{_DIGIT}(?:[ \t-]{_DIGIT})*\b)"
    rf"|(?P<nothing>[{INVISIBLE}]+)",
    re.IGNORECASE,
)
# Whatever a rewritten stretch could be part of: a spelled digit counts next to any other digit.
_BETWEEN = r"[ \t().-]*+"
HINT = re.compile(
    rf"[{INVISIBLE}]|[\[({{<][ \t]*(?:at|dot|@|\.)[ \t]*[\])}}>]|[ \t]dot[ \t]|\bplus[ \t]+(?:{_DIGIT}\b|[0-9])"
    rf"|\b{_DIGIT}\b{_BETWEEN}(?:[0-9]|{_DIGIT}\b)|[0-9]{_BETWEEN}\b{_DIGIT}\b",
    re.IGNORECASE,
)


class _Fold(dict):
    """One-to-one character map: look-alikes, and compatibility forms of single ASCII characters."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        folded = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
        if char.isdigit() and (value := unicodedata.digit(char, None)) is not None:
            folded = str(value)
        self[code] = out = ord(folded) if len(folded) == 1 and folded.isascii() else code
        return out


FOLD = _Fold()


def luhn(digits: str) -> bool:
    """Check digit test of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield start, free, "email"
        at = text.find("@", max(free, at + 1))


def plain_spans(text: str) -> list[Span]:
    """Identifiers written out plainly: ``(start, end, kind)`` in code points, ordered."""
    found = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _rewrite(text: str) -> tuple[str, list[int], list[tuple[int, int, int]]]:
    """Undo disguises. Returns the new text and, for each stretch of it, where it begins
    there, where in the source, and how many source characters each new one stands for
    (0: the stretch is copied one to one)."""
    out: list[str] = []
    begins, sources = [0], [(0, 0, 0)]
    size = at = 0

    def put(piece: str, start: int, end: int, copied: bool) -> None:
        nonlocal size
        if piece:
            begins.append(size)
            sources.append((start, end, copied))
            out.append(piece)
            size += len(piece)

    for m in DISGUISE.finditer(text):
        put(text[at : m.start()], at, m.start(), True)
        at = m.end()
        if m.lastgroup == "digits":
            for word in re.finditer(r"[a-z]+", m[0], re.IGNORECASE):
                digit = str(DIGIT_WORDS.index(word[0].lower()))
                put(digit, m.start() + word.start(), m.start() + word.end(), False)
        else:
            put({"at": "@", "dot": ".", "plus": "+", "nothing": ""}[m.lastgroup], m.start(), m.end(), False)
    put(text[at:], at, len(text), True)
    return "".join(out), begins, sources


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only after rewriting, mapped back to the original text."""
    folded = text if text.isascii() else text.translate(FOLD)
    if not HINT.search(folded):
        return plain_spans(folded) if folded != text else []
    rewritten, begins, sources = _rewrite(folded)
    found = []
    for start, end, kind in plain_spans(rewritten):
        i, j = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        first, _, copied = sources[i]
        first += start - begins[i] if copied else 0
        begin, last, copied = sources[j]
        last = begin + end - begins[j] if copied else last
        found.append((first, last, kind))
    return found


def find_private(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones plus what disguised ones add.

    A disguised span that overlaps plain ones only counts if it completes one of its kind,
    as when a look-alike letter cuts an address short.
    """
    plain = plain_spans(text)
    extra = []
    for s in disguised_spans(text):
        met = [p for p in plain if s[0] < p[1] and p[0] < s[1]]
        if not met or any(s != p and s[2] == p[2] and s[0] <= p[0] and p[1] <= s[1] for p in met):
            extra.append(s)
    return plain, sorted(plain + extra, key=lambda s: (s[0], KINDS.index(s[2]))) if extra else plain


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as in ``<email>``; overlapping spans as one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in the text of every row of ``doc_id, text``.

    Returns ``doc_id``, the number of plain spans per kind (``n_email, n_ip,
    n_card, n_phone``), ``base_sha256`` (digest of the plain spans), ``spans``
    (all, as ``kind:start:end`` joined by commas, code points, end exclusive) and
    ``n_disguised``. A null or empty text has no spans. Rows are independent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [find_private(t or "") for t in part.column("text").to_pylist()]
                counts = {
                    f"n_{kind}": pa.array([sum(s[2] == kind for s in plain) for plain, _ in found], pa.int64())
                    for kind in KINDS
                }
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        **counts,
                        "base_sha256": [hashlib.sha256(_written(p).encode()).hexdigest() for p, _ in found],
                        "spans": [_written(a) for _, a in found],
                        "n_disguised": pa.array([len(a) - len(p) for p, a in found], pa.int64()),
                    }
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    schema = f"doc_id {id_type}, {counts}, base_sha256 string, spans string, n_disguised long"
    return spread(docs.select("doc_id", "text")).mapInArrow(run, schema)


def mask_private_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by its kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                masked = [t and mask(t, find_private(t)[1]) for t in texts.to_pylist()]
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(masked, texts.type))

    return spread(docs).mapInArrow(run, docs.schema)


def private_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return find_private_data(read_table(spark, data_dir, "documents"))
