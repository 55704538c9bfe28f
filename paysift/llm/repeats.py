"""Remove passages that already occur earlier, found in suffix trees over the words.

A repeated passage of ``window`` words or more is covered by its windows of exactly
that many. Of every window, the smallest short run of words is its anchor. Equal windows have equal
anchors, so a window whose anchor occurs once is unique; most are sorted out by this.

The other anchors are where suffixes begin. Suffixes are dealt to tasks by their first words: by the anchor, or
by a whole window where the anchor is so common that its suffixes would not fit a task. Each task puts its
suffixes in order. What neighbours have in common gives the inner nodes of their suffix tree. A window that begins
``k`` words before its anchor is repeated if another suffix below the same inner node, ``window - k`` words
deep, also has the same ``k`` words before it. The first in document order is the original. Repeated windows side by
side make up the maximal repeats. No task needs text further from an anchor than a window reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.ranges import unit
from paysift.llm.words import Words, mix, slices, split_words, window_hashes
from paysift.operators.joins import join_small
from paysift.session import materialize, spread
from paysift.sources.tables import read_table

ANCHOR_WORDS = 8
TASK_SUFFIXES = 1_500_000
SAMPLED_DOCUMENTS = 1_000
BROADCAST_BYTES = 64 << 20
MIN_PART_BITS = 9
PACKED_PLACES = 2_000_000
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_PLACES = "key long, version int, places binary"
_PACKED = "part int, high binary, low binary, key binary, version binary, place binary"
_SUFFIXES = "part int, head binary, words binary, most binary, least binary, key binary, version binary, place binary"
_FOUND = "part int, key binary, version binary, place binary"


def _windows(w: Words, width: int) -> np.ndarray:
    """First words of all windows that lie within one text."""
    of = w.text
    n = max(0, len(of) - width + 1)
    return np.flatnonzero(of[:n] == of[width - 1 : width - 1 + n])


def _anchors(grams: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The word where the anchor of each window begins: its leftmost smallest run."""
    best, offset = grams[at], np.zeros(len(at), np.int64)
    for k in range(1, width - ANCHOR_WORDS + 1):
        other = grams[at + k]
        better = other < best
        best = np.where(better, other, best)
        offset[better] = k
    return at + offset


def _pack(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per part with all its entries side by side, which keeps rows few."""
    order = np.lexsort((columns["place"], columns["key"], part))
    parts, starts = np.unique(part[order], return_index=True)
    ends = np.append(starts, len(part))[1:]
    cut = [
        pa.array([c[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
        for c in (c[order] for c in columns.values())
    ]
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *cut], ["part", *columns])


def _unpack(batches: Iterator[pa.RecordBatch], **kinds: str) -> list[np.ndarray]:
    """All entries of packed rows, one array per column."""
    held: dict[str, list[np.ndarray]] = {c: [np.zeros(0, kind)] for c, kind in kinds.items()}
    for batch in batches:
        for c, kind in kinds.items():
            held[c] += [np.frombuffer(x.as_py(), kind) for x in batch.column(c)]
    return [np.concatenate(held.pop(c)) for c in kinds]


def _part(value: np.ndarray, bits: int) -> np.ndarray:
    return (value >> np.uint64(64 - bits)).astype(np.int64)


def _for_documents(key: np.ndarray, version: np.ndarray, place: np.ndarray, bits: int) -> pa.RecordBatch:
    return _pack(_part(mix(key.view("<u8")), bits), key=key, version=version, place=place)


def _pack_found(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], bits: int) -> Iterator[pa.RecordBatch]:
    """Found places packed by document, many at a time, so that a task sends few rows to each part."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for entries in found:
        held.append(entries)
        if sum(len(e[0]) for e in held) >= PACKED_PLACES:
            yield _for_documents(*map(np.concatenate, zip(*held, strict=True)), bits)
            held = []
    if held:
        yield _for_documents(*map(np.concatenate, zip(*held, strict=True)), bits)


def _repeated(bits: int):
    """A task over packed anchors that returns the places of those that occur at several places, packed by document.

    Entries with the fingerprint 0 are known to be repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low, key, version, place = _unpack(batches, high="<u8", low="<u4", key="<i8", version="<i4", place="<i4")
        if not len(key):
            return
        order = np.lexsort((place, version, key, low, high))
        high, low, key, version, place = (c[order] for c in (high, low, key, version, place))
        new = np.ones(len(key), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        start = np.flatnonzero(new)
        first = np.repeat(start, np.diff(np.append(start, len(key))))
        # A row that repeats an id and its text is the same document at the same place.
        later = (key != key[first]) | (version != version[first]) | (place != place[first])
        again = np.repeat(np.logical_or.reduceat(later, start), np.diff(np.append(start, len(key))))
        again |= (high == 0) & (low == 0)
        yield _for_documents(key[again], version[again], place[again], bits)

    return run


def _search_trees(window: int, bits: int):
    """A task over packed suffixes that returns where windows begin that also begin earlier, packed by document.

    A suffix stands for the windows that begin ``least`` to ``most`` words before it. Those without words are
    known to be repeated.
    """
    reach = window - ANCHOR_WORDS
    of_place = {"most": "u1", "least": "u1", "key": "<i8", "version": "<i4", "place": "<i4"}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        known, leaves = [], []
        for batch in batches:
            bare = pc.equal(pc.binary_length(batch.column("head")), 0)
            known.append(batch.filter(bare))
            leaves.append(batch.filter(pc.invert(bare)))
        most, least, key, version, place = _unpack(known, **of_place)
        for k in range(reach + 1):
            some = (least <= k) & (k <= most)
            if some.any():
                yield key[some], version[some], place[some] - np.int32(k)
        head, words, most, least, key, version, place = _unpack(leaves, head="<u8", words="<u8", **of_place)
        if not len(head):
            return
        words = words.reshape(len(head), 2 * reach)
        order = np.lexsort((*words[:, :reach].T[::-1], head))
        head, words, most, least, key, version, place = (c[order] for c in (head, words, most, least, key, version, place))
        after, before = words[:, :reach], words[:, reach:]
        # Words that each suffix has in common with the one above it.
        shared = np.zeros(len(head), np.int64)
        shared[1:] = np.logical_and.accumulate(after[1:] == after[:-1], axis=1).sum(1) + ANCHOR_WORDS
        shared[1:][head[1:] != head[:-1]] = 0
        rank = np.empty(len(head), np.int64)
        rank[np.lexsort((place, version, key))] = np.arange(len(head))
        left = np.zeros(len(head), np.uint64)
        for k in range(reach + 1):
            if k:
                left = mix(left * _SECOND + before[:, k - 1])
            node = np.cumsum(shared < window - k)
            inner = np.bincount(node)[node] > 1
            at = np.flatnonzero(inner & (least <= k) & (k <= most))
            if not len(at):
                continue
            at = at[np.lexsort((rank[at], left[at], node[at]))]
            new = np.ones(len(at), bool)
            new[1:] = (node[at][1:] != node[at][:-1]) | (left[at][1:] != left[at][:-1])
            start = np.flatnonzero(new)
            first = at[np.repeat(start, np.diff(np.append(start, len(at))))]
            # A row that repeats an id and its text is the same document at the same place.
            at = at[(key[at] != key[first]) | (version[at] != version[first]) | (place[at] != place[first])]
            yield key[at], version[at], place[at] - np.int32(k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_found(find(batches), bits)

    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with all places found in it."""
    key, version, place = _unpack(batches, key="<i8", version="<i4", place="<i4")
    order = np.lexsort((place, version, key))
    key, version, place = key[order], version[order], place[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (version[1:] != version[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(key))
    for at in range(0, len(start), 10_000):
        some = slice(at, at + 10_000)
        places = [place[a:b].tobytes() for a, b in zip(start[some], end[some], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[start[some]]), pa.array(version[start[some]]), pa.array(places, pa.binary())],
            ["key", "version", "places"],
        )


def _places(row: bytes | None) -> np.ndarray:
    """Word numbers of one document."""
    return np.frombuffer(row or b"", "<i4")


def _first_here(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries in document order, which are the first with their fingerprint, and which occur once."""
    order = np.lexsort((np.arange(len(high)), low, high))
    equal = (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1])
    first, once = np.ones(len(high), bool), np.ones(len(high), bool)
    first[order[1:]] = ~equal
    once[order[1:]] &= ~equal
    once[order[:-1]] &= ~equal
    return first, once


def common_anchors(docs: DataFrame, parts: int, window: int) -> np.ndarray:
    """The anchors with too many suffixes for one task.

    Estimated on about ``SAMPLED_DOCUMENTS`` documents; it only balances the tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = split_words(part.column("text"))
                grams = window_hashes(w.hash, ANCHOR_WORDS)
                heads, counts = np.unique(grams[_anchors(grams, _windows(w, window), window)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(heads.view("i8")), pa.array(counts)], ["head", "n"])

    drawn = docs.where(unit(F.xxhash64("key", F.lit("prefix"))) < SAMPLED_DOCUMENTS / max(docs.count(), 1)).select("text")
    counts = materialize(drawn.mapInArrow(count, "head long, n long").groupBy("head").agg(F.sum("n").alias("n")))
    windows = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Each holds a set share of the windows, so they are few.
    common = counts.where(F.col("n") > max(2.0, windows / (4 * parts))).select("head").collect()
    return np.array([r[0] for r in common], np.int64).view("u8")


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drop every word covered by a window of words that also starts earlier.

    ``docs`` has ``doc_id`` (long) and ``text``. Earlier means in a document with a smaller id, or
    further left in the same one; windows are judged on the input. Returns one row
    per input row: ``doc_id, n_words, n_removed, kept`` (the words left, joined by
    one space). A null text has no words; a null id counts as the largest.
    Rows that repeat both id and text are one document; different texts with one id
    are ordered by a hash. Texts shorter than the window stay whole.
    """
    # The largest id stands for null, as ids are compared as numbers below.
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    clashes = materialize(
        keyed.groupBy("key").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b")).where("a != b").select("key", F.lit(True).alias("clash"))
    )
    keyed = join_small(keyed, clashes, "key", "left").select(
        "doc_id", "key", F.when(F.col("clash"), F.hash("text")).otherwise(0).alias("version"), "text"
    )
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # About one anchor per 7 words and 6 bytes per word.
    tasks, bits = _tasks(docs.sparkSession, size // 40)
    hits = _gather(spread(keyed).mapInArrow(_send_anchors(window, bits), _PACKED), tasks, _repeated(bits))
    held = hits.agg(F.count("key"), F.coalesce(F.sum(F.octet_length("places")), F.lit(0))).first()
    small = held[0] if held[1] <= BROADCAST_BYTES else 1 << 62
    suffixes = held[1] // 4 * (window - ANCHOR_WORDS + 1) // 2
    parts = max(1, math.ceil(suffixes / TASK_SUFFIXES))
    common = common_anchors(keyed, max(parts, 16), window)
    sought = join_small(keyed, hits, ["key", "version"], small_rows=small).select("key", "version", "text", "places")
    tasks, bits = _tasks(docs.sparkSession, suffixes)
    suffixes = sought.mapInArrow(_send_suffixes(window, common, bits), _SUFFIXES)
    later = _gather(suffixes, tasks, _search_trees(window, bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, places in zip(part.column("text").to_pylist(), part.column("places").to_pylist(), strict=True):
                    words = text.encode().split()
                    starts = _places(places)
                    if len(starts):
                        change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                        left = np.cumsum(change)[: len(words)] == 0
                        kept = [words[i] for i in np.flatnonzero(left)]
                    else:
                        kept = words
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                n_words, n_removed, kept = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return (
        keyed.join(later, ["key", "version"], "left")
        .select("doc_id", "text", "places")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    )


def _tasks(session: SparkSession, entries: int) -> tuple[int, int]:
    """How many tasks so many entries need, and the bits that number enough parts for them."""
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), math.ceil(entries / TASK_SUFFIXES))
    return tasks, max(MIN_PART_BITS, (4 * tasks).bit_length())


def _gather(packed: DataFrame, tasks: int, search) -> DataFrame:
    """Bring the entries of each part together and search them; returns the places found in every document."""
    found = packed.repartition(tasks, "part").mapInArrow(search, _FOUND)
    return materialize(found.repartition(tasks, "part").mapInArrow(_by_document, _PLACES))


def _ordered(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Rows in document order without those that repeat an id and its text."""
    key, version = part.column("key").to_numpy(), part.column("version").to_numpy()
    order = np.lexsort((version, key))
    new = np.ones(len(order), bool)
    new[1:] = (key[order][1:] != key[order][:-1]) | (version[order][1:] != version[order][:-1])
    order = order[new]
    return key[order], version[order], part.take(pa.array(order))


def _send_anchors(window: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                key, version, rows = _ordered(part)
                w = split_words(rows.column("text"))
                grams = window_hashes(w.hash, ANCHOR_WORDS)
                at = np.unique(_anchors(grams, _windows(w, window), window))
                of, value = w.text[at], grams[at] | np.uint64(1)
                # An anchor that occurs twice here is repeated; it still has to be known elsewhere.
                first, once = _first_here(value, value)
                twice = first & ~once
                low = np.ones(len(at), np.uint32)
                place = at - w.first[of]
                to = _part(value, bits)
                spot = (of + place) % (1 << bits)
                again = np.flatnonzero(twice)
                yield _pack(
                    np.concatenate([np.where(first, to, spot), spot[again]]),
                    high=np.concatenate([np.where(first, value, 0), np.zeros(len(again), np.uint64)]).astype("<u8"),
                    low=np.concatenate([np.where(first, low, 0), np.zeros(len(again), np.uint32)]).astype("<u4"),
                    key=np.concatenate([key[of], key[of[again]]]),
                    version=np.concatenate([version[of], version[of[again]]]).astype("<i4"),
                    place=np.concatenate([place, place[again]]).astype("<i4"),
                )

    return run


def _send_suffixes(window: int, common: np.ndarray, bits: int):
    reach = window - ANCHOR_WORDS
    steps = np.arange(reach)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                key, version, rows = _ordered(part)
                w = split_words(rows.column("text"))
                hit = np.zeros(len(w.hash) + 1, bool)
                for i, places in enumerate(rows.column("places").to_pylist()):
                    hit[w.first[i] + _places(places)] = True
                grams = window_hashes(w.hash, ANCHOR_WORDS)
                starts = _windows(w, window)
                anchors = _anchors(grams, starts, window)
                starts, anchors = starts[hit[anchors]], anchors[hit[anchors]]
                # Windows with one anchor begin side by side; those of a common anchor go their own ways.
                alone = np.isin(grams[anchors], common)
                opens = np.ones(len(anchors), bool)
                opens[1:] = (anchors[1:] != anchors[:-1]) | alone[1:]
                opens = np.flatnonzero(opens)
                closes = np.append(opens, len(anchors))[1:] - 1
                at, alone = anchors[opens], alone[opens]
                most, least = at - starts[opens], at - starts[closes]
                end = len(w.hash) - 1
                after = w.hash[np.minimum(at[:, None] + ANCHOR_WORDS + steps, end)] if len(at) else np.zeros((0, reach), np.uint64)
                before = w.hash[np.maximum(at[:, None] - 1 - steps, 0)] if len(at) else after
                after = np.where(steps < reach - least[:, None], after, 0)
                before = np.where(steps < most[:, None], before, 0)
                words = np.hstack([after, before])
                head = grams[at] | np.uint64(1)
                high, low = head + (most * window + least).astype(np.uint64), head.copy()
                for column in words.T:
                    high, low = mix(high * _SECOND + column), low * _SECOND + column
                of = w.text[at]
                # Only the first of equal suffixes in this slice is compared with other slices,
                # so a very common passage costs one entry per slice.
                first, _ = _first_here(high, low)
                place = at - w.first[of]
                to = np.where(first, _part(np.where(alone, high, mix(head)), bits), (of + place) % (1 << bits))
                columns = {
                    "most": most.astype("u1"),
                    "least": least.astype("u1"),
                    "key": key[of],
                    "version": version[of].astype("<i4"),
                    "place": place.astype("<i4"),
                }
                sent = {"head": head.astype("<u8"), "words": words.astype("<u8"), **columns}
                yield _pack(to[first], **{name: c[first] for name, c in sent.items()})
                nothing = np.zeros((len(at), 0), "<u8")
                yield _pack(to[~first], **{name: c[~first] for name, c in {"head": nothing, "words": nothing, **columns}.items()})

    return run


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digest of every document after removing repeated passages of 20 words."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
