"""Near-duplicate documents: an exact Jaccard join of word n-grams with token-combination prefixes.

Two sets that are similar enough must share a token among the first few of
each, in any fixed order. Rare tokens come first in that order, and each is
an index key by itself. If a document's prefix reaches into frequent tokens, a
single one of them would bring together far too many documents. Then the
prefix is extended and only combinations of two frequent tokens are keys. The
frequent tokens are dealt into c classes; an extended prefix guarantees c + 1
shared tokens, so two of them fall into the same class, and combinations
within classes are enough.

Documents with a key in common meet in the group of the smallest document that has the
key, where the sets are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.components import connected_components, local_components
from paysift.llm.words import mix, slices, split_words, window_hashes
from paysift.operators.joins import join_small
from paysift.session import materialize, spread
from paysift.sources.tables import read_table

COUNTER_BITS = 20
TILE_TOKENS = 2_000_000
# Classes of frequent tokens for sets of at least so many tokens.
CLASSES = ((1, 0), (2, 1), (32, 4), (128, 16), (512, 64), (2048, 256), (8192, 1024))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text, A-Z folded: all tokens in text order, and where each text's begin.

    A text with fewer words has one token for the whole sequence; one without words has none.
    """
    w = split_words(texts, lower=True)
    n, of = len(texts), w.text
    windows = window_hashes(w.hash, width)
    inside = of[: len(windows)] == of[width - 1 : width - 1 + len(windows)]
    short = np.flatnonzero((w.counts > 0) & (w.counts < width))
    whole = w.counts[short].astype(np.uint64)
    for k in range(width - 1):
        at = np.minimum(w.first[short] + k, len(of) - 1)
        whole = np.where(k < w.counts[short], mix(whole + w.hash[at]), whole) if len(short) else whole
    tokens = np.concatenate([windows[inside], whole])
    text = np.concatenate([of[: len(windows)][inside], short])
    order = np.lexsort((tokens, text))
    tokens, text = tokens[order], text[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    tokens, text = tokens[new], text[new]
    return tokens, np.searchsorted(text, np.arange(n + 1))


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _profile(docs: DataFrame, width: int) -> DataFrame:
    """Set size and fingerprint of every document, and the tokens that are frequent in each task.

    A task names only counters well above its average, so it writes little, whatever it reads.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, first = shingle_sets(part.column("text"), width)
                counts += np.bincount(_counter(tokens), minlength=len(counts))
                same = [hashlib.blake2b(tokens[a:b].tobytes(), digest_size=16).digest() for a, b in zip(first, first[1:])]
                nothing = pa.nulls(part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), pa.array(same, pa.binary()),
                     nothing.cast(pa.int32()), nothing.cast(pa.int64())],
                    ["doc_id", "n_shingles", "same", "counter", "count"],
                )
        often = np.flatnonzero(counts > 3 * counts.mean() + 1)
        nothing = pa.nulls(len(often))
        yield pa.RecordBatch.from_arrays(
            [nothing.cast(pa.int64()), nothing.cast(pa.int64()), nothing.cast(pa.binary()),
             pa.array(often.astype("i4")), pa.array(counts[often])],
            ["doc_id", "n_shingles", "same", "counter", "count"],
        )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, same binary, counter int, count long")


def _token_ranks(profile: DataFrame) -> tuple[np.ndarray, int]:
    """The order of tokens by their counter, and the rank from which on they are frequent."""
    mean = (profile.agg(F.sum("n_shingles")).first()[0] or 0) / (1 << COUNTER_BITS)
    counts = np.zeros(1 << COUNTER_BITS)
    named = profile.where("counter is not null").groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    counts[named.column("counter").to_numpy()] = named.column("count").to_numpy()  # one row per counter at most
    return np.log2(counts + 1).astype(np.int8), int(np.log2(2 * mean + 16)) + 1


def _copies(profile: DataFrame) -> DataFrame:
    """``doc_id, original``: documents whose set a document with a smaller id has too.

    An id with several different texts isn't merged.
    """
    by_id = profile.where("doc_id is not null and n_shingles > 0").groupBy("doc_id").agg(
        F.min("same").alias("same"), F.max("same").alias("other")
    )
    single = materialize(by_id.where("same = other").select("doc_id", "same"))
    originals = materialize(
        single.groupBy("same").agg(F.min("doc_id").alias("original"), F.count("doc_id").alias("n")).where("n > 1").drop("n")
    )
    return join_small(single, originals, "same").where("doc_id != original").select("doc_id", "original")


def prefix_keys(
    tokens: np.ndarray, first: np.ndarray, rank: np.ndarray, frequent: int, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of sets: ``(key, set, whether it is a combination)``.

    ``rank`` orders tokens by their counter; from ``frequent`` on they only count in pairs.
    """
    size = np.diff(first)
    of = np.repeat(np.arange(len(size)), size)
    ranks = rank[_counter(tokens)]
    order = np.lexsort((tokens, ranks, of))
    tokens, ranks = tokens[order], ranks[order]
    place = np.arange(len(tokens)) - first[of]
    spare = size - -(-percent * size // 100)  # tokens that a similar set may lack
    common = ranks >= frequent
    single = (place <= spare[of]) & (~common | (size[of] == 1))
    keys, sets, pairs = [tokens[single]], [of[single]], [np.zeros(single.sum(), bool)]

    reaches = np.zeros(len(size), bool)
    reaches[of[(place <= spare[of]) & common]] = True
    ends = [low for low, _ in CLASSES[1:]] + [np.iinfo(np.int64).max]
    for (low, classes), end in zip(CLASSES, ends, strict=True):
        if not classes:
            continue
        # Sets just above the range may be similar to sets in it.
        here = reaches & (size >= low) & (percent * size <= 100 * float(end))
        chosen = np.flatnonzero(here[of] & common & (place <= (spare + classes)[of]))
        group = of[chosen] * classes + (tokens[chosen] % np.uint64(classes)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        chosen, group = chosen[order], group[order]
        step = 1
        while step < len(group) and (same := group[step:] == group[:-step]).any():
            a, b = chosen[:-step][same], chosen[step:][same]
            keys.append(mix(tokens[a] + mix(tokens[b] + np.uint64(classes))))
            sets.append(of[a])
            pairs.append(np.ones(len(a), bool))
            step += 1
    return np.concatenate(keys), np.concatenate(sets), np.concatenate(pairs)


def similar_sets(tokens: list[np.ndarray], tile: np.ndarray | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of similar sets, exactly; with ``tile``, only pairs from different tiles."""
    size = np.array([len(t) for t in tokens])
    of = np.repeat(np.arange(len(size)), size)
    _, token, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    of, token = of[shared], token[shared]
    order = np.argsort(token, kind="stable")
    holders = of[order]  # sets in ascending order for every token
    start = np.searchsorted(token[order], np.arange(len(count)))
    bounds = np.searchsorted(of, np.arange(len(size) + 1))
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for i in range(len(size)):
        mine = token[bounds[i] : bounds[i + 1]]
        runs = count[mine]
        at = np.repeat(start[mine] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        both = np.bincount(holders[at], minlength=len(size))[:i]
        near = 100 * both >= percent * (size[i] + size[:i] - both)
        if tile is not None:
            near &= tile[:i] != tile[i]
        found = np.flatnonzero(near)
        left.append(found)
        right.append(np.full(len(found), i))
    return np.concatenate(left), np.concatenate(right)


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle similarity of at least ``percent`` percent.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id, n_shingles`` and ``component_id``, the smallest id reachable by links.
    Texts without words, null ones included, have no shingles and link with
    nothing, and so do rows with a null id. Rows that share an id are one vertex.

    Documents with equal sets are linked to the first of them, and only that one is indexed
    and compared. Groups whose sets would not fit a task are compared tile by tile.
    ``percent`` must be above 50.
    """
    if percent <= 50:
        raise ValueError("sets can only be joined at more than 50 percent similarity")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = materialize(_profile(spread(docs), width))
    rank, frequent = _token_ranks(profile)
    copies = materialize(_copies(profile))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id").to_numpy()
                tokens, first = shingle_sets(part.column("text"), width)
                key, of, pair = prefix_keys(tokens, first, rank, frequent, percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair), pa.array(key.view("i8")), pa.array(ids[of])], ["pair", "key", "doc_id"]
                )

    known = docs.where("doc_id is not null")
    all_keys = spread(known).mapInArrow(index, "pair boolean, key long, doc_id long")
    keys = materialize(join_small(all_keys, copies.select("doc_id"), "doc_id", "left_anti"))
    # A rare token has few holders, so a window is safe. Combinations may be shared by a large group of
    # near copies; their smallest holder is found by an aggregate and joined back.
    holders = Window.partitionBy("key")
    rare = (
        keys.where("not pair").select("key", "doc_id", F.min("doc_id").over(holders).alias("leader"), F.count("key").over(holders).alias("n"))
    ).where("n > 1")
    combined = keys.where("pair").select("key", "doc_id")
    leaders = combined.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("key").alias("n")).where("n > 1")
    members = materialize(
        rare.select("doc_id", "leader").union(combined.join(leaders, "key").select("doc_id", "leader")).distinct()
    )
    links = materialize(_verified_links(known, profile, members, width, percent))
    components = connected_components(links.union(copies.select(F.col("doc_id").alias("a"), F.col("original").alias("b"))))
    return (
        profile.where("counter is null")
        .select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """One bit per token hash: whether an odd number of tokens falls on it. About half a bit per token."""
    bits = max(256, 1 << int(len(tokens)).bit_length() - 1)
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view("<u8")


def possible_partners(sketches: list[np.ndarray], size: np.ndarray, tile: np.ndarray | None, percent: int) -> np.ndarray:
    """Groups of sets that may be similar: for each set the first one reachable over possible pairs.

    Two sets differ in at least as many tokens as their sketches differ in bits, so
    no similar pair is lost. Halving a sketch by exclusive or gives the
    sketch of half the length, which makes sets of different size comparable.
    """
    group = np.arange(len(size))
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths):
        base = np.flatnonzero(lengths == length)
        near = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        folded = np.stack([s if len(s) == length else s[:length] ^ s[length:] for s in (sketches[i] for i in near)])
        own = np.stack([sketches[i] for i in base])
        step = max(1, 4_000_000 // folded.size)
        for at in range(0, len(base), step):
            part = base[at : at + step]
            apart = np.bitwise_count(own[at : at + step, None] ^ folded[None]).sum(2, dtype=np.int64)
            both = size[part, None] + size[None, near]
            close = ((100 + percent) * apart <= (100 - percent) * both) & (group[part, None] != group[None, near])
            close &= 100 * np.minimum(size[part, None], size[None, near]) >= percent * np.maximum(size[part, None], size[None, near])
            if tile is not None:
                close &= tile[part, None] != tile[None, near]
            left, right = np.nonzero(close)
            if len(left):
                known = np.arange(len(size))
                group = local_components(len(size), np.concatenate([known, part[left]]), np.concatenate([group, near[right]]))
    return group


def _verified_links(docs: DataFrame, profile: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the sets of every leader's group; returns links ``a, b`` that connect what is similar.

    Small sketches go to all groups first. Whole sets follow only for documents
    that may have a partner there. These are led by the smallest of their possible
    partners, so sets that meet in many groups are sent and compared once.
    """

    def tiles_of(table: pa.Table) -> np.ndarray | None:
        return table.column("tile").to_numpy() if table.column("low")[0] != table.column("high")[0] else None

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, leader, high = (table.column(c).to_numpy() for c in ("doc_id", "leader", "high"))
        sketches = [np.frombuffer(t.as_py(), "<u8") for t in table.column("tokens")]
        first = possible_partners(sketches, table.column("size").to_numpy(), tiles_of(table), percent)
        paired = np.bincount(first)[first] > 1
        # A group of several tiles keeps its leader: a part of it doesn't show its smallest member.
        led = np.where(high == 0, ids[first], leader)
        return pa.table({"doc_id": ids[paired], "leader": led[paired]})

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(t.as_py(), np.uint64) for t in table.column("tokens")]
        a, b = similar_sets(sets, tiles_of(table), percent)
        lowest = local_components(len(ids), a, b)
        moved = lowest != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[lowest[moved]]})

    where = ["leader", "low", "high"]
    sketched = _sent(docs, _visits(members, profile), width, True)
    likely = materialize(sketched.groupBy(*where).applyInArrow(choose, "doc_id long, leader long").distinct())
    return _sent(docs, _visits(likely, profile), width, False).groupBy(*where).applyInArrow(compare, "a long, b long")


def _visits(members: DataFrame, profile: DataFrame) -> DataFrame:
    """The pairs of tiles that each member of a leader's group takes part in."""
    sizes = profile.where("doc_id is not null").groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    tiles = (
        members.join(sizes, "doc_id").groupBy("leader").agg(
            F.ceil(F.sum("n") / TILE_TOKENS).cast("int").alias("tiles"), F.count("n").alias("rows")
        ).where("rows > 1").select("leader", "tiles")
    )
    return (
        members.join(tiles, "leader")
        .withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("doc_id", "leader", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile")
    )


def _sent(docs: DataFrame, visits: DataFrame, width: int, sketch: bool) -> DataFrame:
    """One row for every group a document visits, with its set or a sketch of it."""
    schema = pa.schema(
        [("leader", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("tile", pa.int32()),
         ("doc_id", pa.int64()), ("size", pa.int64()), ("tokens", pa.binary())]
    )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, first = shingle_sets(part.column("text"), width)
                ids = part.column("doc_id").to_pylist()
                rows, held = [], 0
                for i, visits in enumerate(part.column("visits").to_pylist()):
                    own = tokens[first[i] : first[i + 1]]
                    data = (parity_sketch(own) if sketch else own).tobytes()
                    for visit in visits:
                        rows.append(visit | {"doc_id": ids[i], "size": len(own), "tokens": data})
                        held += len(data)
                        if held > 4 << 20 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    grouped = materialize(
        visits.groupBy("doc_id").agg(F.collect_list(F.struct("leader", "low", "high", "tile")).alias("visits"))
    )
    joined = join_small(docs, grouped, "doc_id", small_rows=grouped.count()).select("doc_id", "text", "visits")
    return joined.mapInArrow(send, "leader long, low int, high int, tile int, doc_id long, size long, tokens binary")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 percent of their four-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"), width=4, percent=85)
