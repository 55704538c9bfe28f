"""SentencePiece BPE encoding by last tokens of prefixes.

For every prefix of a text, exactly one vocabulary piece can be the last one
of that prefix's encoding. The table of these last pieces is filled from left
to right: an automaton lists the pieces that end at a position, and the right
one is the piece that may follow the last piece of the prefix before it. Two
pieces may stand next to each other if merging their joined text gives back
just these two. The ids are then read off backwards, in linear time and
without a merge queue over the text.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import sys
from array import array
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from paysift.llm.words import slices
from paysift.session import spread
from paysift.sources.tables import read_table

SPACE = "▁"
CACHED_WORDS = 500_000
CACHED_PAIRS = 1_000_000


class PieceEncoder:
    """Encodes texts with a SentencePiece BPE model file that has byte fallback."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in range(len(sp))]
        self.pieces = [sp.id_to_piece(i) for i in range(len(sp))]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        # No piece runs past the end of a word, so words can be encoded one by one.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.packed: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Encode the text of two pieces: merge the best pair, leftmost first, until none is left."""
        score, never = self.scores.get, -math.inf
        parts = list(text)
        gains = [score(a + b, never) for a, b in pairwise(parts)]
        while gains and (best := max(gains)) > never:
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], never)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], never)
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the two pieces can be neighbours; with no left one, whether ``right`` can come first."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of a normalized text; a character outside the vocabulary is a piece itself."""
        last: list[str | None] = [None] * (len(text) + 1)
        last[0] = ""
        pairs = self.pairs
        for end, (size, piece) in self.automaton.iter(text):
            if last[end + 1] is None:
                start = end + 1 - size
                left = last[start]
                if left is None:
                    left = last[start] = text[start - 1]
                known = pairs.get((left, piece))
                if known or known is None and self.may_follow(left, piece):
                    last[end + 1] = piece
        found, at = [], len(text)
        while at:
            piece = last[at] or text[at - 1]
            found.append(piece)
            at -= len(piece)
        found.reverse()
        return found

    def pack(self, text: str) -> bytes:
        """Ids of a normalized text as little-endian 32-bit integers."""
        ids = array("I")
        for piece in self.split(text):
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
            else:
                ids.extend([self.bytes[b] for b in piece.encode()])
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text, begin and end ids included, as little-endian 32-bit integers."""
        whole = self.library.normalize(text)
        parts = self.words.findall(whole) if self.by_word else [whole]
        packed, out = self.packed, []
        for part in parts:
            ids = packed.get(part)
            if ids is None:
                ids = self.pack(part)
                if len(part) <= 64:
                    if len(packed) >= CACHED_WORDS:
                        packed.clear()
                    packed[part] = ids
            out.append(ids)
        ends = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return next(ends) + b"".join(out) + next(ends)

    def decode(self, packed: bytes) -> str:
        return self.library.decode(np.frombuffer(packed, "<u4").tolist())


def encode_texts(docs: DataFrame, model_file: str, keep_ids: bool = True) -> DataFrame:
    """Encode and decode the text of every row of ``doc_id, text``.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, with
    ``keep_ids``, the ids as an array column ``ids`` and the decoded ``decoded``.
    Null counts as the empty text, which encodes to the begin and end ids. Rows
    are independent, so repeated ids and extra columns don't matter. The model
    file is read here and sent to the tasks; it is the vocabulary, not data.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for part in slices(batch, "text"):
                packed = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                decoded = [encoder.decode(p) for p in packed]
                columns = {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64()),
                    "ids_sha256": [hashlib.sha256(p).hexdigest() for p in packed],
                    "decoded_sha256": [hashlib.sha256(d.encode()).hexdigest() for d in decoded],
                }
                if keep_ids:
                    columns["ids"] = pa.array(
                        [np.frombuffer(p, "<u4").astype("i4") for p in packed], pa.list_(pa.int32())
                    )
                    columns["decoded"] = pa.array(decoded, pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", ids array<int>, decoded string"
    return spread(docs.select("doc_id", "text")).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the BPE model in ``TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents"), path, keep_ids=False)
