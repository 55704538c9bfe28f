"""Vectorized words and word fingerprints over Arrow text columns.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. All
functions work on UTF-8 bytes, whole batches at a time, so no Python loop runs
over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_WINDOW_BASE = _U(0xD6E8FEB86659FD93)


def _is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(29))
    x = x * _U(0xA0761D6478BD642F)
    return x ^ (x >> _U(32))


_SPACE = _is_space()
_CODES = mix(np.arange(1, 257, dtype=_U) * _BASE)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` for ``i`` in ``0..n-1``, modulo 2**64."""
    out = np.full(n, base, _U)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _inverse(base: np.uint64) -> np.uint64:
    return _U(pow(int(base), -1, 1 << 64))


_cached: dict[int, np.ndarray] = {}


def _cached_powers(base: np.uint64, n: int) -> np.ndarray:
    have = _cached.get(int(base))
    if have is None or len(have) < n:
        have = powers(base, max(n, SLICE_BYTES + 1))
        if n <= SLICE_BYTES + 1:
            _cached[int(base)] = have
    return have[:n]


def _spans(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    back = _cached_powers(_inverse(_BASE), len(total))
    return mix((total[end] - total[start]) * back[start] + (end - start).astype(_U))


@dataclass
class Words:
    """Words of several texts: byte bounds, fingerprints, and where each text's words begin."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # 64-bit fingerprint of each word
    first: np.ndarray  # index of each text's first word; one more entry closes the last text
    bounds: np.ndarray  # first byte of each text; one more entry closes the last text
    total: np.ndarray  # running fingerprint of the bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of any byte spans."""
        return _spans(self.total, start, end)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's byte bounds; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and fingerprint the words of every text. ``lower`` folds A-Z first."""
    data, bounds = text_bytes(texts)
    solid = ~_SPACE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    # A text's last word ends with the text, even when the next text starts with a word.
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = (_CODES[_LOWER] if lower else _CODES)[data]
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(codes * _cached_powers(_BASE, len(data)), out=total[1:])
    first = np.searchsorted(start, bounds)
    return Words(data, start, end, _spans(total, start, end), first, bounds, total)


def window_hashes(hashes: np.ndarray, width: int, base: np.uint64 = _WINDOW_BASE) -> np.ndarray:
    """Fingerprint of ``width`` consecutive words from each word on (windows may cross texts)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, _U)
    out = np.zeros(n, _U)
    for k in range(width):  # Horner's rule
        out *= base
        out += hashes[k : k + n]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    texts = batch.column(column)
    _, bounds = text_bytes(texts)
    at = 0
    while at < batch.num_rows:
        upto = int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1
        upto = min(max(upto, at + 1), batch.num_rows)
        yield batch.slice(at, upto - at)
        at = upto
