"""Word and character hashing over Arrow text columns, shared by the text operators.

Texts arrive in Arrow batches; :func:`slices` cuts a column into runs of whole documents of
about half a megabyte, so temporaries stay small however large a batch is, and numpy works on
many documents at once.  A longer document forms a slice of its own and is processed whole.

Hashes are 64-bit: two different words (or word sequences) share one with probability of about
2**-64, so comparisons between two texts are exact for all practical purposes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_GOLDEN = 0x9E3779B97F4A7C15
_BASE = 0x5851F42D4C957F2D
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (multiply and xor-shift)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(_GOLDEN)
    return h ^ (h >> np.uint64(32))


def lower_ascii() -> np.ndarray:
    """Byte codes in which A-Z count as a-z."""
    codes = _BYTE_CODES.copy()
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            inverse = np.uint64(pow(_BASE, -1, 1 << 64))
            up, down = (np.full(size, b, np.uint64) for b in (np.uint64(_BASE), inverse))
            up[0] = down[0] = 1
            up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
            if n > 2 * SLICE_BYTES:
                return up, down  # a very long text: not kept
            self.up, self.down = up, down
        return self.up, self.down


_POWERS = _Powers()


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, document offsets) for runs of whole documents; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if column.null_count:  # a null's bytes, if any, are not part of a text
        column = column.fill_null("")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        last = min(last, len(column))
        yield first, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


@dataclass
class Words:
    """Words of a slice: their hashes, the document (row within the slice) and byte span of each."""

    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray  # words per document


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, codes: np.ndarray) -> Words:
    """Maximal runs of bytes of one class, never across documents; ``inside`` gives each byte's class, 0 for gaps."""
    n_docs = len(offsets) - 1
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none, np.zeros(n_docs, np.int64))
    kinds = inside[data]
    flags = kinds != 0
    opens, closes = flags.copy(), flags.copy()
    changes = kinds[1:] != kinds[:-1]
    opens[1:] &= changes
    closes[:-1] &= changes
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[edges] = flags[edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[edges] = flags[edges]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(data, start, end, codes)
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(hashes, doc, start, end, np.bincount(doc, minlength=n_docs))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One 64-bit hash per byte span, from prefix sums of a polynomial over the whole slice."""
    up, down = _POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def grams(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``n`` consecutive hashes from each position (shorter by n - 1)."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(size, (seed * _GOLDEN + n) & _MASK, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i:i + size]
    return mix(out)


def not_space() -> np.ndarray:
    """Flags of bytes that belong to words split at space, tab, line feed, VT, FF and CR."""
    flags = np.ones(256, bool)
    flags[[0x20, *range(0x09, 0x0E)]] = False
    return flags


def alphanumeric() -> np.ndarray:
    """Flags of ASCII digits and letters and of all bytes of non-ASCII characters."""
    flags = np.zeros(256, bool)
    flags[0x30:0x3A] = flags[0x41:0x5B] = flags[0x61:0x7B] = flags[0x80:] = True
    return flags
