"""Words of many texts at once, as numpy arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Word hashes are 64-bit, depend on the word's bytes alone and are the same in every
process, so tables made by different tasks can be joined on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 16  # its tables fit into a processor's cache
BATCH_BYTES = 1 << 20
BATCH_ROWS = 512
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.Generator(np.random.PCG64(7))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.cumprod(np.full(PIECE, _BASE, np.uint64), dtype=np.uint64)
_INVERSES = np.cumprod(np.full(PIECE, pow(_BASE, -1, 2**64), np.uint64), dtype=np.uint64)
_ORDER_CODES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word. Long texts are read in pieces, so the working memory stays small; a word
    longer than a piece is hashed piece by piece."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    out = np.zeros(len(starts), np.uint64)
    for at in range(0, len(data), PIECE):
        part = data[at:at + PIECE]
        first, last = np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(part), "left")
        if first >= last:
            continue
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * _POWERS[:len(part)], out=sums[1:])
        lo = np.maximum(starts[first:last] - at, 0)
        hi = np.minimum(ends[first:last] - at, len(part))
        begun = starts[first:last]
        # The power belongs to the byte's place in its word, whatever the piece.
        scale = np.where(begun >= at, _INVERSES[np.maximum(begun - at, 0)], np.uint64(1))
        if begun[0] < at:
            scale[0] = np.uint64(pow(_BASE, int(at - begun[0]) - 1, 2**64))
        out[first:last] += (sums[hi] - sums[lo]) * scale
    return mixed(out + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` neighbouring words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k:k + n] * _ORDER_CODES[k]
    return mixed(total)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of a few rows, so that what a task makes of long texts at once stays small."""
    for batch in batches:
        for at in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def text_batches(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of at most ``most`` bytes (a longer text stands alone).

    Yields the first row, the row after the last, the bytes of these texts with a line feed after
    each, and the offset of each text in them. Null reads as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        part = data[offsets[row]:offsets[end]]
        own = offsets[row:end + 1] - offsets[row]
        joined = np.insert(part, own[1:], 10) if len(own) > 2 else np.append(part, np.uint8(10))
        yield row, end, joined.astype(np.uint8, copy=False), own + np.arange(len(own))
        row = end
