"""Quality rules from compression ratios.

A text that zstandard shrinks far more than prose of its length repeats itself; one that it hardly
shrinks is random characters or encoded data. The ratio of ordinary prose grows with the length, so
each band of lengths has its own limits. The whole text and each of its fixed chunks are measured:
a long text can hide a repetitive or a random part that the whole doesn't show.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from fimforge.llm.words import SPACE, small_batches, text_batches, window_hashes, word_hashes, word_spans

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 8192
LEVEL = 3
# Lowest and highest ratio of prose by length: texts of 2**k up to 2**(k + 1) UTF-8 bytes. Shorter
# texts than the first band aren't judged, longer ones than the last have its limits.
BANDS = {6: (0.70, 1.60), 7: (0.85, 1.90), 8: (1.05, 2.05), 9: (1.15, 2.25), 10: (1.25, 2.30), 11: (1.35, 2.42),
         12: (1.40, 2.52), 13: (1.45, 2.60), 14: (1.50, 2.68), 15: (1.50, 2.75), 16: (1.50, 3.05)}

_BLANK = re.compile(rb"[\x20\x09-\x0D]*")
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, low_chunk_ratio double, high_chunk_ratio double, base_failed boolean, kept boolean")


def repeated_words(windows: np.ndarray, n_words: int) -> int:
    """Words inside windows that occur at least twice in the text, the first occurrence included."""
    if len(windows) < 2:
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    if not len(again):
        return 0
    edges = np.zeros(n_words + 1, np.int64)
    edges[again] += 1
    edges[again + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if _BLANK.fullmatch(line) is None]
    return len(lines) - len(set(lines))


def _limits(size: int) -> tuple[float, float]:
    band = min(size.bit_length() - 1, max(BANDS))
    return BANDS.get(band, (0.0, float("inf")))


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, float, bool]:
    """Ratio of the whole text, lowest and highest ratio of its chunks, and whether all are within limits.

    The last chunk takes in a shorter rest, so no chunk is short unless the text is.
    """
    ratio = len(text) / len(compressor.compress(text)) if text else 1.0
    low, high = _limits(len(text))
    fine = low <= ratio <= high
    cuts = [*range(0, max(1, len(text) - CHUNK_BYTES + 1), CHUNK_BYTES), len(text)]
    if len(cuts) == 2:
        return ratio, ratio, ratio, fine
    ratios = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        ratios.append((b - a) / len(compressor.compress(text[a:b])))
        low, high = _limits(b - a)
        fine = fine and low <= ratios[-1] <= high
    return ratio, min(ratios), max(ratios), fine


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        rows = []
        for _, _, data, offsets in text_batches(batch["text"]):
            starts, ends = word_spans(data)
            bounds = np.searchsorted(starts, offsets)
            windows = window_hashes(word_hashes(data, starts, ends), REPEAT_WINDOW)
            # A code point has one byte that isn't a continuation byte.
            chars = np.concatenate([[0], np.cumsum(~SPACE[data] & (data & 0xC0 != 0x80))])[offsets]
            symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[data])])[offsets]
            for k in range(len(offsets) - 1):
                text = data[offsets[k]:offsets[k + 1] - 1].tobytes()
                a, b = bounds[k], bounds[k + 1]
                n = int(b - a)
                repeats = repeated_words(windows[a:max(a, b - REPEAT_WINDOW + 1)], n)
                failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
                *ratios, fine = compression_verdict(text, compressor)
                rows.append((n, int(chars[k + 1] - chars[k]), int(symbols[k + 1] - symbols[k]), repeated_lines(text),
                             repeats, *ratios, failed, fine and not failed))
        if rows:
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns],
                                             names=[c.split()[0] for c in SCHEMA.split(", ")])


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row with counts, ratios and verdict for every row of ``docs(doc_id, text)``.

    ``base_failed`` marks texts of fewer than 10 words and those with over 20 % of their words in
    repeated five-word windows; ``kept`` also asks for ratios within the limits. A null text counts
    as empty, so it fails. Rows with equal ids or texts are judged one by one; other columns are
    ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_judged, SCHEMA)


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` whose verdict is to keep them, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for verdicts in _judged(iter([batch])):
                yield batch.filter(verdicts["kept"])

    return docs.mapInArrow(kept, docs.schema)
