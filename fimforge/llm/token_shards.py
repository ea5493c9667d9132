"""Token ids in wavelet matrices: one compressed, searchable file per shard.

A wavelet matrix keeps a sequence of numbers as one bit vector per bit, highest first; after each bit
the sequence is reordered stably, zeros before ones. Counting ones up to a place (rank) leads from one
vector to the next and finding the n-th one (select) leads back, so the token at a place, the number of
occurrences of a token in a range and their places come from the bits alone, without decoding the shard.

A shard is one row in one Parquet file, so shards can lie in any store that Spark reads and writes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fimforge.llm.word_table import id_kind, narrowed, packed, unpacked

SHARD_TOKENS = 1 << 22
MOST_SENT_SHARDS = 1_000_000
SHARD_SCHEMA = "part int, shard int, n_tokens long, bits int, doc_ids binary, sizes binary, planes binary"


class WaveletMatrix:
    """A sequence of unsigned numbers as bit vectors with rank and select."""

    def __init__(self, length: int, planes: list[np.ndarray]) -> None:
        """``planes`` are the packed bits of each vector, highest bit first."""
        self.length, self.planes = length, planes
        self.zeros = [length - int(np.bitwise_count(p).sum(dtype=np.int64)) for p in planes]

    @cached_property
    def before(self) -> list[np.ndarray]:
        """Ones before each byte: the rank directory, which makes rank one lookup and one count."""
        return [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]

    @classmethod
    def of(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for bit in range(bits - 1, -1, -1):
            ones = (tokens & tokens.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(ones))
            # Places select faster than masks where bits are random.
            tokens = np.concatenate([tokens[np.flatnonzero(~ones)], tokens[np.flatnonzero(ones)]])
        return cls(len(tokens), planes)

    @classmethod
    def from_bytes(cls, data: bytes, length: int, bits: int) -> WaveletMatrix:
        planes = np.frombuffer(zstandard.decompress(data), np.uint8)
        return cls(length, list(planes.reshape(bits, -1)) if length else [planes] * bits)

    def to_bytes(self) -> bytes:
        return zstandard.compress(b"".join(p.tobytes() for p in self.planes), 1)

    def _rank(self, level: int, place: int) -> int:
        """Ones before ``place``."""
        byte, rest = divmod(place, 8)
        ones = int(self.before[level][byte])
        return ones + (int(self.planes[level][byte]) >> (8 - rest)).bit_count() if rest else ones

    def _select(self, level: int, n: int, one: bool) -> int:
        """The place of the ``n``-th one or zero, from 0."""
        before = self.before[level]
        counts = before if one else np.arange(len(before)) * 8 - before
        byte = int(np.searchsorted(counts, n, "right")) - 1
        bits = np.unpackbits(self.planes[level][byte:byte + 1])
        return byte * 8 + int(np.flatnonzero(bits == one)[n - int(counts[byte])])

    def access(self, place: int) -> int:
        """The token at ``place``."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            one = int(self.planes[level][place >> 3]) >> (7 - (place & 7)) & 1
            ones = self._rank(level, place)
            place = zeros + ones if one else place - ones
            token = token << 1 | one
        return token

    def _interval(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``end``."""
        a, b = self._interval(token, start, self.length if end is None else end)
        return b - a if token >> len(self.zeros) == 0 else 0

    def locate(self, token: int, n: int) -> int:
        """The place of the ``n``-th occurrence of ``token``, from 0; -1 if there are fewer."""
        if not 0 <= n < self.count(token):
            return -1
        place = self._interval(token, 0, self.length)[0] + n
        for level in range(len(self.zeros) - 1, -1, -1):
            one = bool(token >> (len(self.zeros) - 1 - level) & 1)
            place = self._select(level, place - self.zeros[level] if one else place, one)
        return place

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing the reorderings from the last to the first."""
        kind = id_kind(len(self.zeros))
        out = np.zeros(self.length, kind)
        for level in range(len(self.zeros) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length).view(bool)
            restored = np.empty_like(out)
            restored[np.flatnonzero(~ones)] = out[:self.zeros[level]]
            restored[np.flatnonzero(ones)] = out[self.zeros[level]:] | kind(1 << (len(self.zeros) - 1 - level))
            out = restored
        return out.astype(np.uint32, copy=False)


def _sharded(bits: int, end_id: int, shard_tokens: int, id_bits: int) -> Callable:
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, total = None, 0, 0
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        if end_id >> bits:
            raise ValueError(f"the end id needs more than {bits} bits")
        end = np.array([end_id], id_kind(bits))

        def closed() -> pa.RecordBatch:
            tokens = np.concatenate(texts)
            matrix = WaveletMatrix.of(tokens, bits)
            row = (part, shard, len(tokens), bits, zstandard.compress(np.array(doc_ids, "<i8").tobytes(), 1),
                   packed(np.fromiter(map(len, texts), np.uint32, len(texts))), matrix.to_bytes())
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                              names=[c.split()[0] for c in SHARD_SCHEMA.split(", ")])

        for batch in batches:
            for own, doc_id, ids in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["ids"]):
                if texts and (own != part or total >= shard_tokens):
                    yield closed()
                    shard, doc_ids, texts, total = shard + 1, [], [], 0
                part = own
                doc_ids.append(doc_id)
                texts.append(np.concatenate([narrowed(np.frombuffer(ids.as_buffer(), id_kind(id_bits)), bits), end]))
                total += len(texts[-1])
        if texts:
            yield closed()
    return shards


def write_shards(encoded: DataFrame, path: str, bits: int, end_id: int, bounds: list[int],
                 shard_tokens: int = SHARD_TOKENS, id_bits: int = 32) -> None:
    """Write ``encoded(doc_id, ids)`` in ascending ``doc_id`` order, ``end_id`` after each document.

    ``bounds`` are ascending ids that cut the order into parts of similar size; see ``part_bounds``. Parts are
    cut into shards of about ``shard_tokens``; a document is never split. ``bits`` is the width of the largest id,
    ``id_bits`` that of the numbers in ``ids``: 16 or 32.
    """
    part = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound <= F.col("doc_id")))
    (encoded.select(part.alias("part"), "doc_id", "ids")
     .repartition(len(bounds) + 1, "part").sortWithinPartitions("part", "doc_id", "ids")
     .mapInArrow(_sharded(bits, end_id, shard_tokens, id_bits), SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "uncompressed").parquet(path))


def part_bounds(docs: DataFrame, parts: int) -> list[int]:
    """Up to ``parts - 1`` ascending ids that cut ``docs`` into parts of similar numbers of rows."""
    shares = [k / parts for k in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0] if shares else None
    return sorted(set(found or []))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document: its place among all tokens, and its ids with the end id."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One small row per shard; the files' large columns aren't read for it.
    sizes = shards.select("part", "shard", "n_tokens")
    starts = sizes.select("part", "shard", (F.sum("n_tokens").over(Window.orderBy("part", "shard")) - F.col("n_tokens")).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                get = lambda name: batch[name][row].as_py()
                tokens = WaveletMatrix.from_bytes(get("planes"), get("n_tokens"), get("bits")).tokens()
                doc_ids = np.frombuffer(zstandard.decompress(get("doc_ids")), "<i8")
                ends = np.concatenate([[0], np.cumsum(unpacked(get("sizes")), dtype=np.int64)])
                for at in range(0, len(doc_ids), 256):
                    cuts = ends[at:at + 257]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[at:at + 256]), pa.array(cuts[:-1] + get("first")),
                         pa.array([tokens[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                        names=["doc_id", "start", "ids"])

    # The shards' large columns are not shuffled while their start places fit into a broadcast, 24 bytes each.
    starts = F.broadcast(starts) if sizes.count() <= MOST_SENT_SHARDS else starts
    return shards.join(starts, ["part", "shard"]).mapInArrow(documents, "doc_id long, start long, ids binary")
