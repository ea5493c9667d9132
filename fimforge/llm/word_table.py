"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

Merging byte pairs is slow and a corpus repeats its words, so each distinct word is encoded once:

1. Every task splits its texts into words and numbers the distinct ones. The numbered words form the
   block's word list; a second reading turns the texts into lists of word numbers, which costs less than
   to keep them meanwhile.
2. The word lists of all blocks are dealt out by word, so that equal words meet in one task, which
   encodes each once and answers every block that asked. A word asks once per block, however common. Most
   words are encoded side by side as one text, with commas whose ids show where each word ends.
3. The answers return to their blocks and the ids are put in place by word number.

Words are cut only before a single space or line feed between two other characters, and between a letter
of ASCII and a stop such as a comma. There neither the split patterns of byte-level tokenizers nor those that
drop white space make a token across the cut, so the ids equal those of the whole text. Special tokens' strings in a text become their ids, as usual.
Equal words are found by 64-bit hashes; in a block of a million words, two unlike ones share a hash
about once in forty million blocks.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fimforge.llm.staging import staged
from fimforge.llm.words import text_batches, word_hashes

BLOCK_WORDS = 1_000_000  # distinct words of a block, which bounds the memory of a task
ANSWER, CHECK = -1, 2**31 - 1  # places before and after those of texts
PART_SCHEMA = "block long, bucket int, place int, doc_ids array<bigint>, sizes array<int>, numbers binary, words binary"

# First bytes of the characters among which there is white space beyond ASCII.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_STOPS = np.isin(np.arange(256), list(b",.;:!?"))
_COMMA = b" ,"


def id_kind(bits: int) -> type:
    """The narrowest numbers that hold ids of so many bits."""
    return np.uint16 if bits <= 16 else np.uint32


def narrowed(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids as numbers of ``id_kind(bits)``."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"a token id needs more than {bits} bits")
    return ids.astype(id_kind(bits), copy=False)


def packed(values: np.ndarray) -> bytes:
    """Compress unsigned 32-bit numbers, all lowest bytes first, then all second bytes, and so on."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _wide_ends(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the characters that end at the places ``last`` may be white space beyond ASCII."""
    end, before = data[last], data[last - 1]
    return (end >= 0x80) & (_WIDE_SPACE[data[last - 2]] & (before >= 0x80) | (before == 0xC2) & np.isin(end, [0x85, 0xA0]))


def word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words start in texts that lie one after the other, from the offsets ``texts`` on.

    No token crosses a start, and the words of a text joined give the text.
    """
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[(at > 2) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    starts = np.zeros(len(data) + 1, bool)
    starts[at[(before > 32) & (after > 32) & ~_WIDE_SPACE[after] & ~_wide_ends(data, at - 1)]] = True
    stop = np.flatnonzero(_STOPS[data])
    stop = stop[stop > 0]
    before = data[stop - 1] | 32
    starts[stop[(before >= ord("a")) & (before <= ord("z"))]] = True
    starts[texts] = True
    return np.flatnonzero(starts[:-1])


def _word_list(data: np.ndarray, sizes: np.ndarray) -> bytes:
    lengths = packed(sizes)
    return len(lengths).to_bytes(4, "little") + lengths + zstandard.compress(data.tobytes(), 1)


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a word list, with the start and end of every word."""
    cut = 4 + int.from_bytes(data[:4], "little")
    sizes = unpacked(data[4:cut]).astype(np.int64)
    ends = np.cumsum(sizes)
    return np.frombuffer(zstandard.decompress(data[cut:]), np.uint8), ends - sizes, ends


_PART_TYPES = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("place", pa.int32()),
                         ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                         ("numbers", pa.binary()), ("words", pa.binary())])


def _part(*row: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _PART_TYPES.types)], schema=_PART_TYPES)


class _Block:
    """The distinct words of a block, numbered in order of appearance."""

    def __init__(self) -> None:
        self.sorted, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.hashes: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.data: list[np.ndarray] = []

    def __len__(self) -> int:
        return len(self.sorted)

    def number(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word; new words are added."""
        codes, distinct = pd.factorize(word_hashes(data, starts, ends))
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        order = np.argsort(distinct)
        ranked = distinct[order]
        place = np.searchsorted(self.sorted, ranked)
        known = place < len(self)
        known[known] = self.sorted[place[known]] == ranked[known]
        numbers = np.zeros(len(distinct), np.uint32)
        numbers[order[known]] = self.numbers[place[known]]
        new = np.sort(order[~known])
        numbers[new] = len(self) + np.arange(len(new))
        own = first[new]
        self.hashes.append(distinct[new])
        self.sizes.append(ends[own] - starts[own])
        self.data.append(data[ranges(starts[own], self.sizes[-1])])
        self.numbers = np.insert(self.numbers, place[~known], numbers[order[~known]])
        self.sorted = np.insert(self.sorted, place[~known], ranked[~known])
        return numbers[codes]

    def check(self) -> int:
        """A checksum of all words in order of their numbers."""
        return zlib.crc32(b"".join(h.tobytes() for h in self.hashes))

    def word_lists(self, block: int, buckets: int) -> Iterator[pa.RecordBatch]:
        """The words of each bucket with their numbers; equal words of all blocks have the same bucket."""
        if not len(self):
            return
        bucket, check = np.concatenate(self.hashes) % np.uint64(buckets), [self.check()]
        sizes, data = np.concatenate(self.sizes), np.concatenate(self.data)
        starts = np.cumsum(sizes) - sizes
        for number in np.unique(bucket):
            own = np.flatnonzero(bucket == number)
            yield _part(block, int(number), ANSWER, check, None, packed(own), _word_list(data[ranges(starts[own], sizes[own])], sizes[own]))


def _split(buckets: int, wanted: str) -> Callable:
    """Split texts into blocks of words; give out the blocks' ``words`` or the texts as word ``numbers``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, place, words = TaskContext.get().partitionId() << 32, 0, _Block()

        def closed() -> Iterator[pa.RecordBatch]:
            if wanted == "words":
                yield from words.word_lists(block, buckets)
            elif len(words):
                yield _part(block, None, CHECK, [words.check()], None, None, None)

        for batch in batches:
            for first, last, data, texts in text_batches(batch["text"]):
                starts = word_starts(data, texts[:-1])
                ends = np.append(starts[1:], len(data))
                bounds = np.searchsorted(starts, texts)
                ends[bounds[1:] - 1] -= 1  # the line feed between two texts
                filled = ends > starts
                numbers = words.number(data, starts[filled], ends[filled])
                if wanted == "numbers":
                    counts = np.diff(np.concatenate([[0], np.cumsum(filled)])[bounds])
                    yield _part(block, None, place, batch["doc_id"].slice(first, last - first).to_pylist(), counts.tolist(),
                                packed(numbers), None)
                place += 1
                if len(words) >= BLOCK_WORDS:
                    yield from closed()
                    block, place, words = block + 1, 0, _Block()
        yield from closed()
    return split


@functools.lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, without truncation and padding; once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _joinable(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words may stand between commas: no token crosses their ends there, and they hold no comma."""
    first, second, last = data[starts], data[np.minimum(starts + 1, ends - 1)], ends - 1
    return ((first == 32) | (first == 10)) & (second > 32) & ~_WIDE_SPACE[second] & (data[last] > 32) & ~_wide_ends(
        data, last) & ~np.logical_or.reduceat(data == ord(","), starts)


def _word_ids(tokenizer, words: list[bytes], comma: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, and how many each has. ``comma`` is the id of a comma if they may stand between commas."""
    if comma is not None:
        text = (_COMMA.join(words) + _COMMA).decode()
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        inside = ids != comma
        ends = np.flatnonzero(~inside)
        if len(ends) == len(words):  # else a word has a character that reads as a comma
            return ids[inside], np.diff(ends, prepend=-1) - 1
    found = tokenizer.encode([word.decode() for word in words], is_pretokenized=True, add_special_tokens=False)
    return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))


def _encode(definition: str) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known, last = load_tokenizer(definition), {}, None
        commas = tokenizer.encode(_COMMA.decode(), add_special_tokens=False).ids
        for batch in batches:
            for row in range(len(batch)):
                bucket = batch["bucket"][row].as_py()
                if bucket != last:
                    known, last = {}, bucket
                data, starts, ends = _words(batch["words"][row].as_py())
                hashes = word_hashes(data, starts, ends).tolist()
                new = np.array([k for k, word in enumerate(hashes) if word not in known], np.int64)
                joined = _joinable(data, starts, ends)[new] & (len(commas) == 1)
                text, begin, end = data.tobytes(), starts.tolist(), ends.tolist()
                for own, comma in ((new[joined].tolist(), commas[0] if commas else None), (new[~joined].tolist(), None)):
                    for at in range(0, len(own), 512):
                        part = own[at:at + 512]
                        ids, counts = _word_ids(tokenizer, [text[begin[k]:end[k]] for k in part], comma)
                        flat, place = ids.tobytes(), 0
                        for k, count in zip(part, counts.tolist()):
                            known[hashes[k]] = flat[place:(place := place + 4 * count)]
                ids = [known[word] for word in hashes]
                sizes = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
                flat = np.frombuffer(b"".join(ids), np.uint32)
                numbers = np.concatenate([unpacked(batch["numbers"][row].as_py()), sizes])
                yield _part(batch["block"][row].as_py(), bucket, ANSWER, batch["doc_ids"][row].as_py(), None, packed(numbers),
                            packed(flat))
    return encode


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _place(bits: int) -> Callable:
    """Answers come first in their block, then its texts, then the checksum that both readings must share."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists, table, check = None, [], None, None
        for batch in batches:
            for row in range(len(batch)):
                block, place = batch["block"][row].as_py(), batch["place"][row].as_py()
                if block != last:
                    last, lists, table = block, [], None
                if place == CHECK:
                    if batch["doc_ids"][row].as_py() != check:
                        raise RuntimeError("two readings of the texts differ; write them to a table before they are encoded")
                    continue
                if place == ANSWER:
                    check = batch["doc_ids"][row].as_py()
                    slots, sizes = np.split(unpacked(batch["numbers"][row].as_py()), 2)
                    lists.append((slots, sizes, narrowed(unpacked(batch["words"][row].as_py()), bits)))
                    continue
                if table is None:
                    empty = (np.zeros(0, id_kind(bits)),) * 3  # a block of empty texts has no words
                    slots, sizes, flat = (np.concatenate(x) for x in zip(*(lists or [empty])))
                    starts, counts = np.zeros((2, len(slots)), np.int64)
                    starts[slots], counts[slots] = np.cumsum(sizes, dtype=np.int64) - sizes, sizes
                    table, lists = (starts, counts, flat), []
                starts, counts, flat = table
                numbers = unpacked(batch["numbers"][row].as_py())
                ends = np.cumsum(np.concatenate([[0], batch["sizes"][row].as_py()]))
                doc_ids = batch["doc_ids"][row].as_py()
                step = 64
                for at in range(0, len(doc_ids), step):
                    cuts = ends[at:at + step + 1]
                    own = numbers[cuts[0]:cuts[-1]]
                    ids = flat[ranges(starts[own], counts[own])]
                    bounds = np.concatenate([[0], np.cumsum(counts[own])])[cuts - cuts[0]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[at:at + step], pa.int64()),
                         pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                        names=["doc_id", "ids"])
    return placed


def encode_texts(docs: DataFrame, definition: str, is_table: bool = False, bits: int = 32) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``.

    ``definition`` is the JSON text of a tokenizer; ``ids`` holds little-endian unsigned numbers, none for a null or
    empty text; they have 16 bits each if ``bits``, the width of the largest id, allows it, else 32. Rows with equal ids or texts are encoded one by one; other columns are ignored. The texts are
    read twice, once for their distinct words and once for the words' order. ``is_table`` says that ``docs`` only reads
    files, so that both readings see the same; other frames are written to the shared folder first.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text") if is_table else staged(docs.select("doc_id", "text"), "texts")
    answers = (docs.mapInArrow(_split(buckets, "words"), PART_SCHEMA).repartition(buckets, "bucket")
               .sortWithinPartitions("bucket").mapInArrow(_encode(definition), PART_SCHEMA))
    return (docs.mapInArrow(_split(buckets, "numbers"), PART_SCHEMA).union(answers).repartition(buckets, "block")
            .sortWithinPartitions("block", "place").mapInArrow(_place(bits), "doc_id long, ids binary"))


def piece_table(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer, in id order.

    Byte-level vocabularies write printable bytes as themselves and the others as the characters from
    256 on, in order.
    """
    tokenizer = load_tokenizer(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    pieces = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    return [bytes(letters[c] for c in p) if all(c in letters for c in p) else p.encode() for p in pieces]


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, ids, text)``: the ids joined with the vocabulary's table of pieces, a map-side join.

    Bytes that aren't UTF-8 read as U+FFFD.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_table(definition)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [b"".join(map(pieces.__getitem__, np.frombuffer(i, "<u4").tolist())).decode("utf-8", "replace")
                         for i in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
