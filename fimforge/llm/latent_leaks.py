"""Benchmark decontamination by latent semantic retrieval.

Finds passages of a corpus that repeat or paraphrase benchmark items:

1. Texts are cut into passages of 32 words, one every 16 words. Words are compared with A-Z lower-cased
   and ASCII punctuation left out. Each benchmark word is weighted by how few of the corpus's half
   passages hold it (inverse document frequency over all documents, repeated passages counted once).
2. A passage can only restate an item if the item's words give it enough weight. Those that have it, from all
   documents, are kept as sparse vectors together with the items' own passages.
3. A randomised singular value decomposition of these vectors, computed in one distributed pass, gives a latent
   space in which words that keep the same company lie together. Passages near an item there are candidates.
4. A candidate is a leak if its longest common subsequence with the item's passage covers 80 % of it, or 65 % if
   the item's answer is in it, too. Without an ``answer`` column the last words of an item count as its answer.

Items of fewer than eight words leak where their whole word sequence stands, with the answer near it if they have one.
Large benchmarks are searched in blocks of items, each against the whole corpus.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fimforge.llm.staging import staged
from fimforge.llm.words import LOWER, mixed, small_batches, text_batches, window_hashes, word_hashes, word_spans

PASSAGE, STEP = 32, 16
MIN_ITEM_WORDS = 8
BLOCK_ITEMS = 1024
DIMENSIONS = 128
MIN_WEIGHT_SHARE = 0.5
MIN_COSINE = 0.4
MIN_COMMON, MIN_COMMON_WITH_ANSWER = 0.8, 0.65
ANSWER_WORDS = 5
_CHUNK = 1024
_TOGETHER = 64  # neighbouring passages share words, so few at a time make small matrices
_AROUND = PASSAGE + 2 * STEP
_REGISTERS = 128

_PLAIN = LOWER.copy()
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


@dataclass(frozen=True)
class Items:
    """A block of benchmark items. ``words`` are the sorted hashes of their distinct words; passages and answers
    are sequences of places in it. ``short`` holds the ids, word hashes and answers of items too short for passages."""

    words: np.ndarray
    passages: list[np.ndarray]
    item_ids: list[int]
    answers: list[np.ndarray]
    short: list[tuple[int, np.ndarray, np.ndarray]]


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word hashes of a run of texts, and where each text's begin."""
    for _, _, data, offsets in text_batches(texts):
        data = _PLAIN[data]
        starts, ends = word_spans(data)
        yield word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _word_ids(texts: pa.Array) -> Iterator[np.ndarray]:
    for hashes, bounds in _words(texts):
        yield from (hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def _starts(n_words: int) -> range:
    """Where passages begin: every step, as long as a passage brings at least half a step of new words."""
    return range(0, max(1, n_words - PASSAGE + STEP + STEP // 2), STEP)


def benchmark_items(rows: list[tuple[int, str, str | None]]) -> Items:
    """Index ``(item_id, text, answer)`` rows; items without a word are left out."""
    texts = list(_word_ids(pa.array([r[1] for r in rows], pa.string())))
    answers = list(_word_ids(pa.array([r[2] for r in rows], pa.string())))
    known = [k for k, t in enumerate(texts) if len(t) >= MIN_ITEM_WORDS]
    words = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.concatenate([texts[k], answers[k]]) for k in known]]))
    found = Items(words, [], [], [], [(r[0], t, a) for r, t, a in zip(rows, texts, answers) if 0 < len(t) < MIN_ITEM_WORDS])
    for k in known:
        answer = answers[k] if len(answers[k]) else texts[k][-ANSWER_WORDS:]
        last = max(0, len(texts[k]) - PASSAGE)
        for at in sorted({*range(0, last, STEP), last}):  # all of full length, if the item is
            found.passages.append(np.searchsorted(words, texts[k][at:at + PASSAGE]).astype(np.int32))
            found.item_ids.append(rows[k][0])
            found.answers.append(np.searchsorted(words, answer).astype(np.int32))
    return found


def _finder(words: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the place of each hash among the sorted ``words``, -1 for others.

    Hashes are spread evenly, so their first 16 bits lead to within a few places.
    """
    ends = np.searchsorted(words, (np.arange(1 << 16, dtype=np.uint64) << np.uint64(48)) | np.uint64((1 << 48) - 1), "right")
    first = np.concatenate([[0], ends[:-1]]).astype(np.int32)
    most, known = int((ends - first).max()), np.append(words, np.uint64(2**64 - 1))

    def places(hashes: np.ndarray) -> np.ndarray:
        at = first[hashes >> np.uint64(48)]
        for _ in range(most):
            at += known[at] < hashes
        return np.where(known[at] == hashes, at, -1).astype(np.int32, copy=False)
    return places


def _chunks(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(table), _CHUNK):
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([table[at:at + _CHUNK].tobytes()])],
                                         names=["chunk", "total"])


def _merged(chunks: DataFrame, merge: np.ufunc, dtype: type) -> list[tuple[int, np.ndarray]]:
    """Put together, chunk by chunk, the tables of equal size that many tasks made."""
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, total in zip(batch["chunk"].to_pylist(), batch["total"].to_pylist()):
                part = np.frombuffer(total, dtype)
                merged[chunk] = merge(merged[chunk], part) if chunk in merged else part
        for chunk, total in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([total.tobytes()])],
                                             names=["chunk", "total"])

    rows = chunks.repartition("chunk").mapInArrow(together, "chunk int, total binary").collect()
    return [(chunk, np.frombuffer(total, dtype)) for chunk, total in rows]


def _distinct(registers: np.ndarray) -> np.ndarray:
    """HyperLogLog estimates, one for each row of registers."""
    n = registers.shape[1]
    rough = 0.7213 / (1 + 1.079 / n) * n * n / np.exp2(-registers.astype(float)).sum(axis=1)
    empty = (registers == 0).sum(axis=1)
    return np.where((rough <= 2.5 * n) & (empty > 0), n * np.log(n / np.maximum(empty, 1)), rough)


def _word_weights(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each benchmark word over the distinct half passages of all documents.

    Each word has a HyperLogLog sketch of the half passages that hold it, so copies of a text don't make its words
    look common. The last sketch is that of all half passages.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(words) + 1) * _REGISTERS, np.uint8)
        find = _finder(words)
        for batch in batches:
            for hashes, bounds in _words(batch["text"]):
                if not len(hashes):
                    continue
                places, sizes = find(hashes).astype(np.int64), np.diff(bounds)
                at = np.arange(len(places)) - np.repeat(bounds[:-1], sizes)
                firsts = np.flatnonzero(at % STEP == 0)
                passages = mixed(np.add.reduceat(hashes * (2 * (at % STEP) + 1).astype(np.uint64), firsts))
                register = (passages % np.uint64(_REGISTERS)).astype(np.int64)
                bits = passages // np.uint64(_REGISTERS) | np.uint64(1 << 57)
                rank = (np.log2((bits & (~bits + np.uint64(1))).astype(float)) + 1).astype(np.uint8)
                np.maximum.at(seen, len(words) * _REGISTERS + register, rank)
                lengths, known = np.diff(firsts, append=len(places)), places >= 0
                np.maximum.at(seen, (places * _REGISTERS + np.repeat(register, lengths))[known], np.repeat(rank, lengths)[known])
        yield from _chunks(seen.reshape(-1, _REGISTERS))

    seen = np.zeros((len(words) + 1, _REGISTERS), np.uint8)
    for chunk, part in _merged(docs.select("text").mapInArrow(counted, "chunk int, total binary"), np.maximum, np.uint8):
        seen[chunk:chunk + _CHUNK] = part.reshape(-1, _REGISTERS)
    counts = _distinct(seen)
    return (0.01 - np.log(np.minimum((counts[:-1] + 1) / (counts[-1] + 1), 1))).astype(np.float32)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a table of numbers as one binary value."""
    kind = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(kind, len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _likely_passages(docs: DataFrame, items: Items, weights: np.ndarray) -> DataFrame:
    """``(doc_id, at, terms)``: passages with enough weight, with the words of half a passage on either side.

    ``terms`` holds places among the benchmark's words, -1 for other words; the passage is its middle part.
    """
    least = MIN_WEIGHT_SHARE * min(float((weights[p] ** 2).sum()) for p in items.passages)
    words = items.words

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _finder(words)
        for batch in small_batches(batches):
            row = 0
            for hashes, bounds in _words(batch["text"]):
                terms = find(hashes)
                weight = np.concatenate([[0], np.cumsum(np.where(terms >= 0, weights[terms], 0) ** 2, dtype=np.float64)])
                counts = np.array([len(_starts(n)) for n in np.diff(bounds).tolist()])
                doc = np.repeat(np.arange(len(counts)), counts)
                at = STEP * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts))
                begin, end = bounds[doc] + at, bounds[doc + 1]
                heavy = np.flatnonzero(weight[np.minimum(begin + PASSAGE, end)] - weight[np.minimum(begin, end)] >= least)
                for some in np.split(heavy, range(_CHUNK, len(heavy), _CHUNK)):
                    if len(some):
                        places = begin[some, None] + np.arange(-STEP, PASSAGE + STEP)
                        own = (places >= bounds[doc[some], None]) & (places < end[some, None])
                        around = np.where(own, terms[np.where(own, places, 0)], -1).astype(np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [batch["doc_id"].take(pa.array(row + doc[some])), pa.array(at[some]), _binary(around)],
                            names=["doc_id", "at", "terms"])
                row += len(counts)

    return docs.select("doc_id", "text").mapInArrow(likely, "doc_id long, at long, terms binary")


def _shares(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each place in rows of ``terms`` (-1 for none), scaled so that a row has length 1."""
    weight = np.where(terms >= 0, weights[terms], 0)
    return (weight / np.maximum(np.sqrt((weight ** 2).sum(axis=1, keepdims=True)), 1e-9)).astype(np.float32)


def _dense(terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places that rows of ``terms`` hold, and the rows as TF-IDF vectors of length 1 over these places."""
    held = np.flatnonzero(np.bincount(terms.ravel() + 1, minlength=len(weights) + 1)[1:])
    column = np.full(len(weights) + 1, len(held))  # the last one takes in the words that aren't the benchmark's
    column[held] = np.arange(len(held))
    rows = np.zeros((len(terms), len(held) + 1), np.float32)
    np.add.at(rows.reshape(-1), (column[terms] + np.arange(len(terms))[:, None] * rows.shape[1]).ravel(),
              _shares(terms, weights).ravel())
    return held, rows[:, :-1]


def _projected(terms: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Rows of ``terms`` (places, -1 for none) as TF-IDF vectors of length 1, multiplied by ``basis``."""
    return (_shares(terms, weights)[:, None, :] @ basis[terms])[:, 0]


def _middles(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, len(batch), 256):
        part = batch.slice(at, 256)
        terms = part["terms"].cast(pa.binary())
        _, offsets, data = terms.buffers()
        start = int(np.frombuffer(offsets, np.int32)[terms.offset])
        yield part, np.frombuffer(data, np.int32, len(part) * _AROUND, start).reshape(-1, _AROUND)


def _padded(passages: list[np.ndarray]) -> np.ndarray:
    return np.array([np.pad(p, (0, PASSAGE - len(p)), constant_values=-1) for p in passages], np.int32)


@functools.lru_cache(maxsize=1)
def _random_basis(n_words: int, size: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(3)).standard_normal((n_words, size), dtype=np.float32)


def _sketch(terms: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of A'AG that aren't zero, and their places, for the TF-IDF rows A of ``terms`` and a random matrix G."""
    held, rows = _dense(terms, weights)
    return held, rows.T @ (rows @ _random_basis(len(weights), size)[held])


def _add_sketches(total: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
    for at in range(0, len(terms), _TOGETHER):
        held, part = _sketch(terms[at:at + _TOGETHER], weights, total.shape[1])
        total[held] += part


def latent_space(passages: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of the passages' and items' TF-IDF rows, one row per word.

    Each task multiplies its rows with a random matrix and back; the sums of these products, of the size of the
    benchmark's words, give the decomposition (Nystroem's method for A'A).
    """
    size = min(DIMENSIONS, len(weights))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights), size), np.float32)
        for batch in batches:
            for _, terms in _middles(batch):
                _add_sketches(total, terms[:, STEP:STEP + PASSAGE], weights)
        yield from _chunks(total)

    product = np.zeros((len(weights), size))
    _add_sketches(product, _padded(items.passages), weights)
    for chunk, total in _merged(passages.mapInArrow(sketched, "chunk int, total binary"), np.add, np.float32):
        product[chunk:chunk + _CHUNK] += total.reshape(-1, size)
    core = _random_basis(len(weights), size).T.astype(np.float64) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    sound = values > values[-1] * 1e-6
    left, _, _ = np.linalg.svd(product @ (vectors[:, sound] / np.sqrt(values[sound])), full_matrices=False)
    return left.astype(np.float32)


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit of a number for each word of ``a``."""
    masks: dict[int, int] = {}
    for k, word in enumerate(a):
        masks[word] = masks.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        hit = free & masks.get(word, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


def _sharing(terms: np.ndarray, queries: np.ndarray, near: np.ndarray, n_words: int) -> Iterator[tuple[int, int]]:
    """The pairs of ``near`` in which the text holds enough of the item's words, in whatever order."""
    present = np.zeros((len(terms), n_words + 1), np.uint8)
    present[np.arange(len(terms))[:, None], terms] = 1
    present[:, -1] = 0  # other words
    sizes = (queries >= 0).sum(axis=1)
    words = np.ascontiguousarray(np.where(queries >= 0, queries, n_words).T.astype(np.int64))
    rows, items = np.divmod(np.flatnonzero(near), near.shape[1])
    for at in range(0, len(rows), 1 << 12):
        row, item = rows[at:at + (1 << 12)], items[at:at + (1 << 12)]
        shared = present.reshape(-1).take(words.take(item, axis=1) + row * (n_words + 1)).sum(axis=0, dtype=np.uint8)
        enough = shared / sizes[item] >= min(MIN_COMMON, MIN_COMMON_WITH_ANSWER)
        yield from zip(row[enough].tolist(), item[enough].tolist())


def _search(passages: DataFrame, items: Items, weights: np.ndarray, space: np.ndarray) -> DataFrame:
    """``(doc_id, item_id, at, common, answered)`` for every passage that restates an item."""
    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    padded = _padded(items.passages)
    targets = unit(_projected(padded, weights, space))
    queries = [p.tolist() for p in items.passages]
    answers = [a.tolist() for a in items.answers]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, terms in _middles(batch):
                near = unit(_projected(terms[:, STEP:STEP + PASSAGE], weights, space)) @ targets.T >= MIN_COSINE
                rows = []
                for row, item in _sharing(terms, padded, near, len(weights)):
                    text = terms[row].tolist()
                    share = common_words(queries[item], text) / len(queries[item])
                    answered = common_words(answers[item], text) == len(answers[item])
                    if share >= (MIN_COMMON_WITH_ANSWER if answered else MIN_COMMON):
                        rows.append((part["doc_id"][row].as_py(), items.item_ids[item], part["at"][row].as_py(), share, answered))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     names=["doc_id", "item_id", "at", "common", "answered"])

    return passages.mapInArrow(found, "doc_id long, item_id long, at long, common double, answered boolean")


def _exact_search(docs: DataFrame, short: list[tuple[int, np.ndarray, np.ndarray]]) -> DataFrame:
    """Rows as of ``_search`` for the first place in each document where a short item stands word for word."""
    known: dict[int, dict[int, list[tuple[int, list[int]]]]] = {}
    for item_id, words, answer in short:
        key = int(window_hashes(words, len(words))[0])
        known.setdefault(len(words), {}).setdefault(key, []).append((item_id, answer.tolist()))
    keys = {n: np.array(list(items), np.uint64) for n, items in known.items()}

    def places(hashes: np.ndarray) -> dict[int, int]:
        first: dict[int, int] = {}
        for n, items in known.items():
            runs = window_hashes(hashes, n)
            for at in np.flatnonzero(np.isin(runs, keys[n])).tolist():
                for item_id, answer in items[int(runs[at])]:
                    reach = PASSAGE + len(answer)
                    if item_id not in first and common_words(answer, [
                            *hashes[max(0, at - reach):at].tolist(), *hashes[at + n:at + n + reach].tolist()]) == len(answer):
                        first[item_id] = at
        return first

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, item_id, at, 1.0, True) for doc_id, hashes in zip(batch["doc_id"].to_pylist(), _word_ids(batch["text"]))
                    for item_id, at in places(hashes).items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["doc_id", "item_id", "at", "common", "answered"])

    return docs.select("doc_id", "text").mapInArrow(found, "doc_id long, item_id long, at long, common double, answered boolean")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, at, common, answered)``: each document with each benchmark item it restates.

    ``docs(doc_id, text)``, ``benchmark(item_id, text[, answer])``. ``at`` is the word where the best passage begins,
    ``common`` the share of the item's passage found there. Null and empty texts hold no leak and null items are none;
    an empty benchmark gives an empty table. Repeated items are found under each of their ids; rows that repeat a
    ``doc_id`` share their results.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.where("text is not null").select("item_id", "text", answer.alias("answer")).toLocalIterator()
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, at long, common double, answered boolean")
    more = True
    while more:
        block = [tuple(r) for _, r in zip(range(BLOCK_ITEMS), rows)]
        more = len(block) == BLOCK_ITEMS
        items = benchmark_items(block)
        if items.short:
            found = found.union(_exact_search(docs, items.short))
        if items.passages:
            weights = _word_weights(docs, items.words)
            passages = staged(_likely_passages(docs, items, weights), "passages")
            found = found.union(_search(passages, items, weights, latent_space(passages, items, weights)))
    best = F.max(F.struct("common", "answered", (-F.col("at")).alias("at")))
    return (found.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.at")).alias("at"), "best.common", "best.answered"))
