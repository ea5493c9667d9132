"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Two texts are near duplicates if their sets of distinct five-word shingles have a Jaccard
similarity of at least 0.75. Words are compared with A-Z lower-cased; a text of one to four words
has its whole word sequence as its only shingle; a text without words (or null) has no shingle and
is linked with nothing.

1. Every text gets its set size, a digest of the whole set and 128 MinHash coordinates. Texts with
   equal sets form a class at once, whatever their number; only one text of each class goes on.
2. Each text is posted under its (coordinate, value) pairs. Pairs held by one text cannot collide
   and drop out. Two texts at the similarity limit agree in 96 of 128 coordinates on average and in
   fewer than 73 in about three of a million pairs, so a text needs 73 colliding coordinates to have a
   partner, and partners always meet in the prefix that is left when each text skips its 72 most
   common ones. Passages that many unlike texts share sit among those skipped.
3. Inside a posting list, texts are compared with one hub instead of with each other, the text with the
   smallest set, which a passage that the others extend is likeliest to be. Those still apart from the
   list's largest component are compared with two more of its members. Those that are left have many
   half-similar texts in their lists. They are compared with the members of other components that share
   one of their rarest shingles, which every near duplicate does and a half-similar text seldom does. So no
   link between components is lost while copies of one text cost a few comparisons each.
4. Whatever agrees in 73 coordinates is confirmed on the full sets of shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimforge.llm.components import connected_components
from fimforge.llm.staging import staged
from fimforge.llm.words import LOWER, mixed, text_batches, window_hashes, word_hashes, word_spans

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COORDINATES = 128
MIN_MATCHES = 73
HUBS = 2
TEXT_BYTES = 1 << 20  # read at once; the word tables made from them take ten times as much
SMALLEST = "struct(n_shingles AS size, doc_id AS hub)"

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, (2, COORDINATES, 1), dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for first, end, data, offsets in text_batches(texts, TEXT_BYTES):
        data = LOWER[data]
        starts, ends = word_spans(data)
        words = word_hashes(data, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        windows = window_hashes(words, SHINGLE_WORDS)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(windows[a:b - SHINGLE_WORDS + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray) -> bytes:
    """The lower 16 bits of all coordinates, then their upper 16 bits."""
    least = np.full(COORDINATES, 2**32 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        values = (shingles[at:at + 2048] * (_FACTORS[0] | np.uint64(1)) + _FACTORS[1]) >> np.uint64(32)
        np.minimum(least, values.min(axis=1), out=least)
    return least.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            signatures.append(_signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(signatures, pa.binary())], names=["doc_id", "n_shingles", "digest", "signature"])


def _posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each coordinate of a signature; an item is the coordinate with its value."""
    places = np.arange(COORDINATES, dtype=np.int64) << 32
    for batch in batches:
        for at in range(0, len(batch), 2048):
            part = batch.slice(at, 2048)
            halves = np.frombuffer(b"".join(part["signature"].to_pylist()), "<u2").reshape(-1, 2, COORDINATES)
            values = halves[:, 0] + (halves[:, 1].astype(np.int64) << 16)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part["doc_id"].to_numpy(zero_copy_only=False), COORDINATES)),
                 pa.array((values + places).ravel())], names=["doc_id", "item"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree in enough coordinates."""
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, COORDINATES)
                    for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= MIN_MATCHES))


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct shingle of a text."""
    for batch in batches:
        for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"])):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(shingles), doc_id, np.int64)), pa.array(shingles.view(np.int64))],
                names=["doc_id", "shingle"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full sets of shingles are similar enough."""
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            keep = []
            for x, y in zip(shingle_sets(part["text_a"]), shingle_sets(part["text_b"])):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= MIN_PERCENT * (len(x) + len(y) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _fitting(a: Column, b: Column) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= MIN_PERCENT * F.greatest(a, b)


def _confirmed(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of class representatives that are near duplicates."""
    def side(column: str, end: str) -> DataFrame:
        return candidates.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}"))

    near = staged(pairs.join(side("sketch", "a"), "a").join(side("sketch", "b"), "b")
                  .mapInArrow(_agreeing, "a long, b long"), "agreeing")
    return staged(near.join(side("text", "a"), "a").join(side("text", "b"), "b")
                  .mapInArrow(_similar, "a long, b long"), "similar")


def _postings(signatures: DataFrame) -> DataFrame:
    """``(item, doc_id, n_shingles)``: each text under the items of its prefix, the rarest first."""
    posted = signatures.select("doc_id", "signature").mapInArrow(_posted, "doc_id long, item long")
    common = posted.groupBy("item").count().where("count > 1")
    items = F.array_sort(F.collect_list(F.struct("count", "item")))
    prefixes = (posted.join(common, "item").groupBy("doc_id").agg(items.alias("items"))  # at most 128 a text
                .where(F.size("items") >= MIN_MATCHES)
                .select("doc_id", F.explode(F.slice("items", F.lit(1), F.size("items") - (MIN_MATCHES - 1))).alias("i")))
    return prefixes.select("i.item", "doc_id").join(signatures.select("doc_id", "n_shingles"), "doc_id")


def _apart(postings: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Postings with their text's component so far, those outside their list's largest component, and hubs in it."""
    named = postings.join(connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = staged(named.withColumn("component", F.coalesce("component", "doc_id")), "postings")
    hubs = named.groupBy("item", "component", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS)).alias("salt")).agg(
        F.count("*").alias("n"), F.min(F.expr(SMALLEST)).alias("hub"))
    largest = (hubs.groupBy("item", "component").agg(F.sum("n").alias("n"))
               .groupBy("item").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
               .where("parts > 1").select("item", F.col("main.component").alias("main")))
    rest = staged(named.join(largest, "item").where("component <> main"), "apart")
    return named, rest, hubs.withColumnRenamed("component", "main").select("item", "main", "hub.*")


def _rarest_shingles(texts: DataFrame) -> DataFrame:
    """``(shingle, doc_id, n_shingles, place)``: the shingles, in order of rarity, that a near duplicate can't all lack.

    Of two sets that are similar enough, each lacks at most a quarter of the other. Shingles that no other text holds
    come first in the order and need no row.
    """
    shingles = texts.select("doc_id", "text").mapInArrow(_shingled, "doc_id long, shingle long")
    common = shingles.groupBy("shingle").count().where("count > 1")
    held = (shingles.join(common, "shingle").groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("held"))  # bounded by the text
            .join(texts.select("doc_id", "n_shingles"), "doc_id")
            .withColumn("alone", F.col("n_shingles") - F.size("held")))
    most = F.expr(f"n_shingles * {100 - MIN_PERCENT} div 100 + 1 - alone").cast("int")
    return (held.where(most > 0).select("doc_id", "n_shingles", "alone", F.posexplode(F.slice("held", F.lit(1), most)).alias("at", "s"))
            .select("s.shingle", "doc_id", "n_shingles", (F.col("alone") + F.col("at") + 1).alias("place")))


def _sharing_rare_shingles(rest: DataFrame, named: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs ``(doc_id, other)`` of a text in ``rest`` and one of another component in the same posting lists."""
    members = (named.join(rest.select("item").distinct(), "item", "left_semi").select("doc_id", "component").distinct())
    posted = staged(_rarest_shingles(candidates.join(members, "doc_id", "left_semi")).join(members, "doc_id"), "rarest")
    others = posted.select("shingle", F.col("doc_id").alias("other"), F.col("component").alias("its"),
                           F.col("n_shingles").alias("size"), F.col("place").alias("its_place"))
    # The first shingle that both hold has at least the needed overlap from its place on, in both sets.
    overlap = F.expr(f"({MIN_PERCENT} * (n_shingles + size) + {99 + MIN_PERCENT}) div {100 + MIN_PERCENT}")
    return (posted.join(rest.select("doc_id").distinct(), "doc_id", "left_semi").join(others, "shingle")
            .where((F.col("component") != F.col("its")) & (F.col("n_shingles") - F.col("place") + 1 >= overlap)
                   & (F.col("size") - F.col("its_place") + 1 >= overlap))
            .select("doc_id", "other"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that near-duplicate links reach, the row's own
    included; ``kept`` marks the rows that carry their component's id. ``doc_id`` should identify a
    row: rows that repeat an id all come out, but if their texts differ only one is compared with
    other texts. Other columns are ignored; an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(docs.mapInArrow(_signed, "doc_id long, n_shingles long, digest binary, signature binary"), "signed")
    classes = (signed.where("digest is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"),
                    F.first("n_shingles").alias("n_shingles")))
    classes = staged(classes, "classes")
    postings = staged(_postings(classes), "postings")

    posted = (classes.select("doc_id", "n_shingles", F.substring("signature", 1, 2 * COORDINATES).alias("sketch"))
              .join(postings.select("doc_id").distinct(), "doc_id", "left_semi"))
    candidates = staged(docs.join(posted, "doc_id").dropDuplicates(["doc_id"]), "candidates")

    def ordered(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    hubs = postings.groupBy("item").agg(F.min(F.expr(SMALLEST)).alias("hub")).select("item", "hub.*")
    fits = _fitting(F.col("n_shingles"), F.col("size"))
    pairs = (postings.join(hubs, "item").where((F.col("hub") != F.col("doc_id")) & fits)
             .select(*ordered("hub", "doc_id")).distinct())
    links = _confirmed(pairs, candidates)
    named, rest, hubs = _apart(postings, links)
    if not rest.isEmpty():
        pairs = rest.join(hubs, ["item", "main"]).where(fits).select(*ordered("hub", "doc_id")).distinct()
        links = links.union(_confirmed(pairs.join(links, ["a", "b"], "left_anti"), candidates))
        named, rest, _ = _apart(postings, links)
        pairs = _sharing_rare_shingles(rest, named, candidates).select(*ordered("other", "doc_id")).distinct()
        links = links.union(_confirmed(pairs, candidates))

    found = connected_components(links)
    members = signed.select("doc_id", "n_shingles", "digest").join(
        classes.select("digest", F.col("doc_id").alias("node")), "digest", "left")
    return (members.join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
