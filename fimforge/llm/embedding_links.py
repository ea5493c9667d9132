"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

1. Equal vectors become one vector with a number of copies.
2. Every vector is projected on many random directions. It is entered only at the outer ends where it lies farthest
   out: close vectors lie far out in the same directions, while few others do.
3. Each end is a list sorted by projected value. A vector's window in it, centred on the vector, reaches as far as
   the values of two vectors at the similarity limit differ. Two vectors collide if each is in the other's window.
4. Pairs with enough collisions are verified by their cosine. How many are enough is calibrated: made-up partners at
   exactly the similarity limit must pass in 99 of 100 cases.

A pair is counted at the first end where it collides, so links are summed inside the tasks and no pair leaves them.
Long lists are cut into blocks, and every pair of blocks is a task's unit of work. The work on a list grows with the
square of its length; the number of directions therefore grows with the number of vectors, up to a limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimforge.llm.components import connected_components
from fimforge.llm.staging import staged

MIN_COSINE = 0.9
ENDS = 10
MIN_DIRECTIONS, MAX_DIRECTIONS = 64, 16384
VECTORS_PER_DIRECTION = 48
BLOCK_VECTORS = 1024
PAIRS = 16384
RECALL = 0.99
# A pair at the limit differs by a normal deviate of this spread on each direction; three spreads hold 99.7 %.
WINDOW = 3 * (2 - 2 * MIN_COSINE) ** 0.5
SEED = 17

ENTRY = pa.schema([("end", pa.int64()), ("vec_id", pa.int64()), ("copies", pa.int64()), ("vector", pa.binary()),
                   ("ends", pa.binary())])
ENTRY_SCHEMA = "end long, vec_id long, copies long, vector binary, ends binary"
LINK = pa.schema([("vec_id", pa.int64()), ("n_links", pa.int64()), ("hub", pa.int64())])
LINK_SCHEMA = "vec_id long, n_links long, hub long"
PLACE = np.dtype([("end", "<i4"), ("value", "<f4")])


def directions(size: int, count: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(SEED)).standard_normal((size, count), dtype=np.float32)


def outer_ends(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """For each unit vector its farthest ends, in order of their number, with the projected values."""
    values = units.astype(np.float32) @ axes
    kept = min(ENDS, values.shape[1])
    chosen = np.sort(np.argpartition(-np.abs(values), kept - 1, axis=1)[:, :kept], axis=1)
    places = np.zeros(chosen.shape, PLACE)
    places["value"] = np.take_along_axis(values, chosen, 1)
    places["end"] = 2 * chosen + (places["value"] < 0)
    return places


def collisions(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of collisions and first common end of each vector of ``a`` with its partner in ``b``."""
    met = ((a["end"][:, :, None] == b["end"][:, None, :])
           & (np.abs(a["value"][:, :, None] - b["value"][:, None, :]) <= WINDOW)).any(axis=2)
    return met.sum(axis=1), a["end"][np.arange(len(a)), met.argmax(axis=1)]


def enough_collisions(size: int, axes: np.ndarray) -> int:
    """The greatest number of collisions that pairs at the similarity limit reach often enough."""
    rng = np.random.Generator(np.random.PCG64(SEED + 1))
    pairs = rng.standard_normal((2, 2000, size))
    a = pairs[0] / np.linalg.norm(pairs[0], axis=1, keepdims=True)
    b = pairs[1] - (pairs[1] * a).sum(axis=1, keepdims=True) * a
    b = MIN_COSINE * a + (1 - MIN_COSINE ** 2) ** 0.5 * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    count, _ = collisions(outer_ends(a, axes), outer_ends(b, axes))
    return max(1, int(np.quantile(count, 1 - RECALL, method="lower")))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _entries(size: int, count: int):
    def entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = directions(size, count)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                vectors = part["embedding"].flatten().to_numpy().reshape(-1, size)
                places = outer_ends(_units(vectors), axes)
                times = places.shape[1]
                rows = np.repeat(np.arange(len(part)), times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places["end"].ravel().astype(np.int64)), part["vec_id"].take(pa.array(rows)),
                     part["copies"].take(pa.array(rows)), pa.array([v.tobytes() for v in vectors]).take(pa.array(rows)),
                     pa.array([p.tobytes() for p in places]).take(pa.array(rows))], schema=ENTRY)
    return entered


def _roots(links: np.ndarray) -> np.ndarray:
    """The smallest index that each index reaches in a symmetric table of links."""
    roots = np.arange(len(links))
    while True:
        least = np.minimum(roots, np.where(links, roots[None, :], len(links)).min(axis=1))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def _cell_links(cell: list[pa.RecordBatch], size: int, dtype: str, enough: int) -> pa.RecordBatch:
    """Links between the vectors of one block of a list, or between two blocks of it."""
    rows = pa.Table.from_batches(cell).combine_chunks()
    rows = rows.take(np.argsort(rows["vec_id"].to_numpy()))
    end, ids, copies = rows["end"][0].as_py(), rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    side = rows["side"].to_numpy()
    units = _units(np.frombuffer(b"".join(rows["vector"].to_pylist()), dtype).reshape(-1, size))
    places = np.frombuffer(b"".join(rows["ends"].to_pylist()), PLACE).reshape(len(ids), -1)
    linked = np.zeros((len(ids), len(ids)), bool)
    two_blocks = side.min() != side.max()
    ends, column, members = np.unique(places["end"], return_inverse=True, return_counts=True)
    entered = np.zeros((len(ids), len(ends)), np.float32)
    entered[np.arange(len(ids))[:, None], column.reshape(places.shape)] = 1
    entered = entered[:, members > 1]
    for at in range(0, len(ids), 256):
        # most pairs have too few common ends, whatever their windows
        x, y = np.nonzero(entered[at:at + 256] @ entered.T >= enough)
        keep = (x + at < y) & ((side[x + at] != side[y]) | (not two_blocks))
        for k in range(0, len(x), PAIRS):
            a, b = (c[k:k + PAIRS][keep[k:k + PAIRS]] for c in (x + at, y))
            count, first = collisions(places[a], places[b])
            owned = (count >= enough) & (first == end)
            a, b = a[owned], b[owned]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= MIN_COSINE
            linked[a[near], b[near]] = linked[b[near], a[near]] = True
    found = linked.any(axis=1)
    return pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (ids, linked @ copies, ids[_roots(linked)])],
                                      schema=LINK)


def _linked(size: int, dtype: str, enough: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("end", "low", "high")], axis=1)
            cuts = [0, *(np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1), len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a:
                    if cell and tuple(keys[a]) != key:
                        yield _cell_links(cell, size, dtype, enough)
                        cell = []
                    key = tuple(keys[a])
                    cell.append(batch.slice(a, b - a))
        if cell:
            yield _cell_links(cell, size, dtype, enough)
    return linked


def _is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links_of_size(vectors: DataFrame, size: int, rows: int) -> DataFrame:
    """``(vec_id, n_links, hub)``, partial counts of the links between distinct vectors of one length."""
    count = int(min(MAX_DIRECTIONS, max(MIN_DIRECTIONS, 2 ** np.ceil(np.log2(rows / VECTORS_PER_DIRECTION)))))
    dtype = "<f8" if "double" in vectors.schema["embedding"].dataType.simpleString() else "<f4"
    entries = staged(vectors.mapInArrow(_entries(size, count), ENTRY_SCHEMA), "projection-ends")
    # at most two ends for each direction, whatever the number of vectors
    lengths = entries.groupBy("end").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks")).where(
        F.count(F.lit(1)) > 1)
    block = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    cells = (entries.join(F.broadcast(lengths), "end").withColumn("side", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("end", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side",
                     "vec_id", "copies", "vector", "ends"))
    enough = enough_collisions(size, directions(size, count))
    return (cells.repartition("end", "low", "high").sortWithinPartitions("end", "low", "high")
            .mapInArrow(_linked(size, dtype, enough), LINK_SCHEMA))


def embedding_groups(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings(vec_id, embedding)``.

    Vectors are linked if their cosine is at least 0.9. ``n_links`` counts the others that a vector is linked with,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that one vector. Vectors that are
    null, zero or hold null or non-finite components are linked with nothing, nor are vectors of different lengths.
    Rows that repeat a ``vec_id`` are vectors of their own with one id. Other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        _is_usable(F.col("embedding"))).withColumn("size", F.size("embedding")).withColumn(
        "same", F.sha2(F.array_join("embedding", ",").cast("binary"), 256))
    classes = staged(rows.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"),
                                              F.first("embedding").alias("embedding"), F.first("size").alias("size")),
                     "distinct-vectors")
    sizes = classes.groupBy("size").count().collect()  # one row for each vector length
    links = classes.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("hub"))
    for size, count in sizes:
        links = links.unionByName(_links_of_size(classes.where(F.col("size") == size), size, count))
    links = staged(links, "vector-links")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("hub").alias("b")).distinct())
    found = (classes.select("same", "vec_id", "copies")
             .join(links.groupBy("vec_id").agg(F.sum("n_links").alias("n")), "vec_id")
             .join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
             .select("same", (F.col("n") + F.col("copies") - 1).alias("n_links"), "component"))
    members = rows.select("vec_id", "same").join(found, "same").select("vec_id", "n_links", "component")
    rest = embeddings.where(~_is_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").cast("long").alias("component"))
    return members.unionByName(rest).select("vec_id", "n_links", F.col("component").alias("component_id"),
                                            (F.col("vec_id") == F.col("component")).alias("kept"))
