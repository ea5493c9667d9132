"""Rows of one group at a time, for tasks that read sorted rows as a stream."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_ROWS = 256
BATCH_BYTES = 4 << 20


def grouped_rows(batches: Iterable[pa.RecordBatch], keys: int = 1) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The rows of each group, as tuples; groups differ in their first ``keys`` columns and are never gathered."""
    rows = (row for batch in batches for at in range(0, len(batch), SLICE_ROWS)
            for row in zip(*(column.to_pylist() for column in batch.slice(at, SLICE_ROWS).columns)))
    return groupby(rows, itemgetter(slice(0, keys)))


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held: list[tuple] = []
    weight = 0
    for row in rows:
        held.append(row)
        weight += 64 + sum(len(value) for value in row if isinstance(value, str))
        if weight > BATCH_BYTES:
            yield _batch(held, schema)
            held, weight = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
                                      schema=schema)


def joined_digests(rows: DataFrame, keys: list[str], order: list[str], piece: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``, the hex digest of each group's pieces in order, joined by ``separator``.

    Keys are numbers. A digest needs its group in one task, which reads it as a stream and holds one piece at a time.
    """
    schema = pa.schema([(key, pa.int64()) for key in keys] + [("sha256", pa.string())])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for key, members in grouped_rows(batches, len(keys)):
                digest = hashlib.sha256()
                for count, member in enumerate(members):
                    digest.update(((separator if count else "") + member[-1]).encode())
                yield *key, digest.hexdigest()
        return record_batches(digests(), schema)

    longs = [rows[key].cast("long").alias(key) for key in keys]
    return (rows.select(*longs, *order, piece).repartition(*keys).sortWithinPartitions(*keys, *order)
            .mapInArrow(digested, ", ".join(f"{key} long" for key in keys) + ", sha256 string"))
