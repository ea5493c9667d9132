"""Idempotent upserts of micro-batches into a bucketed Parquet table.

The table is partitioned by ``bucket = pmod(xxhash64(key), n_buckets)``. Merging a batch
reads only the buckets the batch touches (the join on the partition column lets dynamic
partition pruning skip the rest), reduces old and new rows per key with a caller-supplied
rule, checkpoints the merged rows to the shared checkpoint folder, and overwrites exactly
those buckets (dynamic partition overwrite). Merging the same batch twice, or batches in
any order, gives the same table whenever the rule is an order-independent "best row" rule.
No watermark is needed, so arbitrarily late rows are still merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimforge.session import checkpoint_root
from fimforge.sources.predictions import path_exists

DEFAULT_BUCKETS = 16


def bucket_of(key: list[str], n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(n_buckets)).cast("int")


def upsert(spark: SparkSession, batch: DataFrame, table: str, key: list[str],
           reduce_rows: Callable[[DataFrame], DataFrame], n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``batch`` (already in the table's column layout, without ``bucket``) into ``table``."""
    incoming = batch.withColumn("bucket", bucket_of(key, n_buckets))
    if path_exists(spark, table):
        touched = incoming.select("bucket").distinct()
        current = spark.read.schema(incoming.schema).parquet(table).join(F.broadcast(touched), "bucket", "left_semi")
        rows = current.unionByName(incoming.select(*current.columns))
    else:
        rows = incoming
    merged = reduce_rows(rows)
    if "bucket" not in merged.columns:
        merged = merged.withColumn("bucket", bucket_of(key, n_buckets))
    checkpoint_root(spark)
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table))


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of ``table``: none if no batch has brought any yet, which leaves no file to take the columns from."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, bucket int").parquet(table).drop("bucket")
