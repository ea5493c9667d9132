"""Intermediate tables on the shared checkpoint folder.

A staged table cuts the lineage: what was computed once is read back after the loss of an executor
instead of being computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fimforge.session import work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
