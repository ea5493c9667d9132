"""The FIM dataset as files: Parquet, or a CSV export for tools that need one.

Multi-line code survives the CSV round trip: cells are quoted with '"' escaping, leading and
trailing white space is kept, nulls are written as a sentinel distinct from '', and nested
columns (the test list) travel as JSON text. Parquet stays the default because a multi-line
CSV file cannot be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

NULL_SENTINEL = "\u0000null\u0000"
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "quote": '"', "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_SENTINEL,
}


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
        return
    if fmt != "csv":
        raise ValueError(f"unknown format {fmt!r}")
    flat = df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (ArrayType, StructType))
                       else F.col(f.name) for f in df.schema.fields])
    flat.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_dataset(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a dataset written by ``write_dataset`` back with its declared schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    nested = {f.name for f in schema.fields if isinstance(f.dataType, (ArrayType, StructType))}
    text_schema = StructType([f if f.name not in nested else StructField(f.name, StringType(), True)
                              for f in schema.fields])
    raw = (spark.read.schema(text_schema).options(**CSV_OPTIONS).option("emptyValue", "")
           .option("mode", "FAILFAST").csv(path))
    return raw.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name) if f.name in nested
                        else F.col(f.name) for f in schema.fields])
