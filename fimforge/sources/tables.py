"""Scans of the job inputs, always with a declared schema.

Every table is one Parquet dataset named after it inside a table folder. The mapping file
can also come as a CSV export, whose cells hold multi-line code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fimforge import schemas

# Column names of the mapping CSV export, which uses spaces and dashes.
MAPPING_CSV_COLUMNS = {
    "import filepath": "import_filepath",
    "import name": "import_name",
    "test filepath": "test_filepath",
    "test name": "test_name",
    "identifier-content": "identifier_content",
    "identifier-header-content": "identifier_header_content",
    "identifier-body-content": "identifier_body_content",
    "file-prefix-to-identifier": "file_prefix_to_identifier",
    "file-suffix-to-identifier": "file_suffix_to_identifier",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_mapping(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the identifier-to-test mapping (Parquet, or the CSV export with its own headers)."""
    if fmt == "parquet":
        return spark.read.schema(schemas.TEST_LINKS).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unknown mapping format {fmt!r}")
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST").csv(path))
    for old, new in MAPPING_CSV_COLUMNS.items():
        if old in raw.columns:
            raw = raw.withColumnRenamed(old, new)
    return raw.select([raw[f.name].cast(f.dataType).alias(f.name) for f in schemas.TEST_LINKS.fields])
