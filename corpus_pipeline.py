"""The corpus pipeline: from raw documents to token ids, one stage after the other.

Every stage takes the session, the documents that the stage before kept, and the table folder. Its result
is written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimforge.llm import compression_bands, latent_leaks, line_runs, near_duplicates, word_table
from fimforge.llm.jobs import table, tokenizer_definition
from fimforge.llm.staging import staged


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or incompressible."""
    return compression_bands.kept_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of long runs of lines; documents of which nothing is left go."""
    cut = line_runs.without_repeated_lines(docs)
    changed = F.col("n_removed_lines") > 0
    return (cut.where(~changed | F.col("text").rlike(line_runs.WORD))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = latent_leaks.find_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokenization(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    definition = tokenizer_definition("byte_bpe_50k.json")
    return word_table.decode_texts(word_table.encode_texts(docs, definition, True), definition).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("BPE encoding and decoding", tokenization),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
