"""Jobs that apply the operators to the whole tables of a folder.

Jobs that need a tokenizer read its definition from the folder that the environment variable
``TOKENIZER_DIR`` names, unless they are given a path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimforge.llm import (chat_templates, compression_bands, conversation_repair, embedding_links, language_codes,
                          latent_leaks, licence_rules, line_runs, near_duplicates, prefix_trie, token_shards, url_blocks,
                          word_table)
from fimforge.llm.staging import staged
from fimforge.session import work_path
from fimforge.sources.tables import table_path

END_ID = 2
TOKEN_BITS = 16


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer; it travels to the tasks, which don't need the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def blocked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page by its URL, or by its aliases if no rule names it."""
    pages = table(spark, data_dir, "pages")
    return url_blocks.judge_pages(pages, url_blocks.page_links(pages))


def searchable_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as searchable shards; return what the shards hold for each document."""
    docs = table(spark, data_dir, "documents")
    path = work_path(spark, "token-shards")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    encoded = word_table.encode_texts(docs, tokenizer_definition("word_bpe_49k.json"), True, TOKEN_BITS)
    token_shards.write_shards(encoded, path, TOKEN_BITS, END_ID, token_shards.part_bounds(docs, parts), id_bits=TOKEN_BITS)
    return token_shards.read_shards(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from four fifths of the documents and predict the language of all."""
    docs = table(spark, data_dir, "documents")
    held_out = language_codes.held_out(F.col("doc_id"))
    model = language_codes.fit_language_model(docs.where(~held_out))
    return language_codes.predict_languages(docs, model).withColumn("held_out", held_out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its repeats and by how well it compresses."""
    return compression_bands.quality_verdicts(table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    definition = tokenizer_definition("byte_bpe_50k.json")
    encoded = word_table.encode_texts(table(spark, data_dir, "documents"), definition, True)
    return word_table.decode_texts(encoded, definition).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats or paraphrases a benchmark item, with the item."""
    return latent_leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of long runs of lines."""
    return line_runs.without_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state."""
    return licence_rules.scan_licences(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def conversation_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, write them, and return digests of what the written texts hold."""
    return chat_templates.conversation_digests(staged(chat_templates.format_conversations(turns), "conversations"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the group of near duplicates of every embedding."""
    return embedding_links.embedding_groups(table(spark, data_dir, "embeddings"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair conversations; return each one's faults, its cheapest repair and a digest of the repaired turns."""
    plans = staged(conversation_repair.plan_repairs(turns, conversations), "repair-plans")
    digests = conversation_repair.repair_digests(conversation_repair.repaired_turns(turns, plans))
    return (plans.join(digests, "conv_id", "left")
            .withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(b""), 256))).drop("sha256"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What conversations share at every node of their prefix trie."""
    return prefix_trie.prefix_trie(turns, conversations)
