"""Raw source files: decoding, language detection and a per-repository census.

Files are read as bytes (Parquet ``binary`` or the ``binaryFile`` source) and decoded the
way a text-mode reader does: invalid UTF-8 gives no text row, CRLF and lone CR become LF,
and a byte-order mark is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fimforge.functions.text import extension, line_count, normalise_newlines

# Extension to language, matched case-sensitively. Extensions not listed have no language.
EXTENSION_LANGUAGES = {
    "js": "javascript", "jsx": "javascriptreact", "ts": "typescript", "tsx": "typescriptreact",
    "java": "java", "py": "python", "rs": "rust", "go": "go", "rb": "ruby", "md": "markdown",
    "yml": "yaml",
}
# Languages the span and comment jobs support, with the grammar each one uses.
SUPPORTED_GRAMMARS = {
    "javascript": "javascript", "javascriptreact": "javascript", "typescript": "typescript",
    "typescriptreact": "tsx", "java": "java", "python": "python", "rust": "rust", "go": "go",
    "ruby": "ruby",
}
JS_GRAMMARS = ("javascript", "typescript", "tsx")


def _lit_map(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def language_of(path: Column, languages: dict[str, str] | None = None) -> Column:
    return F.try_element_at(_lit_map(languages or EXTENSION_LANGUAGES), extension(path))


def grammar_of(language: Column) -> Column:
    return F.try_element_at(_lit_map(SUPPORTED_GRAMMARS), language)


def file_language(files: DataFrame, languages: dict[str, str] | None = None) -> DataFrame:
    lang = language_of(F.col("path"), languages)
    return files.select(
        "file_id", "path", extension(F.col("path")).alias("ext"), lang.alias("language"),
        F.coalesce(grammar_of(lang).isNotNull(), F.lit(False)).alias("supported"),
        grammar_of(lang).alias("grammar"))


def decoded_text(content: Column) -> Column:
    """UTF-8 text of the bytes, or null when they are not valid UTF-8."""
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), normalise_newlines(raw))


def split_decodable(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded files with ``text`` and ``n_lines``, undecodable files with file_id and path)."""
    withtext = files.withColumn("text", decoded_text(F.col("content")))
    ok = withtext.filter(F.col("text").isNotNull()).select(
        "file_id", "repo_id", "path", "text", line_count(F.col("text")).cast("int").alias("n_lines"))
    bad = withtext.filter(F.col("text").isNull()).select("file_id", "path")
    return ok, bad


def load_source_files(files: DataFrame) -> DataFrame:
    return split_decodable(files)[0]


def read_source_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Scan a folder tree of source files into (file_id, repo_id, path, content).

    ``file_id`` is a hash of the path and ``repo_id`` is null; callers that know the
    repository add it.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    return df.select(F.xxhash64("path").alias("file_id"), F.lit(None).cast("bigint").alias("repo_id"),
                     F.col("path"), F.col("content"))


def language_census_by_repo(files: DataFrame) -> DataFrame:
    lang = F.coalesce(language_of(F.col("path")), F.lit("unknown"))
    return files.select("repo_id", lang.alias("language"), "content").groupBy("repo_id", "language").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.octet_length("content")).cast("bigint").alias("n_bytes"),
        F.count(F.when(~F.is_valid_utf8(F.col("content").cast("string")), 1)).alias("n_undecodable"),
        F.count_distinct(F.sha2(F.col("content"), 256)).alias("n_distinct_contents"))
