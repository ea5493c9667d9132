"""Jobs over the raw source-file corpus and the autocomplete request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fimforge.operators import autocomplete as A
from fimforge.operators import source_files as SF
from fimforge.session import work_path
from fimforge.sources.tables import read_table


def load_source_files(spark: SparkSession, data_dir: str, undecodable_path: str | None = None) -> DataFrame:
    """Decoded files; files that are not valid UTF-8 are listed in a side output."""
    ok, bad = SF.split_decodable(read_table(spark, data_dir, "source_files"))
    bad.write.mode("overwrite").parquet(undecodable_path or work_path(spark, "undecodable_files"))
    return ok


def file_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return SF.file_language(read_table(spark, data_dir, "source_files"))


FILE_LANGUAGE_SQL = """
WITH f AS (
  SELECT file_id, path, split_part(path, '.', -1) AS ext FROM source_files),
l AS (
  SELECT *, CASE ext WHEN 'js' THEN 'javascript' WHEN 'jsx' THEN 'javascriptreact' WHEN 'ts' THEN 'typescript'
    WHEN 'tsx' THEN 'typescriptreact' WHEN 'java' THEN 'java' WHEN 'py' THEN 'python' WHEN 'rs' THEN 'rust'
    WHEN 'go' THEN 'go' WHEN 'rb' THEN 'ruby' WHEN 'md' THEN 'markdown' WHEN 'yml' THEN 'yaml' END AS language
  FROM f)
SELECT file_id, path, ext, language,
  coalesce(language IN ('javascript','javascriptreact','typescript','typescriptreact','java','python','rust',
                        'go','ruby'), false) AS supported,
  CASE WHEN language = 'typescriptreact' THEN 'tsx' WHEN language = 'javascriptreact' THEN 'javascript'
       WHEN language IN ('javascript','typescript','java','python','rust','go','ruby') THEN language END AS grammar
FROM l
"""


def language_census_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return SF.language_census_by_repo(read_table(spark, data_dir, "source_files"))


def batch_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.batch_autocomplete(read_table(spark, data_dir, "autocomplete_log"))


def autocomplete_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.autocomplete_stop_report(batch_autocomplete(spark, data_dir))


def strip_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment-free text of every decodable file with a supported grammar."""
    from pyspark.sql import functions as F

    from fimforge.operators.comments import strip_comments as strip

    decoded = SF.load_source_files(read_table(spark, data_dir, "source_files"))
    lang = SF.language_of(F.col("path"))
    return strip(decoded, SF.grammar_of(lang), lang)
