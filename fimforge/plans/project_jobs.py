"""Jobs over whole projects: which functions and methods their tests call."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimforge import schemas
from fimforge.operators import project_links as L
from fimforge.operators import repo_context as C
from fimforge.operators import source_files as SF
from fimforge.functions.text import strip_ws
from fimforge.operators.function_changes import function_changes
from fimforge.operators.java_focal import focal_methods
from fimforge.operators.lexed_comments import strip_lexed_comments
from fimforge.plans.java_jobs import is_test_case
from fimforge.session import work_path
from fimforge.sources.tables import read_mapping, read_table


def _project_files(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = SF.load_source_files(read_table(spark, data_dir, "project_files"))
    return decoded.withColumn("grammar", SF.grammar_of(SF.language_of(F.col("path"))))


def build_test_mapping(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Find the functions that each JavaScript or TypeScript test calls, and write them as the identifier-to-test mapping
    from which datasets are built; ``output_dir`` can then be given to the mapping jobs."""
    out = output_dir or work_path(spark, "test-mapping")
    links = L.script_test_links(_project_files(spark, data_dir).where(F.col("grammar").isin(*SF.JS_GRAMMARS)))
    path = os.path.join(out, "test_links.parquet")
    links.write.mode("overwrite").parquet(path)
    return read_mapping(spark, path).select(*L.LINK_COLUMNS)


def java_test_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every Java test method to the production methods that it calls."""
    return L.java_test_links(_project_files(spark, data_dir).where("grammar = 'java'"), is_test_case)


def strip_comments_more_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment-free text of every decodable Swift, MATLAB, C++, C#, PHP and Scala file."""
    return strip_lexed_comments(SF.load_source_files(read_table(spark, data_dir, "project_files")))


def java_focal_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every Java test with the one method that it checks and the class around that method."""
    return focal_methods(_project_files(spark, data_dir).where("grammar = 'java'"), is_test_case)


def function_changes_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which functions of JavaScript and TypeScript projects are new, changed, moved or gone in each revision."""
    files = read_table(spark, data_dir, "workspace_files")
    grammar = SF.grammar_of(SF.language_of(F.col("path")))
    return function_changes(files.select("file_id", "repo_id", "revision", "path", SF.decoded_text(F.col("content")).alias("text"),
                                         grammar.alias("grammar")).where(F.col("grammar").isin(*SF.JS_GRAMMARS)))


def retrieve_repo_context(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Find the code of its repository that is most similar to what stands before each hole.

    Under ``output_dir``, table ``fim_examples`` holds the holes with their context, from which the evaluation jobs build
    prompts; ``repo_context`` holds the result.
    """
    out = output_dir or work_path(spark, "repo-context")
    holes = read_table(spark, data_dir, "workspace_holes")
    files = SF.load_source_files(C.latest_revision(read_table(spark, data_dir, "workspace_files")))
    path = os.path.join(out, "repo_context.parquet")
    C.retrieve_context(holes, files).write.mode("overwrite").parquet(path)
    retrieved = spark.read.parquet(path)
    repos = read_table(spark, data_dir, "repos").select(
        "repo_id", strip_ws(F.col("repo_url")).alias("repo_url"), strip_ws(F.col("commit")).alias("commit"))
    examples = C.with_context(holes, retrieved).join(repos, "repo_id", "left").withColumns(
        {"import_name": F.lit(None).cast("string"), "strategy": F.lit("repository_context")})
    examples.select(*schemas.FIM_EXAMPLES.names).write.mode("overwrite").parquet(os.path.join(out, "fim_examples.parquet"))
    return retrieved
