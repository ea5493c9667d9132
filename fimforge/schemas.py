"""Declared schemas of every table the jobs read or write.

Readers always pass these, so a missing or retyped column fails at scan time instead of
surfacing as wrong results downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, FloatType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CONTEXT_ITEM = _s(("filename", StringType()), ("retrieved_chunk", StringType()))

REPOS = _s(("repo_id", LongType()), ("repo_url", StringType()), ("commit", StringType()),
           ("crawled_at", TimestampType()))

TEST_LINKS = _s(
    ("repo_id", LongType()), ("valid", BooleanType()),
    ("import_filepath", StringType()), ("import_name", StringType()),
    ("test_filepath", StringType()), ("test_name", StringType()),
    ("identifier_content", StringType()), ("identifier_header_content", StringType()),
    ("identifier_body_content", StringType()),
    ("file_prefix_to_identifier", StringType()), ("file_suffix_to_identifier", StringType()),
)

SOURCE_FILES = _s(("file_id", LongType()), ("repo_id", LongType()), ("path", StringType()),
                  ("content", BinaryType()))

FIM_EXAMPLES = _s(
    ("example_id", LongType()), ("repo_url", StringType()), ("commit", StringType()),
    ("import_filepath", StringType()), ("import_name", StringType()),
    ("prefix", StringType()), ("middle", StringType()), ("suffix", StringType()),
    ("strategy", StringType()), ("context", ArrayType(CONTEXT_ITEM)),
)

RUNS = _s(("run_id", LongType()), ("lang", StringType()), ("model", StringType()),
          ("template", StringType()), ("temperature", DoubleType()), ("max_tokens", IntegerType()),
          ("top_p", DoubleType()))

COMPLETIONS = _s(("run_id", LongType()), ("example_id", LongType()), ("stored_at", TimestampType()),
                 ("payload", StringType()))

AUTOCOMPLETE_LOG = _s(("request_id", LongType()), ("requested_at", TimestampType()),
                      ("session_id", LongType()), ("model", StringType()), ("prompt", StringType()),
                      ("raw_completion", StringType()))

LABELLED_TEXTS = _s(("text_id", LongType()), ("split", StringType()), ("text", StringType()),
                    ("label", IntegerType()))

LABEL_NAMES = _s(("class_id", IntegerType()), ("name", StringType()))

TRAIN_STEPS = _s(("job_id", LongType()), ("epoch", IntegerType()), ("split", StringType()),
                 ("step", IntegerType()), ("loss", DoubleType()), ("logged_at", TimestampType()))

SPLIT_EXAMPLES = _s(
    ("example_id", LongType()), ("split", StringType()), ("repo_url", StringType()), ("commit", StringType()),
    ("import_filepath", StringType()), ("import_name", StringType()), ("prefix", StringType()), ("middle", StringType()),
    ("suffix", StringType()), ("strategy", StringType()))

EVAL_OUTPUTS = _s(("output_id", LongType()), ("job_id", LongType()), ("epoch", IntegerType()), ("text_id", LongType()),
                  ("scores", ArrayType(ArrayType(FloatType()))))

TOKEN_VOCABULARY = _s(("token_index", LongType()), ("token", StringType()), ("special", BooleanType()))

WORKSPACE_FILES = _s(("file_id", LongType()), ("repo_id", LongType()), ("revision", IntegerType()), ("path", StringType()),
                     ("content", BinaryType()))

WORKSPACE_HOLES = _s(("example_id", LongType()), ("repo_id", LongType()), ("import_filepath", StringType()),
                     ("prefix", StringType()), ("middle", StringType()), ("suffix", StringType()))

TABLES: dict[str, StructType] = {
    "split_examples": SPLIT_EXAMPLES,
    "repos": REPOS,
    "test_links": TEST_LINKS,
    "source_files": SOURCE_FILES,
    "project_files": SOURCE_FILES,
    "workspace_files": WORKSPACE_FILES,
    "workspace_holes": WORKSPACE_HOLES,
    "eval_outputs": EVAL_OUTPUTS,
    "token_vocabulary": TOKEN_VOCABULARY,
    "fim_examples": FIM_EXAMPLES,
    "runs": RUNS,
    "completions": COMPLETIONS,
    "autocomplete_log": AUTOCOMPLETE_LOG,
    "labelled_texts": LABELLED_TEXTS,
    "label_names": LABEL_NAMES,
    "train_steps": TRAIN_STEPS,
}

SPAN = _s(("node_type", StringType()), ("text", StringType()), ("start_byte", IntegerType()),
          ("end_byte", IntegerType()), ("start_row", IntegerType()), ("start_col", IntegerType()),
          ("end_row", IntegerType()), ("end_col", IntegerType()))

TEST_REF = _s(("test_filepath", StringType()), ("test_name", StringType()))

PREDICTION_STORE = _s(("run_id", LongType()), ("example_id", LongType()),
                      ("predicted_code", StringType()), ("stored_at", TimestampType()))

RESULTS_EXPORT = _s(
    ("run_id", LongType()), ("example_id", LongType()), ("model", StringType()),
    ("import_filepath", StringType()), ("strategy", StringType()), ("ground_truth", StringType()),
    ("llm_prompt", StringType()), ("llm_predicted_code", StringType()),
    ("is_first_line_prefix", BooleanType()),
)

INT_ARRAY = ArrayType(IntegerType())
