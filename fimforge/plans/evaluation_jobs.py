"""Evaluation jobs over the exported example file, the run table and the prediction store."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimforge import schemas
from fimforge.functions.text import short_model_name
from fimforge.operators import bands as B
from fimforge.operators import evaluation as E
from fimforge.session import checkpoint_root, work_path
from fimforge.sources import predictions as S
from fimforge.sources.tables import read_table

PACKED_TOKEN_BUDGET = 2000
# Replies that each request partition gathers at least before they are saved. A quick model's saves grow up to
# MOST_FILES_PER_SAVE times this, while a save takes less than SECONDS_PER_SAVE.
REPLIES_PER_SAVE = 32
MOST_FILES_PER_SAVE = 256
SECONDS_PER_SAVE = 30


def clean_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.load_eval_examples(read_table(spark, data_dir, "fim_examples"))


def load_eval_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_examples(spark, data_dir)


LOAD_EVAL_EXAMPLES_SQL = """
SELECT arg_min(example_id, example_id) AS example_id, repo_url, "commit", import_filepath, import_name, prefix,
       middle AS ground_truth, suffix, strategy, arg_min(context, example_id) AS context
FROM fim_examples
WHERE prefix IS NOT NULL AND middle IS NOT NULL AND suffix IS NOT NULL AND strategy IS NOT NULL AND middle <> ''
GROUP BY repo_url, "commit", import_filepath, import_name, prefix, middle, suffix, strategy
"""


def problem_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.with_problem_ids(clean_examples(spark, data_dir)).select("example_id", "problem_id")


def model_run_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = E.model_run_grid(clean_examples(spark, data_dir).select("example_id"), read_table(spark, data_dir, "runs"))
    return grid.select("run_id", "example_id", "lang", "model", "template", "temperature", "max_tokens", "top_p",
                       "params")


MODEL_RUN_GRID_SQL = f"""
SELECT r.run_id, e.example_id, r.lang, r.model, r.template, r.temperature, r.max_tokens, r.top_p,
       CAST(r.temperature AS VARCHAR) || '-' || CAST(r.max_tokens AS VARCHAR) || '-' ||
       coalesce(CAST(r.top_p AS VARCHAR), 'none') AS params
FROM ({LOAD_EVAL_EXAMPLES_SQL}) e, runs r
"""


def fim_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.fim_prompts(clean_examples(spark, data_dir))


def pack_context_prompts(spark: SparkSession, data_dir: str, tokens: int = PACKED_TOKEN_BUDGET) -> DataFrame:
    return E.fim_prompts(clean_examples(spark, data_dir), tokens)


def two_part_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.two_part_prompts(clean_examples(spark, data_dir))


def read_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.read_prediction_store(read_table(spark, data_dir, "completions"))


def clean_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.clean_completions(read_prediction_store(spark, data_dir), read_table(spark, data_dir, "runs"))


def evaluated(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.evaluate(clean_examples(spark, data_dir), read_table(spark, data_dir, "runs"),
                      read_prediction_store(spark, data_dir))


def seed_store(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Copy the stored completion records into the store, once.

    Spark marks a finished write; after one that was cut short the records are written again, and repeats are reduced on
    read. The copies lie in a folder of their own, which later appends leave alone.
    """
    path = os.path.join(store_dir, "stored")
    if not S.path_exists(spark, os.path.join(path, "_SUCCESS")):
        S.append_records(read_table(spark, data_dir, "completions"), path)


def complete_pending(spark: SparkSession, data_dir: str, store_dir: str, model_fn: Callable, n_parallel: int = 4,
                     replies_per_save: int = REPLIES_PER_SAVE) -> None:
    """Ask the model for every pair without a usable record in the store, and save the replies as they come.

    The requests are written in small files. ``n_parallel`` tasks ask for the first ``n_parallel`` files and commit their
    replies before the next begin. The number of files doubles while that takes less than half of ``SECONDS_PER_SAVE``, so
    saving costs little however many requests there are. A stop at any moment loses the replies since the last save; files
    of an unfinished save are not visible to readers. A failed call leaves its pair pending and stops no other.
    """
    clean, runs = clean_examples(spark, data_dir), read_table(spark, data_dir, "runs")
    pending = E.pending_requests(E.evaluate(clean, runs, E.read_prediction_store(S.read_records(spark, store_dir))))
    todo = pending.join(E.with_problem_ids(clean).select("example_id", "problem_id"), "example_id") \
        .join(runs.select("run_id", "temperature", "max_tokens", "top_p"), "run_id")
    requests = work_path(spark, "completion-requests")
    todo.write.option("maxRecordsPerFile", replies_per_save).parquet(requests)

    files = spark.read.schema(todo.schema).parquet(requests).inputFiles()
    at, many = 0, n_parallel
    while at < len(files):
        began = time.monotonic()
        batch = spark.read.schema(todo.schema).parquet(*files[at:at + many])
        replies = E.complete_pending(batch, model_fn, n_parallel)
        S.append_records(replies.filter(F.col("payload").isNotNull()).drop("error"), os.path.join(store_dir, "replies"))
        at, took = at + many, time.monotonic() - began
        if took < SECONDS_PER_SAVE / 2:
            many = min(2 * many, MOST_FILES_PER_SAVE * n_parallel)
        elif took > SECONDS_PER_SAVE:
            many = max(many // 2, n_parallel)


def run_pending_completions(spark: SparkSession, data_dir: str, model_fn: Callable, output_dir: str | None = None,
                            n_parallel: int = 4, replies_per_save: int = REPLIES_PER_SAVE) -> DataFrame:
    """Complete every pending pair and tell for each pair with a prompt where its completion comes from.

    ``source`` is 'stored' for earlier records, 'asked' for replies of the model, in this run or an earlier one with the
    same ``output_dir``, and 'failed' where the model has not answered.
    """
    store_dir = os.path.join(output_dir or work_path(spark, "completions"), "store")
    seed_store(spark, data_dir, store_dir)
    complete_pending(spark, data_dir, store_dir, model_fn, n_parallel, replies_per_save)
    clean, runs = clean_examples(spark, data_dir), read_table(spark, data_dir, "runs")
    pairs = E.model_run_grid(E.fim_prompts(clean).filter("prompt <> ''").select("example_id"), runs).select(*E.PAIR)
    stored = read_prediction_store(spark, data_dir).select(*E.PAIR, F.col("predicted_code").alias("stored"))
    known = E.read_prediction_store(S.read_records(spark, store_dir)).select(*E.PAIR, "predicted_code")
    source = F.when(F.col("stored").isNotNull(), "stored").when(F.col("predicted_code").isNotNull(), "asked")
    return pairs.join(stored, E.PAIR, "left").join(known, E.PAIR, "left").select(
        *E.PAIR, F.coalesce(source, F.lit("failed")).alias("source"),
        F.coalesce("stored", "predicted_code").alias("completion"))


def run_evaluation(spark: SparkSession, data_dir: str, output_dir: str,
                   model_fn: Callable | None = None, n_parallel: int = 4) -> DataFrame:
    """The whole evaluation job.

    1. Seed the prediction store under ``output_dir/store`` with the stored completion records.
    2. Request completions for pending pairs only (when ``model_fn`` is given) and save the raw replies as they come,
       before any scoring.
    3. Read the store back, clean, score and write the prediction records partitioned by lang, model basename, template
       and params, plus the match-rate report.
    A restart with the same ``output_dir`` finds the stored completions and calls the model for none of them.
    """
    store_dir = os.path.join(output_dir, "store")
    seed_store(spark, data_dir, store_dir)
    if model_fn is not None:
        complete_pending(spark, data_dir, store_dir, model_fn, n_parallel)
    store = E.read_prediction_store(S.read_records(spark, store_dir))
    checkpoint_root(spark)
    result = E.evaluate(clean_examples(spark, data_dir), read_table(spark, data_dir, "runs"), store).checkpoint()
    S.write_prediction_records(E.prediction_records(result), os.path.join(output_dir, "predictions"))
    E.match_rate_report(result).write.mode("overwrite").parquet(os.path.join(output_dir, "match_rate_report"))
    return E.evaluation_result(result)


def evaluate_fim_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_evaluation(spark, data_dir, work_path(spark, "evaluation"))


def pending_completion_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pending_requests(evaluated(spark, data_dir))


def score_prefix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.scored_pairs(evaluated(spark, data_dir))


def prediction_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scored records, appended to a table partitioned by lang, model, template and params."""
    records = E.prediction_records(evaluated(spark, data_dir))
    path = output_dir or work_path(spark, "prediction_records")
    S.write_prediction_records(records, path)
    return S.read_prediction_records(spark, path).select(
        "run_id", "example_id", "repo_url", "commit", "import_filepath", "import_name", "prefix", "ground_truth",
        "suffix", "strategy", "kwargs", "model", "llm_prompt", "llm_predicted_code", "is_first_line_prefix",
        "problem_id")


def match_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.match_rate_report(evaluated(spark, data_dir))


def match_rate_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The match-rate report written with one column per extension, and its rows as a map."""
    path = output_dir or work_path(spark, "match_rate_table")
    checkpoint_root(spark)
    report = match_rate_report(spark, data_dir).checkpoint()
    columns = E.match_rate_columns(report)
    E.match_rate_pivot(report, columns).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("model", F.map_from_arrays(
        F.array(*[F.lit(ext) for ext in columns]).cast("array<string>"),
        F.array(*[F.col(f"`{name}`") for name in columns.values()]).cast("array<double>")).alias("rates"))


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every two runs on the examples that both have answered."""
    return E.compare_runs(evaluated(spark, data_dir), read_table(spark, data_dir, "runs"))


def completion_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.completion_length_profile(evaluated(spark, data_dir))


def duplicate_fim_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples whose text repeats in other snapshots, and whether it lies in both splits."""
    return E.duplicate_examples(read_table(spark, data_dir, "split_examples"))


def match_rate_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.match_rate_by_strategy(evaluated(spark, data_dir))


def evaluation_status_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.evaluation_status_by_run(evaluated(spark, data_dir), read_table(spark, data_dir, "runs"),
                                      read_table(spark, data_dir, "completions"))


def prompt_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.prompt_length_profile(clean_examples(spark, data_dir))


def approx_prompt_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_prompt_length_quantiles(clean_examples(spark, data_dir), read_table(spark, data_dir, "runs"))


def export_results_per_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one results folder per model and read all of them back with a declared schema."""
    records = E.prediction_records(evaluated(spark, data_dir))
    path = output_dir or work_path(spark, "results")
    S.export_results(records.withColumn("model_name", short_model_name(F.col("model"))), path)
    return S.read_results(spark, path)


def upsert_prediction_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the completion records into the store table in two batches (older then newer
    half by stored time), then merge the first batch again; the store is unchanged by it."""
    comps = read_table(spark, data_dir, "completions")
    root = store_path or work_path(spark, "prediction_store")
    cut = comps.agg(F.percentile_approx("stored_at", 0.5)).first()[0]
    early = comps.filter(F.col("stored_at") <= F.lit(cut)) if cut is not None else comps
    late = comps.filter(F.col("stored_at") > F.lit(cut)) if cut is not None else comps.limit(0)
    current = S.empty_store(spark)
    for i, batch in enumerate([late, early, late]):
        merged = E.merge_store(current, batch)
        path = os.path.join(root, f"v{i + 1}")
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    return current.select("run_id", "example_id", "predicted_code", "stored_at")


def middle_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.middle_length_bands(read_table(spark, data_dir, "fim_examples"))


MIDDLE_LENGTH_BANDS_SQL = """
SELECT strategy, count(*) AS n_lengths,
       quantile_cont(length(middle), 0.05) AS p5, quantile_cont(length(middle), 0.95) AS p95
FROM fim_examples WHERE strategy IS NOT NULL AND middle IS NOT NULL GROUP BY strategy
"""


def approx_middle_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.middle_length_bands(read_table(spark, data_dir, "fim_examples"), approx_accuracy=10_000)


def mask_middle_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.mask_middle_length_outliers(read_table(spark, data_dir, "fim_examples")).select(
        "example_id", "strategy", "middle_length", F.col("masked_length").cast("int").alias("masked_length"))


MASK_MIDDLE_LENGTH_OUTLIERS_SQL = f"""
SELECT e.example_id, e.strategy, CAST(length(e.middle) AS INTEGER) AS middle_length,
       CASE WHEN length(e.middle) BETWEEN b.p5 AND b.p95 THEN CAST(length(e.middle) AS INTEGER) END AS masked_length
FROM fim_examples e LEFT JOIN ({MIDDLE_LENGTH_BANDS_SQL}) b ON e.strategy = b.strategy
"""


def drop_middle_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.drop_middle_length_outliers(read_table(spark, data_dir, "fim_examples")).select(
        "example_id", "strategy", "middle_length")


DROP_MIDDLE_LENGTH_OUTLIERS_SQL = f"""
SELECT example_id, strategy, middle_length FROM ({MASK_MIDDLE_LENGTH_OUTLIERS_SQL}) WHERE masked_length IS NOT NULL
"""


def fim_strategy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = read_table(spark, data_dir, "fim_examples")
    return E.fim_strategy_mix(examples, E.load_eval_examples(examples))


FIM_STRATEGY_MIX_SQL = f"""
SELECT f.strategy, count(*) AS n_rows, count(*) FILTER (WHERE f.middle = '') AS n_empty_middle,
       coalesce(max(c.n_clean), 0) AS n_clean, avg(length(f.middle)) AS mean_middle_length
FROM fim_examples f
LEFT JOIN (SELECT strategy, count(*) AS n_clean FROM ({LOAD_EVAL_EXAMPLES_SQL}) GROUP BY strategy) c
  ON f.strategy = c.strategy
GROUP BY f.strategy
"""

_STORE_BEST_SQL = """
WITH parsed AS (
  SELECT run_id, example_id, stored_at, payload,
         CASE WHEN try(json_valid(payload)) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.predicted_code') = 'VARCHAR'
              THEN json_extract_string(payload, '$.predicted_code') END AS code
  FROM completions)
SELECT run_id, example_id,
       arg_max(code, (stored_at, payload)) FILTER (WHERE code IS NOT NULL AND code <> '') AS predicted_code,
       max(stored_at) FILTER (WHERE code IS NOT NULL AND code <> '') AS stored_at,
       count(*) AS n_records
FROM parsed GROUP BY run_id, example_id
"""

READ_PREDICTION_STORE_SQL = f"""
SELECT run_id, example_id, predicted_code, stored_at, n_records
FROM ({_STORE_BEST_SQL}) WHERE predicted_code IS NOT NULL
"""

UPSERT_PREDICTION_STORE_SQL = f"""
SELECT run_id, example_id, predicted_code, stored_at FROM ({READ_PREDICTION_STORE_SQL})
"""


DUPLICATE_FIM_EXAMPLES_SQL = """
WITH e AS (SELECT * FROM split_examples WHERE prefix IS NOT NULL AND middle <> '' AND suffix IS NOT NULL),
g AS (SELECT prefix, middle, suffix, min(example_id) AS first_example_id, count(*) AS n_examples,
             count(DISTINCT (repo_url, commit)) AS n_snapshots, count(DISTINCT repo_url) AS n_repos,
             bool_or(split = 'train') AND bool_or(split = 'eval') AS leaks
      FROM e GROUP BY ALL)
SELECT example_id, split, first_example_id, n_examples, n_snapshots, n_repos, leaks
FROM e JOIN g USING (prefix, middle, suffix) WHERE n_snapshots > 1
"""
