"""Structured Streaming versions of the incremental jobs.

Each job reads its table folder as a file stream (``readStream`` with a declared schema),
processes micro-batches with ``foreachBatch`` and keeps its result in a bucketed table via
idempotent upserts (``fimforge.streaming.upsert``). The query's checkpoint records which
files were consumed, so a restart resumes after the last committed batch; a batch replayed
after a failure merges to the same table. The final table equals the batch job over all rows
whatever the arrival order, the batch boundaries or the lateness of rows.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimforge import schemas
from fimforge.operators import autocomplete as A
from fimforge.operators import evaluation as E
from fimforge.operators import training as TR
from fimforge.session import work_path
from fimforge.sources.predictions import path_exists
from fimforge.streaming.upsert import DEFAULT_BUCKETS, bucket_of, upsert
from fimforge.streaming.upsert import read_table as read_bucketed

PAIR = ["run_id", "example_id"]
STEP = ["job_id", "epoch", "split", "step"]
MICRO_BATCHES = 8
REPLIES = ("request_id bigint, requested_at timestamp, model string, status string, completion string, output string, "
           "stop_reason string")
SCORES = "run_id bigint, example_id bigint, stored_at timestamp, payload string, completion string, is_match boolean"
STEPS = "job_id bigint, epoch int, split string, step int, loss double, logged_at timestamp"
EPOCHS = ("job_id bigint, epoch int, split string, n_steps bigint, mean_loss double, perplexity double, "
          "computed_in bigint")


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """``<name>*.parquet`` of a folder, be it files or folders of files, as a stream with the table's schema.

    A micro-batch reads ``max_files`` files, by default as many as make ``MICRO_BATCHES`` batches of those present. Every
    batch rewrites what it touches of the result, so the work grows with the input and not with its square.
    """
    path, schema = os.path.join(folder, f"{name}*.parquet"), schemas.TABLES[name]
    if not max_files:
        max_files = max(1, math.ceil(len(spark.read.schema(schema).parquet(path).inputFiles()) / MICRO_BATCHES))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, until_done: bool = True):
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if until_done:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ autocomplete

def autocomplete_handler(spark: SparkSession, table: str):
    """Emit each request once: dedupe within the batch, then skip requests already stored."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = A.cut_at_stop(batch.dropDuplicates(["request_id"]))
        if path_exists(spark, table):
            stored = spark.read.schema("request_id bigint, bucket int").parquet(table)
            done = done.withColumn("bucket", bucket_of(["request_id"], DEFAULT_BUCKETS)).join(
                stored, ["bucket", "request_id"], "left_anti").drop("bucket")

        def keep_first(rows: DataFrame) -> DataFrame:
            return rows.dropDuplicates(["request_id"])

        upsert(spark, done, table, ["request_id"], keep_first)

    return handle


def stream_autocomplete_replies(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    out = output_dir or work_path(spark, "autocomplete_stream")
    table = os.path.join(out, "replies")
    stream = table_stream(spark, source_dir, "autocomplete_log", max_files)
    _run(stream, autocomplete_handler(spark, table), os.path.join(out, "_checkpoint"))
    return read_bucketed(spark, table, REPLIES)


# ------------------------------------------------------------------ completion scoring

def _best_record(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct(*[c for c in rows.columns if c not in PAIR]), F.struct("stored_at", "payload"))
    agg = rows.groupBy(*PAIR).agg(best.alias("b"))
    return agg.select(*PAIR, "b.*")


def score_handler(spark: SparkSession, table: str, grid: DataFrame):
    """Keep the newest usable record per pair and its cleaned completion and match flag."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = E.parse_payload(batch).filter(F.col("usable")).select(*PAIR, "stored_at", "payload", "predicted_code")
        scored = recs.join(grid, PAIR).select(
            *PAIR, "stored_at", "payload",
            E.clean_completion(F.col("model"), F.col("predicted_code")).alias("completion"),
            F.col("ground_truth"))
        scored = scored.withColumn("is_match", E.prefix_match(F.col("completion"), F.col("ground_truth"))) \
            .drop("ground_truth")
        upsert(spark, scored, table, PAIR, _best_record)

    return handle


def scoring_grid(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Pairs with a non-empty prompt, their run's model and ground truth, written once."""
    from fimforge.sources.tables import read_table

    clean = E.load_eval_examples(read_table(spark, data_dir, "fim_examples"))
    grid = E.model_run_grid(E.with_prompts(clean), read_table(spark, data_dir, "runs")) \
        .filter(F.col("prompt") != "").select(*PAIR, "model", "ground_truth")
    if not path_exists(spark, path):
        grid.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_score_completions(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    out = output_dir or work_path(spark, "score_stream")
    grid = scoring_grid(spark, data_dir, os.path.join(out, "grid"))
    table = os.path.join(out, "scores")
    stream = table_stream(spark, data_dir, "completions", max_files)
    _run(stream, score_handler(spark, table, grid), os.path.join(out, "_checkpoint"))
    return read_bucketed(spark, table, SCORES).select(*PAIR, "stored_at", "completion", "is_match")


# ------------------------------------------------------------------ training loss

def _latest_step(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy(*STEP).agg(F.max_by(F.struct("loss", "logged_at"), F.struct("logged_at", "loss")).alias("b"))
    return agg.select(*STEP, "b.*")


def _newest_epoch_row(rows: DataFrame) -> DataFrame:
    """Epoch rows are recomputed from the whole step table; the latest computation wins."""
    best = F.max_by(F.struct("n_steps", "mean_loss", "perplexity", "computed_in"), F.col("computed_in"))
    return rows.groupBy("job_id", "epoch", "split").agg(best.alias("b")).select("job_id", "epoch", "split", "b.*")


def loss_handler(spark: SparkSession, steps_table: str, epochs_table: str):
    """Replace re-logged steps by their latest try, then recompute the touched epochs."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*STEP, "loss", "logged_at")
        upsert(spark, rows, steps_table, ["job_id", "epoch", "split"], _latest_step)
        touched = rows.select("job_id", "epoch", "split").distinct()
        steps = read_bucketed(spark, steps_table, STEPS).join(touched, ["job_id", "epoch", "split"], "left_semi")
        epochs = TR.per_epoch_loss(steps).withColumn("computed_in", F.lit(batch_id).cast("bigint"))
        upsert(spark, epochs, epochs_table, ["job_id", "epoch", "split"], _newest_epoch_row)

    return handle


def stream_training_loss(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    out = output_dir or work_path(spark, "loss_stream")
    steps_table = os.path.join(out, "steps")
    epochs_table = os.path.join(out, "epochs")
    stream = table_stream(spark, data_dir, "train_steps", max_files)
    _run(stream, loss_handler(spark, steps_table, epochs_table), os.path.join(out, "_checkpoint"))
    return read_bucketed(spark, epochs_table, EPOCHS).drop("computed_in")
