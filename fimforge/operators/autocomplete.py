"""Batch autocomplete over a request log.

A raw model reply may run past the point where generation should have stopped; the
completion is the reply up to the earliest stop sequence. ``instr`` counts code points, so
positions stay right with emoji and accents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stop sequences of the autocomplete endpoint.
STOP_SEQUENCES = ("\n\n", "\n\r\n", "<BLANKLINE>", "<|eos_token|>")


def earliest_stop(text: Column, stops: tuple[str, ...] = STOP_SEQUENCES) -> Column:
    """struct(pos, stop) of the earliest stop sequence (1-based pos), null when none occurs."""
    found = F.array(*[F.struct(F.instr(text, s).alias("pos"), F.lit(s).alias("stop")) for s in stops])
    return F.array_min(F.filter(found, lambda x: x["pos"] > 0))


def cut_at_stop(log: DataFrame, stops: tuple[str, ...] = STOP_SEQUENCES) -> DataFrame:
    """status, completion, output and stop_reason for each request row."""
    raw = F.col("raw_completion")
    stop = earliest_stop(raw, stops)
    empty = F.col("prompt") == F.lit("")
    failed = raw.isNull()
    completion = F.when(stop.isNull(), raw).otherwise(F.substring(raw, F.lit(1), stop["pos"] - F.lit(1)))
    ok = ~empty & ~failed
    return log.select(
        "request_id", "requested_at", "model",
        F.when(empty, F.lit("empty_prompt")).when(failed, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        F.when(ok, completion).alias("completion"),
        F.when(ok, F.concat(F.col("prompt"), completion)).alias("output"),
        F.when(ok, F.coalesce(stop["stop"], F.lit("none"))).alias("stop_reason"))


def batch_autocomplete(log: DataFrame, stops: tuple[str, ...] = STOP_SEQUENCES) -> DataFrame:
    """One row per distinct request (redelivered copies collapse)."""
    return cut_at_stop(log.dropDuplicates(["request_id"]), stops)


def autocomplete_stop_report(completed: DataFrame) -> DataFrame:
    ok = F.col("status") == "ok"
    return completed.withColumn("stop_reason", F.when(ok, F.col("stop_reason")).otherwise(F.lit("n/a"))) \
        .groupBy("model", "stop_reason").agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(F.col("status") == "error", 1)).alias("n_error"),
            F.count(F.when(F.col("status") == "empty_prompt", 1)).alias("n_empty_prompt"),
            F.avg(F.when(ok, F.length("completion"))).alias("mean_completion_length"))
