import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import diff
from fimforge import schemas
from fimforge.operators import evaluation as E
from fimforge.operators import source_files as SF
from fimforge.plans import corpus_jobs as CJ
from fimforge.plans import evaluation_jobs as EJ


def test_decoding_and_side_output(spark):
    rows = [(1, 1, "a.js", b"a\r\nb\rc"), (2, 1, "b.py", b"\xef\xbb\xbfx = 1\n"), (3, 1, "c.go", b""),
            # made-up bytes that are not valid UTF-8, for the test
            (4, 1, "d.rs", b"\xff\xfe bad")]
    df = spark.createDataFrame(rows, schemas.SOURCE_FILES)
    ok, bad = SF.split_decodable(df)
    got = {r.file_id: (r.text, r.n_lines) for r in ok.collect()}
    assert got == {1: ("a\nb\nc", 3), 2: ("﻿x = 1\n", 2), 3: ("", 1)}
    assert [(r.file_id, r.path) for r in bad.collect()] == [(4, "d.rs")]


def test_file_language(spark, sf001, duck001):
    assert diff(CJ.file_language(spark, sf001), duck001, CJ.FILE_LANGUAGE_SQL) is None


def test_batch_autocomplete_cuts_at_earliest_stop(spark):
    rows = [(1, "p", "a\n\nb<BLANKLINE>"), (2, "p", "x<|eos_token|>y\n\n"), (3, "", "z"), (4, " ", None),
            (5, "q", "no stop"), (5, "q", "no stop")]
    df = spark.createDataFrame([(i, None, 1, "m", p, r) for i, p, r in rows], schemas.AUTOCOMPLETE_LOG)
    from fimforge.operators.autocomplete import batch_autocomplete
    out = {r.request_id: (r.status, r.completion, r.output, r.stop_reason) for r in batch_autocomplete(df).collect()}
    assert out == {1: ("ok", "a", "pa", "\n\n"), 2: ("ok", "x", "px", "<|eos_token|>"),
                   3: ("empty_prompt", None, None, None), 4: ("error", None, None, None),
                   5: ("ok", "no stop", "qno stop", "none")}


def test_store_keeps_latest_usable(spark):
    good = json.dumps({"problem": "p", "model": "m", "predicted_code": "ok()"})
    newer_empty = json.dumps({"problem": "p", "model": "m", "predicted_code": ""})
    # made-up torn record, for the test
    torn = '{"problem": "p", "predicted_code": "tor'
    numeric = json.dumps({"predicted_code": 5})
    rows = [(1, 1, "2026-01-01 00:00:00", good), (1, 1, "2026-01-02 00:00:00", newer_empty),
            (1, 1, "2026-01-03 00:00:00", torn), (1, 2, "2026-01-01 00:00:00", numeric),
            (1, 3, "2026-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "run_id long, example_id long, stored_at string, payload string") \
        .withColumn("stored_at", F.to_timestamp("stored_at"))
    store = E.read_prediction_store(df).collect()
    assert [(r.example_id, r.predicted_code, r.n_records) for r in store] == [(1, "ok()", 3)]


def test_evaluation_resumes_without_repeating_calls(spark, sf001, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def stub(prompt, **params):
        calls.add(1)
        return prompt[-3:]

    out = str(tmp_path / "eval")
    first = EJ.run_evaluation(spark, sf001, out, model_fn=stub)
    n_first = calls.value
    pending_before = EJ.evaluated(spark, sf001).filter("status = 'pending'").count()
    assert n_first == pending_before > 0
    assert first.filter("status = 'pending'").count() == 0
    second = EJ.run_evaluation(spark, sf001, out, model_fn=stub)
    assert calls.value == n_first
    assert Counter(map(tuple, first.collect())) == Counter(map(tuple, second.collect()))
    records = spark.read.parquet(f"{out}/predictions")
    assert set(records.columns) >= {"lang", "model_name", "template", "params"}


def test_run_comparison_counts_shared_examples(spark):
    rows = [(1, 1, "cached", True), (1, 2, "cached", False), (1, 3, "pending", None), (1, 4, "empty_prompt", False),
            (2, 1, "cached", True), (2, 2, "cached", True), (2, 3, "cached", True), (2, 4, "empty_prompt", False),
            (3, 3, "pending", None)]
    evaluated = spark.createDataFrame(rows, "run_id long, example_id long, status string, is_match boolean")
    found = E.compare_runs(evaluated, spark.createDataFrame([(3,), (1,), (2,)], "run_id long")).orderBy("run_a", "run_b")
    assert [tuple(r) for r in found.collect()] == [
        (1, 2, 3, 1, 0, 1, 1, 1 / 3, 2 / 3), (1, 3, 0, 0, 0, 0, 0, None, None), (2, 3, 0, 0, 0, 0, 0, None, None)]


def test_wide_table_keeps_extensions_that_differ_in_case(spark, tmp_path):
    rows = [("m", "js", 1, .5), ("m", "JS", 1, 1.0), ("n", "js", 2, 0.0), ("n", "ts", 0, None)]
    report = spark.createDataFrame(rows, "model string, ext string, n_scored long, match_rate double")
    columns = E.match_rate_columns(report)
    E.match_rate_pivot(report, columns).write.parquet(str(tmp_path / "wide"))
    wide = {r.model: r for r in spark.read.parquet(str(tmp_path / "wide")).collect()}
    assert set(columns) == {"js", "JS"} and wide["m"][columns["JS"]] == 1.0 and wide["n"][columns["JS"]] is None


def test_status_by_run_counts_every_pair(spark, sf001):
    status = EJ.evaluation_status_by_run(spark, sf001).collect()
    n_ex = EJ.load_eval_examples(spark, sf001).count()
    for r in status:
        assert r.n_pairs == n_ex == r.n_cached + r.n_pending + r.n_empty_prompt
