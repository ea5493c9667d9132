"""Long literals, byte-order marks, many runs and restarts."""

import os

from pyspark.sql import functions as F

from fimforge.operators import evaluation as E
from fimforge.operators.comments import strip_comments
from fimforge.plans import evaluation_jobs as EJ


def test_very_long_literals_and_comments(spark):
    long = "x" * 1_000_000
    texts = [f"/*{long}*/a;", f'a = "{long}";', f"a = `{long}`;", f"a = '{long}';"]
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, text string")
    rows = strip_comments(files, F.lit("javascript"), F.lit("js")).orderBy("file_id").collect()
    assert [r.status for r in rows] == ["ok"] * 4
    assert [r.stripped for r in rows] == ["a;", *texts[1:]]


def test_grid_takes_any_number_of_runs(spark):
    runs = spark.range(1001).select(
        F.col("id").alias("run_id"), F.lit("js").alias("lang"), F.lit("m").alias("model"), F.lit("t").alias("template"),
        F.lit(0.2).alias("temperature"), F.lit(512).alias("max_tokens"), F.lit(None).cast("double").alias("top_p"))
    assert E.model_run_grid(spark.range(3).withColumnRenamed("id", "example_id"), runs).count() == 3003


def test_a_half_written_store_is_completed(spark, sf0001, tmp_path):
    os.makedirs(tmp_path / "store")
    stored = EJ.run_evaluation(spark, sf0001, str(tmp_path)).filter("status = 'cached'").count()
    assert stored == EJ.evaluated(spark, sf0001).filter("status = 'cached'").count() > 0


def test_length_profile_and_duplicates(spark):
    pairs = [("m", "cached", c, "abc") for c in ("abc", " ab", "abcd", "", "x")]
    df = spark.createDataFrame(pairs, "model_short string, status string, completion string, ground_truth string")
    row = E.completion_length_profile(df).first()
    assert tuple(row)[:6] == ("m", 5, 1, 1, 1, 1) and row.median_difference == -1.0
    rows = [(1, "train", "u", "c"), (2, "eval", "v", "c"), (3, "train", "v", "c")]
    df = spark.createDataFrame([(*r, "p", "m", "s") for r in rows] + [(4, "eval", "w", "c", "p", "m", None)],
                               "example_id long, split string, repo_url string, commit string, prefix string, middle string, suffix string")
    assert {tuple(r) for r in E.duplicate_examples(df).collect()} == {(i, s, 1, 3, 2, 2, True) for i, s, _, _ in rows}


def test_wide_table_has_every_extension(spark, sf0001):
    report = {(r.model, r.ext): r.match_rate for r in EJ.match_rate_report(spark, sf0001).filter("n_scored > 0").collect()}
    table = {r.model: r.rates for r in EJ.match_rate_table(spark, sf0001).collect()}
    assert {(m, e): v for m, rates in table.items() for e, v in rates.items() if v is not None} == report
