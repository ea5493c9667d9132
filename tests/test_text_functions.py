import pytest
from pyspark.sql import functions as F
from fimforge.functions import text as T
from fimforge.operators import evaluation as E


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


@pytest.mark.parametrize("s,i,expected", [("ab; {x", 4, 1), ("ab; {x", 0, 0), (";;", 1, 0), ("a", 5, 0)])
def test_snap_left(spark, s, i, expected):
    assert one(spark, T.snap_left(F.col("s"), F.lit(i)), "s string", (s,)) == expected


@pytest.mark.parametrize("s,i,expected", [("ab; {x", 2, 5), ("ab; {x", 0, 0), ("a;;", 1, 2), ("é; x", 1, 3)])
def test_snap_right(spark, s, i, expected):
    assert one(spark, T.snap_right(F.col("s"), F.lit(i)), "s string", (s,)) == expected


@pytest.mark.parametrize("n,expected", [(1, 1), (2, 0), (0, 0)])
def test_nth_occurrence(spark, n, expected):
    assert one(spark, T.nth_occurrence(F.col("s"), "\n", F.lit(n)), "s string", ("a\nb",)) == expected


def test_byte_slice_counts_utf8_bytes(spark):
    df = spark.createDataFrame([("é=f(1)",)], "s string")
    row = df.select(T.byte_slice(F.col("s"), F.lit(0), F.lit(3)).alias("p"),
                    T.byte_slice(F.col("s"), F.lit(3), F.lit(7)).alias("m"),
                    T.byte_slice(F.col("s"), F.lit(7)).alias("x")).first()
    assert (row.p, row.m, row.x) == ("é=", "f(1)", "")


@pytest.mark.parametrize("path,ext", [("a/b.test.js", "js"), ("Makefile", "Makefile"), ("x.", ""), ("a.JS", "JS")])
def test_extension(spark, path, ext):
    assert one(spark, T.extension(F.col("p")), "p string", (path,)) == ext


def test_strip_matches_python(spark):
    samples = ["  a b \n", "\t x ", "\x1c y \x1f", "", "　z　", "no-space"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.v for r in df.select(T.strip_ws(F.col("s")).alias("v")).collect()]
    assert got == [s.strip() for s in samples]


def test_newline_normalisation_and_counts(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n",)], "s string")
    row = df.select(T.normalise_newlines(F.col("s")).alias("t")).select(
        "t", T.line_count(F.col("t")).alias("n")).first()
    assert row.t == "a\nb\nc\n" and row.n == 4


def test_code_points_count_emoji_once(spark):
    assert one(spark, T.code_points(F.col("s")), "s string", ("aé😀",)) == [97, 233, 128512]


@pytest.mark.parametrize("truth,completion,expected", [
    ("f(1)", "\n  f(1);", True), ("f(1)", "f(2)", False), ("a\nb", "a", False), ("  ", "anything", True),
])
def test_prefix_match(spark, truth, completion, expected):
    assert one(spark, E.prefix_match(F.col("c"), F.col("t")), "t string, c string", (truth, completion)) is expected


@pytest.mark.parametrize("model,text,expected", [
    ("gpt-4o", "```js\nf(1)\n```", "f(1)\n"),
    ("gpt-4o", "\nf(1)", "f(1)"),
    ("gpt-4o", "```", ""),
    ("gpt-4o", "", ""),
    ("gpt-4o", "<new_code>x", "<new_code>x"),
    ("other", "```js\nf(1)\n```", "```js\nf(1)\n```"),
    ("accounts/a/models/gpt-4o", "\nx", "\nx"),
])
def test_clean_completion(spark, model, text, expected):
    assert one(spark, E.clean_completion(F.col("m"), F.col("t")), "m string, t string", (model, text)) == expected


@pytest.mark.parametrize("matched,scored,rate", [(1, 3, 0.33), (1, 8, 0.12), (5, 8, 0.62), (2, 2, 1.0)])
def test_match_rate_rounds_half_even(spark, matched, scored, rate):
    rows = [("m", "js", "cached", i < matched) for i in range(scored)]
    df = spark.createDataFrame(rows, "model_short string, ext string, status string, is_match boolean")
    assert E.match_rate_report(df).first().match_rate == rate


def test_text_between_points(spark):
    text = "ab\ncé(x)\nyz"
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(T.text_between_points(F.col("s"), F.lit(1), F.lit(1), F.lit(2), F.lit(1)).alias("v")).first().v
    assert got == "é(x)\ny"


def test_dataset_csv_round_trip(spark, tmp_path):
    from fimforge.sources.datasets import read_dataset, write_dataset
    rows = [("a\nb", [("t.js", "x")]), ('q"uote, c', []), ("  ", None), ("", [("t", None)]), (None, None)]
    df = spark.createDataFrame(rows, "middle string, tests array<struct<test_filepath:string,test_name:string>>")
    write_dataset(df, str(tmp_path / "csv"), "csv")
    back = read_dataset(spark, str(tmp_path / "csv"), df.schema, "csv")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
