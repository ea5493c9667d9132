import re

import pytest
from pyspark.sql import functions as F

from fimforge import schemas
from fimforge.functions import prompts as P
from fimforge.operators import evaluation as E

CTX = "array<struct<filename:string,retrieved_chunk:string>>"


def example(spark, items, prefix="PP", suffix="SS"):
    rows = [(1, "r", "f.js", prefix, suffix, items)]
    return spark.createDataFrame(rows, f"example_id long, repo_url string, import_filepath string, prefix string, "
                                       f"suffix string, context {CTX}")


TWO = [("a.js", "0123456789"), ("b.js", "0123456789")]


@pytest.mark.parametrize("tokens,n_items,length", [(15, 0, 0), (19, 0, 60), (20, 1, 76), (24, 2, 93)])
def test_packing_under_the_budget(spark, tokens, n_items, length):
    row = E.fim_prompts(example(spark, TWO), tokens).first()
    assert (row.n_context_used, row.prompt_length) == (n_items, length)
    assert row.prompt_length < 4 * tokens


def test_prompt_text(spark):
    row = E.fim_prompts(example(spark, TWO), 24).first()
    assert row.prompt == ("<repo_name>r\n#a.js\n0123456789\n#b.js\n0123456789\n#f.js\n"
                          "<｜fim▁begin｜>PP<｜fim▁hole｜>SS<｜fim▁end｜>")


def test_at_most_fifteen_items(spark):
    items = [(f"f{i}.js", "x") for i in range(16)]
    row = E.fim_prompts(example(spark, items), 50_000).first()
    assert row.n_context_used == 15
    assert len(re.findall(r"#f[0-9]+\.js", row.prompt)) == 15


def test_null_context_and_suffix(spark):
    row = E.fim_prompts(example(spark, None, suffix=None), 50_000).first()
    assert row.prompt.endswith("<｜fim▁hole｜><｜fim▁end｜>") and row.n_context_used == 0


def test_full_budget_without_context_is_empty(spark):
    row = E.fim_prompts(example(spark, [], prefix="p" * 130_000, suffix="s" * 90_000), 50_000).first()
    assert row.prompt == "" and row.prompt_length == 0


def test_prefix_keeps_tail_suffix_keeps_head(spark):
    row = E.fim_prompts(example(spark, [], prefix="a" * 10 + "TAIL", suffix="HEAD" + "b" * 10), 5).first()
    assert "TAIL<｜fim▁hole｜>HEAD" in row.prompt or row.prompt == ""
    cols = P.fim_prompt_columns(F.col("repo_url"), F.col("import_filepath"), F.col("prefix"), F.col("suffix"),
                                F.col("context"), 100)
    p = example(spark, [], prefix="x" * 300 + "END").select(P.fit_prefix(F.col("prefix"), F.col("context"), 100)
                                                            .alias("p")).first().p
    assert len(p) == 240 and p.endswith("END")
    assert cols["prompt"] is not None


def test_zero_budget_is_refused(spark):
    with pytest.raises(ValueError):
        E.fim_prompts(example(spark, TWO), 4)


def test_two_part_prompt_law(spark):
    df = example(spark, TWO)
    parts = E.two_part_prompts(df, 24).first()
    full = E.fim_prompts(df, 24).first()
    assert parts.header + parts.body == full.prompt


def test_context_schema_matches_table_schema():
    assert schemas.FIM_EXAMPLES["context"].dataType.simpleString() == CTX
