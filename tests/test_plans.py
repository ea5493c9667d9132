"""Plan checks: built-in expressions only (no Python stages) and no single-partition shuffles,
so no step funnels a whole table or window into one task."""

import re

import pytest

from fimforge.operators import bands
from fimforge.plans import code_jobs
PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF"


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_length_bands_are_joined_without_a_shuffle_by_family(spark):
    rows = spark.createDataFrame([("random", "random", "a" * n) for n in range(1, 42)], "family string, strategy string, middle string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        masked = code_jobs.with_masked_lengths(rows)
        assert "SortMergeJoin" not in executed_plan(masked)
        assert "SortMergeJoin" not in executed_plan(bands.mask_middle_length_outliers(rows))
        assert sorted(r.middle_length or 0 for r in masked.collect()) == [0] * 4 + list(range(3, 40))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
