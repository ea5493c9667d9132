import pytest
from pyspark.sql import functions as F

from compare import diff
from fimforge.operators import bands as B
from fimforge.plans import evaluation_jobs as EJ


def test_band_example(spark):
    middles = ["a", "ab", "abc", "a" * 10, "a" * 100, None]
    df = spark.createDataFrame([(i, "s", m) for i, m in enumerate(middles)], "example_id long, strategy string, middle string")
    band = B.middle_length_bands(df).first()
    assert band.n_lengths == 5 and band.p5 == pytest.approx(1.2) and band.p95 == pytest.approx(82.0)
    masked = [r.masked_length for r in B.mask_middle_length_outliers(df).orderBy("example_id").collect()]
    assert masked == [None, 2, 3, 10, None, None]
    assert B.drop_middle_length_outliers(df).count() == 3


@pytest.mark.parametrize("name", ["LOAD_EVAL_EXAMPLES", "MODEL_RUN_GRID", "READ_PREDICTION_STORE",
                                  "UPSERT_PREDICTION_STORE", "MIDDLE_LENGTH_BANDS", "MASK_MIDDLE_LENGTH_OUTLIERS",
                                  "DROP_MIDDLE_LENGTH_OUTLIERS", "FIM_STRATEGY_MIX"])
def test_matches_reference_sql(spark, sf001, duck001, name):
    fn = getattr(EJ, name.lower())
    assert diff(fn(spark, sf001), duck001, getattr(EJ, f"{name}_SQL")) is None


def test_approx_bands_within_rank_tolerance(spark, sf001, duck001):
    got = {r.strategy: r for r in EJ.approx_middle_length_bands(spark, sf001).collect()}
    for strategy, lo5, hi5, lo95, hi95 in duck001.execute("""
        SELECT strategy, quantile_cont(length(middle), 0.04), quantile_cont(length(middle), 0.06),
               quantile_cont(length(middle), 0.94), quantile_cont(length(middle), 0.96)
        FROM fim_examples WHERE strategy IS NOT NULL AND middle IS NOT NULL GROUP BY 1""").fetchall():
        assert lo5 - 1e-9 <= got[strategy].p5 <= hi5 + 1e-9
        assert lo95 - 1e-9 <= got[strategy].p95 <= hi95 + 1e-9


def test_problem_ids_depend_on_content_only(spark, sf001):
    a = {r.example_id: r.problem_id for r in EJ.problem_ids(spark, sf001).collect()}
    b = {r.example_id: r.problem_id for r in EJ.problem_ids(spark, sf001).repartition(3).collect()}
    assert a == b and len(set(a.values())) == len(a)


def test_prompt_laws(spark, sf001):
    rows = EJ.pack_context_prompts(spark, sf001).collect()
    assert all(r.prompt_length < 8000 and r.n_context_used <= 15 for r in rows)
    full = {r.example_id: r.prompt for r in EJ.fim_prompts(spark, sf001).collect()}
    for r in EJ.two_part_prompts(spark, sf001).collect():
        if full[r.example_id]:
            assert full[r.example_id].startswith(r.header[: r.header.index("\n") + 1])


def test_grid_is_the_product(spark, sf001):
    n_ex = EJ.load_eval_examples(spark, sf001).count()
    n_runs = spark.read.parquet(f"{sf001}/runs.parquet").count()
    grid = EJ.model_run_grid(spark, sf001)
    assert grid.count() == n_ex * n_runs
    assert grid.filter(F.col("params").isNull()).count() == 0
