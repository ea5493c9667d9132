"""Model evaluation on fill-in-the-middle examples.

The job runs as two lazy plans with one write between them. Plan one pairs every cleaned
example with every model run, builds prompts, anti-joins the prediction store to find the
pairs still pending, calls the model for those only and appends the raw completions to the
store. Plan two reads the store back, keeps the latest usable completion per pair, cleans
and scores it, and aggregates match rates. Writing the raw completions first means a
restart, a task retry or a second report never calls the model again for a stored pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimforge.functions import prompts as P
from fimforge.functions.text import extension, json_array_key, short_model_name, strip_ws

EXAMPLE_TEXT = ["repo_url", "commit", "import_filepath", "import_name", "prefix", "middle", "suffix",
                "strategy"]
PROBLEM_TEXT = ["repo_url", "commit", "import_filepath", "import_name", "prefix", "ground_truth",
                "suffix", "strategy"]
RUN_COLUMNS = ["run_id", "lang", "model", "template", "temperature", "max_tokens", "top_p"]
PAIR = ["run_id", "example_id"]
# The one hosted model whose replies come wrapped in a code fence.
FENCED_MODEL = "gpt-4o"


def load_eval_examples(examples: DataFrame) -> DataFrame:
    """Drop empty middles, incomplete rows and repeats; ``middle`` becomes ``ground_truth``.

    Repeats collapse to the row with the smallest example_id, whose context is kept. The
    ``min`` of a struct aggregates partially before the shuffle.
    """
    complete = examples.filter(
        F.col("prefix").isNotNull() & F.col("middle").isNotNull() & F.col("suffix").isNotNull()
        & F.col("strategy").isNotNull() & (F.col("middle") != F.lit("")))
    first = complete.groupBy(*EXAMPLE_TEXT).agg(F.min(F.struct("example_id", "context")).alias("first"))
    return first.select(
        F.col("first.example_id").alias("example_id"), "repo_url", "commit", "import_filepath",
        "import_name", "prefix", F.col("middle").alias("ground_truth"), "suffix", "strategy",
        F.col("first.context").alias("context"))


def problem_id(cols: list[str] | None = None) -> Column:
    """SHA-256 of the example's text fields; equal content gives an equal id anywhere."""
    return F.sha2(json_array_key(*[F.col(c) for c in (cols or PROBLEM_TEXT)]), 256)


def with_problem_ids(clean: DataFrame) -> DataFrame:
    return clean.withColumn("problem_id", problem_id())


def params_text() -> Column:
    """'temperature-max_tokens-top_p' with 'none' for a missing top_p, e.g. '0.2-512-none'."""
    return F.concat_ws("-", F.col("temperature").cast("string"), F.col("max_tokens").cast("string"),
                       F.coalesce(F.col("top_p").cast("string"), F.lit("none")))


def model_run_grid(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Every cleaned example against every run configuration.

    The grid is by definition the product of the two tables; Spark sends the smaller one, the
    run configurations, to the examples.
    """
    return clean.crossJoin(runs.select(*RUN_COLUMNS)).withColumn("params", params_text())


def fim_prompts(clean: DataFrame, tokens: int = P.DEFAULT_TOKEN_BUDGET) -> DataFrame:
    P.check_budget(tokens)
    cols = P.fim_prompt_columns(F.col("repo_url"), F.col("import_filepath"), F.col("prefix"),
                                F.col("suffix"), F.col("context"), tokens)
    return clean.select("example_id", cols["prompt"].alias("prompt"),
                        F.length(cols["prompt"]).cast("int").alias("prompt_length"),
                        cols["n_context_used"].alias("n_context_used"))


def with_prompts(clean: DataFrame, tokens: int = P.DEFAULT_TOKEN_BUDGET) -> DataFrame:
    """The cleaned examples with their ``prompt`` column."""
    P.check_budget(tokens)
    cols = P.fim_prompt_columns(F.col("repo_url"), F.col("import_filepath"), F.col("prefix"),
                                F.col("suffix"), F.col("context"), tokens)
    return clean.withColumn("prompt", cols["prompt"])


def two_part_prompts(clean: DataFrame, tokens: int = P.DEFAULT_TOKEN_BUDGET) -> DataFrame:
    cols = P.two_part_prompt_columns(F.col("repo_url"), F.col("import_filepath"), F.col("prefix"),
                                     F.col("suffix"), F.col("context"), tokens)
    return clean.select("example_id", cols["header"].alias("header"), cols["body"].alias("body"))


# ---------------------------------------------------------------- prediction store

def parse_payload(completions: DataFrame) -> DataFrame:
    """Add ``predicted_code`` (null unless the payload is a JSON object with a non-empty
    string ``predicted_code``) and ``usable``."""
    v = F.try_parse_json(F.col("payload"))
    code = F.try_variant_get(v, "$.predicted_code", "string")
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    is_str = F.schema_of_variant(F.try_variant_get(v, "$.predicted_code", "variant")) == F.lit("STRING")
    usable = F.coalesce(is_obj & is_str & (code != F.lit("")), F.lit(False))
    return completions.withColumn("usable", usable).withColumn(
        "predicted_code", F.when(usable, code))


def read_prediction_store(completions: DataFrame) -> DataFrame:
    """Latest usable completion per (run, example) with the pair's record count.

    Ties on stored_at go to the greatest payload. ``max_by`` over a struct aggregates
    partially, so retries of a hot pair are combined before the shuffle.
    """
    parsed = parse_payload(completions)
    best = F.max_by(F.struct("predicted_code", "stored_at"),
                    F.when(F.col("usable"), F.struct("stored_at", "payload")))
    agg = parsed.groupBy(*PAIR).agg(best.alias("best"), F.count(F.lit(1)).alias("n_records"),
                                    F.max(F.col("usable").cast("int")).alias("any_usable"))
    return agg.filter(F.col("any_usable") == 1).select(
        *PAIR, F.col("best.predicted_code").alias("predicted_code"),
        F.col("best.stored_at").alias("stored_at"), "n_records")


def latest_usable_records(records: DataFrame) -> DataFrame:
    """Store rows (run_id, example_id, predicted_code, stored_at, payload) of a batch,
    reduced to the newest usable record per pair."""
    parsed = parse_payload(records).filter(F.col("usable"))
    best = F.max_by(F.struct("predicted_code", "stored_at", "payload"), F.struct("stored_at", "payload"))
    return parsed.groupBy(*PAIR).agg(best.alias("b")).select(
        *PAIR, F.col("b.predicted_code").alias("predicted_code"), F.col("b.stored_at").alias("stored_at"),
        F.col("b.payload").alias("payload"))


def merge_store(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Store after merging a batch: a newer usable record (or an equally new one with a greater
    payload) replaces the stored one. Both sides carry (pair, predicted_code, stored_at,
    payload); the merge is idempotent and order-independent."""
    incoming = latest_usable_records(batch)
    both = store.select(*PAIR, "predicted_code", "stored_at", "payload").unionByName(incoming)
    best = F.max_by(F.struct("predicted_code", "stored_at", "payload"), F.struct("stored_at", "payload"))
    return both.groupBy(*PAIR).agg(best.alias("b")).select(
        *PAIR, F.col("b.predicted_code").alias("predicted_code"), F.col("b.stored_at").alias("stored_at"),
        F.col("b.payload").alias("payload"))


def clean_completion(model: Column, text: Column) -> Column:
    """Model-specific cleanup: for the fenced model, drop a code-fence first line and the
    backticks at either end, then one leading newline. Other models are unchanged."""
    fenced = text.startswith("```")
    rest = F.when(F.instr(text, "\n") > 0,
                  F.substring(text, F.instr(text, "\n") + F.lit(1), F.length(text) + F.lit(1))).otherwise(F.lit(""))
    unfenced = F.when(fenced, F.regexp_replace(rest, r"^`+|`+\z", "")).otherwise(text)
    no_newline = F.when(unfenced.startswith("\n"), F.substring(unfenced, 2, F.length(unfenced) + 1)) \
        .otherwise(unfenced)
    return F.when(model == F.lit(FENCED_MODEL), no_newline).otherwise(text)


def clean_completions(store: DataFrame, runs: DataFrame) -> DataFrame:
    r = runs.select("run_id", "model")
    return store.join(r, "run_id", "left").select(
        *PAIR, "model", clean_completion(F.col("model"), F.col("predicted_code")).alias("completion"))


def prefix_match(completion: Column, truth: Column) -> Column:
    """The stripped completion starts with the whole stripped ground truth."""
    return strip_ws(completion).startswith(strip_ws(truth))


def evaluate(clean: DataFrame, runs: DataFrame, store: DataFrame,
             tokens: int = P.DEFAULT_TOKEN_BUDGET) -> DataFrame:
    """Every (run, example) pair with prompt, status ('empty_prompt', 'cached', 'pending'),
    cleaned completion and match flag. ``store`` is ``read_prediction_store`` output."""
    # Reports that don't ask for the prompt then carry a flag instead of its text.
    grid = model_run_grid(with_prompts(clean, tokens).withColumn("_no_prompt", F.col("prompt") == ""), runs)
    stored = store.select(*PAIR, "predicted_code")
    joined = grid.join(stored, PAIR, "left")
    empty = F.col("_no_prompt")
    cached = F.col("predicted_code").isNotNull()
    completion = clean_completion(F.col("model"), F.col("predicted_code"))
    return joined.select(
        "*",
        F.when(empty, F.lit("empty_prompt")).when(cached, F.lit("cached")).otherwise(F.lit("pending"))
        .alias("status"),
        F.when(empty, F.lit("")).when(cached, completion).alias("completion"),
        F.when(empty, F.lit(False)).when(cached, prefix_match(completion, F.col("ground_truth")))
        .alias("is_match"),
        short_model_name(F.col("model")).alias("model_short"),
        extension(F.col("import_filepath")).alias("ext")).drop("_no_prompt")


def evaluation_result(evaluated: DataFrame) -> DataFrame:
    return evaluated.select("run_id", "example_id", F.col("model_short").alias("model"), "ext",
                            "strategy", "status", "completion", "is_match")


def pending_requests(evaluated: DataFrame) -> DataFrame:
    return evaluated.filter(F.col("status") == "pending").select("run_id", "example_id", "model", "prompt")


def scored_pairs(evaluated: DataFrame) -> DataFrame:
    return evaluated.filter(F.col("status") != "pending").select("run_id", "example_id", "is_match")


def prediction_records(evaluated: DataFrame) -> DataFrame:
    kwargs = F.struct(F.col("model").alias("model"), F.col("temperature").alias("temperature"),
                      F.col("max_tokens").alias("max_tokens"), F.col("top_p").alias("top_p"))
    return evaluated.filter(F.col("status") != "pending").select(
        "run_id", "example_id", "repo_url", "commit", "import_filepath", "import_name", "prefix",
        "ground_truth", "suffix", "strategy", kwargs.alias("kwargs"), "model",
        F.col("prompt").alias("llm_prompt"), F.col("completion").alias("llm_predicted_code"),
        F.col("is_match").alias("is_first_line_prefix"), problem_id().alias("problem_id"),
        "lang", "template", "params")


def _rate_counts(evaluated: DataFrame, by: list[str]) -> DataFrame:
    return evaluated.groupBy(*by).agg(
        F.count(F.when(F.col("status") != "pending", 1)).alias("n_scored"),
        F.count(F.when(F.col("is_match"), 1)).alias("n_matched"),
        F.count(F.when(F.col("status") == "pending", 1)).alias("n_pending"))


def match_rate_report(evaluated: DataFrame) -> DataFrame:
    """Prefix-match rate per model and extension, rounded half-to-even to two decimals."""
    counts = _rate_counts(evaluated.withColumn("model", F.col("model_short")), ["model", "ext"])
    rate = F.when(F.col("n_scored") > 0, F.rint(F.col("n_matched") / F.col("n_scored") * 100) / 100)
    return counts.withColumn("match_rate", rate)


def match_rate_columns(report: DataFrame) -> dict[str, str]:
    """A column name for each extension with a scored pair; names differ in more than their case."""
    found = sorted(r.ext for r in report.filter(F.col("n_scored") > 0).select("ext").distinct().collect())
    taken: dict[str, int] = {}
    names = {}
    for ext in found:
        count = taken[ext.lower()] = taken.get(ext.lower(), 0) + 1
        names[ext] = f"ext_{ext}" if count == 1 else f"ext_{ext}__{count}"
    return names


def match_rate_pivot(report: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Wide form of the report: one row per model with a scored pair, one column per extension."""
    rate = lambda ext: F.max(F.when(F.col("ext") == ext, F.col("match_rate")))
    return report.filter(F.col("n_scored") > 0).groupBy("model").agg(
        F.count(F.lit(1)).alias("n_extensions"), *[rate(ext).alias(name) for ext, name in columns.items()])


def compare_runs(evaluated: DataFrame, runs: DataFrame) -> DataFrame:
    """Every two runs on the examples that both have answered.

    Each example has a pattern: which runs answered it and which of them matched. Examples are counted by pattern before
    runs are paired, so the pairing works on the few patterns that occur, not on examples.
    """
    answers = evaluated.filter(F.col("status") != "pending").groupBy("example_id").agg(
        F.sort_array(F.collect_set(F.struct("run_id", "is_match"))).alias("pattern"))
    patterns = answers.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))
    sides = patterns.select("n", F.explode("pattern").alias("a"), "pattern").select(
        "n", "a", F.explode(F.filter("pattern", lambda b: b["run_id"] > F.col("a.run_id"))).alias("b"))
    a, b = F.col("a.is_match"), F.col("b.is_match")
    count = lambda where: F.sum(F.when(where, F.col("n")).otherwise(0))
    counts = sides.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.sum("n").alias("n_shared"), count(a & b).alias("both_match"), count(a & ~b).alias("only_a"),
        count(~a & b).alias("only_b"), count(~a & ~b).alias("neither_match"))
    ids = runs.agg(F.sort_array(F.collect_set("run_id")).alias("ids"))  # one row; the result has a row for every pair
    pairs = ids.select("ids", F.explode("ids").alias("run_a")).select(
        "run_a", F.explode(F.filter("ids", lambda other: other > F.col("run_a"))).alias("run_b"))
    found = pairs.join(counts, ["run_a", "run_b"], "left").fillna(0)
    rate = lambda side: F.try_divide(F.col("both_match") + F.col(side), F.col("n_shared"))
    return found.withColumns({"rate_a": rate("only_a"), "rate_b": rate("only_b")})


def match_rate_by_strategy(evaluated: DataFrame) -> DataFrame:
    counts = _rate_counts(evaluated.withColumn("model", F.col("model_short")), ["model", "strategy"])
    return counts.withColumn("match_rate", F.when(F.col("n_scored") > 0,
                                                  F.col("n_matched") / F.col("n_scored")))


def evaluation_status_by_run(evaluated: DataFrame, runs: DataFrame, completions: DataFrame) -> DataFrame:
    status = evaluated.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.col("status") == "cached", 1)).alias("n_cached"),
        F.count(F.when(F.col("status") == "pending", 1)).alias("n_pending"),
        F.count(F.when(F.col("status") == "empty_prompt", 1)).alias("n_empty_prompt"))
    stored = completions.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_stored_records"))
    zero = F.lit(0).cast("bigint")
    return (runs.select("run_id", "lang", "model", "template").join(status, "run_id", "left")
            .join(stored, "run_id", "left")
            .select("run_id", "lang", "model", "template",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ["n_pairs", "n_cached", "n_pending", "n_empty_prompt", "n_stored_records"]]))


def prompt_length_profile(clean: DataFrame, tokens: int = P.DEFAULT_TOKEN_BUDGET) -> DataFrame:
    withp = with_prompts(clean, tokens)
    plen = F.length("prompt")
    nonempty = F.col("prompt") != F.lit("")
    return withp.select(
        extension(F.col("import_filepath")).alias("ext"), nonempty.alias("nonempty"),
        plen.alias("plen"),
        (F.length("prefix") > P.prefix_budget_chars(F.col("context"), tokens)).alias("pcut"),
        (F.length("suffix") > P.suffix_budget_chars(F.col("context"), tokens)).alias("scut"),
    ).groupBy("ext").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.count(F.when(~F.col("nonempty"), 1)).alias("n_empty"),
        F.count(F.when(F.col("pcut"), 1)).alias("n_prefix_cut"),
        F.count(F.when(F.col("scut"), 1)).alias("n_suffix_cut"),
        F.min(F.when(F.col("nonempty"), F.col("plen"))).cast("int").alias("min_length"),
        F.max(F.when(F.col("nonempty"), F.col("plen"))).cast("int").alias("max_length"),
        F.avg(F.when(F.col("nonempty"), F.col("plen"))).alias("mean_length"))


def approx_prompt_length_quantiles(clean: DataFrame, runs: DataFrame, accuracy: int = 10_000,
                                   tokens: int = P.DEFAULT_TOKEN_BUDGET) -> DataFrame:
    """Approximate p50 and p99 of non-empty prompt length per run.

    Prompt length does not depend on the run, so one sketch over the examples serves every run.
    """
    from fimforge.operators.bands import interpolated_quantile, quantile_grid

    lengths = fim_prompts(clean, tokens).filter(F.col("prompt_length") > 0)
    sketch = lengths.agg(F.count(F.lit(1)).alias("n_prompts"), quantile_grid(F.col("prompt_length"), accuracy).alias("g"))
    n = F.col("n_prompts")
    return runs.select("run_id").crossJoin(sketch.filter(n > 0)).select(
        "run_id", "n_prompts",
        F.rint(interpolated_quantile(F.col("g"), n, 0.5)).cast("int").alias("p50"),
        F.rint(interpolated_quantile(F.col("g"), n, 0.99)).cast("int").alias("p99"))


def duplicate_examples(examples: DataFrame) -> DataFrame:
    """One row per example whose prefix, middle and suffix occur in at least two snapshots.

    Texts are compared by digest, so a text in very many repositories costs its counts only.
    """
    text = [F.col(c) for c in ("prefix", "middle", "suffix")]
    keyed = examples.filter(text[0].isNotNull() & (text[1] != "") & text[2].isNotNull()).select(
        "example_id", "split", "repo_url", "commit", F.sha2(json_array_key(*text), 256).alias("text"))
    snapshots = keyed.groupBy("text", "repo_url", "commit").agg(
        F.min("example_id").alias("id"), F.count(F.lit(1)).alias("n"), F.max(F.col("split") == "train").alias("t"),
        F.max(F.col("split") == "eval").alias("e"))
    repos = snapshots.groupBy("text", "repo_url").agg(
        F.min("id").alias("id"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("s"), F.max("t").alias("t"), F.max("e").alias("e"))
    groups = repos.groupBy("text").agg(
        F.min("id").alias("first_example_id"), F.sum("n").alias("n_examples"), F.sum("s").alias("n_snapshots"),
        F.count(F.lit(1)).alias("n_repos"), (F.max("t") & F.max("e")).alias("leaks")).filter("n_snapshots > 1")
    return keyed.join(groups, "text").select("example_id", "split", "first_example_id", "n_examples", "n_snapshots",
                                             "n_repos", "leaks")


def completion_length_profile(evaluated: DataFrame) -> DataFrame:
    """Per model, how long cleaned completions are against the ground truth, both trimmed.

    Tells truncated completions (a proper start of the truth) and run-on ones from wrong ones.
    """
    pairs = evaluated.filter(F.col("status") == "cached").select(
        F.col("model_short").alias("model"), strip_ws(F.col("completion")).alias("c"), strip_ws(F.col("ground_truth")).alias("t"))
    c, t = F.col("c"), F.col("t")
    n_c, n_t = F.length(c), F.length(t)
    return pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_completions"), F.count_if(c == "").alias("n_empty"),
        F.count_if((c != "") & (n_c < n_t) & t.startswith(c)).alias("n_truncated"), F.count_if(c == t).alias("n_exact"),
        F.count_if((n_c > n_t) & c.startswith(t)).alias("n_run_on"), F.avg(n_c).alias("mean_length"),
        F.avg(n_t).alias("mean_truth_length"), F.percentile((n_c - n_t), 0.5).alias("median_difference"))


def fim_strategy_mix(examples: DataFrame, clean: DataFrame) -> DataFrame:
    mix = examples.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("middle") == F.lit(""), 1)).alias("n_empty_middle"),
        F.avg(F.length("middle")).alias("mean_middle_length"))
    kept = clean.groupBy("strategy").agg(F.count(F.lit(1)).alias("n_clean"))
    return mix.join(kept, mix["strategy"].eqNullSafe(kept["strategy"]), "left").select(
        mix["strategy"], "n_rows", "n_empty_middle",
        F.coalesce(kept["n_clean"], F.lit(0).cast("bigint")).alias("n_clean"), "mean_middle_length")


# ---------------------------------------------------------------- batch completion

def complete_pending(pending: DataFrame, model_fn: Callable, n_parallel: int = 4,
                     max_retries: int = 1) -> DataFrame:
    """Call ``model_fn(prompt, **params) -> str`` for each pending pair.

    The caller-supplied function runs inside ``mapInPandas`` on ``n_parallel`` partitions,
    which bounds the request concurrency. Failures are recorded in ``error`` and the row stays
    pending. Task retries may repeat calls, so the store is deduplicated on read.
    """
    import json
    import pandas as pd

    out_schema = "run_id bigint, example_id bigint, stored_at timestamp, payload string, error string"

    def call(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                params = {"model": r.model, "temperature": r.temperature, "max_tokens": r.max_tokens}
                if r.top_p is not None and r.top_p == r.top_p:
                    params["top_p"] = r.top_p
                err, text = None, None
                for _ in range(max_retries):
                    try:
                        text = model_fn(r.prompt, **params)
                        err = None
                        break
                    except Exception as exc:
                        err = f"{type(exc).__name__}: {exc}"
                payload = None if text is None else json.dumps(
                    {"problem": r.problem_id, "model": r.model, "predicted_code": text}, ensure_ascii=False)
                rows.append((r.run_id, r.example_id, pd.Timestamp.now(tz="UTC").tz_localize(None), payload, err))
            yield pd.DataFrame(rows, columns=["run_id", "example_id", "stored_at", "payload", "error"])

    cols = pending.select("run_id", "example_id", "model", "temperature", "max_tokens", "top_p", "prompt",
                          "problem_id")
    return cols.repartition(n_parallel).mapInPandas(call, out_schema)
