"""Code-mining and FIM-sampling jobs.

Span jobs read the source corpus, decode it, keep JavaScript/TypeScript files (by the
file's grammar) and mine spans with ``fimforge.operators.js_spans``. FIM jobs parse each
distinct identifier body once (keyed by a hash of the body text) and sample holes from its
span lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fimforge.functions.draws import DEFAULT_SEED, uniform
from fimforge.functions.text import line_count
from fimforge.operators import bands as B
from fimforge.operators import fim as FM
from fimforge.operators import js_spans as JS
from fimforge.operators import mapping as M
from fimforge.operators import source_files as SF
from fimforge.plans.mapping_jobs import kept
from fimforge.session import work_path
from fimforge.sources.tables import read_mapping, read_table, table_path

SPAN_FIELDS = ["node_type", "text", "start_byte", "end_byte", "start_row", "start_col", "end_row", "end_col"]
POSITION = ["node_type", "start_byte", "end_byte", "start_row", "start_col", "end_row", "end_col"]
FIM_COLUMNS = ["repo_id", "import_filepath", "import_name", "prefix", "middle", "suffix", "strategy", "middle_length"]
# Default weights of the weighted choice, in candidate order: call, assignment, if, function, random.
DEFAULT_WEIGHTS = (1.0, 1.0, 1.0, 1.0, 1.0)


# ------------------------------------------------------------------ source files

def js_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded JavaScript/TypeScript files: (file_id, repo_id, path, text, grammar)."""
    files = read_table(spark, data_dir, "source_files")
    decoded = SF.load_source_files(files)
    grammar = SF.grammar_of(SF.language_of(F.col("path")))
    return decoded.filter(grammar.isin(*SF.JS_GRAMMARS)).select(
        "file_id", "repo_id", "path", "text", grammar.alias("grammar"))


def file_spans(spark: SparkSession, data_dir: str, spans: Column) -> DataFrame:
    """The spans of one kind in all JavaScript/TypeScript files that parse."""
    return JS.span_rows(JS.parsed_texts(js_files(spark, data_dir)), spans, "file_id")


def _with_lines(df: DataFrame) -> DataFrame:
    return df.withColumn("n_lines", line_count(F.col("text")))


def js_call_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_spans(spark, data_dir, JS.call_spans()).select("file_id", *POSITION, "text")


def js_raw_call_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_spans(spark, data_dir, JS.call_spans(raw=True)).select("file_id", *POSITION, "text")


def js_assignment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_spans(spark, data_dir, JS.assignment_spans()).select("file_id", *POSITION, "equal_byte", "text")


def js_function_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_lines(file_spans(spark, data_dir, JS.function_spans())).select(
        "file_id", *POSITION, "name", "parameters", "body", "text", "n_lines")


def js_if_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_lines(file_spans(spark, data_dir, JS.if_spans())).select("file_id", *POSITION, "text", "n_lines")


def cursor_anchors() -> Column:
    """The places inside calls, assignments and functions where a cursor may stand."""
    def anchors(spans: Column, kind: str, **bytes_: str) -> Column:
        return F.flatten(F.transform(spans, lambda s: F.array(*[
            F.struct(F.lit(kind).alias("span_kind"), s["start_byte"].alias("span_start_byte"),
                     s["end_byte"].alias("span_end_byte"), F.lit(anchor).alias("anchor"), s[column].alias("byte"))
            for anchor, column in bytes_.items()])))

    return F.concat(anchors(JS.call_spans(), "call", opening_paren="open_paren_byte", closing_paren="close_paren_byte"),
                    anchors(JS.assignment_spans(), "assignment", equal_sign="equal_byte"),
                    anchors(JS.function_spans(), "function", opening_paren="params_start"))


def js_cursor_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_spans(spark, data_dir, cursor_anchors())


def file_status(spark: SparkSession, data_dir: str, parsed: DataFrame) -> DataFrame:
    """'ok', 'undecodable', 'unsupported' or 'unparsed' for every source file."""
    files = read_table(spark, data_dir, "source_files")
    grammar = SF.grammar_of(SF.language_of(F.col("path")))
    base = files.select("file_id", "repo_id", "path", F.is_valid_utf8(F.col("content").cast("string")).alias("utf8"),
                        F.coalesce(grammar.isin(*SF.JS_GRAMMARS), F.lit(False)).alias("js"))
    j = base.join(parsed.select("file_id", "status"), "file_id", "left")
    return j.select("file_id", "repo_id", "path", F.when(~F.col("utf8"), F.lit("undecodable"))
                    .when(~F.col("js"), F.lit("unsupported"))
                    .otherwise(F.coalesce(F.col("status"), F.lit("unparsed"))).alias("status"))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), *[s[c].alias(c) for c in (*POSITION, "text")]))


def mine_code_spans(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every span kind of every JavaScript/TypeScript file as one long table, written with a
    per-file status side output. All kinds are found in one pass over the checkpointed tokens."""
    parsed = JS.parsed_texts(js_files(spark, data_dir))
    kinds = {"call_expression": JS.call_spans(), "raw_call_expression": JS.call_spans(raw=True),
             "assignment_statement": JS.assignment_spans(), "function_declaration": JS.function_spans(),
             "if_statement": JS.if_spans()}
    spans = F.concat(*[_of_kind(found, kind) for kind, found in kinds.items()])
    out = output_dir or work_path(spark, "code_spans")
    JS.span_rows(parsed, spans, "file_id", "repo_id", "path").write.mode("overwrite").parquet(os.path.join(out, "spans"))
    file_status(spark, data_dir, parsed).write.mode("overwrite").parquet(os.path.join(out, "file_status"))
    return spark.read.parquet(os.path.join(out, "spans"))


# ------------------------------------------------------------------ identifier bodies

SPAN_ARRAY = ("array<struct<node_type:string,text:string,start_byte:int,end_byte:int,start_row:int,start_col:int,"
              "end_row:int,end_col:int>>")


def _ranked(spans: Column, longest_first: bool) -> Column:
    """Spans by length, longest first, then start and end; or by start, then longest first."""
    def keyed(s: Column) -> Column:
        size = -F.length(s["text"])
        order = [size, s["start_byte"]] if longest_first else [s["start_byte"], size]
        return F.struct(order[0].alias("k1"), order[1].alias("k2"), s["end_byte"].alias("k3"),
                        F.struct(*[s[c].alias(c) for c in SPAN_FIELDS]).alias("s"))
    return F.transform(F.sort_array(F.transform(spans, keyed)), lambda x: x["s"])


def span_metadata_for(identifiers: DataFrame) -> DataFrame:
    """The four span lists of each identifier body; each distinct body is parsed once.

    Calls and assignments are ranked longest first (then by start and end), functions under 300 lines and ifs by start
    (then longest).
    """
    bodies = identifiers.select(F.col(FM.BODY).alias("text")).filter(F.col("text").isNotNull()).distinct() \
        .withColumn("body_id", F.sha2(F.col("text"), 256))
    short = F.filter(JS.function_spans(), lambda s: line_count(s["text"]) < JS.MAX_FUNCTION_LINES)
    lists = {"calls": _ranked(JS.call_spans(), True), "assignments": _ranked(JS.assignment_spans(), True),
             "functions": _ranked(short, False), "ifs": _ranked(JS.if_spans(), False)}
    meta = JS.parsed_texts(bodies).select("body_id", "status", *[
        F.when(F.col("status") == "ok", spans).otherwise(F.array().cast(SPAN_ARRAY)).alias(name)
        for name, spans in lists.items()])
    ids = identifiers.withColumn("body_id", F.sha2(F.col(FM.BODY), 256))
    return ids.join(meta, "body_id", "left").drop("body_id")


def span_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    meta = span_metadata_for(M.distinct_identifiers(kept(spark, data_dir)))
    return meta.select("repo_id", "import_filepath", "import_name", FM.BODY, "status", "calls", "assignments",
                       "functions", "ifs")


def _identifier_key() -> Column:
    return FM.identifier_key(M.IDENTIFIER_COLUMNS)


def fim_candidates(meta: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The five sampled candidates of every identifier, each with file context."""
    df = FM.with_body_bytes(meta.withColumn("_key", _identifier_key()))
    df = FM.add_span_hole(df, "calls", "_key", "call_expression", "fim_call", seed)
    df = FM.add_span_hole(df, "assignments", "_key", "assignment_statement", "fim_assignment", seed)
    df = FM.add_span_hole(df, "ifs", "_key", "if_condition", "fim_if", seed)
    df = FM.add_function_hole(df, "functions", "_key", "fim_function", seed)
    df = FM.add_random_lines(df, "_key", "fim_random", seed=seed)
    for c in ("fim_call", "fim_assignment", "fim_if", "fim_function", "fim_random"):
        df = FM.add_file_context(df, c)
    return df.drop(FM.BYTES)


def _identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_identifiers(kept(spark, data_dir))


def random_line_fim(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    ids = _identifiers(spark, data_dir).withColumn("_key", _identifier_key())
    df = FM.add_file_context(FM.add_random_lines(ids, "_key", "p", seed=seed), "p")
    return FM.flatten_point(df, "p", ["repo_id", "import_filepath", "import_name"])


def _family_fim(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    cands = fim_candidates(span_metadata_for(_identifiers(spark, data_dir)))
    return FM.flatten_point(cands, column, ["repo_id", "import_filepath", "import_name"])


def call_expression_fim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_fim(spark, data_dir, "fim_call")


def assignment_fim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_fim(spark, data_dir, "fim_assignment")


def if_statement_fim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_fim(spark, data_dir, "fim_if")


def function_block_fim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_fim(spark, data_dir, "fim_function")


def weighted_fim_choice(spark: SparkSession, data_dir: str, weights: tuple[float, ...] = DEFAULT_WEIGHTS,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    cands = fim_candidates(span_metadata_for(_identifiers(spark, data_dir)), seed)
    u = uniform(seed, F.col("_key"), "weighted_choice")
    chosen = FM.weighted_choice([F.col(c) for c in ("fim_call", "fim_assignment", "fim_if", "fim_function",
                                                    "fim_random")], list(weights), u)
    return FM.flatten_point(cands.withColumn("chosen", chosen), "chosen",
                            ["repo_id", "import_filepath", "import_name"])


def with_masked_lengths(rows: DataFrame) -> DataFrame:
    """``rows(family, middle)`` with ``middle_length``, null outside the 5th-95th percentile band of the family.

    The bands are broadcast: a shuffle by family would send each family's texts to one task.
    """
    bands = B.middle_length_bands(rows.select(F.col("family").alias("strategy"), "middle")) \
        .withColumnRenamed("strategy", "family")
    withlen = rows.withColumn("middle_length", F.length("middle").cast("int")).join(
        F.broadcast(bands.select("family", "p5", "p95")), "family", "left")
    inside = (F.col("middle_length") >= F.col("p5")) & (F.col("middle_length") <= F.col("p95"))
    return withlen.withColumn("middle_length", F.when(inside, F.col("middle_length"))).drop("p5", "p95")


def build_fim_dataset(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      seed: int = DEFAULT_SEED, drop_outliers: bool = False) -> DataFrame:
    """Mapping and repositories in; up to five examples per identifier with their tests and
    provenance out, written as Parquet.

    Steps: keep confirmed complete links; deduplicate identifiers before parsing; parse each
    body once for its span lists; sample the five families with file context; stack them as
    rows; mask middle lengths outside each family's 5th-95th percentile band (or drop those
    rows); drop incomplete examples; attach the sorted tests (aggregated before the join)
    and the repository's URL and commit.
    """
    links = read_mapping(spark, table_path(data_dir, "test_links"))
    ok = M.kept_links(links)
    cands = fim_candidates(span_metadata_for(M.distinct_identifiers(ok)), seed)
    fams = F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(fam).alias("family"), F.col(c).alias("p")))
                     for fam, c in zip(FM.FAMILIES, ("fim_call", "fim_assignment", "fim_if", "fim_function",
                                                     "fim_random"))])
    stacked = cands.select("repo_id", "import_filepath", "import_name", F.inline(F.array_compact(fams)))
    rows = stacked.select("repo_id", "import_filepath", "import_name", "family", F.col("p.prefix").alias("prefix"),
                          F.col("p.middle").alias("middle"), F.col("p.suffix").alias("suffix"),
                          F.col("p.strategy").alias("strategy"))
    rows = rows.checkpoint()  # the length bands and the examples both need the samples
    masked = with_masked_lengths(rows)
    if drop_outliers:
        masked = masked.filter(F.col("middle_length").isNotNull())
    complete = masked.dropna(subset=["import_filepath", "import_name", "prefix", "middle", "suffix", "strategy"])
    tests = M.tests_per_identifier(ok).select(*M.KEY, "tests")
    prov = M.attach_repo_provenance(ok, read_table(spark, data_dir, "repos"))
    out = complete.join(tests, M.KEY, "left").join(prov, M.KEY, "left").select(
        "repo_id", "repo_url", "commit", "import_filepath", "import_name", "prefix", "middle", "suffix", "strategy",
        "family", "middle_length", "tests")
    path = output_dir or work_path(spark, "fim_dataset")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
