"""Cleanup of the identifier-to-test mapping.

The mapping has one row per (identifier, test) link. An identifier is keyed by
(repo_id, import_filepath, import_name); its text comes in four pieces (file prefix,
header, body, file suffix). These transforms split confirmed links from rejected ones,
deduplicate identifiers before the costly span extraction, and collect the tests of each
identifier. Aggregations run on fine-grained keys, so a repository holding a large share of
the rows still spreads over many tasks; per-repository counts rely on partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimforge.functions.text import count_newlines, extension, line_count, strip_ws

KEY = ["repo_id", "import_filepath", "import_name"]
IDENTIFIER_TEXT = ["identifier_content", "identifier_header_content", "identifier_body_content"]
TEST_COLUMNS = ["test_filepath", "test_name"]
IDENTIFIER_COLUMNS = KEY + IDENTIFIER_TEXT + ["file_prefix_to_identifier", "file_suffix_to_identifier"]


def is_kept_link(df: DataFrame) -> Column:
    """Confirmed (valid is true) and with complete identifier text; never null."""
    cond = df["valid"].eqNullSafe(True)
    for c in IDENTIFIER_TEXT:
        cond = cond & df[c].isNotNull()
    return cond


def split_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept links, quarantined links with a ``reason``); together they are the input."""
    ok = is_kept_link(links)
    kept = links.filter(ok)
    quarantine = links.filter(~ok).withColumn(
        "reason", F.when(~links["valid"].eqNullSafe(True), F.lit("not_valid")).otherwise(F.lit("incomplete")))
    return kept, quarantine


def kept_links(links: DataFrame) -> DataFrame:
    return split_links(links)[0]


def distinct_identifiers(kept: DataFrame) -> DataFrame:
    """One row per distinct identifier text; one key may keep several bodies."""
    return kept.select(*IDENTIFIER_COLUMNS).distinct()


def distinct_test_links(kept: DataFrame) -> DataFrame:
    return kept.select(*KEY, *TEST_COLUMNS).distinct()


def tests_per_identifier(kept: DataFrame) -> DataFrame:
    """Sorted distinct (test_filepath, test_name) pairs of each named identifier."""
    named = kept.filter(F.col("import_filepath").isNotNull() & F.col("import_name").isNotNull())
    tests = (named.select(*KEY, F.struct(*TEST_COLUMNS).alias("t"))
             .groupBy(*KEY).agg(F.array_sort(F.collect_set("t")).alias("tests")))
    return tests.withColumn("n_tests", F.size("tests").cast("int"))


def attach_repo_provenance(kept: DataFrame, repos: DataFrame) -> DataFrame:
    """Clone URL and commit, white space stripped, for every identifier key."""
    keys = kept.select(*KEY).distinct()
    prov = repos.select("repo_id", strip_ws(F.col("repo_url")).alias("repo_url"),
                        strip_ws(F.col("commit")).alias("commit"))
    return keys.join(prov, "repo_id", "left").select(*KEY, "repo_url", "commit")


def conflicting_identifier_bodies(kept: DataFrame) -> DataFrame:
    """Keys carrying two or more distinct bodies.

    Bodies are compared through their SHA-256 digest so the distinct step shuffles 64-byte
    digests instead of whole bodies.
    """
    named = kept.filter(F.col("import_filepath").isNotNull() & F.col("import_name").isNotNull())
    agg = named.groupBy(*KEY).agg(
        F.count_distinct(F.sha2(F.col("identifier_body_content"), 256)).alias("n_bodies"),
        F.count(F.lit(1)).alias("n_links"))
    return agg.filter(F.col("n_bodies") >= 2)


def identifier_body_line_counts(identifiers: DataFrame) -> DataFrame:
    body = F.col("identifier_body_content")
    return identifiers.select(
        *KEY, body,
        line_count(body).cast("int").alias("num_lines"),
        count_newlines(body).alias("num_newlines"),
        F.length(body).cast("int").alias("n_code_points"),
        F.octet_length(body).cast("int").alias("n_bytes"))


# Languages of the mapping's JavaScript-family extensions (case-sensitive).
MAPPING_LANGUAGES = {"js": "javascript", "ts": "typescript", "jsx": "javascriptreact",
                     "tsx": "typescriptreact"}


def mapping_language(path: Column) -> Column:
    lang_map = F.create_map(*[F.lit(x) for kv in MAPPING_LANGUAGES.items() for x in kv])
    return F.coalesce(F.try_element_at(lang_map, extension(path)), F.lit("unknown"))


def line_fim_yield_by_language(identifiers: DataFrame) -> DataFrame:
    n = count_newlines(F.col("identifier_body_content"))
    return (identifiers.select(mapping_language(F.col("import_filepath")).alias("language"), n.alias("n"))
            .groupBy("language").agg(
                F.count(F.lit(1)).alias("n_identifiers"),
                F.count(F.when(F.col("n") >= 4, 1)).alias("n_eligible"),
                F.count(F.when(F.col("n") >= 1, 1)).alias("n_multiline")))


def test_coverage_by_repo(links: DataFrame, repos: DataFrame) -> DataFrame:
    """Links, confirmed links, identifiers and tests per repository snapshot."""
    totals = links.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("valid").eqNullSafe(True), 1)).alias("n_valid"))
    kept = kept_links(links)
    idents = (kept.filter(F.col("import_filepath").isNotNull() & F.col("import_name").isNotNull())
              .select("repo_id", "import_filepath", "import_name").distinct()
              .groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_identifiers")))
    tests = (kept.filter(F.col("test_filepath").isNotNull() & F.col("test_name").isNotNull())
             .select("repo_id", *TEST_COLUMNS).distinct()
             .groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_tests")))
    out = (repos.select("repo_id", strip_ws(F.col("repo_url")).alias("repo_url"))
           .join(totals, "repo_id", "left").join(idents, "repo_id", "left").join(tests, "repo_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "repo_id", "repo_url",
        F.coalesce("n_links", zero).alias("n_links"),
        F.coalesce("n_valid", zero).alias("n_valid"),
        (F.coalesce("n_links", zero) - F.coalesce("n_valid", zero)).alias("n_rejected"),
        F.coalesce("n_identifiers", zero).alias("n_identifiers"),
        F.coalesce("n_tests", zero).alias("n_tests"))


def approx_distinct_identifiers_per_repo(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct identifiers per repository, plus the exact link count."""
    named = kept.filter(F.col("import_filepath").isNotNull() & F.col("import_name").isNotNull())
    return named.groupBy("repo_id").agg(
        F.approx_count_distinct(F.xxhash64("import_filepath", "import_name"), rsd).cast("bigint")
        .alias("n_identifiers_approx"),
        F.count(F.lit(1)).alias("n_links"))
