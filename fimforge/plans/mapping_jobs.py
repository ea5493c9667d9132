"""Jobs over the identifier-to-test mapping and the repository table.

Each job takes a session and a table folder and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over the tables as views; tests compare them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fimforge.operators import mapping as M
from fimforge.operators import repos as R
from fimforge.session import work_path
from fimforge.sources.tables import read_mapping, read_table, table_path

KEPT_LINKS_SQL = """
SELECT * FROM test_links
WHERE valid AND identifier_content IS NOT NULL AND identifier_header_content IS NOT NULL
  AND identifier_body_content IS NOT NULL
"""


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.kept_links(read_mapping(spark, table_path(data_dir, "test_links")))


def ingest_test_links(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Confirmed, complete links; rejected rows are written with their reason."""
    links = read_mapping(spark, table_path(data_dir, "test_links"))
    ok, quarantine = M.split_links(links)
    quarantine.write.mode("overwrite").parquet(quarantine_path or work_path(spark, "quarantine"))
    return ok


INGEST_TEST_LINKS_SQL = KEPT_LINKS_SQL


def distinct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_identifiers(kept(spark, data_dir))


DISTINCT_IDENTIFIERS_SQL = f"""
SELECT DISTINCT repo_id, import_filepath, import_name, identifier_content, identifier_header_content,
       identifier_body_content, file_prefix_to_identifier, file_suffix_to_identifier
FROM ({KEPT_LINKS_SQL})
"""


def distinct_test_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_test_links(kept(spark, data_dir))


DISTINCT_TEST_LINKS_SQL = f"""
SELECT DISTINCT repo_id, import_filepath, import_name, test_filepath, test_name FROM ({KEPT_LINKS_SQL})
"""


def tests_per_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tests_per_identifier(kept(spark, data_dir))


TESTS_PER_IDENTIFIER_SQL = f"""
SELECT repo_id, import_filepath, import_name,
       list(struct_pack(test_filepath := test_filepath, test_name := test_name)
            ORDER BY test_filepath NULLS FIRST, test_name NULLS FIRST) AS tests,
       CAST(count(*) AS INTEGER) AS n_tests
FROM (SELECT DISTINCT repo_id, import_filepath, import_name, test_filepath, test_name FROM ({KEPT_LINKS_SQL})
      WHERE import_filepath IS NOT NULL AND import_name IS NOT NULL)
GROUP BY repo_id, import_filepath, import_name
"""


def attach_repo_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.attach_repo_provenance(kept(spark, data_dir), read_table(spark, data_dir, "repos"))


ATTACH_REPO_PROVENANCE_SQL = f"""
SELECT k.repo_id, k.import_filepath, k.import_name,
       regexp_replace(r.repo_url, '^\\s+|\\s+$', '', 'g') AS repo_url,
       regexp_replace(r."commit", '^\\s+|\\s+$', '', 'g') AS "commit"
FROM (SELECT DISTINCT repo_id, import_filepath, import_name FROM ({KEPT_LINKS_SQL})) k
LEFT JOIN repos r USING (repo_id)
"""


def conflicting_identifier_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.conflicting_identifier_bodies(kept(spark, data_dir))


CONFLICTING_IDENTIFIER_BODIES_SQL = f"""
SELECT repo_id, import_filepath, import_name, count(DISTINCT identifier_body_content) AS n_bodies,
       count(*) AS n_links
FROM ({KEPT_LINKS_SQL}) WHERE import_filepath IS NOT NULL AND import_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT identifier_body_content) >= 2
"""


def identifier_body_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.identifier_body_line_counts(distinct_identifiers(spark, data_dir))


IDENTIFIER_BODY_LINE_COUNTS_SQL = f"""
SELECT repo_id, import_filepath, import_name, identifier_body_content,
  CAST(length(identifier_body_content) - length(replace(identifier_body_content, chr(10), '')) + 1 AS INTEGER) AS num_lines,
  CAST(length(identifier_body_content) - length(replace(identifier_body_content, chr(10), '')) AS INTEGER) AS num_newlines,
  CAST(length(identifier_body_content) AS INTEGER) AS n_code_points,
  CAST(octet_length(encode(identifier_body_content)) AS INTEGER) AS n_bytes
FROM ({DISTINCT_IDENTIFIERS_SQL})
"""


def line_fim_yield_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.line_fim_yield_by_language(distinct_identifiers(spark, data_dir))


LINE_FIM_YIELD_BY_LANGUAGE_SQL = f"""
WITH d AS (
  SELECT CASE split_part(import_filepath, '.', -1)
           WHEN 'js' THEN 'javascript' WHEN 'ts' THEN 'typescript'
           WHEN 'jsx' THEN 'javascriptreact' WHEN 'tsx' THEN 'typescriptreact' ELSE 'unknown' END AS language,
         length(identifier_body_content) - length(replace(identifier_body_content, chr(10), '')) AS n
  FROM ({DISTINCT_IDENTIFIERS_SQL}))
SELECT language, count(*) AS n_identifiers, count(*) FILTER (WHERE n >= 4) AS n_eligible,
       count(*) FILTER (WHERE n >= 1) AS n_multiline
FROM d GROUP BY language
"""


def test_coverage_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    links = read_mapping(spark, table_path(data_dir, "test_links"))
    return M.test_coverage_by_repo(links, read_table(spark, data_dir, "repos"))


TEST_COVERAGE_BY_REPO_SQL = f"""
SELECT r.repo_id, regexp_replace(r.repo_url, '^\\s+|\\s+$', '', 'g') AS repo_url,
  (SELECT count(*) FROM test_links t WHERE t.repo_id = r.repo_id) AS n_links,
  (SELECT count(*) FROM test_links t WHERE t.repo_id = r.repo_id AND t.valid) AS n_valid,
  (SELECT count(*) FROM test_links t WHERE t.repo_id = r.repo_id AND t.valid IS NOT TRUE) AS n_rejected,
  (SELECT count(*) FROM (SELECT DISTINCT import_filepath, import_name FROM ({KEPT_LINKS_SQL}) k
     WHERE k.repo_id = r.repo_id AND import_filepath IS NOT NULL AND import_name IS NOT NULL)) AS n_identifiers,
  (SELECT count(*) FROM (SELECT DISTINCT test_filepath, test_name FROM ({KEPT_LINKS_SQL}) k
     WHERE k.repo_id = r.repo_id)) AS n_tests
FROM repos r
"""


def approx_distinct_identifiers_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_distinct_identifiers_per_repo(kept(spark, data_dir))


def latest_repo_snapshots(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Upsert every crawl into the snapshot log and rewrite the current snapshot table by
    repo_key.

    The crawls are merged twice, once into an empty store and once more into the stored log,
    which leaves both tables unchanged: the upsert is idempotent.
    """
    repos = read_table(spark, data_dir, "repos")
    root = store_path or work_path(spark, "repo_snapshots")
    log = None
    for version in ("v1", "v2"):
        log_path = os.path.join(root, version, "snapshot_log")
        R.merge_snapshots(log, repos).write.mode("overwrite").parquet(log_path)
        log = spark.read.parquet(log_path)
        R.current_snapshots(log).write.mode("overwrite").parquet(os.path.join(root, version, "current"))
    return spark.read.parquet(os.path.join(root, "v2", "current"))


LATEST_REPO_SNAPSHOTS_SQL = """
WITH k AS (
  SELECT regexp_replace(lower(regexp_replace(repo_url, '^\\s+|\\s+$', '', 'g')), '\\.git$', '') AS repo_key,
         repo_id, regexp_replace("commit", '^\\s+|\\s+$', '', 'g') AS "commit", crawled_at FROM repos)
SELECT repo_key, b.repo_id AS repo_id, b."commit" AS "commit", b.crawled_at AS crawled_at, n_snapshots
FROM (SELECT repo_key, arg_max(struct_pack(repo_id := repo_id, "commit" := "commit", crawled_at := crawled_at),
                              (crawled_at, repo_id)) AS b, count(*) AS n_snapshots
      FROM k GROUP BY repo_key)
"""
