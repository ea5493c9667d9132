from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import diff
from fimforge import schemas
from fimforge.operators import mapping as M
from fimforge.plans import mapping_jobs as MJ

BODY = '{\n  const s = "a, \\"b\\" \\\\ 😀";\n  return f(s);\n}'


def links(spark):
    base = dict(repo_id=1, valid=True, import_filepath="src/a.js", import_name="f", test_filepath="t/a.test.js",
                test_name="works", identifier_content="function f() " + BODY,
                identifier_header_content="function f() ", identifier_body_content=BODY,
                file_prefix_to_identifier="// head\n", file_suffix_to_identifier="\n// tail")
    rows = [
        base,
        {**base, "test_name": "also works"},                       # one identifier with two tests
        {**base, "test_name": "also works"},                       # an exact duplicate link
        {**base, "valid": False, "test_name": "rejected"},
        {**base, "valid": None, "test_name": "unknown"},
        {**base, "identifier_body_content": None, "import_name": "g"},
        {**base, "import_name": None, "test_name": "nameless"},
        {**base, "import_name": "h", "file_prefix_to_identifier": None},
        {**base, "identifier_body_content": BODY + " ", "identifier_content": "x"},  # a second body of one key
        {**base, "import_filepath": "src/b.vue", "import_name": "v"},
    ]
    cols = [f.name for f in schemas.TEST_LINKS.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schemas.TEST_LINKS)


def test_split_keeps_every_row(spark):
    df = links(spark)
    kept, quarantine = M.split_links(df)
    assert kept.count() == 7
    reasons = Counter(r.reason for r in quarantine.collect())
    assert reasons == {"not_valid": 2, "incomplete": 1}
    cols = df.columns
    together = Counter(map(tuple, kept.select(cols).collect() + quarantine.select(cols).collect()))
    assert together == Counter(map(tuple, df.collect()))


def test_distinct_identifiers_keep_each_body(spark):
    ids = M.distinct_identifiers(M.kept_links(links(spark)))
    keys = Counter((r.import_filepath, r.import_name) for r in ids.collect())
    assert keys[("src/a.js", "f")] == 2 and keys[("src/a.js", None)] == 1
    conflicts = M.conflicting_identifier_bodies(M.kept_links(links(spark))).collect()
    assert [(r.import_name, r.n_bodies, r.n_links) for r in conflicts] == [("f", 2, 4)]


def test_tests_per_identifier_sorted_and_distinct(spark):
    rows = {r.import_name: r for r in M.tests_per_identifier(M.kept_links(links(spark))).collect()}
    assert None not in rows
    assert [t.test_name for t in rows["f"].tests] == ["also works", "works"] and rows["f"].n_tests == 2


def test_line_counts(spark):
    ids = M.distinct_identifiers(M.kept_links(links(spark)))
    row = M.identifier_body_line_counts(ids).filter(F.col("import_name") == "v").first()
    assert (row.num_lines, row.num_newlines, row.n_code_points, row.n_bytes) == (
        BODY.count("\n") + 1, BODY.count("\n"), len(BODY), len(BODY.encode()))


def test_yield_by_language(spark):
    ids = M.distinct_identifiers(M.kept_links(links(spark)))
    langs = {r.language: r.n_identifiers for r in M.line_fim_yield_by_language(ids).collect()}
    assert langs == {"javascript": 4, "unknown": 1}


@pytest.mark.parametrize("name", ["INGEST_TEST_LINKS", "DISTINCT_IDENTIFIERS", "DISTINCT_TEST_LINKS",
                                  "TESTS_PER_IDENTIFIER", "ATTACH_REPO_PROVENANCE", "CONFLICTING_IDENTIFIER_BODIES",
                                  "IDENTIFIER_BODY_LINE_COUNTS", "LINE_FIM_YIELD_BY_LANGUAGE", "TEST_COVERAGE_BY_REPO",
                                  "LATEST_REPO_SNAPSHOTS"])
def test_matches_reference_sql(spark, sf001, duck001, name):
    fn = getattr(MJ, name.lower())
    assert diff(fn(spark, sf001), duck001, getattr(MJ, f"{name}_SQL")) is None


def test_approx_distinct_within_tolerance(spark, sf001, duck001):
    got = {r.repo_id: (r.n_identifiers_approx, r.n_links) for r in MJ.approx_distinct_identifiers_per_repo(spark, sf001).collect()}
    exact = duck001.execute(f"""SELECT repo_id, count(DISTINCT (import_filepath, import_name)), count(*)
        FROM ({MJ.KEPT_LINKS_SQL}) WHERE import_filepath IS NOT NULL AND import_name IS NOT NULL GROUP BY 1""").fetchall()
    for repo, n, links_ in exact:
        approx, n_links = got[repo]
        assert abs(approx - n) <= 0.05 * n and n_links == links_


def test_snapshot_upsert_is_idempotent(spark, sf001, tmp_path):
    first = MJ.latest_repo_snapshots(spark, sf001, str(tmp_path / "a"))
    repos = spark.read.parquet(f"{sf001}/repos.parquet")
    from fimforge.operators import repos as R
    halves = repos.randomSplit([0.5, 0.5], seed=3)
    store = R.merge_snapshots(None, halves[1])
    store = R.merge_snapshots(store, halves[0])
    store = R.merge_snapshots(store, halves[1])
    store = R.merge_snapshots(store, repos)
    assert Counter(map(tuple, R.current_snapshots(store).collect())) == Counter(map(tuple, first.collect()))
