from collections import Counter
from fimforge.operators import mapping as M
from fimforge.plans.code_jobs import fim_candidates, span_metadata_for

BODIES = [
    "{\n  const a = f(1);\n  if (a) {\n    b = g(a, h());\n  }\n  function k(x) {\n    return x.y(2);\n  }\n  return a;\n}",
    "{\n  return 1;\n}",
    "{\n  é = \"😀\";\n  call(é);\n  x\n  y\n  z\n}",
]


def identifiers(spark, prefix="// file\n", suffix="\n// end"):
    rows = []
    for i, body in enumerate(BODIES):
        rows.append((1, f"src/f{i}.js", f"f{i}", f"function f{i}() " + body, f"function f{i}() ", body,
                     prefix if i != 1 else None, suffix))
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'repo_id' else 'string'}"
                                                  for c in M.IDENTIFIER_COLUMNS))


def test_every_candidate_rebuilds_the_file(spark):
    ids = identifiers(spark)
    cands = fim_candidates(span_metadata_for(ids)).collect()
    seen = Counter()
    for r in cands:
        full = (r.file_prefix_to_identifier or "") + r.identifier_header_content + r.identifier_body_content + \
            (r.file_suffix_to_identifier or "")
        for c in ("fim_call", "fim_assignment", "fim_if", "fim_function"):
            p = getattr(r, c)
            if p is not None:
                seen[c] += 1
                assert p.prefix + p.middle + p.suffix == full, c
        assert r.fim_random is not None
    assert seen["fim_call"] == 2 and seen["fim_if"] == 1 and seen["fim_function"] == 1 and seen["fim_assignment"] == 2


def test_built_dataset(spark, sf0001, tmp_path):
    """Every example is its identifier's whole file with a hole, and carries the identifier's tests and snapshot."""
    from fimforge.plans import code_jobs, mapping_jobs
    key = ["repo_id", "import_filepath", "import_name"]
    built = code_jobs.build_fim_dataset(spark, sf0001, str(tmp_path / "fim"))
    files = {}
    for r in mapping_jobs.distinct_identifiers(spark, sf0001).collect():
        text = "".join(part or "" for part in (r.file_prefix_to_identifier, r.identifier_header_content,
                                               r.identifier_body_content, r.file_suffix_to_identifier))
        files.setdefault(tuple(r[c] for c in key), set()).add(text)
    tests = {tuple(r[c] for c in key): r.tests for r in mapping_jobs.tests_per_identifier(spark, sf0001).collect()}
    repos = {r.repo_id: r.commit for r in spark.read.parquet(f"{sf0001}/repos.parquet").collect()}
    rows = built.collect()
    assert len(rows) > len(files)
    for r in rows:
        identifier = tuple(r[c] for c in key)
        # the line feeds around a run of whole lines belong to no part; short bodies have no run
        whole = f"{r.prefix}\n{r.middle}\n{r.suffix}" if r.family == "random" else r.prefix + r.middle + r.suffix
        assert whole in files[identifier] or r.family == "random" and r.middle == ""
        assert r.tests == tests[identifier] and r.middle_length in (None, len(r.middle))
        assert (r.commit or "").strip().lower() == (repos[r.repo_id] or "").strip().lower()
    assert len({r.family for r in rows}) == 5
