"""Jobs over whole projects, on small ones made up for the tests and against brute force."""

import re

from pyspark.sql import functions as F

from fimforge.operators.function_changes import function_changes
from fimforge.operators.repo_context import retrieve_context
from fimforge.plans import evaluation_jobs, project_jobs


def brute_force_context(holes, files, n_items):
    def words(lines):
        return set(re.findall(r"[A-Za-z0-9_$]+", "\n".join(lines)))
    found = []
    for example, repo, own_path, prefix in holes:
        asked, scored = words(prefix.split("\n")[-20:]), []
        for file_id, file_repo, path, text in files:
            lines = text.split("\n")
            for at in range(0, len(lines), 10):
                chunk = words(lines[at:at + 20])
                if file_repo == repo and path != own_path and asked & chunk:
                    scored.append((-len(asked & chunk) / len(asked | chunk), path, at, file_id, "\n".join(lines[at:at + 20])))
        found += [(example, rank, path, at, -score, text)
                  for rank, (score, path, at, _, text) in enumerate(sorted(scored)[:n_items], 1)]
    return found


def test_context_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("fimforge.operators.repo_context.GROUP_CHUNKS", 7)
    code = ["\n".join(f"word{(k * line) % 13} = $x_{line % (k + 2)}; é" for line in range(k * 3)) for k in range(12)]
    files = [(k, k % 2, f"src/{'é' if k == 4 else 'f'}{k // 3}.js", text) for k, text in enumerate([*code, code[5], "", "a\n"])]
    holes = [(1, 0, "src/f0.js", code[8]), (2, 1, "src/f1.js", code[5] + "\n"), (3, 1, "x", ""), (4, 9, "x", "word1"), (5, 0, "x", "word1 a")]
    found = retrieve_context(spark.createDataFrame(holes, "example_id long, repo_id long, import_filepath string, prefix string"),
                             spark.createDataFrame(files, "file_id long, repo_id long, path string, text string"), 6)
    assert sorted(map(tuple, found.collect())) == brute_force_context(holes, files, 6)


def test_context_is_read_by_the_prompt_job(spark, sf0001, tmp_path):
    found = project_jobs.retrieve_repo_context(spark, sf0001, str(tmp_path))
    assert found.count() > 0
    prompts = evaluation_jobs.fim_prompts(spark, str(tmp_path))
    assert prompts.count() > 0


def test_function_changes(spark):
    one = {"a.js": "function same() { return 1 }\nexport async function edited() { a() }\nfunction gone() {}\nfunction moves() { m() }",
           "b.js": "function twice() {}", "c.js": "function twice() {}", "bad.js": "function x() {}", "worse.js": "function y( {"}
    two = {"a.js": "const k = 1;\nexport default function same() { return 1 }\nasync function edited() { b() }\nfunction* g() {}\n"
                   "function dup() { 1 }\nfunction dup() { 2 }\nif (k) { function inner() {} }",
           "n.js": "function moves() { m() }\nfunction twice() {}", "bad.js": None, "worse.js": "function y() {}", "z.js": "function z() {}"}
    three = two | {"bad.js": "function x() {}", "a.js": "function dup() { 2 }\n" + two["a.js"].split("function dup")[0]}
    rows = [(100 * revision + k, 7, revision, path, text) for revision, files in ((1, one), (3, two), (4, three))
            for k, (path, text) in enumerate(files.items())] + [(1000, 8, 1, "a.js", "function only() {}")]
    files = spark.createDataFrame(rows, "file_id long, repo_id long, revision int, path string, text string").withColumn(
        "grammar", F.lit("javascript"))
    found = [tuple(r)[1:] for r in function_changes(files).collect()]
    assert sorted((r for r in found if r[0] == 3), key=str) == sorted([
        (3, "same", "a.js", "a.js", "unchanged"), (3, "edited", "a.js", "a.js", "changed"), (3, "gone", "a.js", None, "removed"),
        (3, "moves", "a.js", "n.js", "moved"), (3, "twice", "b.js", "n.js", "moved"), (3, "twice", "c.js", None, "removed"),
        (3, "dup", None, "a.js", "added"), (3, "z", None, "z.js", "added")], key=str)
    assert {r[1]: r[4] for r in found if r[0] == 4} == dict.fromkeys(("same", "edited", "dup", "moves", "twice", "z", "y"), "unchanged")
