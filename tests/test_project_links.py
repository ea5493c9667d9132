"""Links from tests to the code they call, on small made-up projects."""

from pyspark.sql import functions as F

from fimforge.operators.project_links import java_test_links, script_test_links
from fimforge.plans import project_jobs

CODE = """// used by all
export function add(a: number, b = 2): number { return a + b; }
function hidden() {}
export default async function main() { hidden(); }
export const arrow = () => 1;
"""
TEST = """import start, { add as plus, arrow, missing } from '../src/code';
import * as all from "../src/code.ts";
import { other } from 'package';
describe('d', () => {
  it('it\\'s added', () => { expect(plus(1)).toBe(3); plus(2); other(); arrow(); });
  test("by namespace", async function () { await all.add(1); all.hidden(); });
  it('by default', done => start());
  it('not called', () => { start; "plus(1)"; /* plus(1) */ });
  it(`no literal`, () => plus(1));
  helper('no test', () => plus(1));
});
plus(0);
"""


def test_script_links(spark):
    rows = [(1, 7, "src/code.ts", CODE), (2, 7, "test/code.test.ts", TEST), (3, 7, "src/code.ts", CODE.replace("add", "sum")),
            (4, 7, "test/broken.test.ts", TEST + "("), (5, 7, "test/helper.ts", TEST), (6, 8, "src/code.ts", CODE)]
    files = spark.createDataFrame(rows, "file_id long, repo_id long, path string, text string").withColumn(
        "grammar", F.lit("typescript"))
    links = script_test_links(files).collect()
    assert sorted((r.import_filepath, r.import_name, r.test_filepath, r.test_name) for r in links) == [
        ("src/code.ts", name, "test/code.test.ts", test) for name, test in (
            ("add", "by namespace"), ("add", "it's added"), ("main", "by default"))]
    for r in links:
        assert r.file_prefix_to_identifier + r.identifier_content + r.file_suffix_to_identifier == CODE
        assert r.identifier_header_content + r.identifier_body_content == r.identifier_content
    assert {r.identifier_header_content for r in links} == {
        "export function add(a: number, b = 2): number ", "export default async function main() "}


def test_mapping_is_read_by_the_mapping_jobs(spark, sf0001, tmp_path):
    from fimforge.plans import mapping_jobs
    links = project_jobs.build_test_mapping(spark, sf0001, str(tmp_path))
    assert mapping_jobs.ingest_test_links(spark, str(tmp_path)).count() == links.count() > 0
