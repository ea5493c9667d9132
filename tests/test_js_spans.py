from collections import Counter

import pytest
from pyspark.sql import functions as F

from fimforge.operators import mapping as M
from fimforge.operators.js_spans import (assignment_spans, call_spans, function_spans, if_spans, parsed_texts,
                                         span_rows)
from fimforge.plans.code_jobs import span_metadata_for

FIXTURE = '{\n  const s = "é(";\n  if (n > 0) {\n    total = add(n, 1);\n  }\n  function inc(x) {\n    return x + 1;\n  }\n  return new Box(total);\n}'


def tables(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "fid int, text string")
    return parsed_texts(df)


def spans(st_, df):
    rows = span_rows(st_, df, "fid").collect()
    return sorted((r.fid, r.node_type, r.text, r.start_byte, r.end_byte, r.start_row, r.start_col) for r in rows)


def test_fixture_body(spark):
    st_ = tables(spark, [FIXTURE])
    assert spans(st_, assignment_spans()) == sorted([
        (0, "variable_declarator", 's = "é("', 10, 19, 1, 8),
        (0, "assignment_expression", "total = add(n, 1)", 40, 57, 3, 4)])
    assert spans(st_, call_spans()) == [
        (0, "call_expression", "add(n, 1)", 48, 57, 3, 12),
        (0, "new_expression", "new Box(total)", 114, 128, 8, 9)]
    ifs = spans(st_, if_spans())
    assert [(t[3], t[4], t[5], t[6]) for t in ifs] == [(23, 62, 2, 2)]
    fns = spans(st_, function_spans())
    assert [(t[1], t[3], t[4], t[5], t[6]) for t in fns] == [("function_declaration", 65, 104, 5, 2)]


def test_nested_chained_and_else_if(spark):
    text = ("function f(a) {\n  a.b(c(d)).e();\n  if (x == 1) { y += 1; } else if (z) { w(); } else { v = 2; }\n"
            "  const g = (k) => k;\n  const s = 'x // y';\n}")
    st_ = tables(spark, [text])
    calls = [t[2] for t in spans(st_, call_spans())]
    assert Counter(calls) == Counter(["a.b(c(d))", "c(d)", "a.b(c(d)).e()", "w()"])
    assigns = [t[2] for t in spans(st_, assignment_spans())]
    assert sorted(assigns) == sorted(["v = 2", "g = (k) => k", "s = 'x // y'"])
    ifs = sorted(t[2] for t in spans(st_, if_spans()))
    assert ifs == ["if (x == 1) { y += 1; } else if (z) { w(); } else { v = 2; }",
                   "if (z) { w(); } else { v = 2; }"]
    assert [t[2].split("(")[0] for t in spans(st_, function_spans())] == ["function f"]


def test_methods_and_raw_calls(spark):
    text = "const o = { m(a) { return tag`x`; }, async n() {} };\nclass K { static s() { super.t(); } }"
    st_ = tables(spark, [text])
    fns = sorted((t[1], t[2].split("(")[0]) for t in spans(st_, function_spans()))
    assert fns == [("method_definition", "async n"), ("method_definition", "m"), ("method_definition", "static s")]
    raw = sorted(t[2] for t in spans(st_, call_spans(raw=True)))
    assert raw == ["super.t()", "tag`x`"]


def test_unparsed_texts(spark):
    texts = ['function f() { const s = "abc; }', "function f() { g(; }", "function f() {\n  m(a) {\n  run();\n}\n}",
             "package a.b;\nimport java.util.List;\npublic class X {}\n", "function ok() {}",
             "  m(a) {\n    run();\n  }\n\n  async n() {\n    go();\n  }\n"]
    st_ = tables(spark, texts)
    status = {r.fid: r.status for r in st_.collect()}
    assert status == {0: "unparsed", 1: "unparsed", 2: "unparsed", 3: "unparsed", 4: "ok", 5: "ok"}
    assert span_rows(st_, call_spans(), "fid").filter(F.col("fid") < 4).count() == 0
    methods = sorted((t[1], t[2].split("(")[0]) for t in spans(st_, function_spans()) if t[0] == 5)
    assert methods == [("method_definition", "async n"), ("method_definition", "m")]
    assert sorted(t[2] for t in spans(st_, call_spans()) if t[0] == 5) == ["go()", "run()"]


def test_function_line_cap_in_metadata(spark):
    def body(n_lines):
        inner = "\n".join(["    x();"] * (n_lines - 2))
        return "{\n  function big() {\n" + inner + "\n  }\n}"

    rows = [(1, "a.js", "f", body(299)), (1, "b.js", "f", body(300))]
    df = spark.createDataFrame(rows, "repo_id long, import_filepath string, import_name string, "
                                     "identifier_body_content string")
    for c in M.IDENTIFIER_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(""))
    meta = {r.import_filepath: r for r in span_metadata_for(df).collect()}
    assert len(meta["a.js"].functions) == 1 and meta["a.js"].functions[0].text.count("\n") + 1 == 299
    assert len(meta["b.js"].functions) == 0
    assert len(meta["a.js"].calls) == 297




@pytest.mark.parametrize("source,functions,calls,assignments", [
    ("function f(a: number): string { return a as string }", ["f"], [], []),
    ("class A { m(x: number): string { return x!.y<T>() } }", ["m"], ["x!.y<T>()"], []),
    ("const n: number = 1", [], [], ["declarator n: number = 1"]),
    ("const { a = 1 } = opts", [], [], ["declarator { a = 1 } = opts"]),
    ("class A { x = 1; y: Map<string, B> = new Map<string, B>() }", [], ["new Map<string, B>()"], []),
    ("function* g() { yield 1 }", [], [], []),
    ('s.replace(/\'/g, "")', [], ['s.replace(/\'/g, "")'], []),
    ("const a = 1\nlet b = a\nb = 2 as C\nc()", [], ["c()"], ["declarator a = 1", "declarator b = a", "expression b = 2 as C"]),
    ("this.#run()", [], ["this.#run()"], []),
    ("for (let i = 0, n = f(); i < n; i++) x[i] = i", [], ["f()"], ["declarator i = 0", "declarator n = f()", "expression x[i] = i"]),
    ("const f = async <T,>(x: T): Promise<T> => x\nf<string>('a')", [], ["f<string>('a')"],
     ["declarator f = async <T,>(x: T): Promise<T> => x"]),
    ("type A = { b(): string } | null\ninterface B { c(): void }\nenum D { E = 1 }\nd()", [], ["d()"], []),
    ("x = `a${b(`q${c()}`)}d`", [], ["b(`q${c()}`)", "c()"], ["expression x = `a${b(`q${c()}`)}d`"]),
    ("function f({ a = 1 }, b = 2) { return a ? b : f(b) }", ["f"], ["f(b)"], []),
    ("a = b ? c = 1 : d\n;(e || f)()", [], ["(e || f)()"], ["expression a = b ? c = 1 : d", "expression c = 1"]),
])
def test_types_and_missing_semicolons(spark, source, functions, calls, assignments):
    parsed = parsed_texts(spark.createDataFrame([(0, source, "typescript")], "fid int, text string, grammar string"))
    found = parsed.select("status", call_spans().alias("c"), function_spans().alias("f"), assignment_spans().alias("a")).first()
    assert found.status == "ok" and [f.name for f in found.f] == functions
    assert sorted(c.text for c in found.c) == sorted(calls)
    assert sorted(f"{a.node_type.split('_')[-1]} {a.text}" for a in found.a) == sorted(assignments)


def test_if_without_semicolons_and_markup(spark):
    source = "if (a) b()\nelse if (c) d()\nelse { e() }\nconst m = <p title='x' on={() => f(1)}>It's {g()}</p>\nh()"
    parsed = parsed_texts(spark.createDataFrame([(0, source, "javascript")], "fid int, text string, grammar string"))
    found = parsed.select(call_spans().alias("c"), if_spans().alias("i"), assignment_spans().alias("a")).first()
    assert [i.text for i in found.i] == [source.split("\nconst")[0], source.split("\nconst")[0].split("else ", 1)[1]]
    assert [c.text for c in found.c] == ["b()", "d()", "e()", "f(1)", "g()", "h()"] and len(found.a) == 1
