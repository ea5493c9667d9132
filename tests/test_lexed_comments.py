"""Comments in languages whose comments or literals nest. All code is made up for the tests."""

import pytest

from fimforge.operators.lexed_comments import strip_lexed_comments, without_comments

# «» mark what has to go.
CASES = {
    "swift": ['let a = "x // y" «// c»\n«/* a /* b /* c */ */ " */»let b = 1', 'let u = """\n/* kept */ " \\"""\n"""«//c»',
              'let s = "a \\(f("//", (1)) /* x */) b" «// c»', 'let r = ##"a " // "# b"## «// c»',
              'let p = /a\\/\\/"/ «// c»', "let q = a / b «// it's»\nlet t = b / c"],
    "scala": ['val q = \'"\' «// c»\n«/* a /* b */ c */»', 'val r = """a \\ // b""""«// c»', 'val s = s"a ${f("//")} $$ b" «// c»',
              "def `a//b`(x: 'sym) = 'x «// c»", 'val t = s"""a ${m("}")} // b""" «/* " */»'],
    "cpp": ['auto a = R"x(// " )" )x"; «// c»', "int n = 1'000'000; char c = '\"'; «/* ' */»", "«// a \\\nb»\nint x;",
            '#include <sys//io.h> «// c»\n#error don\'t «// c»\nauto s = u8"/*"; «/* /* */»'],
    "csharp": ['var p = @"c:\\x\\"; «// c»', 'var q = \'"\'; «/* /* */»', 'var r = """a "" // b"""; «// c»',
               'var s = $"a {f("//")} {{ b"; «// c»', '#region it\'s // kept\nvar t = $@"a "" {x["//"]} \\"; «// c»'],
    "php": ["it's // kept # kept\n<?php «// tor »?>\n<a href=\"http://x/#top\">it's</a>\n<?= $a «/* c */»; «# x»\n#[Pure]\n$b = 1;",
            "<?php $a = <<<EOT\n// kept \" EOTX\n  EOT; «// c»\n$b = <<<'X'\n/* it's\nX;«#»", "<?php $a = \"{$b[\"//\"]} # '\"; «// c»",
            "<?xml version='1.0'?> // kept\n<?php $a = 'a # b\n// c'; «// c?»"],
    "matlab": ["a = b' * c'; «% it's»\ns = 'it''s % kept'; «% c»", "x = 1;\n  «%{\n a ' \n  %{\n b\n  %}\n %}»\ny = [a' 'b % kept'];",
               'z = "a % kept"" b"; «%{ one line»\nw = [1, ... it\'s «% c»\n 2].\'; «%»', "switch a\n case'%a' «% c»\nend"],
}


@pytest.mark.parametrize("language,marked", [(language, marked) for language, texts in CASES.items() for marked in texts])
def test_exactly_the_comments_go(language, marked):
    import re
    text = re.sub("[«»]", "", marked)
    assert without_comments(text, language) == re.sub("«[^»]*»", "", marked)


@pytest.mark.parametrize("language,text", [
    ("swift", "/* a /* b */"), ("swift", 'let a = "b'), ("swift", '"""b"'), ("csharp", 'a = """b"'), ("scala", 'val a = """b"'), ("cpp", "char a = 'b;"), ("cpp", "/* a"),
    ("csharp", 'var a = @"b'), ("php", "<?php $a = <<<EOT\nEOTX"), ("php", "<?php 'a"), ("matlab", "a = 'b"), ("matlab", "%{\na")])
def test_unfinished_texts_are_told(language, text):
    assert without_comments(text, language) is None


def test_deep_and_long_texts():
    assert without_comments("/*" * 200 + "*/" * 200 + "a", "swift") == "a"
    assert without_comments('"' + "a//" * 400_000 + '"// c', "cpp") == '"' + "a//" * 400_000 + '"'


def test_files(spark):
    rows = [(1, "a/b.swift", "a // b\n\n\n\nc"), (2, "x.h++", "/* a\n\n\nb"), (3, "x.SWIFT", "a"), (4, "x.js", "a"), (5, "e.m", "")]
    found = strip_lexed_comments(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, "swift", "a \n\nc", "ok"), (2, "cpp", "/* a\n\n\nb", "unlexed"), (5, "matlab", "", "ok")]
