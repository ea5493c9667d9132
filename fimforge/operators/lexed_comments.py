"""Comment removal for languages whose comments or literals nest: Swift, Scala, C++, C#, PHP and MATLAB.

Spark's regular expressions have no recursion, so each text is read in a Python task with the ``regex`` package. A
language is one pattern of three parts: what may hold comment marks without being a comment (literals, and in PHP the
text outside its tags), the comments, and the openers that are left over when a literal or comment never ends.
"""

from __future__ import annotations

from functools import cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fimforge.functions.text import collapse_blank_lines
from fimforge.operators.source_files import language_of

EXTENSIONS = {
    "swift": "swift",
    "m": "matlab",
    **dict.fromkeys(("c", "cc", "cpp", "cxx", "c++", "h++", "hh", "h", "hpp", "pc", "pcc"), "cpp"),
    **dict.fromkeys(("cs", "csx"), "csharp"),
    **dict.fromkeys(("php", "phtml", "php3", "php4", "php5", "php6", "php7", "phps"), "php"),
    **dict.fromkeys(("sbt", "sc", "scala"), "scala"),
}

_LINE = r"//[^\n]*+"
_BLOCK = r"/\*(?:[^*]++|\*(?!/))*+\*/"
_NESTED = r"/\*(?:[^*/]++|(?&block)|\*(?!/)|/(?!\*))*+\*/"
_STRING = r'"(?:[^"\\\n]++|\\.)*+"'
# Where three quotes open a longer literal.
_SHORT_STRING = r'"(?!"")(?:[^"\\\n]++|\\.)*+"'
_CHARACTER = r"'(?:[^'\\\n]++|\\.)++'"


def _braces(opener: str, closer: str) -> str:
    """Code in brackets inside a literal, with the literals and brackets that it holds."""
    return rf"\{opener}(?:[^\{opener}\{closer}\"']++|(?&literal)|'|(?&code))*+\{closer}"


# language -> (literals, comments, openers without an end, parts that the others refer to)
RULES: dict[str, tuple[str, str, str, dict[str, str]]] = {
    "swift": ("(?&literal)", f"{_LINE}|(?&block)", r'"|/\*', {
        "block": _NESTED,
        "code": _braces("(", ")"),
        "literal": r'(?P<hashes>\#++)(?:"""(?:.*?)"""|"[^\n]*?"|/.*?/)(?P=hashes)'
                   r'|"""(?:[^"\\]++|\\(?&code)|\\.|"(?!""))*+"""|"(?!"")(?:[^"\\\n]++|\\(?&code)|\\.)*+"'
                   r"|(?<=[=(,:\[{;&|!?]\s*|\breturn\s+)/(?![\s/*])(?:[^\\/\n\[]|\\.|\[(?:[^\]\\\n]|\\.)*+\])++/"}),
    "scala": ("(?&literal)", f"{_LINE}|(?&block)", r'"|/\*', {
        "block": _NESTED,
        "code": _braces("{", "}"),
        "literal": r'(?<=\w)"""(?:[^"$]++|\$(?&code)|\$|"(?!""))*+""""*+|"""(?:[^"]++|"(?!""))*+""""*+'
                   r'|(?<=\w)"(?:[^"\\\n$]++|\\.|\$"|\$(?&code)|\$)*+"|' + _SHORT_STRING
                   + r"|'(?:\\u++[0-9a-fA-F]{4}|\\.|[^\\'\n])'|`[^`\n]*+`"}),
    # A line comment goes on after a backslash at its line's end; digits can have quotes between them.
    "cpp": (r'(?<!\w)(?:u8|[uUL])?R"(?P<tag>[^\s()\\"]*+)\(.*?\)(?P=tag)"|(?<!\w)\.?\d(?:\'?[\w.])*+'
            r"|^[ \t]*\#[ \t]*(?:include[ \t]*<[^>\n]*+>|(?:error|warning)\b(?:[^/\n]|/(?![/*]))*+)"
            f"|{_STRING}|{_CHARACTER}", rf"//(?:\\\n|[^\n])*+|{_BLOCK}", r"""["']|/\*""", {}),
    "csharp": (r"(?&literal)|^[ \t]*\#[ \t]*(?:region|error|warning)\b[^\n]*+", f"{_LINE}|{_BLOCK}", r"""["']|/\*""", {
        "code": _braces("{", "}"),
        "literal": r'\$*+(?P<quotes>"{3,})(?!").*?(?<!")(?P=quotes)(?!")|(?:\$@|@\$)"(?:[^"{]++|""|\{\{|(?&code)|\{)*+"'
                   r'|@"(?:[^"]++|"")*+"|\$"(?:[^"\\{\n]++|\\.|\{\{|(?&code)|\{)*+"' + f"|{_SHORT_STRING}|{_CHARACTER}"}),
    "php": (r"(?:\A|\?>).*?(?:<\?(?:(?i:php)(?!\w)|=|(?=\s))|\Z)|(?i:\b__halt_compiler\b).*|(?&literal)",
            rf"(?://|\#(?!\[))(?:[^\n?]++|\?(?!>))*+|{_BLOCK}", r"""["'`]|/\*|<<<[ \t]*["']?\w""", {
                "code": _braces("{", "}"),
                "literal": r"""<<<[ \t]*(?P<mark>["']?)(?P<end>\w++)(?P=mark)\n.*?(?<=\n)[ \t]*(?P=end)\b|'(?:[^'\\]++|\\.)*+'"""
                           r'|"(?:[^"\\{]++|\\.|(?=\{\$)(?&code)|\{)*+"|`(?:[^`\\]++|\\.)*+`'}),
    # A quote right after a value transposes it. What follows "..." on a line is no code.
    "matlab": (r"""(?:(?<![\w)\]}'".])|(?<=\b(?:case|if|elseif|while)))'(?:[^'\n]++|'')*+'|"(?:[^"\n]++|"")*+"|\.\.\.[^%\n]*+""",
               r"(?<=^[ \t]*)(?&block)|(?!(?<=^[ \t]*)%\{[ \t]*$)%[^\n]*+", r"""(?<![\w)\]}'".])'|"|%\{""", {
                   "block": r"%\{[ \t]*+\n(?:[ \t]*+(?:(?&block)[ \t]*+\n|(?!%[{}][ \t]*$)[^\n]*+\n))*+[ \t]*+%\}(?=[ \t]*$)"}),
}


@cache
def _pattern(language: str) -> regex.Pattern:
    literals, comments, openers, parts = RULES[language]
    defined = "".join(f"(?P<{name}>{part})" for name, part in parts.items())
    return regex.compile(f"(?(DEFINE){defined})(?:(?P<comment>{comments})|{literals}|(?P<open>{openers}))",
                         regex.DOTALL | regex.MULTILINE)


def without_comments(text: str, language: str) -> str | None:
    """The text without its comments, or None if a literal or comment has no end."""
    kept, at = [], 0
    for found in _pattern(language).finditer(text):
        if found["open"] is not None:
            return None
        if found["comment"] is not None:
            kept.append(text[at:found.start()])
            at = found.end()
    return "".join([*kept, text[at:]])


@F.pandas_udf(StringType())
def _without_comments(texts: pd.Series, languages: pd.Series) -> pd.Series:
    return pd.Series([without_comments(text, language) for text, language in zip(texts, languages)], dtype=object)


def strip_lexed_comments(files: DataFrame) -> DataFrame:
    """``(file_id, language, stripped, status)`` for those of ``files(file_id, path, text)`` in one of the six languages.

    Runs of blank lines become one. A text in which a literal or comment has no end stays whole, with status
    ``unlexed``. Texts must not be null.
    """
    known = files.select("file_id", "text", language_of(F.col("path"), EXTENSIONS).alias("language")).where("language IS NOT NULL")
    lexed = known.withColumn("code", _without_comments("text", "language"))
    return lexed.select("file_id", "language", F.coalesce(collapse_blank_lines(F.col("code")), "text").alias("stripped"),
                        F.when(F.col("code").isNull(), "unlexed").otherwise("ok").alias("status"))
