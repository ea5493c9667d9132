"""Comment removal by language, one regular-expression pass per file.

Each language has a pattern whose first group matches the literals that may contain comment
markers (strings, character and template literals, and for Rust its block comments, which
stay) and whose other alternatives match the comments to delete. Replacing every match with
its first group deletes exactly the comments' characters, keeps the newline that ends a line
comment, and leaves literals intact. Runs of two or more newlines then collapse to two.

A file that does not lex (an unterminated literal or comment leaves a quote or comment
opener behind once every complete lexeme is removed) keeps its text, with status 'unlexed'.
Every branch uses a literal pattern, so Spark compiles each pattern once per task; there is
no shuffle. In JavaScript and TypeScript, what stands before a slash or quote tells regular
expressions from divisions and the text of markup from code. Templates are followed through three
levels of templates inside their substitutions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimforge.functions.text import collapse_blank_lines

# Quantifiers are possessive: a very long literal or comment can't overflow the regex stack.
_DQ = r'"(?:[^"\\\n]++|\\[\s\S])*+"'
_SQ = r"'(?:[^'\\\n]++|\\[\s\S])*+'"
# What may stand before a slash or apostrophe is looked up behind it, so only there and not at every character.
_REGEX = (r"/(?![*/\s])(?<=(?:^|[(,=:\[!&|?{};+*%~^]|\b(?:return|case|typeof))\s{0,40}/)"
          r"(?:[^\\/\[\n]|\\[^\n]|\[(?:[^\]\\\n]|\\[^\n])*+\])++/\w*+")
# Text between tags on one line, and apostrophes after a letter, where no string can begin.
_MARKUP_TEXT = r"(?<=[\w\"'}/]>)[^<>{};=()\n]++(?=[<{])"
_APOSTROPHE = (r"'(?<=\p{L}')(?<!\b(?:return|case|typeof|in|of|else|default|import|from|extends|yield|await|throw|delete|void|"
               r"keyof|as)')")


def _template(levels: int) -> str:
    """Template literals whose substitutions hold code with up to ``levels`` levels of further templates."""
    inner = f"|{_template(levels - 1)}" if levels else ""
    code = rf"(?:[^`{{}}\"']++|{_DQ}|{_SQ}|\{{[^`{{}}]*+\}}{inner})*+"
    return rf"`(?:[^`\\$]++|\\[\s\S]|\$(?!\{{)|\$\{{{code}\}})*+`"


_RAW_BACKTICK = r"`[^`]*`"
_BLOCK = r"/\*(?:[^*]++|\*(?!/))*+\*/"
_LINE_SLASH = r"//[^\n]*"
_LINE_HASH = r"#[^\n]*"
_PY_TRIPLE = r"'''(?:[^'\\]++|\\[\s\S]|'(?!''))*+'''|\"\"\"(?:[^\"\\]++|\\[\s\S]|\"(?!\"\"))*+\"\"\""
_JAVA_TEXT_BLOCK = r"\"\"\"(?:[^\"\\]++|\\[\s\S]|\"(?!\"\"))*+\"\"\""
_RUST_CHAR = r"'(?:\\[^'\n]{1,10}|[^'\\\n])'"
_RUST_RAW = r"r(#*)\"[\s\S]*?\"\2"

# grammar -> (literals kept, comments removed, characters that must not survive lexing)
RULES: dict[str, tuple[str, str, tuple[str, ...]]] = {
    "java": (f"{_JAVA_TEXT_BLOCK}|{_DQ}|{_SQ}", f"{_LINE_SLASH}|{_BLOCK}", ('"', "'", "/*")),
    **dict.fromkeys(("javascript", "typescript", "tsx"), (
        f"{_template(3)}|{_REGEX}|{_MARKUP_TEXT}|{_APOSTROPHE}|{_DQ}|{_SQ}", f"{_LINE_SLASH}|{_BLOCK}", ('"', "'", "`", "/*"))),
    "go": (f"{_DQ}|{_RAW_BACKTICK}|{_SQ}", f"{_LINE_SLASH}|{_BLOCK}", ('"', "`", "'", "/*")),
    "rust": (f"{_DQ}|{_RUST_CHAR}|{_BLOCK}", _LINE_SLASH, ('"', "/*")),
    "python": (f"{_PY_TRIPLE}|{_DQ}|{_SQ}", _LINE_HASH, ('"', "'")),
    "ruby": (f"{_DQ}|{_SQ}", _LINE_HASH, ('"', "'")),
}


def _strip_pattern(keep: str, drop: str) -> str:
    return f"({keep})|{drop}"


def _lexes(text: Column, keep: str, drop: str, openers: tuple[str, ...]) -> Column:
    rest = F.regexp_replace(text, F.lit(f"{keep}|{drop}"), F.lit(""))
    bad = None
    for o in openers:
        c = rest.contains(o)
        bad = c if bad is None else (bad | c)
    return ~bad


def strip_comments(files: DataFrame, grammar: Column, language: Column) -> DataFrame:
    """(file_id, language, stripped, status) for files with a supported grammar."""
    stripped = F.lit(None).cast("string")
    ok = F.lit(None).cast("boolean")
    for g, (keep, drop, openers) in RULES.items():
        text = F.col("text")
        stripped = F.when(grammar == g, collapse_blank_lines(
            F.regexp_replace(text, F.lit(_strip_pattern(keep, drop)), F.lit("$1")))).otherwise(stripped)
        ok = F.when(grammar == g, _lexes(text, keep, drop, openers)).otherwise(ok)
    rows = files.withColumn("_grammar", grammar).filter(F.col("_grammar").isNotNull()) \
        .withColumn("_ok", ok)
    return rows.select(
        "file_id", language.alias("language"),
        F.when(F.col("_ok"), stripped).otherwise(F.col("text")).alias("stripped"),
        F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("unlexed")).alias("status"))
