"""Which functions tests call: links from test files to the code of whole projects.

Imports, exports, tests and calls are read off each file's tokens. Links then come from joins: imports with the project's
files, and calls with the functions that the imported file exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimforge.functions.text import byte_slice
from fimforge.operators.java import JavaFiles
from fimforge.operators.js_spans import holds, is_call, is_new, parsed_texts, places, tok, token

TEST_FILE = r"\.(test|spec)\.[^/]*$"
EXTENSIONS = ("", ".ts", ".tsx", ".js", ".jsx")
LINK_COLUMNS = ["repo_id", "valid", "import_filepath", "import_name", "test_filepath", "test_name", "identifier_content",
                "identifier_header_content", "identifier_body_content", "file_prefix_to_identifier",
                "file_suffix_to_identifier"]
DEFAULT, EVERYTHING = "default", "*"


def string_value(literal: Column) -> Column:
    """What a quoted literal stands for."""
    plain = F.substring(literal, F.lit(2), F.length(literal) - 2)
    for letter, character in (("n", "\n"), ("t", "\t"), ("r", "\r")):
        plain = F.regexp_replace(plain, F.lit(rf"(?<!\\)((?:\\\\)*)\\{letter}"), F.lit("$1" + character))
    return F.regexp_replace(plain, F.lit(r"\\([^\n])"), F.lit("$1"))


def _imports() -> Column:
    """The names that a file imports from relative paths: local name, exported name and path."""
    def source(at: Column) -> Column:
        return F.get(F.filter(F.sequence(at, F.size("tokens") - 1), lambda k: token(k)["kind"] == "string"), F.lit(0))

    def names(at: Column) -> Column:
        end = source(at)
        own = F.filter(F.when(end > at + 1, F.sequence(at + 1, end - 1)).otherwise(F.array().cast("array<int>")),
                       lambda k: (token(k)["kind"] == "word") & (k < end - 1) & tok(k + 1).isin(",", "}", "from"))
        return F.transform(own, lambda k: F.struct(
            tok(k).alias("local"),
            F.when(tok(k - 1) == "as", tok(k - 2)).when(token(k)["around"] == "object", tok(k)).otherwise(DEFAULT)
            .alias("exported"), string_value(tok(end)).alias("path")))

    statements = places(lambda at: (tok(at) == "import") & (token(at)["stmt"] == at) & (token(at)["up"] == -1)
                        & ~tok(at + 1).isin("(", "."))
    return F.filter(F.flatten(F.transform(statements, names)), lambda name: name["path"].startswith("."))


def _exports() -> Column:
    """Exported function declarations with the byte ranges of header and body."""
    def word(at: Column) -> Column:
        after = at + F.when(tok(at + 1) == "default", 2).otherwise(1)
        return after + F.when(tok(after) == "async", 1).otherwise(0)

    found = places(lambda at: (tok(at) == "export") & (token(at)["up"] == -1) & (tok(word(at)) == "function")
                   & (token(word(at) + 1)["kind"] == "word") & (tok(word(at) + 2) == "(")
                   & (tok(token(word(at) + 2)["mate"] + 1) == "{"))
    return F.transform(found, lambda at: F.struct(
        tok(word(at) + 1).alias("import_name"), (tok(at + 1) == "default").alias("is_default"),
        token(at)["start_byte"].alias("start"), token(token(word(at) + 2)["mate"] + 1)["start_byte"].alias("body"),
        token(token(token(word(at) + 2)["mate"] + 1)["mate"])["end_byte"].alias("end")))


def _test_calls() -> tuple[Column, Column]:
    """A file's calls, and from a column ``calls`` of them those inside tests: test, called name and, after a dot, member."""
    is_function = lambda at: tok(at).isin("function", "async") | (holds(at) == "parameters") | (tok(at + 1) == "=>")
    tests = places(lambda at: is_call(at) & tok(at - 1).isin("it", "test") & (token(at)["head"] == at - 1)
                   & (token(at + 1)["kind"] == "string") & ~tok(at + 1).startswith("`") & (tok(at + 2) == ",") & is_function(at + 3))
    calls = F.transform(places(lambda at: is_call(at) & ~is_new(at) & (
        (token(at)["head"] == at - 1) | (token(at)["head"] == at - 3) & tok(at - 2).isin(".", "?."))), lambda at: F.struct(
            at.alias("at"), tok(token(at)["head"]).alias("local"), F.when(token(at)["head"] == at - 3, tok(at - 1)).alias("member")))
    inside = lambda test: F.filter(F.col("calls"), lambda c: (c["at"] > test + 2) & (c["at"] < token(test)["mate"]))
    return calls, F.flatten(F.transform(tests, lambda test: F.transform(inside(test), lambda c: F.struct(
        string_value(tok(test + 1)).alias("test_name"), c["local"].alias("local"), c["member"].alias("member")))))


def resolved(folder: Column, path: Column) -> Column:
    """A relative path from a folder, without ``.`` and ``..`` steps."""
    steps = F.split(F.concat_ws("/", folder, path), "/")
    kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(
        step.isin("", "."), done).when((step == "..") & (F.size(done) > 0), F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(step))))
    return F.array_join(kept, "/")


def script_test_links(files: DataFrame) -> DataFrame:
    """The identifier-to-test mapping of ``files(file_id, repo_id, path, text, grammar)``.

    A test is a call of ``it`` or ``test`` with a name and a function, in a ``*.test.*`` or ``*.spec.*`` file. It is
    linked with every exported function that it calls through an import from a relative path, whatever the import's form.
    Of files with one path in a repository the one with the smallest id counts, and files with syntax errors don't. The
    join of calls is on file and name, so a function that very many tests call adds rows but no work beyond them.
    """
    first = files.groupBy("repo_id", "path").agg(F.min("file_id").alias("file_id"))
    parsed = parsed_texts(files.join(first.select("file_id"), "file_id", "left_semi")).where("status = 'ok'")
    calls, used = _test_calls()
    tests = (parsed.where(F.col("path").rlike(TEST_FILE)).withColumn("calls", calls)
             .select("repo_id", F.col("path").alias("test_filepath"), F.array_distinct(used).alias("used"), _imports().alias("imports")))
    # a file's imports meet its calls inside the row; only matches leave it
    uses = tests.select("repo_id", "test_filepath", F.inline(F.flatten(F.transform("used", lambda u: F.transform(
        F.filter("imports", lambda i: (i["local"] == u["local"]) & ((i["exported"] == EVERYTHING) == u["member"].isNotNull())),
        lambda i: F.struct(u["test_name"].alias("test_name"), i["path"].alias("source"),
                           F.coalesce(u["member"], i["exported"]).alias("exported")))))))
    folder = F.regexp_replace("test_filepath", "/?[^/]*$", "")
    wanted = uses.withColumn("target", resolved(folder, F.col("source"))).drop("source").distinct()
    # the first existing file of those that an import may mean
    targets = wanted.select("repo_id", "target").distinct().select("repo_id", "target", F.posexplode(F.array(*[
        F.concat("target", F.lit(extension)) for extension in EXTENSIONS])).alias("choice", "path"))
    found = targets.join(first, ["repo_id", "path"]).groupBy("repo_id", "target").agg(
        F.min_by("path", "choice").alias("import_filepath"))
    exported = parsed.select("repo_id", F.col("path").alias("import_filepath"), "text", F.explode(_exports()).alias("f"))
    named = exported.select("repo_id", "import_filepath", "text", "f.*", F.explode(F.when(
        F.col("f.is_default"), F.array(F.lit(DEFAULT))).otherwise(F.array("f.import_name"))).alias("exported"))
    links = wanted.join(found, ["repo_id", "target"]).select(
        "repo_id", "import_filepath", "exported", "test_filepath", "test_name").distinct()
    text = F.col("text")
    part = lambda start, end=None: byte_slice(text, start, end)
    return links.join(named, ["repo_id", "import_filepath", "exported"]).select(
        "repo_id", F.lit(True).alias("valid"), "import_filepath", "import_name", "test_filepath", "test_name",
        part(F.col("start"), F.col("end")).alias("identifier_content"),
        part(F.col("start"), F.col("body")).alias("identifier_header_content"),
        part(F.col("body"), F.col("end")).alias("identifier_body_content"),
        part(F.lit(0), F.col("start")).alias("file_prefix_to_identifier"),
        part(F.col("end")).alias("file_suffix_to_identifier"))


def java_test_links(files: DataFrame, is_test_case) -> DataFrame:
    """Links from Java test methods to the production methods of the same repository that have a name they call.

    ``files(file_id, repo_id, path, text)``. A production method lies in a file without any ``@Test`` method. Calls are
    counted by test and name before they meet the declarations, and repeated declarations of a name in a file fold.
    """
    java = JavaFiles(files)
    where = files.select("file_id", "repo_id", "path")
    methods = java.all_methods().select("file_id", "identifier", "modifiers").join(where, "file_id")
    testing = methods.where(F.col("modifiers").contains("@Test")).select("file_id").distinct()
    production = methods.join(testing, "file_id", "left_anti").select(
        "repo_id", F.col("path").alias("import_filepath"), F.col("identifier").alias("import_name")).distinct()
    key = ["file_id", "class_index", "method_index"]
    tests = java.methods().where(is_test_case(F.col("modifiers"), F.col("identifier"))).select(
        *key, F.col("class").alias("test_class"), F.col("identifier").alias("test_name"))
    calls = tests.join(java.invocations(), key).join(where, "file_id").select(
        "repo_id", F.col("path").alias("test_filepath"), "test_class", "test_name", F.explode("invocations").alias("import_name"))
    counted = calls.groupBy(*calls.columns).agg(F.count(F.lit(1)).alias("n_calls"))
    return counted.join(production, ["repo_id", "import_name"]).select(
        "repo_id", "import_filepath", "import_name", "test_filepath", "test_class", "test_name", "n_calls")
