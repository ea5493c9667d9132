"""JavaScript/TypeScript code spans, read off the token arrays of ``fimforge.operators.code_tokens``.

Every span kind is one Spark expression over the tokens of a text, so all kinds are found where the text lies, without a
shuffle. Span kinds follow the JavaScript grammar's node types: ``call_expression`` and ``new_expression`` with a
parenthesised argument list (calls also with tagged templates for the raw variant), ``variable_declarator`` with an
``=`` initialiser and ``assignment_expression`` with a plain ``=``, ``function_declaration`` and ``method_definition``,
and whole ``if_statement`` chains.

A text with unfinished literals, unmatched brackets, neighbouring words that belong to no statement, or a method
definition among other statements counts as not parsed and yields no spans. Method definitions at program level are read
as the members of a class body whose wrapper is missing, as in files that hold a class's methods only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimforge.operators.code_tokens import DECLARING, JS_KEYWORDS, PLACES, PREFIXES, with_tokens

MAX_FUNCTION_LINES = 300
POSITION = [f"{end}_{place}" for place in PLACES[:1] for end in ("start", "end")] + [
    f"{end}_{place}" for end in ("start", "end") for place in PLACES[1:]]
# Words that may stand before or after another word without a syntax error.
BEFORE_WORDS = (*sorted(JS_KEYWORDS - {"debugger"}), *"async get set static of as from this super public private protected "
                "readonly abstract override declare accessor type namespace module interface enum is keyof".split())
AFTER_WORDS = ("of", "in", "instanceof", "as", "from", "extends", "implements", "satisfies", "is")


def token(at: Column) -> Column:
    """The token at a place, null outside the text."""
    return F.get("tokens", at)


def tok(at: Column) -> Column:
    return F.coalesce(token(at)["tok"], F.lit(""))


def holds(at: Column) -> Column:
    """What a bracket holds, empty for other tokens."""
    return F.coalesce(token(at)["holds"], F.lit(""))


def places(where: Callable[[Column], Column]) -> Column:
    """The places of the tokens for which ``where(place)`` holds."""
    return F.filter(F.transform("tokens", lambda _, at: at), lambda at: F.coalesce(where(at), F.lit(False)))


def span(start: Column, end: Column, ends: str = "end") -> list[Column]:
    """Positions from the start of one token to the end of another, or to where the latter's statement or value ends."""
    columns = {name: token(start)[name] for name in POSITION if name.startswith("start")}
    columns |= {name: token(end)[name.replace("end", ends)] for name in POSITION if name.startswith("end")}
    return [columns[name].alias(name) for name in POSITION]


def _structs(where: Column, make: Callable[[Column], list[Column]]) -> Column:
    return F.transform(where, lambda at: F.struct(*make(at)))


def is_call(at: Column) -> Column:
    """Whether a parenthesis opens the arguments of a call or a new expression."""
    return (tok(at) == "(") & (token(at)["head"] != at) & (holds(at) != "parameters")


def is_new(at: Column) -> Column:
    """Whether the arguments at a place are those of a new expression: the first ones after ``new``."""
    head = token(at)["head"]
    return (tok(head) == "new") & ~F.exists(F.slice("tokens", head + 1, at - head), lambda t: t["tok"] == "(")


def is_statement_start(at: Column) -> Column:
    """Whether a token begins a statement, after words such as ``export`` and ``async``."""
    prefix = lambda place: tok(place).isin(*PREFIXES)
    return ((token(at)["stmt"] == at) | (token(at)["stmt"] == at - 1) & prefix(at - 1)
            | (token(at)["stmt"] == at - 2) & prefix(at - 1) & prefix(at - 2)
            | (token(at)["stmt"] == at - 3) & prefix(at - 1) & prefix(at - 2) & prefix(at - 3))


def _is_method(at: Column) -> Column:
    """Whether a parenthesis opens the parameters of a method with a body."""
    name = token(at - 1)
    return ((tok(at) == "(") & (holds(at) == "parameters") & (tok(token(at)["mate"] + 1) == "{")
            & (name["kind"].isin("word", "string", "number") | (name["tok"] == "]")) & (name["tok"] != "function")
            & (tok(at - 2) != "function") & ~((tok(at - 2) == "*") & (tok(at - 3) == "function"))
            & ~(name["tok"].isin(*JS_KEYWORDS) & token(at)["around"].isin("block")))


def cut(start: Column, end: Column) -> Column:
    """The source between two byte offsets."""
    return F.substring(F.col("text").cast("binary"), start + 1, end - start).cast("string")


def _spans(where: Column, columns: Callable[[Column], list[Column]]) -> Column:
    """The spans found at some places; every span begins with its node type and positions and has its text."""
    return F.transform(where, lambda at: _with_text(F.struct(*columns(at))))


def _with_text(found: Column) -> Column:
    return found.withField("text", cut(found["start_byte"], found["end_byte"]))


def call_spans(raw: bool = False) -> Column:
    """Call (and new) expressions with a parenthesised argument list; with ``raw``, every call expression including tagged
    templates, and no new expressions."""
    def columns(at: Column) -> list[Column]:
        closer = token(at)["mate"]
        return [F.when(is_new(at), "new_expression").otherwise("call_expression").alias("node_type"),
                *span(token(at)["head"], closer), token(at)["start_byte"].alias("open_paren_byte"),
                token(closer)["start_byte"].alias("close_paren_byte")]

    def tagged(at: Column) -> list[Column]:
        return [F.lit("call_expression").alias("node_type"), *span(token(at)["head"], at, "last"),
                F.lit(None).cast("int").alias("open_paren_byte"), F.lit(None).cast("int").alias("close_paren_byte")]

    if not raw:
        return _spans(places(is_call), columns)
    # after a substitution, one piece of a template closes it and opens the next
    is_tagged = lambda at: (tok(at).startswith("`") & (token(at)["head"] != at) & (tok(token(at)["head"]) != "new")
                            & (token(at - 1)["start_byte"] != token(at)["start_byte"]))
    return F.concat(_spans(places(lambda at: is_call(at) & ~is_new(at)), columns), _spans(places(is_tagged), tagged))


def assignment_spans() -> Column:
    """Declarators with an initialiser and plain assignments; defaults of patterns and parameters and the values of class
    fields and markup attributes are neither."""
    def declares(at: Column) -> Column:
        first, before = token(at)["stmt"], tok(token(at - 1)["head"] - 1)
        declaring = F.when(tok(first).isin(*PREFIXES), tok(first + 1)).otherwise(tok(first)).isin(*DECLARING)
        return before.isin(*DECLARING) | (before == ",") & declaring

    def is_assignment(at: Column) -> Column:
        own = token(at)
        default = (own["around"] == "object") & (own["stmt"] == at - 1)
        return ((own["tok"] == "=") & own["around"].isin("block", "group", "object", "template") & ~default
                & (tok(at - 1) != ")"))

    return _spans(places(is_assignment), lambda at: [
        F.when(declares(at), "variable_declarator").otherwise("assignment_expression").alias("node_type"),
        *span(token(at - 1)["head"], at, "last"), token(at)["start_byte"].alias("equal_byte")])


def function_spans() -> Column:
    """Function declarations and method definitions with name, parameters and body."""
    def columns(kind: str, start: Column, opener: Column) -> list[Column]:
        closer = token(opener)["mate"]
        end = token(closer + 1)["mate"]
        return [F.lit(kind).alias("node_type"), *span(start, end), tok(opener - 1).alias("name"),
                token(opener)["start_byte"].alias("params_start"),
                cut(token(opener)["start_byte"], token(closer)["end_byte"]).alias("parameters"),
                cut(token(closer + 1)["start_byte"], token(end)["end_byte"]).alias("body")]

    def is_declaration(at: Column) -> Column:
        return ((tok(at) == "function") & is_statement_start(at) & (token(at + 1)["kind"] == "word") & (tok(at + 2) == "(")
                & (tok(token(at + 2)["mate"] + 1) == "{") & (token(at)["around"] == "block"))

    return F.concat(
        _spans(places(is_declaration), lambda at: columns(
            "function_declaration", F.when(tok(at - 1) == "async", at - 1).otherwise(at), at + 2)),
        _spans(places(lambda at: _is_method(at) & token(at)["around"].isin("block", "class", "object")),
               lambda at: columns("method_definition", token(at)["stmt"], at)))


def if_spans() -> Column:
    """Whole if statements, an else-if chain's inner ifs included."""
    return _spans(places(lambda at: (tok(at) == "if") & (tok(at + 1) == "(") & ~tok(at - 1).isin(".", "?.")
                         & (holds(at + 1) != "parameters")),
                  lambda at: [F.lit("if_statement").alias("node_type"), *span(at, at, "last")])


def _is_stray(at: Column) -> Column:
    """Whether a token stands where no statement has it."""
    before, own = token(at - 1), token(at)
    words = ((own["kind"] == "word") & (before["kind"] == "word") & (own["stmt"] != at)
             & (own["start_row"] == before["end_row"]) & ~before["tok"].isin(*BEFORE_WORDS)
             & ~own["tok"].isin(*AFTER_WORDS) & ~tok(at - 2).isin(".", "?."))
    java = (own["tok"] == "import") & (own["up"] == -1) & (token(at + 1)["kind"] == "word") & (tok(at + 2) == ".")
    return words | java | _is_method(at) & (own["around"] == "block") & (own["up"] != -1)


def parsed_texts(texts: DataFrame) -> DataFrame:
    """``texts(text)`` with ``tokens`` and ``status``, 'ok' or 'unparsed'; texts without a token are 'ok'.

    The language is that of the column ``grammar`` (javascript, typescript or tsx), plain JavaScript without it. The
    result is checkpointed to the shared folder, so that several span kinds read the tokens.
    """
    from fimforge.session import checkpoint_root
    checkpoint_root(texts.sparkSession)
    if "grammar" not in texts.columns:
        texts = texts.withColumn("grammar", F.lit("javascript"))
    bad = F.col("tokens").isNull() | (F.size(places(_is_stray)) > 0)
    return with_tokens(texts).withColumn("status", F.when(bad, "unparsed").otherwise("ok")).checkpoint(eager=True)


def span_rows(parsed: DataFrame, spans: Column, *key: str) -> DataFrame:
    """One row for each span of the texts that parse, after the ``key`` columns."""
    return parsed.where("status = 'ok'").select(*key, F.inline(spans))
