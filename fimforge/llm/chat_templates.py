"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` and ``{% statement %}`` parts. It is parsed into a syntax
tree, constant parts are folded, and the tree becomes Python closures that yield pieces of text, each
marked as generated by the model or not. Expressions are constants, names, fields (``m.role``), ``==``,
``!=``, ``and``, ``or``, ``not``, ``~`` for concatenation, parentheses and filters (``x | escape``).
They can read what they are given and nothing else: there are no calls and no Python attributes.
Statements are ``for x in y``, ``if``/``elif``/``else`` and ``generation``, each closed by its ``end``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Piece = tuple[str, bool]
Closure = Callable[[dict], Iterator[Piece]]

TURN_TEMPLATE = (
    "{% for m in messages %}<turn>{{ m.role | one_line }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}\n</turn>\n{% endfor %}")
FORMATTED_SCHEMA = "conv_id long, part long, text string, generated boolean"
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")

_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|(==|!=|[().|~])|([A-Za-z_]\w*))")
_MARK = re.compile(r"(\\*</?turn>)")
_ESCAPED_MARK = re.compile(r"\\(\\*</?turn>)")
_TURN_END = re.compile(r"\n</turn>\n")


def escape(text: str) -> str:
    """Put one more backslash before every turn mark in a text; real marks follow a line feed."""
    return _MARK.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARK.sub(r"\1", text)


def one_line(text: str) -> str:
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def _many_lines(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "one_line": one_line}


class TemplateError(ValueError):
    """The template's text can't be parsed."""


class _Expression:
    """Parses one expression into a tree of tuples: ``("const", value)``, ``("name", n)`` or ``(operator, ...)``."""

    def __init__(self, text: str) -> None:
        self.tokens, at, text = [], 0, text.rstrip()
        while at < len(text):
            if not (m := _TOKENS.match(text, at)):
                raise TemplateError(f"unexpected {text[at:]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] > 2 and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def parse(self) -> tuple:
        tree = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def binary(self, level: int) -> tuple:
        levels = [("or",), ("and",), ("==", "!="), ("~",)]
        if level == len(levels):
            return self.filtered()
        if level == 2 and self.take("not"):
            return fold("not", self.binary(2))
        left = self.binary(level + 1)
        while operator := self.take(*levels[level]):
            left = fold(operator, left, self.binary(level + 1))
        return left

    def filtered(self) -> tuple:
        tree = self.atom()
        while sign := self.take(".", "|"):
            kind, name = self.tokens.pop(0) if self.tokens else (0, "")
            if kind != 4 or sign == "|" and name not in FILTERS:
                raise TemplateError(f"no such filter or field: {name!r}")
            tree = fold("field" if sign == "." else "filter", tree, ("const", name))
        return tree

    def atom(self) -> tuple:
        if self.take("("):
            tree = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a closing parenthesis is missing")
            return tree
        kind, value = self.tokens.pop(0) if self.tokens else (0, "")
        if kind in (1, 2):
            return "const", value[1:-1] if kind == 1 else int(value)
        if kind != 4:
            raise TemplateError(f"a value is missing before {value!r}")
        return ("const", value == "true") if value in ("true", "false") else ("name", value)


def _text(value: object) -> str:
    return "" if value is None else str(value)


OPERATORS: dict[str, Callable] = {
    "or": lambda a, b: a or b, "and": lambda a, b: a and b, "not": lambda a: not a, "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b, "~": lambda a, b: _text(a) + _text(b),
    "field": lambda a, b: a.get(b) if isinstance(a, dict) else None, "filter": lambda a, b: FILTERS[b](_text(a))}


def fold(operator: str, *parts: tuple) -> tuple:
    """The operator's node, or its value if all parts are constants."""
    if all(p[0] == "const" for p in parts):
        return "const", OPERATORS[operator](*[p[1] for p in parts])
    return (operator, *parts)


def _evaluator(tree: tuple) -> Callable[[dict], object]:
    kind, *parts = tree
    if kind == "const":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0])
    function, sides = OPERATORS[kind], [_evaluator(p) for p in parts]
    return lambda scope: function(*[side(scope) for side in sides])


def parse_template(source: str) -> list[tuple]:
    """The syntax tree: a list of ``text``, ``show``, ``for``, ``if`` and ``generation`` nodes."""
    pieces: list[tuple[str, str]] = []
    at = 0
    for m in _PARTS.finditer(source):
        pieces += [("text", source[at:m.start()]), ("show", m[1]) if m[1] is not None else ("do", m[2].strip())]
        at = m.end()
    pieces += [("text", source[at:]), ("do", "")]
    place = iter(pieces)

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        for kind, value in place:
            word, _, rest = value.partition(" ")
            if kind == "show":
                tree = _Expression(value).parse()
                kind, value = ("text", _text(tree[1])) if tree[0] == "const" else ("show", tree)
            if kind == "text" and nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + value)
            elif kind in ("text", "show"):
                nodes += [(kind, value)] if value else []
            elif word in ends:
                return nodes, value
            elif word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.S)):
                nodes.append(("for", m[1], _Expression(m[2]).parse(), block("endfor")[0]))
            elif word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            elif word == "if":
                nodes += choice(rest)
            else:
                raise TemplateError(f"unexpected {value!r}")
        raise TemplateError(f"{ends[0]!r} is missing")

    def choice(condition: str) -> list[tuple]:
        test = _Expression(condition).parse()
        then, end = block("elif", "else", "endif")
        other = choice(end[5:]) if end.startswith("elif ") else block("endif")[0] if end == "else" else []
        return [("if", test, then, other)] if test[0] != "const" else then if test[1] else other

    return block("")[0]


def _closure(nodes: list[tuple], generated: bool) -> Closure:
    return _sequence([_node(n, generated) for n in nodes])


def _sequence(closures: list[Closure]) -> Closure:
    def run(scope: dict) -> Iterator[Piece]:
        for closure in closures:
            yield from closure(scope)
    return run


def _node(node: tuple, generated: bool) -> Closure:
    kind = node[0]
    if kind == "text":
        piece = (node[1], generated)
        return lambda scope: iter((piece,))
    if kind == "show":
        value = _evaluator(node[1])
        return lambda scope: iter(((_text(value(scope)), generated),))
    if kind == "generation":
        return _closure(node[1], True)
    if kind == "if":
        test, then, other = _evaluator(node[1]), _closure(node[2], generated), _closure(node[3], generated)
        return lambda scope: then(scope) if test(scope) else other(scope)
    name, values, body = node[1], _evaluator(node[2]), _closure(node[3], generated)

    def loop(scope: dict) -> Iterator[Piece]:
        for value in values(scope) or ():
            yield from body({**scope, name: value})
    return loop


def compile_template(source: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from the messages of a conversation to pieces ``(text, generated)``.

    Messages are read one by one, so a conversation never has to fit in memory. Neighbouring pieces with
    the same mark are joined unless they come from different messages.
    """
    render = _closure(parse_template(source), False)
    return lambda messages: render({"messages": messages})


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Group sorted rows into conversations without gathering them."""
    rows = (row for batch in batches for at in range(0, len(batch), 256) for row in batch.slice(at, 256).to_pylist())
    row = next(rows, None)
    while row is not None:
        conv = row["conv_id"]

        def turns() -> Iterator[dict]:
            nonlocal row
            while row is not None and row["conv_id"] == conv:
                yield row
                row = next(rows, None)
        own = turns()
        yield conv, own
        for _ in own:  # what the consumer left
            pass


def _batches(rows: Iterator[tuple], schema: str, size: int = 512) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in schema.split(", ")]
    held: list[tuple] = []
    weight = 0
    for row in rows:
        held.append(row)
        weight += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= size or weight > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=names)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=names)


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """``(conv_id, part, text, generated)``: each conversation's formatted text in numbered parts.

    ``turns(conv_id, turn, role, text)`` are taken by turn, then role and text, so repeated turns stay and
    ties have one order. Null roles and texts read as empty. ``generated`` marks what the loss covers.
    Other columns are ignored. One conversation is written by one task, turn by turn.
    """
    parse_template(template)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)

        def rows() -> Iterator[tuple]:
            for conv, messages in _by_conversation(batches):
                for part, (text, generated) in enumerate(p for p in render(messages) if p[0]):
                    yield conv, part, text, generated
        return _batches(rows(), FORMATTED_SCHEMA)

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(formatted, FORMATTED_SCHEMA))


def read_turns(parts: Iterable[Piece]) -> Iterator[tuple[str, str, str]]:
    """Role, text and generated text of each turn, from the parts of a text in the turn template's format."""
    held, marked = "", []
    for text, generated in parts:
        held += text
        marked += [text] if generated else []
        while not generated and (end := _TURN_END.search(text)):
            head, _, body = held[:len(held) - len(text) + end.start()].removeprefix("<turn>").partition("\n")
            yield _many_lines(head), unescape(body), unescape("".join(marked))
            held, marked, text = text[end.end():], [], text[end.end():]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation with counts and SHA-256 digests of what its formatted text holds.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_sha256`` the unescaped text
    that the loss covers.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv, parts in _by_conversation(batches):
                turns, loss, sizes = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

                def counted() -> Iterator[Piece]:
                    for part in parts:
                        sizes[2] += len(part["text"])
                        yield part["text"], part["generated"]
                for role, text, generated in read_turns(counted()):
                    turns.update(f"{role}\n{text}\n".encode())
                    loss.update(generated.encode())
                    sizes[0] += 1
                    sizes[1] += len(generated)
                yield conv, sizes[0], turns.hexdigest(), sizes[1], loss.hexdigest(), sizes[2]
        return _batches(rows(), DIGEST_SCHEMA)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(digested, DIGEST_SCHEMA))
