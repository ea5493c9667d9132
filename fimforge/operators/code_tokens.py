"""Tokens of source code with the links between them, one array per text.

A task reads each text once and notes for every token where it starts and ends, its bracket's partner (``mate``), what
its bracket holds and what is ``around`` it, the first token of its statement (``stmt``) and of its postfix chain
(``head``, as of ``a.b(c)[d]``), and where the value of an ``=``, an ``if`` or a Java statement ends (``last``). What counts
as a span is left to Spark expressions over these arrays, which need no shuffle.

Three things depend on the tokens before: whether ``/`` begins a regular expression, whether ``<`` begins markup or
type arguments, and whether a line break ends a statement. Types are left out of the arrays, so typed code has the same
tokens as the code without its types; texts cut between two tokens still hold them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PLACES = ("byte", "row", "col")
TOKEN_FIELDS = {**dict.fromkeys(("tok", "kind", "holds", "around"), pa.string()), **dict.fromkeys(
    (*(f"{end}_{place}" for end in ("start", "end", "last") for place in PLACES), "up", "mate", "stmt", "head", "last"), pa.int32())}
TOKENS = "array<struct<" + ",".join(f"{name}:{'string' if type_ == pa.string() else 'int'}"
                                    for name, type_ in TOKEN_FIELDS.items()) + ">>"
BATCH_TOKENS = 100_000

_TRIVIA = re.compile(r"(?:[\s﻿]++|//[^\n]*+|/\*(?:[^*]++|\*(?!/))*+\*/)*+")
_STRING = re.compile(r"\"(?:[^\"\\\n]++|\\[\s\S])*+\"|'(?:[^'\\\n]++|\\[\s\S])*+'")
_TEXT_BLOCK = re.compile(r"\"\"\"(?:[^\"\\]++|\\[\s\S]|\"(?!\"\"))*+\"\"\"")
_TEMPLATE = re.compile(r"[`}](?:[^`\\$]++|\\[\s\S]|\$(?!\{))*+(?:`|\$\{)")
_REGEX = re.compile(r"/(?![*/])(?:[^\\/\[\n]++|\\[^\n]|\[(?:[^\]\\\n]++|\\[^\n])*+\])++/\w*")
_CODE = re.compile(r"(?P<number>\.?\d\w*(?:\.\d\w*)?)|(?P<word>#?[\w$]+)|"
                   r"(?P<punct>\.\.\.|=>|->|::|\?\.|[=!]==?|[<>]=|&&=?|\|\|=?|\?\?=?|\+\+|--|\*\*=?|[-+*/%&|^]=|.)")
_MARKUP_TEXT = re.compile("[^<{]*")
_MARKUP_START = re.compile(r"<(?!\w+\s*(?:,|extends\b))[\w$>]")
_TAG = re.compile(r"(?P<markup>[\w$.:-]+|=|\"[^\"]*\"|'[^']*')|(?P<punct>/>|[>{])")
_CLOSING_TAG = re.compile(r"</[\w$.:\s-]*>")

PAIRS = {"(": ")", "[": "]", "{": "}"}
# Words that cannot end an expression.
JS_KEYWORDS = frozenset(
    "break case catch class const continue debugger default delete do else export extends finally for function if import "
    "in instanceof let new return switch throw try typeof var void while with yield await".split())
JAVA_KEYWORDS = frozenset(
    "abstract assert boolean break byte case catch char class const continue default do double else enum extends final "
    "finally float for goto if implements import instanceof int interface long native new package private protected public "
    "return short static strictfp switch synchronized throw throws transient try void volatile while".split())
CONTROL = frozenset("if for while with switch catch synchronized".split())
CONTINUING = frozenset("else catch finally in instanceof of as satisfies extends implements is".split())
ENDING_WORDS = frozenset("return break continue debugger yield".split())
PREFIXES = frozenset("export default declare async abstract".split())
BLOCK_WORDS = frozenset("function class interface enum namespace module if for while with switch try do else".split())
TYPE_WORDS = frozenset(("class", "interface", "enum", "record"))
DECLARING = frozenset(("const", "let", "var"))
TYPE_PREFIXES = frozenset(("|", "&", "keyof", "typeof", "readonly", "unique", "infer", "asserts", "new", "abstract", "-"))
NO_TYPE = frozenset((";", ")", "]", "}", "&&", "||", "==", "===", "!=", "!==", "+", "++", "--", "*", "/", "%", "!", ""))


class CodeError(ValueError):
    """The text is no code of its language."""


class _Code:
    """One text's tokens. Every list has an empty last token, so that looking ahead needs no bounds."""

    def __init__(self, text: str, grammar: str) -> None:
        self.java, self.typed = grammar == "java", grammar in ("typescript", "tsx")
        self.markup = grammar in ("javascript", "tsx")
        self.keywords = JAVA_KEYWORDS if self.java else JS_KEYWORDS
        self.tok: list[str] = []
        self.kind: list[str] = []
        self.start: list[int] = []
        self.end: list[int] = []
        self.broken: list[bool] = []  # whether a line break comes before
        self.up: list[int] = []
        self.mate: list[int] = []
        self.role: dict[int, str] = {-1: "block"}
        self._read(text)
        self._add("", "end", len(text), len(text), True, -1)

    # ------------------------------------------------------------------ reading
    def _add(self, tok: str, kind: str, start: int, end: int, broken: bool, up: int) -> int:
        for column, value in zip((self.tok, self.kind, self.start, self.end, self.broken, self.up, self.mate),
                                 (tok, kind, start, end, broken, up, -1)):
            column.append(value)
        return len(self.tok) - 1

    def _read(self, text: str) -> None:
        at, opened = text.find("\n") + 1 if text.startswith("#!") else 0, [-1]
        while True:
            top = opened[-1]
            mode = self.role[top]
            begin = at
            if mode == "children":
                at = _MARKUP_TEXT.match(text, at).end()
            else:
                at = _TRIVIA.match(text, at).end()
                if text.startswith("/*", at):
                    raise CodeError(f"unfinished comment at {at}")
            if at == len(text):
                break
            broken = "\n" in text[begin:at]
            first = text[at]
            operand = self.ends_operand(len(self.tok) - 1)
            kind = ""
            if mode == "children":
                found = _CLOSING_TAG.match(text, at)
                kind = "close" if found else "open"
            elif mode == "tag":
                found = _TAG.match(text, at)
                kind = "" if not found else {"/>": "close", ">": "children", "{": "open"}.get(found[0], "markup")
            elif first in "\"'":
                found, kind = self.java and _TEXT_BLOCK.match(text, at) or _STRING.match(text, at), "string"
            elif first == "`" and self.java:
                raise CodeError("no Java")
            elif first == "`" or first == "}" and mode == "template":
                found = _TEMPLATE.match(text, at)
                kind = "string" if found and first == "`" and found[0][-1] == "`" else "template"
            elif first == "/" and not operand and not self.java:
                found, kind = _REGEX.match(text, at), "regex"
            elif first == "<" and not operand and self.markup and _MARKUP_START.match(text, at):
                found = None
                kind = "open"
            else:
                found = _CODE.match(text, at)
                kind = found.lastgroup or "punct"
            if kind == "open" and found is None:  # an element of markup or an expression among its children
                end = at + 1
            elif not found:
                raise CodeError(f"unfinished literal or comment at {at}")
            else:
                end = found.end()
            tok = text[at:end]
            if kind == "children":
                self.role[top] = "children"
            elif kind == "template":
                if first == "}":
                    self._close(opened, self._add("}", "template", at, end, broken, self.up[top]))
                if tok.endswith("${"):
                    begun = self._add("`", "template", at, end, broken, opened[-1])
                    self.role[begun] = "template"
                    opened.append(begun)
            elif kind == "close" or kind == "punct" and first in ")]}":
                if top < 0 or kind == "punct" and PAIRS.get(self.tok[top]) != first:
                    raise CodeError(f"unmatched bracket at {at}")
                self._close(opened, self._add(tok if kind == "punct" else "/>", "punct", at, end, broken, self.up[top]))
            else:
                index = self._add(tok, "punct" if kind == "open" else kind, at, end, broken, top)
                if tok in PAIRS or kind == "open":
                    self.role[index] = "tag" if tok == "<" else "group" if tok != "{" else (
                        "group" if mode in ("tag", "children") else self._brace(index))
                    opened.append(index)
            at = end
        if len(opened) > 1:
            raise CodeError("unclosed bracket")

    def _close(self, opened: list[int], closer: int) -> None:
        opener = opened.pop()
        self.mate[opener], self.mate[closer] = closer, opener

    def ends_operand(self, at: int) -> bool:
        """Whether an expression can end with this token."""
        if at < 0:
            return False
        tok, kind = self.tok[at], self.kind[at]
        if kind == "word":
            return tok not in self.keywords or self.tok[at - 1] in (".", "?.")
        if tok == ")":
            return self.tok[self.mate[at] - 1] not in CONTROL
        if tok == "}" and kind == "punct":
            return self.role[self.mate[at]] == "object"
        return kind in ("number", "string", "regex", "template") or tok in ("]", "/>", "++", "--")

    def _brace(self, at: int) -> str:
        """What a brace holds: statements, class members, or the parts of an object, pattern, array or name list."""
        before = at - 1
        tok = self.tok[before] if at else ";"
        if tok == ":":
            own = self._statement_words(at)
            return "block" if self.role[self.up[at]] == "block" and (own[:1] in (["case"], ["default"]) or len(own) == 2) \
                else "object"
        if tok in (";", "{", "}", "else", "do", "try", "finally", "=>", "->"):
            return "object" if tok == "{" and self.role[before] == "object" else "block"
        if self.java and tok == "]" or self.kind[before] == "punct" and tok not in (")", "]", ">") or (
                tok in self.keywords and tok != "static" or tok == "of") and self.tok[before - 1] != ".":
            return "class" if tok == "class" else "object"
        while before >= 0 and self.tok[before] not in (";", "{", "}", "(", "[", "=", "=>", "->", "?"):
            if self.tok[before] in TYPE_WORDS and self.tok[before - 1] != ".":
                return "class" if self.java or self.tok[before] == "class" else "types"
            if self.java and self.tok[before] == "new":
                return "class"
            before = (self.mate[before] if self.tok[before] in (")", "]") else before) - 1
        return "block"

    def _statement_words(self, at: int) -> list[str]:
        """The tokens before ``at`` back to the last statement end, brackets skipped."""
        own: list[str] = []
        while (at := at - 1) >= 0 and self.tok[at] not in (";", "{"):
            if self.tok[at] in (")", "]", "}"):
                if self.tok[at] == "}" and self.role[self.mate[at]] == "block":
                    break
                at = self.mate[at]
            own.append(self.tok[at])
            if self.tok[at] in ("case", "default"):
                break
        return own[::-1]

    # ------------------------------------------------------------------ types
    def angle_end(self, at: int) -> int:
        """The ``>`` that closes type arguments opened at ``at``, or -1."""
        depth = 0
        while self.tok[at] not in NO_TYPE:
            depth += (self.tok[at] == "<") - (self.tok[at] == ">")
            if not depth:
                return at
            at = max(at, self.mate[at]) + 1
        return -1

    def type_end(self, at: int) -> int:
        """The token after the type that begins at ``at``."""
        while self.tok[at] in TYPE_PREFIXES:
            at += 1
        if self.tok[at] == "<" and self.angle_end(at) > 0:
            at = self.angle_end(at) + 1
        if self.mate[at] > at:
            at = self.mate[at] + 1
            if self.tok[at] == "=>":
                return self.type_end(at + 1)
        elif self.kind[at] in ("word", "string", "number"):
            at += 1
            while self.tok[at] == ".":
                at += 2
            if self.tok[at] == "<" and self.angle_end(at) > 0:
                at = self.angle_end(at) + 1
        else:
            return at
        while self.tok[at] == "[" and not self.broken[at]:
            at = self.mate[at] + 1
        if self.tok[at] in ("|", "&") or self.tok[at] == "is" and not self.broken[at]:
            return self.type_end(at + 1)
        if self.tok[at] == "extends" and self.tok[self.type_end(at + 1)] == "?":
            return self.type_end(self.type_end(self.type_end(at + 1) + 1) + 1)
        return at

    def without_types(self) -> list[int]:
        """The tokens that are left when types go; ``self.typed_end`` says how far a kept token's types reach."""
        kept: list[int] = []
        self.typed_end = list(range(len(self.tok)))
        at = 0
        while at < len(self.tok):
            after = at
            if self.java:
                if self.tok[at] == "<" and kept and (self.tok[kept[-1]][:1].isupper() or self.tok[kept[-1] - 1] in TYPE_WORDS or self.tok[kept[-1]] in (
                        ".", ";", "{", "}", ")") or self.tok[kept[-1]] in self.keywords):
                    after = self.angle_end(at) + 1
                    if after > at and self.tok[kept[-1]] not in (".", "new", ")") and not (
                            self.tok[kept[-1]][:1].isupper() or self.tok[kept[-1] - 1] in TYPE_WORDS):
                        # type parameters of a method stay as a pair of brackets
                        self.mate[at], self.mate[after - 1], self.role[at] = after - 1, at, "types"
                        kept += [at, after - 1]
                        at = after
                        continue
            elif self.typed:
                after, statement = self._type_at(at, kept)
                if statement:
                    at = after
                    continue
            if after > at:
                if kept:
                    self.typed_end[kept[-1]] = after - 1
                at = after
            else:
                kept.append(at)
                at += 1
        return kept

    def _type_at(self, at: int, kept: list[int]) -> tuple[int, bool]:
        """Where types that begin here end, and whether they are a statement of their own."""
        tok, before = self.tok[at], kept[-1] if kept else -1
        operand = before >= 0 and self.ends_operand(before)
        role = self.role[self.up[at]]
        if tok in ("type", "interface") and self.kind[at + 1] == "word" and role == "block" and not (
                operand and not self.broken[at]):
            if tok == "type" and self.tok[at + 2] in ("=", "<"):
                begin = (self.angle_end(at + 2) + 1 if self.tok[at + 2] == "<" else at + 2) + 1
                end = self.type_end(begin)
                return end + (self.tok[end] == ";"), True
            while tok == "interface" and self.tok[at] not in ("{", ""):
                at += 1
            if self.tok[at] == "{":
                return self.mate[at] + 1, True
        if tok == "{" and role != "types" and self.role[at] == "types":
            return self.mate[at] + 1, False
        if tok == ":" and self._annotates(at, kept):
            return self.type_end(at + 1), False
        if tok in ("as", "satisfies") and operand and not self.broken[at] and role != "object" and self.kind[at + 1] != "punct":
            return self.type_end(at + 1), False
        if tok == "<" and self.angle_end(at) > 0 and (not operand or self.tok[self.angle_end(at) + 1] in (
                "(", "{", "`", ")", ",", ";", "]", "extends", "implements", ".")):
            return self.angle_end(at) + 1, False
        if tok == "!" and operand and not self.broken[at] or tok == "?" and self.tok[at + 1] in (":", ")", ",", "="):
            return at + 1, False
        return at, False

    def is_parameters(self, opener: int) -> bool:
        """Whether parentheses hold the parameters of a function."""
        after, before = self.mate[opener] + 1, opener - 1
        if self.tok[before] == ">":
            while before > 0 and self.tok[before] != "<":
                before -= 1
            before -= 1
        if self.tok[before] in ("function", "catch") or self.tok[before - 1] == "function" or (
                self.tok[before - 1] == "*" and self.tok[before - 2] == "function") or self.tok[after] == "=>":
            return True
        if self.tok[before] in CONTROL:
            return False
        if self.tok[after] == ":" and self.typed:
            return self.tok[self.type_end(after + 1)] in ("{", "=>") or self.role[self.up[opener]] == "class"
        return self.tok[after] == "{" or self.role[self.up[opener]] == "class" and self.tok[before] != "=" and (
            self.tok[after] == ";" or self.broken[after])

    def _annotates(self, at: int, kept: list[int]) -> bool:
        """Whether a colon begins a type: not in objects, choices, labels and cases."""
        up, before = self.up[at], kept[-1]
        role = self.role[up]
        own = []  # what comes before it in its statement, member or parameter
        for k in reversed(kept):
            if k <= up or self.up[k] == up and self.tok[k] in (",", ";"):
                break
            if self.up[k] == up:
                own.append(self.tok[k])
        choice = "?" in own
        if self.tok[before] == ")" and not choice and self.is_parameters(self.mate[before]):
            return self.tok[self.mate[before] - 1] not in CONTROL
        if role == "class" or role == "group" and self.tok[up] == "(" and self.is_parameters(up):
            last = next((n for n, tok in enumerate(own) if tok == "}"), len(own)) if role == "class" else len(own)
            return "=" not in own[:last]
        begin = self.mate[before] if self.tok[before] in ("}", "]") else before
        return role in ("block", "group") and not choice and (
            self.tok[begin - 1] in DECLARING or self.tok[begin - 1] == "," and any(w in DECLARING for w in self._statement_words(at)))


class _Links:
    """Statements, postfix chains and span ends among the kept tokens, numbered anew."""

    def __init__(self, code: _Code) -> None:
        self.code, self.kept = code, code.without_types()
        place = {old: new for new, old in enumerate(self.kept)} | {-1: -1}
        self.tok = [code.tok[k] for k in self.kept]
        self.kind = [code.kind[k] for k in self.kept]
        self.up = [place.get(code.up[k], -1) for k in self.kept]
        self.mate = [place.get(code.mate[k], -1) for k in self.kept]
        self.role = {place[k]: role for k, role in code.role.items() if k in place}
        self._name_patterns()
        self.stmt: list[int] = []
        self.head: list[int] = []
        self.begins: list[bool] = []
        current: dict[int, int] = {}
        for at, tok in enumerate(self.tok):
            up = self.up[at]
            new = up not in current or self._begins(at, current[up])
            if new:
                current[up] = at
            self.begins.append(new)
            self.stmt.append(current[up])
            self.head.append(self._head(at))
        self.last = [self._value_end(at) if tok == "=" else self.statement_end(at) if tok == "if" and self.tok[at + 1] == "("
                     else self._template_end(at) if tok == "`" else at for at, tok in enumerate(self.tok)]
        if code.java:
            self._mark_ends()

    def _name_patterns(self) -> None:
        """Tell parameters from other groups, and patterns that take values apart from objects and arrays."""
        for at, role in sorted(self.role.items()):
            if at < 0 or self.tok[at] not in PAIRS:
                continue
            before, after = self.tok[at - 1] if at else "", self.tok[self.mate[at] + 1]
            around = self.role[self.up[at]]
            if self.tok[at] == "(":
                self.role[at] = "parameters" if self.code.is_parameters(self.kept[at]) else role
            elif role in ("object", "group") and (after in ("=", "of") or before in DECLARING or before != "=" and around in (
                    "parameters", "pattern")):
                self.role[at] = "pattern"

    def operand(self, at: int) -> bool:
        return at >= 0 and self.code.ends_operand(self.kept[at])

    def _begins(self, at: int, statement: int) -> bool:
        """Whether a new statement or member begins, by a semicolon, a block's end or a line break."""
        role, before, tok, kind = self.role[self.up[at]], self.tok[at - 1], self.tok[at], self.kind[at]
        if -1 < self.mate[at] < at:
            return False
        if before == ";":
            return True
        if role == "object":
            return before == ","
        if self.code.java and tok == ";" and before == "}":  # a stray semicolon after a declaration
            return (role == "class" or self.up[at] == -1) and self.role[self.mate[at - 1]] in ("block", "class") and (
                "=" not in self.tok[statement:self.mate[at - 1]])
        if role not in ("block", "class") or tok in CONTINUING or tok in (")", "]", "}", ";", ",", ".", "=", "=>", "?", ":", ""):
            return False
        if before == "}" and self.kind[at - 1] == "punct" and self.role[self.mate[at - 1]] != "object":
            first = statement
            while self.tok[first] in PREFIXES:
                first += 1
            if tok == "while" and self.tok[first] == "do":
                return False
            if self.code.java or role == "class" and "=" not in self.tok[statement:self.mate[at - 1]] or (
                    self.tok[first] in BLOCK_WORDS or self.mate[at - 1] == first):
                return kind != "punct" or tok in ("(", "[", "{", "@", "!", "++", "--", "<", "*")
        if self.code.java or not self.code.broken[self.kept[at]]:
            return False
        starts = kind in ("word", "number", "string", "regex") and tok[0] != "`" or tok in ("@", "!", "~", "++", "--", "{", "*", "[")
        if tok in ("*", "[") and role != "class" or tok == "{" and before == ")":
            return False
        ended = self.operand(at - 1) or before in ENDING_WORDS or before == "}"
        return starts and ended and not (before in ("static", "async", "get", "set") and role == "class" and tok != "[")

    def _head(self, at: int) -> int:
        """The first token of the chain of member accesses and calls that this token continues."""
        tok, mate = self.tok[at], self.mate[at]
        if -1 < mate < at:
            opener = self.tok[mate]
            if opener == "{" and self.role[mate] == "block" and self.tok[mate - 1] == ")":
                return self._function_start(self.mate[mate - 1], mate)
            return self.head[mate]
        if not at or self.begins[at] and tok not in (".", "?."):
            return at
        before = self.tok[at - 1]
        called = before in ("super", "import", "?.") or self.operand(at - 1) or before == "}" and self.head[at - 1] != self.mate[at - 1]
        if tok in (".", "?.") or tok in ("(", "[") and called or self.kind[at] in ("template", "string") and tok[0] == "`" and called:
            return self.head[at - 1]
        if self.kind[at] == "word" and before in (".", "?.", "new"):
            return self.head[at - 1]
        return at

    def _function_start(self, parameters: int, body: int) -> int:
        """The start of the function expression with these parameters, or of the body itself."""
        at = parameters - 1
        while at > parameters - 4 and at >= 0 and self.tok[at] != "function":
            at -= 1
        if at < 0 or self.tok[at] != "function":
            return body
        return at - (self.tok[at - 1] == "async")

    def _next(self, at: int) -> int:
        return max(at, self.mate[at]) + 1

    def _value_end(self, at: int) -> int:
        """The last token of an assigned value: before a comma, a choice's colon or the statement's end."""
        choices = 0
        after = at + 1
        while self.tok[after] not in (",", ";", ")", "]", "}", "") and not (after > at + 1 and self.begins[after]):
            choices += (self.tok[after] == "?") - (self.tok[after] == ":")
            if choices < 0:
                break
            after = self._next(after)
        return after - 1

    def _mark_ends(self) -> None:
        """Let the first token of every statement know the last one."""
        current: dict[int, int] = {}
        for at, up in enumerate(self.up[:-1]):
            if self.begins[at]:
                current[up] = at
            self.last[current[up]] = at

    def _template_end(self, at: int) -> int:
        """The last piece of a template; a piece between two substitutions closes one and opens the next."""
        end = self.mate[at]
        while self.tok[end + 1] == "`" and self.code.start[self.kept[end + 1]] == self.code.start[self.kept[end]]:
            end = self.mate[end + 1]
        return end

    def statement_end(self, at: int) -> int:
        """The last token of the statement that begins here."""
        tok = self.tok[at]
        if tok == "{":
            return self.mate[at]
        if tok in ("if", "for", "while", "with") and (paren := at + 1 + (self.tok[at + 1] == "await")) and self.tok[paren] == "(":
            end = self.statement_end(self.mate[paren] + 1)
            return self.statement_end(end + 2) if tok == "if" and self.tok[end + 1] == "else" else end
        after = at
        while self.tok[after] not in (";", ")", "]", "}", "", "else") and not (after > at and self.begins[after]):
            after = self._next(after)
        return after if self.tok[after] == ";" else after - 1


def _columns(text: str, grammar: str) -> list[list] | None:
    """One list per token field, or None for text that is no code of its language."""
    try:
        links = _Links(_Code(text, grammar))
    except (CodeError, IndexError, RecursionError):
        return None
    code, kept = links.code, links.kept[:-1]
    if text.isascii():
        places = np.arange(len(text) + 1)
    else:
        sizes = np.array([1 if c < 0x80 else 2 if c < 0x800 else 3 if c < 0x10000 else 4 for c in map(ord, text)])
        places = np.concatenate([[0], np.cumsum(sizes)])
    breaks = np.array([-1, *(m.start() for m in re.finditer("\n", text))])
    ends = [code.end[k] for k in kept]
    last = [code.end[code.typed_end[links.kept[k]]] for k in links.last[:-1]]
    out = [links.tok[:-1], links.kind[:-1], [links.role.get(k) for k in range(len(kept))],
           [links.role[k] for k in links.up[:-1]]]
    for at in (np.array(column, int) for column in ([code.start[k] for k in kept], ends, last)):
        row = np.searchsorted(breaks, at, "left") - 1
        out += [places[at].tolist(), row.tolist(), (places[at] - places[breaks[row] + 1]).tolist()]
    return out + [column[:-1] for column in (links.up, links.mate, links.stmt, links.head, links.last)]


def with_tokens(texts: DataFrame, grammar: str = "grammar", text: str = "text") -> DataFrame:
    """``texts`` with a column ``tokens``, null where the text is null or no code of the language in ``grammar``."""
    names = [c for c in texts.columns if c != "tokens"]

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: pa.RecordBatch, found: list[list[list] | None]) -> pa.RecordBatch:
            flat = [[v for one in found if one for v in one[k]] for k in range(len(TOKEN_FIELDS))]
            structs = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(flat, TOKEN_FIELDS.values())],
                                                 names=list(TOKEN_FIELDS))
            ends = np.cumsum([0, *(len(one[0]) if one else 0 for one in found)])
            offsets = pa.array([None if one is None else int(a) for one, a in zip([*found, []], ends)], pa.int32())
            return pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(offsets, structs)],
                                              names=[*names, "tokens"])

        for batch in batches:
            begin, found, size = 0, [], 0
            for at, (source, language) in enumerate(zip(batch[text], batch[grammar])):
                source = source.as_py()
                found.append(None if source is None else _columns(source, language.as_py()))
                size += len(found[-1][0]) if found[-1] else 1
                if size >= BATCH_TOKENS:
                    yield batch_of(batch.slice(begin, at + 1 - begin), found)
                    begin, found, size = at + 1, [], 0
            if found:
                yield batch_of(batch.slice(begin), found)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*names).schema) + f", tokens {TOKENS}"
    return texts.select(*names).mapInArrow(tokenized, schema)
