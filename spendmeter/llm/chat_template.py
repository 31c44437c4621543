"""A small template language for chat formats, compiled to Python closures.

Templates hold text, ``{{ expression }}`` and the blocks ``for``/``endfor``, ``if``/``elif``/``else``/``endif`` and
``generation``/``endgeneration`` in ``{% %}``; the last marks what a model should learn to write. Expressions are
strings, whole numbers, ``true``, ``false``, names, fields (``turn.role``), ``not``, ``==``, ``!=``, ``~`` (join),
``and``, ``or`` and filters (``turn.text | escape``). There are no calls, and a field is a key of a dictionary, never
an attribute, so a template reaches nothing but the values it is given.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|(\w+)|(==|!=|[~|.()]))""")
_WORDS = {"and", "or", "not", "true", "false", "in"}

Value = object
Node = tuple


class Output:
    """Rendered text and the (start, end) code points of its generation blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class _Expression:
    """Parses one expression to a tree of ("const", value), ("name", x), ("field", tree, x), ("filter", tree, x),
    ("not", tree) and (operator, left, right)."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            if not (m := _TOKENS.match(source, at)):
                raise ValueError(f"unexpected {source[at:]!r} in {source!r}")
            self.tokens.append(m)
            at = m.end()

    def next_is(self, *texts: str) -> str | None:
        if self.tokens and not self.tokens[0][1] and self.tokens[0][0].strip() in texts:
            return self.tokens.pop(0)[0].strip()
        return None

    def whole(self) -> Node:
        tree = self.binary(0)
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0][0]!r} in {self.source!r}")
        return tree

    def binary(self, level: int) -> Node:
        levels = (("or",), ("and",), ("==", "!="), ("~",))
        if level == len(levels):
            return self.filtered()
        if level == 2 and self.next_is("not"):
            return ("not", self.binary(2))
        tree = self.binary(level + 1)
        while operator := self.next_is(*levels[level]):
            tree = (operator, tree, self.binary(level + 1))
        return tree

    def filtered(self) -> Node:
        tree = self.value()
        while operator := self.next_is("|", "."):
            tree = ("filter" if operator == "|" else "field", tree, self.word())
        return tree

    def word(self) -> str:
        if not self.tokens or not self.tokens[0][3]:
            raise ValueError(f"a name is missing in {self.source!r}")
        return self.tokens.pop(0)[3]

    def value(self) -> Node:
        if self.next_is("("):
            tree = self.binary(0)
            if not self.next_is(")"):
                raise ValueError(f"a bracket is missing in {self.source!r}")
            return tree
        if not self.tokens:
            raise ValueError(f"a value is missing in {self.source!r}")
        quoted, number, *_ = self.tokens[0].groups()
        if quoted or number:
            self.tokens.pop(0)
            return ("const", quoted[1:-1] if quoted else int(number))
        word = self.word()
        return ("const", word == "true") if word in ("true", "false") else ("name", word)


def parse(source: str) -> list[Node]:
    """The template's syntax tree: ("text", x), ("write", tree), ("for", name, tree, body), ("if", branches) and
    ("generation", body)."""
    pieces = [p for p in _TAGS.split(source) if p]

    def block(*ends: str) -> tuple[list[Node], str]:
        body: list[Node] = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                body.append(("write", _Expression(piece[2:-2]).whole()))
            elif not piece.startswith("{%"):
                body.append(("text", piece))
            else:
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return body, f"{word} {rest}".strip()
                if word == "for":
                    name, _, values = rest.partition(" in ")
                    body.append(("for", name.strip(), _Expression(values).whole(), block("endfor")[0]))
                elif word == "if":
                    branches, tag = [], f"if {rest}"
                    while tag != "endif":
                        test = ("const", True) if tag == "else" else _Expression(tag.partition(" ")[2]).whole()
                        inner, tag = block("elif", "else", "endif")
                        branches.append((test, inner))
                    body.append(("if", branches))
                elif word == "generation":
                    body.append(("generation", block("endgeneration")[0]))
                else:
                    raise ValueError(f"unknown block {piece!r}")
        if ends:
            raise ValueError(f"{ends[-1]} is missing")
        return body, ""

    return block()[0]


class Template:
    """A compiled template; ``filters`` are functions from text to text."""

    def __init__(self, source: str, filters: dict[str, Callable[[str], str]] | None = None):
        self.filters = {"trim": str.strip, "upper": str.upper, "lower": str.lower} | (filters or {})
        self.tree = self._fold_body(parse(source))
        self._run = self._body(self.tree)

    def render(self, **values: Value) -> tuple[str, list[tuple[int, int]]]:
        output = Output()
        self._run(values, output)
        return "".join(output.parts), output.spans

    # Constants are folded bottom-up: an expression of constants becomes one, and texts side by side become one text.
    def _fold(self, tree: Node) -> Node:
        tree = tuple(self._fold(x) if isinstance(x, tuple) else x for x in tree) if tree[0] != "const" else tree
        below = [x for x in tree[1:] if isinstance(x, tuple)]
        if tree[0] not in ("const", "name") and all(x[0] == "const" for x in below):
            return ("const", self._expression(tree)({}))
        return tree

    def _fold_body(self, body: list[Node]) -> list[Node]:
        out: list[Node] = []
        for node in body:
            kind, *rest = node
            if kind == "write":
                tree = self._fold(rest[0])
                node = ("text", _text(tree[1])) if tree[0] == "const" else ("write", tree)
            elif kind == "for":
                node = (kind, rest[0], self._fold(rest[1]), self._fold_body(rest[2]))
            elif kind == "generation":
                node = (kind, self._fold_body(rest[0]))
            elif kind == "if":
                branches = []
                for test, inner in rest[0]:
                    test = self._fold(test)
                    if test[0] != "const" or test[1]:
                        branches.append((test, self._fold_body(inner)))
                    if test[0] == "const" and test[1]:
                        break
                if branches and branches[0][0][0] == "const":
                    out += branches[0][1]
                    continue
                node = (kind, branches)
            if node[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + node[1])
            else:
                out.append(node)
        return out

    def _expression(self, tree: Node) -> Callable[[dict], Value]:
        kind, *rest = tree
        if kind == "const":
            return lambda values: rest[0]
        if kind == "name":
            return lambda values: values.get(rest[0], "")
        left = self._expression(rest[0])
        if kind == "field":
            return lambda values: v.get(rest[1], "") if isinstance(v := left(values), dict) else ""
        if kind == "filter":
            if rest[1] not in self.filters:
                raise ValueError(f"unknown filter {rest[1]}")
            apply = self.filters[rest[1]]
            return lambda values: apply(_text(left(values)))
        if kind == "not":
            return lambda values: not left(values)
        right = self._expression(rest[1])
        return {
            "==": lambda values: left(values) == right(values), "!=": lambda values: left(values) != right(values),
            "~": lambda values: _text(left(values)) + _text(right(values)),
            "and": lambda values: left(values) and right(values), "or": lambda values: left(values) or right(values),
        }[kind]

    def _body(self, body: list[Node]) -> Callable[[dict, Output], None]:
        steps = [self._statement(node) for node in body]

        def run(values: dict, output: Output) -> None:
            for step in steps:
                step(values, output)

        return run

    def _statement(self, node: Node) -> Callable[[dict, Output], None]:
        kind, *rest = node
        if kind == "text":
            return lambda values, output: output.write(rest[0])
        if kind == "write":
            value = self._expression(rest[0])
            return lambda values, output: output.write(_text(value(values)))
        if kind == "for":
            items, inner = self._expression(rest[1]), self._body(rest[2])

            def loop(values: dict, output: Output) -> None:
                found = items(values)
                for item in found if isinstance(found, list) else ():
                    inner(values | {rest[0]: item}, output)

            return loop
        if kind == "generation":
            marked = self._body(rest[0])

            def mark(values: dict, output: Output) -> None:
                start = output.length
                marked(values, output)
                output.spans.append((start, output.length))

            return mark
        branches = [(self._expression(test), self._body(inner)) for test, inner in rest[0]]

        def choose(values: dict, output: Output) -> None:
            for test, inner in branches:
                if test(values):
                    return inner(values, output)

        return choose


def _text(value: Value) -> str:
    return "" if value is None else value if isinstance(value, str) else str(value).lower() if isinstance(value, bool) else str(value)
