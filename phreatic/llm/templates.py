"""Chat templates compiled to Python closures.

The language has text, ``{{ expression }}``, ``{% if %} {% elif %} {% else %} {% endif %}``,
``{% for name in expression %} {% endfor %}`` and ``{% generation %} {% endgeneration %}``,
which marks what a model is trained on. Expressions have strings, integers, names, dotted
keys, ``+ == != not and or``, parentheses and ``| filter``. A template reaches only the
values and filters it is given: keys are looked up in dictionaries, never as attributes.
Constant parts are folded when the template is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is malformed or uses something it may not."""


@dataclass
class Output:
    """Rendered parts, and the character spans marked for generation."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


@dataclass(frozen=True)
class Node:
    """A syntax tree node: its kind, a plain value and child nodes."""

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, text: str) -> None:
        self.tokens, at = [], 0
        text = text.rstrip()
        while at < len(text):
            match = _TOKEN.match(text, at)
            if not match:
                raise TemplateError(f"cannot read {text[at:]!r}")
            self.tokens.append((match.lastindex, match[match.lastindex]))
            at = match.end()
        self.tokens.append((0, ""))

    def take(self, *wanted: str) -> str | None:
        kind, text = self.tokens[0]
        if kind in (3, 4) and text in wanted:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> Node:
        node = self.either()
        if self.tokens[0][0]:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", None, (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", None, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.summed()
        while sign := self.take("==", "!="):
            node = Node(sign, None, (node, self.summed()))
        return node

    def summed(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", None, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.atom()
        while sign := self.take(".", "|"):
            kind, name = self.tokens.pop(0)
            if kind != 3:
                raise TemplateError(f"a name must follow {sign!r}")
            node = Node("key" if sign == "." else "filter", name, (node,))
        return node

    def atom(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return node
        kind, text = self.tokens.pop(0)
        if kind == 1:
            return Node("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        if kind == 2:
            return Node("constant", int(text))
        if kind == 3:
            return Node("name", text)
        raise TemplateError("an expression is missing")


def parse(template: str) -> Node:
    """Syntax tree of a template."""
    tags, at = [], 0
    for match in _TAG.finditer(template):
        tags.append(("text", template[at : match.start()]))
        tags.append(("print", match[1]) if match[1] is not None else ("tag", match[2].strip()))
        at = match.end()
    tags.append(("text", template[at:]))
    tags.reverse()
    body, end = _block(tags, ())
    return body


def _block(tags: list[tuple[str, str]], ends: tuple[str, ...]) -> tuple[Node, str]:
    children = []
    while tags:
        kind, text = tags.pop()
        word, _, rest = text.partition(" ")
        if kind == "text":
            children.append(Node("constant", text))
        elif kind == "print":
            children.append(_Expression(text).whole())
        elif word in ends:
            return Node("block", None, tuple(children)), text
        elif word == "if":
            children.append(_condition(tags, rest))
        elif word == "for":
            name, _, source = rest.partition(" in ")
            if not name.strip().isidentifier():
                raise TemplateError(f"cannot read for {rest!r}")
            body, _ = _block(tags, ("endfor",))
            children.append(Node("for", name.strip(), (_Expression(source).whole(), body)))
        elif word == "generation":
            children.append(Node("generation", None, (_block(tags, ("endgeneration",))[0],)))
        else:
            raise TemplateError(f"unknown tag {text!r}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return Node("block", None, tuple(children)), ""


def _condition(tags: list[tuple[str, str]], test: str) -> Node:
    body, end = _block(tags, ("elif", "else", "endif"))
    other = Node("block")
    if end.startswith("elif"):
        other = _condition(tags, end[4:])
    elif end == "else":
        other, _ = _block(tags, ("endif",))
    return Node("if", None, (_Expression(test).whole(), body, other))


_OPERATIONS: dict[str, Callable[..., Any]] = {
    "+": lambda a, b: a + b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "not": lambda a: not a,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def fold(node: Node, filters: Mapping[str, Callable[[Any], Any]]) -> Node:
    """Evaluate what does not depend on the input: operations, filters, branches, joined text."""
    children = tuple(fold(child, filters) for child in node.children)
    fixed = bool(children) and all(child.kind == "constant" for child in children)
    if node.kind == "filter" and node.value not in filters:
        raise TemplateError(f"unknown filter {node.value!r}")
    if fixed and node.kind in _OPERATIONS:
        return Node("constant", _OPERATIONS[node.kind](*(child.value for child in children)))
    if fixed and node.kind == "filter":
        return Node("constant", filters[node.value](children[0].value))
    if node.kind == "if" and children[0].kind == "constant":
        return children[1] if children[0].value else children[2]
    if node.kind == "block":
        joined: list[Node] = []
        for child in [inner for c in children for inner in (c.children if c.kind == "block" else (c,))]:
            if child.kind == "constant" and joined and joined[-1].kind == "constant":
                joined[-1] = Node("constant", f"{joined[-1].value}{child.value}")
            elif child != Node("constant", ""):
                joined.append(child)
        children = tuple(joined)
    return Node(node.kind, node.value, children)


def _value(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict], Any]:
    inner, name = [_value(child, filters) for child in node.children], node.value
    if node.kind == "constant":
        return lambda scope: name
    if node.kind == "name":
        return lambda scope: scope[name]
    if node.kind == "key":
        return lambda scope: dict.__getitem__(inner[0](scope), name)
    if node.kind == "filter":
        apply = filters[name]
        return lambda scope: apply(inner[0](scope))
    if node.kind == "and":
        return lambda scope: inner[0](scope) and inner[1](scope)
    if node.kind == "or":
        return lambda scope: inner[0](scope) or inner[1](scope)
    operation = _OPERATIONS[node.kind]
    return lambda scope: operation(*(value(scope) for value in inner))


def _writer(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict, Output], None]:
    if node.kind == "block":
        writers = [_writer(child, filters) for child in node.children]

        def block(scope: dict, out: Output) -> None:
            for write in writers:
                write(scope, out)

        return block
    if node.kind == "if":
        test, then, other = _value(node.children[0], filters), *(_writer(c, filters) for c in node.children[1:])
        return lambda scope, out: (then if test(scope) else other)(scope, out)
    if node.kind == "for":
        items, body, name = _value(node.children[0], filters), _writer(node.children[1], filters), node.value

        def loop(scope: dict, out: Output) -> None:
            for item in items(scope):
                body({**scope, name: item}, out)

        return loop
    if node.kind == "generation":
        inner = _writer(node.children[0], filters)

        def generation(scope: dict, out: Output) -> None:
            start = out.size
            inner(scope, out)
            out.spans.append((start, out.size))

        return generation
    value = _value(node, filters)
    return lambda scope, out: out.add(str(value(scope)))


def compile_template(
    template: str, filters: Mapping[str, Callable[[Any], Any]]
) -> Callable[[dict[str, Any]], tuple[str, list[tuple[int, int]]]]:
    """A function from values to the rendered text and its generation spans."""
    write = _writer(fold(parse(template), filters), filters)

    def render(values: dict[str, Any]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(values, out)
        return "".join(out.parts), out.spans

    return render
