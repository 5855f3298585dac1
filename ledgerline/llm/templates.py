"""A small template language for chat formats, compiled to Python closures.

===================================================  ==================================================
``{{ expression }}``                                  the value as text; NULL is empty
``{% for m in messages %} ... {% endfor %}``          repeats for each item; ``loop.first``, ``loop.last``, ``loop.index``
``{% if a %} ... {% elif b %} ... {% else %} ...``    up to ``{% endif %}``
``{% generation %} ... {% endgeneration %}``          marks what a model should learn to write
===================================================  ==================================================

Expressions have strings, numbers, names, ``a.b``, ``==``, ``!=``, ``and``,
``or``, ``not``, ``+`` and filters (``a | upper``). There are no calls, and
``a.b`` only looks up keys of mappings, so a template can't reach Python
objects. Constant expressions are computed once, and neighbouring constant text
becomes one string.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_FOR = re.compile(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", re.S)


class TemplateError(ValueError):
    """The template is not well formed or uses something the language doesn't have."""


@dataclass
class Rendered:
    """Text written so far, and the spans written inside generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


Value = Callable[[Mapping[str, Any]], Any]
Writer = Callable[[dict[str, Any], Rendered], None]
Filters = Mapping[str, Callable[[str], str]]
FILTERS: Filters = {"upper": str.upper, "lower": str.lower, "trim": str.strip}


# --- syntax tree: a template is a list of these nodes ---


@dataclass
class Text:
    value: str


@dataclass
class Output:
    value: ast.expr


@dataclass
class Loop:
    name: str
    items: ast.expr
    body: list


@dataclass
class Choice:
    branches: list[tuple[ast.expr, list]]


@dataclass
class Generation:
    body: list


def parse(source: str) -> list:
    """The syntax tree of a template."""
    tokens: list[tuple[str, str]] = []
    at = 0
    for m in _TAG.finditer(source):
        tokens.append(("text", source[at : m.start()]))
        tokens.append(("output", m[1].strip()) if m[1] is not None else ("tag", m[2].strip()))
        at = m.end()
    tokens.append(("text", source[at:]))
    tokens.reverse()
    body, end = _body(tokens)
    if end:
        raise TemplateError(f"unexpected {{% {end} %}}")
    return body


def _body(tokens: list[tuple[str, str]]) -> tuple[list, str]:
    """Nodes up to a tag that ends or continues a block, and that tag."""
    nodes: list = []
    while tokens:
        kind, value = tokens.pop()
        if kind == "text":
            nodes += [Text(value)] if value else []
        elif kind == "output":
            nodes.append(Output(_expression(value)))
        elif m := _FOR.fullmatch(value):
            nodes.append(Loop(m[1], _expression(m[2]), _closed(tokens, "endfor")))
        elif value.startswith("if "):
            nodes.append(_choice(tokens, value[3:]))
        elif value == "generation":
            nodes.append(Generation(_closed(tokens, "endgeneration")))
        else:
            return nodes, value
    return nodes, ""


def _closed(tokens: list[tuple[str, str]], closing: str) -> list:
    body, end = _body(tokens)
    if end != closing:
        raise TemplateError(f"{{% {closing} %}} is missing")
    return body


def _choice(tokens: list[tuple[str, str]], condition: str) -> Choice:
    branches = []
    while True:
        body, end = _body(tokens)
        branches.append((_expression(condition), body))
        if end == "endif":
            return Choice(branches)
        if end == "else":
            branches.append((ast.Constant(True), _closed(tokens, "endif")))
            return Choice(branches)
        if not end.startswith("elif "):
            raise TemplateError("{% endif %} is missing")
        condition = end[5:]


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as e:
        raise TemplateError(f"can't read {source!r}") from e


# --- constant folding and code generation ---


def _value(node: ast.expr, filters: Filters) -> tuple[Value, bool]:
    """A closure for an expression, and whether its value is always the same."""
    match node:
        case ast.Constant(value=str() | int() | float() | bool() | None as v):
            return (lambda _: v), True
        case ast.Name(id=name):
            return (lambda scope: scope.get(name)), False
        case ast.Attribute(value=inner, attr=key):
            of, _ = _value(inner, filters)
            return (lambda scope: held.get(key) if isinstance(held := of(scope), Mapping) else None), False
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            parts, use = [left], lambda a: filters[name](_shown(a))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            parts, use = [left, right], lambda a, b: _shown(a) + _shown(b)
        case ast.Compare(left=left, ops=[ast.Eq()], comparators=[right]):
            parts, use = [left, right], lambda a, b: a == b
        case ast.Compare(left=left, ops=[ast.NotEq()], comparators=[right]):
            parts, use = [left, right], lambda a, b: a != b
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            parts, use = [inner], lambda a: not a
        case ast.BoolOp(op=op, values=parts):
            use = (lambda *a: all(a)) if isinstance(op, ast.And) else (lambda *a: any(a))
        case _:
            raise TemplateError(f"not part of the template language: {ast.unparse(node)}")
    values = [_value(p, filters) for p in parts]
    closures = [v for v, _ in values]
    if all(constant for _, constant in values):
        result = use(*(v({}) for v in closures))
        return (lambda _: result), True
    if len(closures) == 1:
        only = closures[0]
        return (lambda scope: use(only(scope))), False
    return (lambda scope: use(*(v(scope) for v in closures))), False


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


def fold(nodes: list, filters: Filters) -> list:
    """The same tree with constant outputs as text, decided branches resolved and neighbouring text joined."""
    out: list = []
    for node in nodes:
        match node:
            case Output(value=value) if (v := _value(value, filters))[1]:
                new = [Text(_shown(v[0]({})))]
            case Loop(name=name, items=items, body=body):
                new = [Loop(name, items, fold(body, filters))]
            case Generation(body=body):
                new = [Generation(fold(body, filters))]
            case Choice(branches=branches):
                new = _decided([(c, fold(b, filters)) for c, b in branches], filters)
            case _:
                new = [node]
        for n in new:
            if isinstance(n, Text) and out and isinstance(out[-1], Text):
                out[-1] = Text(out[-1].value + n.value)
            else:
                out.append(n)
    return out


def _decided(branches: list[tuple[ast.expr, list]], filters: Filters) -> list:
    """Branches without those that can't be reached; only a body if the first one left is always taken."""
    kept = []
    for condition, body in branches:
        value, constant = _value(condition, filters)
        if constant and not value({}):
            continue
        kept.append((condition, body))
        if constant:
            break
    if kept and _value(kept[0][0], filters)[1]:
        return kept[0][1]
    return [Choice(kept)] if kept else []


def _writer(nodes: list, filters: Filters) -> Writer:
    steps = [_step(n, filters) for n in nodes]

    def write(scope: dict[str, Any], out: Rendered) -> None:
        for step in steps:
            step(scope, out)

    return steps[0] if len(steps) == 1 else write


def _step(node: Any, filters: Filters) -> Writer:
    match node:
        case Text(value=text):
            return lambda _, out: out.write(text)
        case Output(value=value):
            shown, _ = _value(value, filters)
            return lambda scope, out: out.write(_shown(shown(scope)))
        case Choice(branches=branches):
            tests = [(_value(c, filters)[0], _writer(b, filters)) for c, b in branches]

            def choose(scope: dict[str, Any], out: Rendered) -> None:
                for test, body in tests:
                    if test(scope):
                        return body(scope, out)

            return choose
        case Loop(name=name, items=items, body=nodes):
            source, body = _value(items, filters)[0], _writer(nodes, filters)

            def repeat(scope: dict[str, Any], out: Rendered) -> None:
                rows = source(scope) or ()
                for i, row in enumerate(rows):
                    loop = {"first": i == 0, "last": i == len(rows) - 1, "index": i + 1}
                    body(scope | {name: row, "loop": loop}, out)

            return repeat
        case Generation(body=nodes):
            inner = _writer(nodes, filters)

            def mark(scope: dict[str, Any], out: Rendered) -> None:
                start = out.length
                inner(scope, out)
                out.spans.append((start, out.length))

            return mark
    raise TemplateError(f"unknown node {node!r}")


def compile_template(source: str, filters: Filters | None = None) -> Callable[..., Rendered]:
    """A function that renders the template with the names it is given as keyword arguments."""
    known = {**FILTERS, **(filters or {})}
    write = _writer(fold(parse(source), known), known)

    def render(**names: Any) -> Rendered:
        out = Rendered()
        write(names, out)
        return out

    return render
