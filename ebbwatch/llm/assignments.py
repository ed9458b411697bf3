"""Extract name-literal pairs from source code and configuration embedded anywhere in a text.

Documents mix prose with fragments of many languages, so no single grammar applies. The lexer finds
the left side of an assignment and parses the constant expression after it: strings, unquoted values
and known names, concatenated by `+`, `.` or adjacency, with `${name}` and `{name}` interpolated.
For an external value, such as an environment variable, the default is used as the constant.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

_NAME = r"[A-Za-z_][\w.-]*+"
_TYPE = r"&?(?:'\w++[ ])?[\w\[\].<>?]++"
_TARGET = re.compile(
    rf"""
      <(?P<element>{_NAME})>(?=[^<\n]++</(?P=element)>)       # <name>value</name>
    | \(["'](?P<argument>{_NAME})["'],[ ]*+(?=["'])           # set("name", "value")
    | ^[ \t]*+(?:(?:const|let|local|my|va[lr])[ ]++)?[(\[]?   # name, name = value, value
      (?P<names>\$?{_NAME}(?:,[ ]*+\$?{_NAME})++)[)\]]?[ ]++:?=[ ]++(?:[(\[]\s*+)?
    | (?<![\w.-])(?:
        (?:(?:\#define|ENV|setenv)[ \t]++|--)                 # ENV name value, --name value
        (?P<directive>{_NAME})[ \t]++(?![-=:])
      | -{{0,2}}(?P<name>{_NAME})(?:["']|\[\d*+)?\]?          # name, env["name"], name[], --name
        (?::[ ]*+{_TYPE}(?:[ ]\|[ ]{_TYPE})*+(?=[ ]++=)       # name: type
          |[ ]string(?=[ ]++=))?                              # name string
        [ \t]*+(?P<operator>:=|=>|\+=|=(?!=)|:(?![:/]))[ \t]*+)
    """,
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
_STRING = re.compile(
    r"""[bfru]{0,2}(?:
        \"\"\"(.*?)\"\"\" | '''(.*?)'''
      | "((?:[^"\\\n]|\\.)*+)" | '((?:[^'\\\n]|\\.)*+)' | `([^`\n]*+)`)""",
    re.VERBOSE | re.DOTALL,
)
_REFERENCE = re.compile(rf"\$\{{({_NAME})\}}|\$?({_NAME})(?![^\s,;+)}}\]])", re.ASCII)
_INTERPOLATION = re.compile(
    rf"\$?\{{({_NAME})\}}|\$([A-Za-z_]\w*+)|%\(({_NAME})\)s", re.ASCII
)
_OPENING_PAREN = re.compile(r"(?:\(\s*+)?")
_CONCAT_OPERATOR = re.compile(r"[ \t]*+(?:(?:\+|\.\.?|\\)\s*+)?")
_CONCAT_OPERATOR_IN_BRACKETS = re.compile(r"\s*+\+?\s*+")
_REST_OF_ITEM = re.compile(r"""(?:[^\n,"'()\[\]{}]|[(\[][^\n()\[\]]*+[)\]])*+,\s*+""")
_LAST_ON_LINE = re.compile(r"""[^\s"'(\[,;]++(?=[ \t]*+(?:[\r\n#]|\Z))""")
_UNQUOTED_VALUE = re.compile(r"""[^\s"'`,;&?<>(){}\[\]]++(?![(\[])""")
_WORD = re.compile(r"""[^\s"'(\[{,;]*+""")
_BLOCK = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n([ \t]++)(?P<lines>[^\r\n]++(?:\r?\n\1[^\r\n]++)*+)"
)
_BEFORE_DEFAULT = re.compile(r"""[^\s=:,;]++[ ]++(?:\|\||\?\?|\?:|or)[ ]++(?=["'`])""")
_WITH_DEFAULT = re.compile(r"""["']?\$\{[\w.]++:(?![?+])[-=]?+([^{}\n]++)\}""")
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:([^\s/@"']++)@""")
_MAX_NAME_LENGTH = 255

# Text that does not match this pattern contains no assignments.
ASSIGNMENT_PREFILTER = r"[:=]|</|\([\"']|--[A-Za-z_]|#define|ENV|setenv"


@dataclass(frozen=True, eq=False)
class Constant:
    """A statically known value: a literal at `span`, or a concatenation of other constants.

    Only its length and distinct characters are computed, because the value itself could double in
    size with every line.
    """

    length: int
    characters: frozenset[str]
    span: tuple[int, int] | None = None
    is_quoted: bool = True
    parts: tuple[Constant, ...] = ()


@dataclass(frozen=True)
class Assignment:
    """A constant assigned to a name, with the start offset of the right side."""

    name: str
    start: int
    value: Constant


def find_assignments(text: str) -> Iterator[Assignment]:
    """Yield the constant assignments in `text` in order, propagating earlier constants.

    A `value` entry directly after a `name` or `key` entry is assigned to the name given there.
    Passwords in URLs are yielded last, under the name `password`.
    """
    symbols: dict[str, Constant] = {}
    position = block_end = 0
    pending_name_span = None
    while target := _TARGET.search(text, position):
        if target["names"]:
            yield from _parse_unpacking(text, target, symbols)
            position = target.end()
            continue
        name = (
            target["element"]
            or target["argument"]
            or target["directive"]
            or target["name"]
        )
        if pending_name_span and name.lower() == "value":
            name = text[slice(*pending_name_span)]
        start = position = target.end()
        if target["element"]:
            parts = _resolve_interpolation(
                text, start, text.index("<", start), symbols, is_quoted=True
            )
        elif start >= block_end and (block := _BLOCK.match(text, start)):
            # A block's lines are also lexed, but nested blocks are not parsed again.
            block_end = block.end()
            parts = _resolve_interpolation(
                text, *block.span("lines"), symbols, is_quoted=True
            )
        else:
            parts, position = _parse_right_side(text, target, symbols)
        is_name = name.lower() in ("name", "key") and len(parts) == 1
        pending_name_span = (
            parts[0].span if is_name and parts[0].length <= _MAX_NAME_LENGTH else None
        )
        if not parts:
            symbols.pop(name, None)
            continue
        if target["operator"] == "+=" and name in symbols:
            parts.insert(0, symbols[name])
        symbols[name] = _concat_constants(parts)
        yield Assignment(name, start, symbols[name])
    for url in _URL_PASSWORD.finditer(text):
        parts = _resolve_interpolation(text, *url.span(1), symbols, is_quoted=False)
        yield Assignment("password", url.start(1), _concat_constants(parts))


def _parse_unpacking(
    text: str, target: re.Match, symbols: dict[str, Constant]
) -> Iterator[Assignment]:
    """Parse an unpacking assignment, evaluating all values before rebinding any name."""
    names = [name.strip(" $") for name in target["names"].split(",")]
    values, position = [], target.end()
    while len(values) < len(names):
        parts, position = _parse_expression(text, position, symbols)
        values.append(parts)
        if not (rest := _REST_OF_ITEM.match(text, position)):
            break
        position = rest.end()
    # With fewer values than names, as in `var a, b = "x"`, assign the value to the last name.
    if len(values) < len(names):
        values = [*[[]] * (len(names) - 1), values[0]]
    for name, parts in zip(names, values, strict=True):
        symbols.pop(name, None)
        if parts:
            symbols[name] = _concat_constants(parts)
            yield Assignment(name, target.end(), symbols[name])


def _parse_right_side(
    text: str, target: re.Match, symbols: dict[str, Constant]
) -> tuple[list[Constant], int]:
    """Return the parts of the value after `target`, and the offset at which to resume scanning."""
    start = target.end()
    if default := _WITH_DEFAULT.match(text, start):
        return (
            _resolve_interpolation(text, *default.span(1), symbols, is_quoted=False),
            default.end(),
        )
    if parts := _parse_expression(text, start, symbols)[0]:
        return parts, start
    if default_prefix := _BEFORE_DEFAULT.match(text, start):
        return (
            _parse_expression(text, default_prefix.end(), symbols)[0],
            default_prefix.end(),
        )
    starts_word = text[target.start() - 1 : target.start()].strip() == ""
    if unquoted := (
        starts_word and _LAST_ON_LINE.match(text, start)
    ) or _UNQUOTED_VALUE.match(text, start):
        return (
            _resolve_interpolation(
                text, start, unquoted.end(), symbols, is_quoted=False
            ),
            unquoted.end(),
        )
    return [], _WORD.match(text, start).end()


def _parse_expression(
    text: str, start: int, symbols: dict[str, Constant]
) -> tuple[list[Constant], int]:
    """Parse concatenated strings and known names at `start`; return the parts and end offset."""
    position = _OPENING_PAREN.match(text, start).end()
    concat_pattern = (
        _CONCAT_OPERATOR_IN_BRACKETS if position > start else _CONCAT_OPERATOR
    )
    parts: list[Constant] = []
    allow_reference = True
    while True:
        if term := _STRING.match(text, position):
            parts += _resolve_interpolation(
                text, *term.span(term.lastindex), symbols, is_quoted=True
            )
        else:
            term = _REFERENCE.match(text, position)
            if not (allow_reference and term and term[term.lastindex] in symbols):
                return parts, position
            parts.append(symbols[term[term.lastindex]])
        separator = concat_pattern.match(text, term.end())
        position = separator.end()
        allow_reference = not separator[0].isspace()


def _resolve_interpolation(
    text: str, start: int, end: int, symbols: dict[str, Constant], is_quoted: bool
) -> list[Constant]:
    """Split `text[start:end]` into literals and the known constants interpolated between them."""

    def make_literal(span_start: int, span_end: int) -> Constant:
        return Constant(
            span_end - span_start,
            frozenset(text[span_start:span_end]),
            (span_start, span_end),
            is_quoted,
        )

    parts = []
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        if constant := symbols.get(placeholder[placeholder.lastindex]):
            parts += [make_literal(start, placeholder.start()), constant]
            start = placeholder.end()
    return [part for part in (*parts, make_literal(start, end)) if part.length]


def _concat_constants(parts: list[Constant]) -> Constant:
    if len(parts) == 1:
        return parts[0]
    length = min(sum(part.length for part in parts), 2**62)
    characters = frozenset().union(*(part.characters for part in parts))
    return Constant(length, characters, parts=tuple(parts))
